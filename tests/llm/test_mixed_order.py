"""The order in which the mixed corpus is written."""

from __future__ import annotations

from sightline.llm import mixing


def test_repeated_documents_lie_apart_and_sources_alternate(spark):
    rows = [(i, f"text number {i}", "big" if i < 600 else "small") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.repeat_sources(docs).collect()
    ids = [r["doc_id"] for r in mixed]
    assert set(ids) == set(range(800)) and len(ids) > 900
    assert sum(a == b for a, b in zip(ids, ids[1:], strict=False)) <= 3
    quarter = len(mixed) // 4
    for start in range(0, 4 * quarter, quarter):
        small = sum(r["source"] == "small" for r in mixed[start : start + quarter]) / quarter
        assert 0.25 < small < 0.55


def test_blocks_follow_each_other(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 500)
    rows = [(i, f"text number {i}", "big" if i < 600 else "small") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    blocks: dict[int, set[int]] = {}
    for r in mixing.mix(docs).collect():
        blocks.setdefault(r["doc_id"], set()).add(r["block"])
    at = 0
    for r in mixing.repeat_sources(docs).collect():
        at = min(b for b in blocks[r["doc_id"]] if b >= at)
    assert at == max(map(max, blocks.values())) > 3
