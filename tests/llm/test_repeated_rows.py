"""Exact deduplication of tables in which ids recur."""

from __future__ import annotations

from sightline.llm import exact_dedup


def test_a_table_delivered_twice_is_kept_once(spark):
    rows = [(1, "a b", "x"), (2, "ab", "x"), (3, "c", "x"), (4, None, "x"), (5, "d", "x"), (5, "e", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    want = [(1, "a b", "x"), (3, "c", "x"), (4, None, "x"), (5, "d", "x"), (5, "e", "x")]
    kept = exact_dedup.drop_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == want


def test_a_dropped_copy_leaves_other_texts_of_its_id(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_exact_copies(docs).collect())) == [(1, "a"), (2, "b")]
