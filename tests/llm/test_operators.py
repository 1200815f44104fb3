"""The corpus operators against brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import itertools
import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sightline.llm import exact_dedup, jaccard_join, language, license_scan, mixing, nearest, packing, quality, secrets, url_filter
from sightline.operators.components import components

DOCS = "doc_id long, text string, lang string, source string, digest string"
EMPTY_TEXTS = [None, "", " \n\t ", "x"]


def documents(spark, texts, langs=None, sources=None):
    """Documents with an extra column whose name the operators also use."""
    langs, sources = langs or ["en"] * len(texts), sources or ["web"] * len(texts)
    return spark.createDataFrame([(i, t, a, b, "extra") for i, (t, a, b) in enumerate(zip(texts, langs, sources, strict=True))], DOCS)


def words(n, seed):
    """Invented words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_exact_groups_match_sql(spark):
    texts = [*EMPTY_TEXTS, "a b", "ab", "a  b", "a b", "Ab", *(f"t{i % 40}" for i in range(200)), "long " * 50_000]
    docs = documents(spark, texts)
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toArrow())
    want = sorted(con.execute(exact_dedup.EXACT_DEDUP_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.exact_groups(docs).collect())) == want
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.collect()) == [r[0] for r in want if r[3]]
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_an_index_of_earlier_loads_removes_only_their_texts(spark):
    old, new = documents(spark, ["a", "b", "c"]), documents(spark, ["c", "d", " d", "a ", "e"])
    index = exact_dedup.build_index(exact_dedup.winners(exact_dedup.text_keys(old)))
    assert sorted((r["keep_id"], r["group_size"]) for r in exact_dedup.new_texts(new, index).collect()) == [(2, 2), (4, 1)]


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [*EMPTY_TEXTS, "a  b ", "é 日本 🙂", "x\n\n y", " ".join(words(3000, 1)), *(" ".join(words(50, i)) for i in range(60))]
    pieces = packing.pack(documents(spark, texts).repartition(3), packing.read_ranks(), length=64).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        got = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids])
        assert got.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    filled = pieces.groupby("sequence_id").length.sum().sort_index()
    assert (filled.iloc[:-1] == 64).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()


def test_linked_documents_match_brute_force(spark):
    rng, texts = random.Random(3), [*EMPTY_TEXTS, "a b c", "A b\tc"]
    for seed in range(25):
        base = words(rng.choice([6, 12, 30, 80, 300, 900]), seed)
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 35))):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if x == old else x for x in root]
    got = jaccard_join.near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, x) for x in range(101, 130)]
    got = dict(map(tuple, components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(2, 61)}, **{i: 100 for i in range(101, 130)}}


def test_urls_follow_the_longest_rule(spark):
    rules = [("block", "bad.org", "/"), ("allow", "good.bad.org", "/"), ("block", "good.bad.org", "/x/y/"), ("block", "net", "/es/")]
    urls = {
        None: "allow", "": "allow", "no scheme": "allow", "http://bad.org": "allow", "http://BAD.org/": "block", "http://notbad.org/": "allow",
        "https://a.good.bad.org/x/": "allow", "https://good.bad.org/x/y/z?q": "block", "http://a.net/es/1#f": "block", "http://a.net/es": "allow",
        "http://h/" + "p/" * 3000: "allow",
    }
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["url"]: r["verdict"] for r in url_filter.judge(rows, url_filter.rule_table(spark, rules)).collect()}
    assert got == urls


def test_a_cascade_makes_no_mistake_on_its_universe(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.FilterCascade(keys.where("key < 300"), keys)
    assert cascade.levels and {int(r[0]) for r in keys.where(cascade.holds(F.col("key"))).collect()} == set(range(300))


def test_weak_parts_of_a_credential_need_a_partner():
    # Invented credentials.
    access, key = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"
    assert secrets.find_spans(f"key {key} at https://a.example/x") == []
    text = f"{access} {key} at https://a.example/x"
    assert [s[0] for s in secrets.find_spans(text)] == ["access", "key", "endpoint"]
    assert [s[0] for s in secrets.find_spans(f"{access}{' word' * 200} {key}")] == ["access"]
    assert secrets.find_spans("password: token:abcdefg") == []
    assert secrets.find_spans("") == []


def test_sources_reach_their_weights_and_lose_nothing(spark):
    texts, sources = [" ".join(words(20, i)) for i in range(400)] + EMPTY_TEXTS, ["big"] * 300 + ["small"] * 100 + [None] * 4
    docs = documents(spark, texts, sources=sources)
    used = mixing.mix(docs, repeats=2.0).toPandas()
    assert set(used.doc_id) == set(range(404)) and not used.duplicated(["doc_id", "pass"]).any()
    shares = used.groupby("source").tokens.sum() / used.tokens.sum()
    assert np.abs(shares - used.groupby("source").weight.first()).max() < 0.01
    assert mixing.repeat_sources(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32))
    vectors[1000:1500] = vectors[7]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [float("nan")] * 32), (9003, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(nearest.usable(table), F.col("id") % 100 == 0, 10).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:10]
        assert len(found) == 10
        hits += len(set(best) & set(found.vec_id))
    assert hits >= 0.9 * 10 * got.query_id.nunique()
    assert nearest.nearest(nearest.usable(table.limit(0)), F.col("id") >= 0).count() == 0


def test_notices_are_found_wherever_they_stand(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    texts = [f"{' '.join(words(n, n))} {notice} {' '.join(words(40, n + 1))}" for n in range(0, 60, 7)]
    docs = documents(spark, [*texts, *EMPTY_TEXTS, "the license under version"])
    found = license_scan.scan(docs, license_scan.notice_table(spark, license_scan.NOTICES)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, "Apache-2.0") for i in range(len(texts))]


def test_classifiers_tell_held_out_texts_apart():
    def texts(letters, seed):
        rng = random.Random(seed)
        return [" ".join("".join(rng.choices(letters, k=5)) for _ in range(30)) for _ in range(80)]

    model = language.fit(pa.array(texts("abcde", 1) + texts("vwxyz", 2)), ["one"] * 80 + ["two"] * 80)
    found = list(model.score(pa.array(texts("abcde", 3) + texts("vwxyz", 4) + ["", None, "12 3"])))
    assert [x[0] for x in found] == ["one"] * 80 + ["two"] * 80 + ["und"] * 3 and found[-1][2]
    scorer = quality.fit(pa.array(texts("abcde", 1) + texts("vwxyz", 2)), np.array([1] * 80 + [0] * 80), 0.5)
    scores = scorer.score(pa.array(texts("abcde", 5) + texts("vwxyz", 6) + EMPTY_TEXTS))
    assert (scores[:80] > 0.5).all() and (scores[80:160] < 0.5).all() and ((scores >= 0) & (scores <= 1)).all()


@pytest.mark.parametrize("apply", [secrets.scan, language.identify, quality.score_quality])
def test_scans_accept_empty_tables(spark, apply):
    model = {language.identify: language.fit(pa.array([], pa.string()), []), quality.score_quality: quality.fit(pa.array([], pa.string()), np.array([]), 0.5)}
    docs = documents(spark, EMPTY_TEXTS)
    extra = [model[apply]] if apply in model else []
    assert apply(docs.limit(0), *extra).count() == 0 and apply(docs, *extra).count() == len(EMPTY_TEXTS)
