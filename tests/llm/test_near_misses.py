"""Texts that are a little less alike than a link asks for: they never link, and few of their pairs are compared."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from sightline.llm import jaccard_join
from sightline.llm.shingles import shingle_sets


def family(texts, shared, own):
    """Invented texts that all begin with the same words."""
    rng = random.Random(shared)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(shared + texts * own)]
    return [" ".join(words[:shared] + words[shared + i * own : shared + (i + 1) * own]) for i in range(texts)]


def compared_share(texts):
    sets = list(shingle_sets(pa.array(texts), 5))
    bits = jaccard_join.equal_bitmaps(pa.array([jaccard_join.bitmap(s, jaccard_join.fine_bits(len(s))) for s in sets]))
    ids = np.arange(len(sets))
    pairs = jaccard_join.tile_pairs(ids, ids, np.array(list(map(len, sets))), bits, leaders=False)
    return sum(map(len, pairs)) / (len(sets) * (len(sets) - 1) / 2)


def test_bitmaps_tell_near_misses_from_links():
    assert compared_share(family(1000, 257, 43)) < 0.01  # similarity 0.75
    assert compared_share(family(200, 280, 20)) == 1  # similarity 0.87: every pair is a link


def test_only_links_make_groups(spark):
    misses, links = family(60, 257, 43), family(40, 280, 20)
    rows = list(enumerate(misses + links))
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    groups = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert groups == {i: i if i < 60 else 60 for i in range(100)}
