"""Worked examples of the ranking rules, and their edge cases."""

from __future__ import annotations

import pytest
from helpers import detections, full_detections, locations
from pyspark.sql import types as T

from sightline.columns import CNT, DET, ITEM, LOC, NAME
from sightline.operators import counts as C
from sightline.operators import dedup as D
from sightline.operators import locations as L
from sightline.operators import ranking as R
from sightline.plans.ranking_job import ranking_plan, run_ranking_job


def ranking(spark, dets, locs, x):
    result = ranking_plan(detections(spark, dets), locations(spark, locs), x)
    return sorted(tuple(r) for r in result.collect())


def test_dedup_and_count(spark):
    rows = [
        (1, 101, 1001, "Apple", 1697625600),
        (1, 101, 1002, "Apple", 1697625660),
        (1, 101, 1001, "Apple", 1697625661),
        (1, 102, 1003, "Banana", 1697625720),
        (2, 201, 2001, "Pear", 1697625780),
        (2, 202, 2002, "Apple", 1697625840),
    ]
    counts = C.item_counts(D.dedup_detections(full_detections(spark, rows)))
    got = sorted(tuple(r) for r in counts.select(LOC, ITEM, CNT).collect())
    assert got == [(1, "Apple", 2), (1, "Banana", 1), (2, "Apple", 1), (2, "Pear", 1)]


def test_top_x_of_counted_rows(spark):
    schema = T.StructType(
        [
            T.StructField(LOC, T.LongType()),
            T.StructField(NAME, T.StringType()),
            T.StructField(ITEM, T.StringType()),
            T.StructField(CNT, T.LongType()),
        ]
    )
    rows = [
        (1, "Singapore", "Apple", 5),
        (1, "Singapore", "Banana", 3),
        (1, "Singapore", "Orange", 2),
        (2, "Malaysia", "Car", 10),
        (2, "Malaysia", "Bike", 15),
    ]
    got = sorted(tuple(r) for r in R.top_x_items(spark.createDataFrame(rows, schema), 2).collect())
    assert got == [(1, "1", "Apple"), (1, "2", "Banana"), (2, "1", "Bike"), (2, "2", "Car")]


def test_whole_job_through_parquet(spark, scratch):
    rows = [
        (10, 1001, 1, "ItemX", 1678886400),
        (10, 1002, 2, "ItemX", 1678886401),
        (10, 1001, 10, "ItemX", 1678886409),
        (10, 1004, 11, "ItemX", 1678886410),
        (10, 1004, 12, "ItemX", 1678886411),
        (10, 1003, 4, "ItemY", 1678886403),
        (10, 1003, 5, "ItemY", 1678886404),
        (10, 1005, 13, "ItemY", 1678886412),
        (10, 1001, 6, "ItemZ", 1678886405),
        (20, 2001, 7, "ItemA", 1678886406),
        (20, 2002, 8, "ItemB", 1678886407),
        (20, 2002, 9, "ItemB", 1678886408),
    ]
    det_path, loc_path, out = f"{scratch}/a", f"{scratch}/b", f"{scratch}/out"
    full_detections(spark, rows).write.parquet(det_path)
    locations(spark, [(10, "New York"), (20, "London"), (30, "Tokyo")]).write.parquet(loc_path)
    result = run_ranking_job(spark, det_path, loc_path, out, 2)
    got = sorted(tuple(r) for r in result.collect())
    assert got == [(10, "1", "ItemX"), (10, "2", "ItemY"), (20, "1", "ItemB"), (20, "2", "ItemA")]
    assert 30 not in {r[0] for r in got}
    # The session stays usable after the job.
    assert spark.range(3).count() == 3


@pytest.mark.parametrize(
    "dets, locs, x, expected",
    [
        # One id, two conflicting copies: the smallest (location, item) survives.
        ([(2, 7, "a"), (1, 7, "z")], [(1, "p"), (2, "q")], 5, [(1, "1", "z")]),
        # The survivor's location is unknown: dedup comes before the location match.
        ([(1, 7, "a"), (2, 7, "a")], [(2, "q")], 5, []),
        # A tie at the cut-off is broken by the item name.
        ([(1, 1, "c"), (1, 2, "b"), (1, 3, "a")], [(1, "p")], 2, [(1, "1", "a"), (1, "2", "b")]),
        # Unknown locations are dropped; idle locations give no row.
        ([(1, 1, "a"), (9, 2, "a")], [(1, "p"), (3, "r")], 5, [(1, "1", "a")]),
        # A repeated dimension key never multiplies rows.
        ([(1, 1, "a")], [(1, "p"), (1, "q")], 5, [(1, "1", "a")]),
        # A null location name still matches.
        ([(1, 1, "a")], [(1, None)], 5, [(1, "1", "a")]),
        # A null item is an item of its own; case matters.
        (
            [(1, 1, None), (1, 2, None), (1, 3, "a"), (1, 4, "A")],
            [(1, "p")],
            5,
            [(1, "1", None), (1, "2", "A"), (1, "3", "a")],
        ),
        # All null ids are one detection.
        ([(1, None, "a"), (1, None, "b"), (1, 0, "c")], [(1, "p")], 5, [(1, "1", "a"), (1, "2", "c")]),
        # A null location id never matches, not even a null or zero dimension id.
        ([(None, 1, "a")], [(0, "p"), (None, "q")], 5, []),
        # X of zero gives no rows.
        ([(1, 1, "a")], [(1, "p")], 0, []),
        # No detections at all.
        ([], [(1, "p")], 5, []),
    ],
)
def test_edge_cases(spark, dets, locs, x, expected):
    assert ranking(spark, dets, locs, x) == sorted(expected, key=repr)


def test_null_item_sorts_last_among_ties(spark):
    got = ranking(spark, [(1, 1, None), (1, 2, "b"), (1, 3, "a")], [(1, "p")], 3)
    assert got == [(1, "1", "a"), (1, "2", "b"), (1, "3", None)]


def test_unique_locations_keeps_smallest_non_null_name(spark):
    locs = locations(spark, [(1, "b"), (1, None), (1, "a"), (2, None), (3, " x"), (3, "X")])
    got = sorted(tuple(r) for r in L.unique_locations(locs).collect())
    assert got == [(1, "a"), (2, None), (3, " x")]


def test_conflicting_detections_report(spark):
    dets = detections(spark, [(1, 7, "a"), (1, 7, "a"), (2, 7, None), (1, 8, "b"), (1, 8, "b"), (None, 9, "c")])
    got = sorted(tuple(r) for r in D.conflicting_detections(dets).collect())
    # Id 8 repeats exactly and is not listed; id 9 has one row.
    assert got == [(7, 3, 2, 2, 1, "a")]


def test_orphans_and_known_split_the_survivors(spark):
    dets = detections(spark, [(1, 1, "a"), (None, 2, "b"), (5, 3, "c"), (1, 4, None)])
    locs = locations(spark, [(1, "p")])
    survivors = D.dedup_detections(dets).select(LOC, DET, ITEM)
    orphans = sorted((tuple(r) for r in L.orphan_detections(survivors, locs).collect()), key=lambda r: r[1])
    assert orphans == [(None, 2, "b", "null_location"), (5, 3, "c", "unknown_location")]
    known = L.keep_known(survivors, locs).count()
    assert known + len(orphans) == survivors.count()
