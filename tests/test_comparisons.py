"""Reports that compare counts: against their SQL, and worked examples."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same, duck
from helpers import detections, full_detections, locations

from sightline.operators import dedup as D
from sightline.plans import comparisons as K

WITH_SQL = ["location_item_trend", "top_x_items_per_area", "reconcile_shard_counts", "confused_items", "audited_ranking_job"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, sf01, odd, name):
    for folder in (sf01, odd):
        assert_same(getattr(K, name)(spark, folder), duck(folder), getattr(K, name.upper() + "_SQL"))


def saved(folder, detection_rows, location_rows=None):
    detection_rows.write.parquet(f"{folder}/detections.parquet")
    if location_rows is not None:
        location_rows.write.parquet(f"{folder}/locations.parquet")
    return folder


def test_confused_items_counts_ids_not_rows(spark, scratch):
    rows = [(1, 1, "cat"), (2, 1, "dog"), (1, 1, "cat"), (1, 2, "cat"), (1, 3, "dog"), (1, 3, None), (1, None, "dog")]
    got = K.confused_items(spark, saved(scratch, detections(spark, rows))).collect()
    assert [tuple(r) for r in got] == [("cat", "dog", 1, 1 / 3)]


def test_trend_over_a_gap(spark, scratch):
    day = 86_400_000
    rows = [(1, 5, 1, "cat", 0), (1, 5, 2, "cat", 1), (1, 5, 3, "dog", 2 * day), (1, 5, 4, "dog", None)]
    folder = saved(scratch, full_detections(spark, rows), locations(spark, [(1, "a"), (1, "b")]))
    got = sorted((r.item_name, r.day.day, *r[3:]) for r in K.location_item_trend(spark, folder).collect())
    assert got == [("cat", 1, 2, 0, 2, "entered"), ("cat", 2, 0, 2, -2, "left"), ("dog", 3, 1, 0, 1, "entered")]


def test_distinctive_items(spark, scratch):
    names = [(1, "cat")] * 30 + [(1, None)] * 10 + [(2, "cat")] * 10 + [(2, None)] * 50 + [(9, "cat")] * 99
    rows = [(place, i, item) for i, (place, item) in enumerate(names)]
    folder = saved(scratch, detections(spark, rows), locations(spark, [(1, None), (2, None)]))
    cells = [(30, 40 * 40), (10, 40 * 60), (10, 60 * 40), (50, 60 * 60)]
    score = 2 * sum(seen * math.log(seen / (product / 100)) for seen, product in cells)
    got = {(r[0], r[1]): tuple(r[2:]) for r in K.distinctive_items(spark, folder).collect()}
    assert got == {
        (1, "cat"): pytest.approx((30, (30 / 40) / (40 / 100), score)),
        (2, None): pytest.approx((50, (50 / 60) / (60 / 100), score)),
    }


def test_area_of_an_address(spark):
    areas = {
        "12 Old  Town Mill #03-101, Springfield 12345": "old town",
        " 7 HARBOUR Quay, Springfield 1": "harbour",
        "Harbour Quay, Springfield 1": None,
        "7 Harbour Quay Springfield": None,
        "7 Quay, Springfield 1": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(a,) for a in areas], "address string")
    assert [r[0] for r in rows.select(K.area_of(rows["address"])).collect()] == list(areas.values())


def test_audit_accounts_for_every_row(spark, scratch):
    rows = [(1, 1, "cat"), (1, 2, "cat"), (1, 3, None), (2, 3, None), (2, 4, "dog"), (None, 5, "dog"), (None, 1, "dog")]
    folder = saved(scratch, detections(spark, rows), locations(spark, [(1, "a"), (1, "b")]))
    got = {tuple(r) for r in K.audited_ranking_job(spark, folder, x=1).collect()}
    assert got == {(1, 3, 0, 0, 2, 1), (2, 2, 1, 1, 0, 0), (None, 2, 1, 1, 0, 0)}


def test_audit_deduplicates_the_rows_once(spark, scratch, monkeypatch):
    calls, dedup = [], D.dedup_detections
    monkeypatch.setattr(D, "dedup_detections", lambda *args: calls.append(args) or dedup(*args))
    folder = saved(scratch, detections(spark, [(1, 1, "cat"), (1, 1, "dog")]), locations(spark, [(1, "a")]))
    assert [tuple(r) for r in K.audited_ranking_job(spark, folder).collect()] == [(1, 2, 1, 0, 1, 0)]
    assert len(calls) == 1
