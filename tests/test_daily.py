"""The table stored by day: late rows, reapplied loads, restarts, and what a load and a period read and write."""

from __future__ import annotations

import os
import re
from datetime import date, datetime, timezone

import pytest
from conftest import assert_same, duck, rows_of
from helpers import full_detections, locations
from pyspark.sql import functions as F
from test_plans import plan_text

from sightline.columns import BATCH_SCHEMA
from sightline.plans import daily
from sightline.streaming.ids import IdHistory
from sightline.streaming.store import LoadStore

DAY = 86_400_000
T0 = 1_796_083_200_000  # 2026-12-01T00:00:00Z


def day(n):
    return date.fromtimestamp((T0 + n * DAY) / 1000 + 43_200)


BASE = [
    (1, 11, 1, "car", T0 - DAY),
    (1, 11, 1, "bus", T0 - DAY),  # the smaller item stays
    (1, 11, 2, "car", T0 - 1),
    (2, 21, 3, None, T0 - 2 * DAY),
    (None, 21, None, "car", None),  # the null id, without a time
]
BATCHES = {
    1: [(1, 11, 4, "car", T0), (1, 11, 4, "car", T0), (1, 11, 2, "van", T0)],
    2: [(1, 12, 5, "dog", T0 - 2 * DAY), (1, 12, None, "cat", T0)],  # one late row; the null id again
    4: [(1, 12, 6, "dog", T0 + DAY), (9, 91, 7, "dog", 0)],  # a reset clock
}
WANT = [
    (None, 1, 0, None), (date(1970, 1, 1), 1, 1, 4), (day(-2), 2, 1, 2), (day(-1), 2, 0, None), (day(0), 1, 1, 1), (day(1), 1, 1, 4),
]


def batch_rows(spark, numbers):
    at = datetime(2026, 12, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(b, at, *r[:2], *r[2:]) for b in numbers for r in BATCHES[b]], BATCH_SCHEMA)


def files(root):
    found = (os.path.join(where, f) for where, _, names in os.walk(root) for f in names if f.endswith(".parquet"))
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_late_rows_reach_their_day_and_no_other(spark, scratch):
    table = daily.store_by_day(spark, full_detections(spark, BASE), batch_rows(spark, [1]), scratch)
    before = files(scratch)
    table.add(2, full_detections(spark, BATCHES[2]))
    after = files(f"{scratch}/detections")
    assert {f: t for f, t in after.items() if f in before} == {f: t for f, t in before.items() if f in after}
    assert {os.path.basename(os.path.dirname(f)) for f in after.keys() - before.keys()} == {f"day={day(-2)}"}
    table.add(4, full_detections(spark, BATCHES[4]))
    assert rows_of(table.days().collect()) == rows_of(WANT)


def test_a_committed_load_and_a_restart_change_nothing(spark, scratch, monkeypatch):
    base = full_detections(spark, BASE)
    daily.store_by_day(spark, base, batch_rows(spark, [1]), scratch)

    def stopped(*_):
        raise KeyboardInterrupt

    # The run stops after batch 2 is written and before it is committed.
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(LoadStore, "commit", stopped)
        daily.DailyDetections(spark, scratch).add(2, full_detections(spark, BATCHES[2]))
    assert daily.DailyDetections(spark, scratch).days().agg(F.sum("detection_count")).first()[0] == 5
    again = daily.store_by_day(spark, base, batch_rows(spark, [1, 2, 4]), scratch)
    assert rows_of(again.days().collect()) == rows_of(WANT)
    before = files(scratch)
    assert not again.add(2, full_detections(spark, [(5, 51, 99, "new", T0)]))
    assert files(scratch) == before


def test_a_period_reads_only_its_days(spark, scratch):
    table = daily.store_by_day(spark, full_detections(spark, BASE), batch_rows(spark, [1, 2, 4]), scratch)
    period = table.rows(day(-1), day(0))
    read = {r[0].split("/day=")[1][:10] for r in period.select(F.input_file_name()).collect()}
    assert read == {str(day(-1)), str(day(0))}
    assert re.search(r"PartitionFilters: \[.*day#\d+ >= .*day#\d+ <= ", plan_text(period))
    known = locations(spark, [(1, "a"), (2, "b")])
    assert rows_of(table.top_x_items(known, day(-2), day(0), 1).collect()) == [(1, "1", "car"), (2, "1", None)]
    assert table.top_x_items(known, day(5), day(9)).count() == 0


def test_a_small_load_opens_only_its_own_buckets(spark, scratch):
    store = LoadStore(spark, scratch)
    ids = IdHistory(store, buckets=64)
    ids.add(0, full_detections(spark, [(1, 1, i, "a", 0) for i in range(5000)] + [(1, 1, None, "a", 0)]))
    store.commit(0)
    small = full_detections(spark, [(1, 1, 7, "a", 0), (1, 1, 5001, "a", 0), (1, 1, None, "b", 0)])
    assert [r["detection_oid"] for r in ids.unseen(small).collect()] == [5001]
    opened = {r[0] for r in ids.like(small).select(F.input_file_name()).collect()}
    assert 1 <= len(opened) <= 3 < len(files(f"{scratch}/ids"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_table_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(daily.daily_detections_job(spark, folder), duck(folder), daily.DAILY_DETECTIONS_JOB_SQL)


def test_waiting_loads_search_the_stored_ids_once(spark, scratch, monkeypatch):
    searched, search = [], IdHistory.unseen
    monkeypatch.setattr(IdHistory, "unseen", lambda self, rows: searched.append(1) or search(self, rows))
    table = daily.store_by_day(spark, full_detections(spark, BASE), batch_rows(spark, [1, 2, 4]), scratch)
    assert len(searched) == 1 and rows_of(table.days().collect()) == rows_of(WANT)
