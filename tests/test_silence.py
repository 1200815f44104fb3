"""Silent cameras: when the alert comes, batches of several files, restarts."""

from __future__ import annotations

from datetime import datetime, timezone

from conftest import assert_same, duck, rows_of

from sightline.columns import BATCH_SCHEMA
from sightline.streaming import reports
from sightline.streaming.jobs import stream_silent_cameras
from sightline.streaming.silence import SilentCameras
from sightline.streaming.source import land_batches
from sightline.streaming.store import LoadStore

# Which cameras report in which batch; there is no batch 5.
REPORTS = {1: [1, 2, 3], 2: [1, 1, 2], 3: [1], 4: [1, 4], 6: [1, 2], 7: [1, 3]}
# With two silent batches: camera 2 misses 3 and 4, camera 3 misses 2, 3, 4 and 6, camera 4 misses 6 and 7.
RUNS = [(2, 2, 6, 2), (3, 1, 7, 4), (4, 4, None, 2)]


def batch(spark, number):
    at = datetime(2026, 12, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(number, at, None, camera, None, None, None) for camera in REPORTS[number]], BATCH_SCHEMA)


def test_the_alert_comes_in_the_last_batch_of_the_limit(spark, scratch):
    fold, seen = SilentCameras(LoadStore(spark, scratch), silent=2), {}
    assert fold.runs().count() == fold.alerts().count() == 0
    for number in REPORTS:
        assert fold.apply(number, batch(spark, number))
        assert not fold.apply(number, batch(spark, 1))
        seen[number] = {r[0] for r in fold.alerts().collect()}
    assert seen == {1: set(), 2: set(), 3: {3}, 4: {2, 3}, 6: {2, 3}, 7: {2, 3, 4}}
    assert rows_of(fold.alerts().collect()) == [(2, 2, 4), (3, 1, 3), (4, 4, 7)]
    assert rows_of(fold.runs().collect()) == RUNS


def test_a_stream_of_several_files_a_batch_resumes_after_a_stop(spark, scratch):
    for part in ([1, 2, 3], [4, 6, 7]):
        for number in part:
            land_batches(batch(spark, number).repartition(3), f"{scratch}/feed")
        found = stream_silent_cameras(spark, f"{scratch}/feed", f"{scratch}/work", silent=2)
    assert rows_of(found.collect()) == RUNS


def test_silent_cameras_match_sql(spark, sf001):
    assert_same(reports.streaming_silent_cameras(spark, sf001), duck(sf001), reports.STREAMING_SILENT_CAMERAS_SQL)
