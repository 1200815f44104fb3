"""Incremental and streaming jobs: each id counted once, re-application and restarts change nothing."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from helpers import detections, locations
from pyspark.sql import functions as F
from test_plans import plan_text

from sightline import session
from sightline.columns import BATCH, BATCH_SCHEMA, DET, ITEM, LOC
from sightline.operators.ranking import top_x_items
from sightline.plans import incremental
from sightline.plans.incremental import batch_loads, fold_load, run_incremental
from sightline.streaming import jobs as S
from sightline.streaming.source import land_batches
from sightline.streaming.store import LoadStore, first_held

HOUR = 3_600_000
T0 = 1_796_083_200_000  # 2026-12-01T00:00:00Z


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def feed_rows():
    """A small delivery feed: (batch, location, camera, id, item, event time)."""

    def row(batch, loc, det, item, ts):
        received = datetime.fromtimestamp((T0 + batch * HOUR) / 1000, tz=timezone.utc)
        return (batch, received, loc, loc * 100 + 1, det, item, ts)

    return [
        row(1, 1, 10, "car", T0 + 5 * 60_000),
        row(1, 1, 10, "car", T0 + 5 * 60_000),  # exact re-delivery in the same batch
        row(1, 2, 11, "bus", T0 + 10 * 60_000),
        row(1, 1, None, "dog", T0 + 20 * 60_000),
        row(2, 1, 12, "car", T0 + 70 * 60_000),
        row(2, 2, 11, "van", T0 + 65 * 60_000),  # id 11 again with another item: ignored
        row(2, 1, 13, "cat", T0 - 30 * 60_000),  # late: below the batch-2 watermark
        row(2, 1, None, "cow", T0 + 80 * 60_000),  # the null id again: ignored
        row(3, 2, 14, "bus", T0 + 130 * 60_000),
        row(3, 1, 15, None, T0 + 125 * 60_000),
        row(3, 1, 16, "car", None),  # no event time
        row(3, 9, 17, "car", T0 + 126 * 60_000),  # unknown location
    ]


def write_feed(spark, folder, batches, files=1):
    """Land some of the batches, each in ``files`` files."""
    df = spark.createDataFrame(feed_rows(), BATCH_SCHEMA)
    land_batches(df.where(F.col(BATCH).isin(batches)).repartition(files), folder)
    return folder


def test_more_detections_mean_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    ids = spark.range(2000).select(F.lit(1).alias(LOC), F.expr("if(id < 500, null, id)").alias(DET), F.lit("car").alias(ITEM))
    found = first_held({0: ids.where(f"{DET} is null or {DET} < 1500"), 1: ids}, (LOC, DET, ITEM), (LOC, ITEM))
    sizes = [n for _, n in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1501 and max(sizes) < 200
    assert rows(found.where(f"{DET} is null or {DET} in (500, 1500)").select(DET, "load")) == [(1500, 1), (500, 0), (None, 0)]


def test_fold_counts_each_id_once_and_skips_committed_loads(spark, scratch):
    store = LoadStore(spark, f"{scratch}/state")
    first = detections(spark, [(1, 1, "a"), (1, 2, "b"), (2, 3, "a")])
    second = detections(spark, [(1, 2, "z"), (1, 4, "a"), (1, None, "n")])
    third = detections(spark, [(1, None, "m"), (1, 5, "b")])
    assert fold_load(store, 0, first)
    assert fold_load(store, 1, second)
    before = rows(store.read("counts", 1))
    assert not fold_load(store, 1, second)  # re-applying a committed load changes nothing
    assert rows(store.read("counts", 1)) == before
    # A new store on the same folder resumes after the last committed load.
    resumed = LoadStore(spark, f"{scratch}/state")
    assert resumed.last_committed() == 1
    assert fold_load(resumed, 2, third)
    assert rows(resumed.read("counts", 2)) == [(1, "a", 2), (1, "b", 2), (1, "n", 1), (2, "a", 1)]
    # A load older than the last committed one was never applied: refused.
    with pytest.raises(ValueError):
        fold_load(resumed, -1, first)


def test_incremental_ranking_after_restart_matches_one_run(spark, scratch):
    batches = spark.createDataFrame(feed_rows(), BATCH_SCHEMA)
    base = detections(spark, [(1, 20, "car"), (2, 21, "bus"), (1, 11, "bike")])
    locs = locations(spark, [(1, "p"), (2, "q")])
    loads = [(0, base), *batch_loads(batches)]
    one = LoadStore(spark, f"{scratch}/one")
    run_incremental(one, loads, locs, 2)
    two = LoadStore(spark, f"{scratch}/two")
    run_incremental(two, loads[:2], locs, 2)  # stop after batch 1
    run_incremental(LoadStore(spark, f"{scratch}/two"), loads, locs, 2)  # restart with every load
    assert rows(one.read("ranking", 3)) == rows(two.read("ranking", 3))
    # Location 1: car 4 (ids 20, 10, 12, 16), then four items tied at 1; bike wins the tie-break.
    assert rows(one.read("ranking", 3)) == [(1, "1", "car"), (1, "2", "bike"), (2, "1", "bus")]


def test_waiting_loads_are_compared_with_each_other_once(spark, scratch, monkeypatch):
    loads = [(n, detections(spark, [(1, n, "a"), (1, n + 1, "b")])) for n in range(4)]
    with monkeypatch.context() as m:
        # Nothing was stored before, so no load has to search the stored ids.
        m.setattr(incremental, "drop_counted", lambda *_: pytest.fail("searched the stored ids"))
        store = LoadStore(spark, f"{scratch}/state")
        run_incremental(store, loads, locations(spark, [(1, "p")]))
    # Ids 0 to 4, each in its first load: 0 as a; 1 to 4 as b.
    assert [rows(store.read("counts", n)) for n in (0, 3)] == [[(1, "a", 1), (1, "b", 1)], [(1, "a", 1), (1, "b", 4)]]
    with pytest.raises(ValueError):
        run_incremental(store, [(6, loads[0][1]), (5, loads[1][1])])


def test_counts_and_rankings_need_no_shuffle_for_each_load(spark):
    new = detections(spark, [(1, 1, "a"), (2, 2, "b")]).withColumn("load", F.lit(3))
    added = incremental.counts_by_load(new, None, None, locations(spark, [(1, "p")])).persist()
    added.count()
    counts = incremental.counts_after(added, 3)
    # The stored counts show their own shuffles in each plan; a load adds none.
    assert plan_text(top_x_items(counts.where("known"))).count("Exchange") == plan_text(added).count("Exchange")
    assert counts.count() == 2
    added.unpersist()


def test_few_counts_are_kept_in_few_partitions(spark, monkeypatch):
    new = detections(spark, [(n, n, "a") for n in range(20)]).withColumn("load", F.lit(3))
    for per_task, partitions in ((100, 1), (10, 3)):
        monkeypatch.setattr(incremental, "COUNTS_PER_TASK", per_task)
        added = incremental.counts_by_load(new, None, None, locations(spark, [(1, "p")])).persist()
        assert added.count() == 20
        assert added.rdd.getNumPartitions() == partitions
        added.unpersist()


def test_stream_counts_and_restart(spark, scratch):
    feed = write_feed(spark, f"{scratch}/feed", [1, 2])
    work = f"{scratch}/work"
    S.stream_item_counts(spark, feed, work)
    write_feed(spark, f"{scratch}/feed", [3])
    resumed = rows(S.stream_item_counts(spark, feed, work))
    fresh = rows(S.stream_item_counts(spark, feed, f"{scratch}/fresh"))
    assert resumed == fresh
    expected = [(1, "car", 3), (2, "bus", 2), (1, "dog", 1), (1, "cat", 1), (1, None, 1), (9, "car", 1)]
    assert fresh == sorted(expected, key=repr)


def test_stream_first_deliveries(spark, scratch):
    feed = write_feed(spark, f"{scratch}/feed", [1, 2, 3])
    out = S.stream_first_deliveries(spark, feed, f"{scratch}/work")
    got = {r["detection_oid"]: (r["batch_id"], r["item_name"]) for r in out.collect()}
    assert got == {
        10: (1, "car"),
        11: (1, "bus"),
        None: (1, "dog"),
        12: (2, "car"),
        13: (2, "cat"),
        14: (3, "bus"),
        15: (3, None),
        16: (3, "car"),
        17: (3, "car"),
    }


def test_stream_windows_watermark_and_late_rows(spark, scratch):
    feed = write_feed(spark, f"{scratch}/feed", [1, 2, 3])
    late = rows(S.stream_late_detections(spark, feed, f"{scratch}/late"))
    # Batch 2's watermark is batch 1's largest event time minus 10 minutes.
    wm = T0 + 20 * 60_000 - 600_000
    assert late == [(2, 13, 1, "cat", T0 - 30 * 60_000, wm, wm - (T0 - 30 * 60_000))]
    counts = S.stream_windowed_counts(spark, feed, f"{scratch}/win")
    got = sorted((int(r[0].timestamp() * 1000) - T0, r[2], r[3], r[4]) for r in counts.collect())
    hour = HOUR
    assert (0, 1, "car", 1) in got and (hour, 1, "car", 1) in got
    assert all(r[2] != "cat" for r in got)  # the late row is not counted
    # Ids 10, 11, the null id, 12, 14, 15 and 17 once each; 13 is late and 16 has no time.
    assert sum(r[3] for r in got) == 7


def test_feed_is_read_one_whole_batch_per_trigger_in_order(spark, scratch):
    from sightline.streaming.source import by_batch, read_ready_batches, run_until_drained

    feed = write_feed(spark, f"{scratch}/feed", [1, 2, 3], files=3)
    seen: list[tuple[int, int]] = []
    handler = by_batch(feed, lambda batch, rows, count, latest: seen.append((batch, count)))
    run_until_drained(read_ready_batches(spark, feed), handler, f"{scratch}/ckpt")
    assert seen == [(1, 4), (2, 4), (3, 4)]


@pytest.mark.parametrize("job", ["first_deliveries", "item_counts", "windowed_counts", "sliding_counts"])
def test_batches_of_several_files_count_whole(spark, scratch, job):
    run = S.JOBS[job][0]
    one = rows(run(spark, write_feed(spark, f"{scratch}/one", [1, 2, 3]), f"{scratch}/a"))
    assert one and rows(run(spark, write_feed(spark, f"{scratch}/many", [1, 2, 3], files=4), f"{scratch}/b")) == one


def test_a_published_batch_cannot_be_published_again(spark, scratch):
    feed = write_feed(spark, f"{scratch}/feed", [1])
    with pytest.raises(Exception, match="exist"):
        write_feed(spark, feed, [1])


def test_windowed_stream_starts_with_a_batch_without_times(spark, scratch):
    feed = f"{scratch}/feed"
    untimed = spark.createDataFrame(feed_rows(), BATCH_SCHEMA).where(F.col(BATCH) == 1)
    land_batches(untimed.withColumn("timestamp_detected", F.lit(None).cast("bigint")), feed)
    write_feed(spark, feed, [2])
    counts = S.stream_windowed_counts(spark, feed, f"{scratch}/work")
    # Batch 1 has no times, so batch 2 has no watermark, and its ids 11, 12, 13 and the null id count.
    assert sum(r["item_count"] for r in counts.collect()) == 4


def test_orphans_and_window_rankings_by_hand(spark, scratch):
    feed, places = write_feed(spark, f"{scratch}/feed", [1, 2, 3]), locations_path(spark, scratch)
    orphans = S.stream_orphans(spark, feed, places, f"{scratch}/orphans")
    assert [(r["detection_oid"], r["reason"]) for r in orphans.collect()] == [(17, "unknown_location")]
    closed = S.stream_hourly_top_items(spark, feed, places, f"{scratch}/top")
    hours = {(int(r[0].timestamp() * 1000) - T0) // HOUR for r in closed.collect()}
    assert hours == {0, 1}  # the window from 02:00 on is still open
    ended = S.stream_hourly_top_items(spark, feed, places, f"{scratch}/top", stream_ended=True)
    got = sorted(((int(r[0].timestamp() * 1000) - T0) // HOUR, r[1], r[2], r[3]) for r in ended.collect() if r[1] == 2)
    assert got == [(0, 2, "1", "bus"), (2, 2, "1", "bus")]


def test_sliding_counts_by_hand(spark, scratch):
    feed = write_feed(spark, f"{scratch}/feed", [1])
    got = S.stream_sliding_counts(spark, feed, f"{scratch}/work").where("item_name = 'bus'")
    # Seen at 00:10: in the windows that start at 23:15, 23:30, 23:45 and 00:00.
    starts = sorted((int(r[0].timestamp() * 1000) - T0) // 60_000 for r in got.collect())
    assert starts == [-45, -30, -15, 0]


def test_windowed_stream_restart_matches_one_run(spark, scratch):
    feed = write_feed(spark, f"{scratch}/feed", [1])
    work = f"{scratch}/work"
    S.stream_hourly_top_items(spark, feed, locations_path(spark, scratch), work)
    write_feed(spark, f"{scratch}/feed", [2, 3])
    resumed = rows(S.stream_hourly_top_items(spark, feed, locations_path(spark, scratch), work))
    fresh = rows(S.stream_hourly_top_items(spark, feed, locations_path(spark, scratch), f"{scratch}/fresh"))
    assert resumed == fresh
    assert all(r[1] in (1, 2) for r in fresh)  # location 9 is unknown


def locations_path(spark, scratch):
    path = f"{scratch}/locations"
    if not os.path.exists(path):
        locations(spark, [(1, "p"), (2, "q"), (2, "q annex")]).write.parquet(path)
    return path


def test_incremental_and_stream_command_lines(spark, scratch):
    from sightline.plans import incremental as I
    from sightline.streaming import jobs as J

    assert I.main(["a", "b"]) == 1
    assert J.main(["nope", "a", "b"]) == 1
    assert J.main(["ranking", "a", "b"]) == 1
    batches = f"{scratch}/batches"
    spark.createDataFrame(feed_rows(), BATCH_SCHEMA).write.parquet(batches)
    det = f"{scratch}/det"
    detections(spark, [(1, 20, "car")]).write.parquet(det)
    locs = locations_path(spark, scratch)
    assert I.main([det, batches, locs, f"{scratch}/state", "2"]) == 0
    again = I.run_incremental_ranking(spark, det, batches, locs, f"{scratch}/state", 2)
    # Location 1: car 4; cat, dog and the null item tie at 1, and cat sorts first.
    assert rows(again) == [(1, "1", "car"), (1, "2", "cat"), (2, "1", "bus")]
    feed = write_feed(spark, f"{scratch}/feed", [1, 2, 3])
    assert J.main(["ranking", feed, f"{scratch}/work", locs]) == 0
    assert spark.range(1).count() == 1
