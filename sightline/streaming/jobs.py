"""Streaming jobs over the detection batch feed.

Each job reads the feed folder as a stream (one delivery batch per trigger),
folds every micro-batch into state under ``work_dir`` with ``foreachBatch``,
runs until the feed is drained and returns its final result as a DataFrame
read from the stored state. ``work_dir`` must be on the shared file system;
running a job again with the same ``work_dir`` resumes after the last
committed batch and gives the same final result.
"""

from __future__ import annotations

import sys
import traceback

from pyspark.sql import DataFrame, SparkSession

from sightline.columns import CNT, ITEM, LOC, RANK
from sightline.plans.incremental import fold_load
from sightline.session import build_session
from sightline.sources.parquet import read_locations
from sightline.streaming.folds import WINDOW_END, WINDOW_START, FirstDeliveries, WindowedCounts
from sightline.streaming.silence import SILENT_BATCHES, SilentCameras
from sightline.streaming.source import by_batch, read_ready_batches, run_until_drained
from sightline.streaming.store import LoadStore
from sightline.streaming.surges import ItemSurges

HOUR_MS = 3_600_000
QUARTER_HOUR_MS = 900_000
WATERMARK_DELAY_MS = 600_000


def _drain(spark: SparkSession, feed_path: str, work_dir: str, apply) -> None:
    run_until_drained(read_ready_batches(spark, feed_path), by_batch(feed_path, apply), f"{work_dir}/checkpoint")


def stream_first_deliveries(spark: SparkSession, feed_path: str, work_dir: str) -> DataFrame:
    """Every detection id once, from the earliest batch holding it, all seven columns."""
    fold = FirstDeliveries(LoadStore(spark, f"{work_dir}/state"))
    _drain(spark, feed_path, work_dir, fold.apply)
    return fold.result()


def stream_item_counts(spark: SparkSession, feed_path: str, work_dir: str) -> DataFrame:
    """Running first-delivery counts per (location, item); the full table is written per batch."""
    store = LoadStore(spark, f"{work_dir}/state")
    _drain(spark, feed_path, work_dir, lambda b, rows, _n, _latest: fold_load(store, b, rows))
    return store.read("counts", store.last_committed()).select(LOC, ITEM, CNT)


def stream_ranking(
    spark: SparkSession, feed_path: str, locations_path: str, work_dir: str, x: int = 10
) -> DataFrame:
    """Top ``x`` items per known location, refreshed and written after every batch.

    The location table is read once as a static table.
    """
    store = LoadStore(spark, f"{work_dir}/state")
    locations = read_locations(spark, locations_path)
    _drain(spark, feed_path, work_dir, lambda b, rows, _n, _latest: fold_load(store, b, rows, locations, x))
    return store.read("ranking", store.last_committed()).select(LOC, RANK, ITEM)


def stream_orphans(
    spark: SparkSession, feed_path: str, locations_path: str, work_dir: str, x: int = 10
) -> DataFrame:
    """The running ranking with its side table: each first delivery whose location is null or
    unknown, with the reason, written per batch beside the ranking."""
    store = LoadStore(spark, f"{work_dir}/state")
    locations = read_locations(spark, locations_path)
    _drain(
        spark,
        feed_path,
        work_dir,
        lambda b, rows, _n, _latest: fold_load(store, b, rows, locations, x, write_orphans=True),
    )
    return store.history("orphans", store.last_committed())


def _windowed(
    spark: SparkSession,
    feed_path: str,
    work_dir: str,
    width_ms: int,
    slide_ms: int | None,
    delay_ms: int,
    locations_path: str | None = None,
    x: int = 10,
) -> WindowedCounts:
    locations = read_locations(spark, locations_path) if locations_path else None
    fold = WindowedCounts(LoadStore(spark, f"{work_dir}/state"), width_ms, slide_ms, delay_ms, locations, x)
    _drain(spark, feed_path, work_dir, fold.apply)
    return fold


def stream_windowed_counts(
    spark: SparkSession, feed_path: str, work_dir: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """First deliveries per hourly event-time window, location and item; late rows dropped."""
    fold = _windowed(spark, feed_path, work_dir, HOUR_MS, None, delay_ms)
    return fold.counts().select(WINDOW_START, WINDOW_END, LOC, ITEM, CNT)


def stream_sliding_counts(
    spark: SparkSession, feed_path: str, work_dir: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """First deliveries per one-hour window sliding every 15 minutes, location and item."""
    fold = _windowed(spark, feed_path, work_dir, HOUR_MS, QUARTER_HOUR_MS, delay_ms)
    return fold.counts().select(WINDOW_START, WINDOW_END, LOC, ITEM, CNT)


def stream_late_detections(
    spark: SparkSession, feed_path: str, work_dir: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Every row dropped as late, with the watermark it missed; written per batch as the stream runs."""
    return _windowed(spark, feed_path, work_dir, HOUR_MS, None, delay_ms).late_rows()


def stream_hourly_top_items(
    spark: SparkSession,
    feed_path: str,
    locations_path: str,
    work_dir: str,
    x: int = 10,
    delay_ms: int = WATERMARK_DELAY_MS,
    stream_ended: bool = False,
) -> DataFrame:
    """Top ``x`` items per known location and hourly window, each window emitted once it closes.

    Windows that are still open are ranked only with ``stream_ended``, when no more
    batches will come.
    """
    fold = _windowed(spark, feed_path, work_dir, HOUR_MS, None, delay_ms, locations_path, x)
    return fold.rankings(stream_ended)


def stream_silent_cameras(spark: SparkSession, feed_path: str, work_dir: str, silent: int = SILENT_BATCHES) -> DataFrame:
    """Cameras without a report for ``silent`` batches or more; each alert is stored with the batch that raised it."""
    fold = SilentCameras(LoadStore(spark, f"{work_dir}/state"), silent)
    _drain(spark, feed_path, work_dir, fold.apply)
    return fold.runs()


def stream_item_surges(spark: SparkSession, feed_path: str, locations_path: str, work_dir: str) -> DataFrame:
    """Items seen much more often at a known location than in the batches before, each stored with its batch."""
    fold = ItemSurges(LoadStore(spark, f"{work_dir}/state"), read_locations(spark, locations_path))
    _drain(spark, feed_path, work_dir, fold.apply)
    return fold.surges()


# Stream jobs by command-line name: (function, whether it takes a locations path).
JOBS = {
    "first_deliveries": (stream_first_deliveries, False),
    "item_counts": (stream_item_counts, False),
    "ranking": (stream_ranking, True),
    "orphans": (stream_orphans, True),
    "windowed_counts": (stream_windowed_counts, False),
    "sliding_counts": (stream_sliding_counts, False),
    "late_detections": (stream_late_detections, False),
    "hourly_top_items": (stream_hourly_top_items, True),
    "silent_cameras": (stream_silent_cameras, False),
    "item_surges": (stream_item_surges, True),
}
USAGE = "Usage: jobs <" + "|".join(JOBS) + "> <feed_path> <work_dir> [<locations_path>]"


def main(argv: list[str] | None = None) -> int:
    """python -m sightline.streaming.jobs <job> <feed_path> <work_dir> [<locations_path>]

    Drains the feed (everything available now) and exits; run it again, on a
    schedule or when files land, to continue from its checkpoint.
    """
    args = list(sys.argv[1:] if argv is None else argv)
    if not args or args[0] not in JOBS:
        print(USAGE)
        return 1
    job, needs_locations = JOBS[args[0]]
    if len(args) != (4 if needs_locations else 3):
        print(USAGE)
        return 1
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(app_name=f"stream-{args[0]}")
    try:
        if needs_locations:
            job(spark, args[1], args[3], args[2])
        else:
            job(spark, args[1], args[2])
        print(f"Drained {args[1]}; state under {args[2]}")
        return 0
    except Exception:
        traceback.print_exc()
        return 2
    finally:
        if owns_session:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
