"""Detections stored by day, each id once, so that a report over a period reads only its days.

Loads are the initial detections table (load 0) and then each delivery batch in
ascending order. An id is stored with the earliest load that holds it, as the copy with
the smallest (location, item, time, camera), nulls last; later copies change nothing.
All null ids together are one detection. A detection belongs to the UTC day of its event
time, however late it arrives or however old it is; without a time it belongs to the
null day.

A load adds files to the folders of the days it has detections for and touches no other.
Its rows count once it is committed: a stopped load is written again from the start, a
committed one is skipped.
"""

from __future__ import annotations

import sys
import traceback
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import CAM, DET, DETECTION_SCHEMA, ITEM, LOC, TS
from sightline.functions.timebins import utc_day
from sightline.operators import counts as C
from sightline.operators import locations as L
from sightline.operators import ranking as R
from sightline.plans.incremental import batch_loads
from sightline.plans.tables import Tables
from sightline.session import build_session, new_work_dir, staged
from sightline.sources.parquet import read_detection_batches, read_detections
from sightline.streaming.ids import IdHistory
from sightline.streaming.store import LOAD, LoadStore, first_held

DAY = "day"
STORED_ORDER = (LOC, ITEM, TS, CAM)


class DailyDetections:
    """The table stored by day under ``root``, which must lie on the shared file system."""

    TABLE = "detections"

    def __init__(self, spark: SparkSession, root: str):
        self.store = LoadStore(spark, root)
        self.ids = IdHistory(self.store)

    def add(self, load: int, rows: DataFrame) -> bool:
        """Store the new detections of one load; False if the load was committed before."""
        return self.add_all([(load, rows)])

    def add_all(self, loads: Iterable[tuple]) -> bool:
        """Store (load, rows) in order, skipping committed loads; False if all were.

        The ids of all these loads are compared together, and once with those stored before.
        """
        waiting = self.store.waiting(loads)
        if not waiting:
            return False
        first = first_held(waiting, DETECTION_SCHEMA.names, STORED_ORDER)
        new = staged(self.ids.unseen(first), "new_detections", (LOAD,))
        for load in waiting:
            # Rebalancing gathers a day's rows in few files and splits a day that is too large for one task.
            rows = new.where(F.col(LOAD) == load).drop(LOAD)
            self.store.write_partitioned(self.TABLE, load, rows.withColumn(DAY, utc_day(F.col(TS))).hint("rebalance", DAY), DAY)
            self.ids.add(load, rows)
            self.store.commit(load)
        return True

    def _files(self) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DETECTION_SCHEMA)
        return self.store.spark.read.schema(f"{columns}, {LOAD} int, {DAY} date").parquet(self.store.path(self.TABLE))

    def rows(self, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
        """Committed detections with ``load`` and ``day``. With a bound, only the folders of the days within are read."""
        last = self.store.last_committed()
        found = self._files().where(F.col(LOAD) <= last) if last is not None else self._none()
        if first_day is not None:
            found = found.where(F.col(DAY) >= F.lit(first_day))
        if last_day is not None:
            found = found.where(F.col(DAY) <= F.lit(last_day))
        return found

    def _none(self) -> DataFrame:
        rows = self.store.spark.createDataFrame([], DETECTION_SCHEMA)
        return rows.select("*", F.lit(0).alias(LOAD), F.lit(None).cast("date").alias(DAY))

    def top_x_items(self, locations: DataFrame, first_day: date, last_day: date, x: int = 10) -> DataFrame:
        """The ``x`` items detected most often at each known location on the days from first to last."""
        counts = C.item_counts(self.rows(first_day, last_day).select(LOC, DET, ITEM))
        return R.top_x_items(L.keep_known(counts, locations), x)

    def days(self) -> DataFrame:
        """Per day with detections: how many, how many of them came with a batch, and the last batch that added any."""
        later = F.col(LOAD) > 0
        return self.rows().groupBy(DAY).agg(
            F.count("*").alias("detection_count"),
            F.count_if(later).alias("added_later"),
            F.max(F.when(later, F.col(LOAD))).cast("bigint").alias("last_batch_id"),
        )


def store_by_day(spark: SparkSession, detections: DataFrame, batches: DataFrame, root: str) -> DailyDetections:
    """Add the detections and every batch to the table under ``root``; loads that are already in it are skipped."""
    daily = DailyDetections(spark, root)
    daily.add_all([(0, detections), *batch_loads(batches)])
    return daily


def daily_detections_job(spark: SparkSession, folder: str) -> DataFrame:
    """What lies in each day once the detections and all batches are stored."""
    t = Tables(spark, folder)
    return store_by_day(spark, t.detections_full, t.batches, new_work_dir(spark, "daily_detections")).days()


USAGE = "Usage: daily <detections_path> <batches_path> <table_dir>"


def main(argv: list[str] | None = None) -> int:
    """python -m sightline.plans.daily <detections> <batches> <table_dir>"""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 3:
        print(USAGE)
        return 1
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(app_name="daily-detections")
    try:
        detections = read_detections(spark, args[0], DETECTION_SCHEMA.names)
        store_by_day(spark, detections, read_detection_batches(spark, args[1]), args[2]).days().orderBy(DAY).show(100)
        return 0
    except Exception:
        traceback.print_exc()
        return 2
    finally:
        if owns_session:
            spark.stop()


DAILY_DETECTIONS_JOB_SQL = """
WITH loads AS (
  SELECT 0 AS load, geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
  FROM detections
  UNION ALL
  SELECT batch_id, geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
  FROM detection_batches
), stored AS (
  SELECT * FROM loads
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY load, geographical_location_oid ASC NULLS LAST,
    item_name ASC NULLS LAST, timestamp_detected ASC NULLS LAST, video_camera_oid ASC NULLS LAST) = 1
)
SELECT CAST(make_timestamp(timestamp_detected * 1000) AS DATE) AS day, count(*) AS detection_count,
       count(*) FILTER (load > 0) AS added_later, CAST(max(load) FILTER (load > 0) AS BIGINT) AS last_batch_id
FROM stored GROUP BY 1
"""


if __name__ == "__main__":
    sys.exit(main())
