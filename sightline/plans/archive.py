"""Archive old detections as daily counts, so that their rows can be deleted and rankings stay possible.

An archive run names a cutoff day. Detections of earlier days are counted per day, location
and item; all others, those without a time included, stay as rows. A later run takes the
days that have become old from the remaining rows. Each run writes its counts and the
remaining rows beside those of earlier runs and is committed last, so no row goes before
its count is stored, a stopped run starts over, and a cutoff that was reached before
changes nothing. The input table is only read. Rows of earlier runs and the input itself
can be deleted once a run is committed.

An id counts once: as the copy with the smallest (location, item, time, camera), nulls last.
"""

from __future__ import annotations

import sys
import traceback
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import CAM, DET, DETECTION_SCHEMA, ITEM, LOC, TS
from sightline.columns import CNT as COUNT
from sightline.functions.ordering import keep_first
from sightline.functions.timebins import utc_day
from sightline.operators import locations as L
from sightline.operators import ranking as R
from sightline.plans.tables import Tables
from sightline.session import build_session, new_work_dir
from sightline.sources.parquet import read_detections
from sightline.streaming.store import LOAD, LoadStore

CUTOFF = date(2026, 11, 24)
DAY = "day"
DAY_COUNT = "detection_count"


class DetectionArchive:
    """Daily counts and remaining rows under ``root``, on the shared file system; a run is known by its cutoff day."""

    COUNTS_SCHEMA = f"{LOC} bigint, {ITEM} string, {DAY_COUNT} bigint, {LOAD} int, {DAY} date"

    def __init__(self, spark: SparkSession, root: str):
        self.store = LoadStore(spark, root)

    def run(self, detections: DataFrame, cutoff: date) -> bool:
        """Archive all days before ``cutoff``; False if an earlier run went as far. Only the first run reads ``detections``."""
        number, last = (cutoff - date(1970, 1, 1)).days, self.store.last_committed()
        if last is not None and number <= last:
            return False
        if last is None:
            rows = keep_first(detections.select(*DETECTION_SCHEMA.names), [DET], (LOC, ITEM, TS, CAM))
            # The copies are settled once, for both tables.
            self.store.write("survivors", number, rows)
            rows = self.store.read("survivors", number)
        else:
            rows = self.remaining()
        day = utc_day(F.col(TS))
        old = F.coalesce(day < F.lit(cutoff), F.lit(False))
        counts = rows.where(old).groupBy(day.alias(DAY), LOC, ITEM).agg(F.count("*").alias(DAY_COUNT))
        self.store.write_partitioned("counts", number, counts.hint("rebalance", DAY), DAY)
        self.store.write("remaining", number, rows.where(~old))
        self.store.commit(number)
        return True

    def counts(self) -> DataFrame:
        """The archive: day, location, item and the number of detections."""
        spark, last = self.store.spark, self.store.last_committed()
        if last is None:
            return spark.createDataFrame([], self.COUNTS_SCHEMA).select(DAY, LOC, ITEM, DAY_COUNT)
        found = spark.read.schema(self.COUNTS_SCHEMA).parquet(self.store.path("counts"))
        # A stopped run may have left counts for a cutoff that no later run repeats.
        return found.where(F.col(LOAD).isin(self.store.committed())).select(DAY, LOC, ITEM, DAY_COUNT)

    def remaining(self) -> DataFrame:
        """The detections that are still there as rows."""
        spark, last = self.store.spark, self.store.last_committed()
        if last is None:
            return spark.createDataFrame([], DETECTION_SCHEMA)
        return spark.read.schema(DETECTION_SCHEMA).parquet(self.store.path("remaining", last))

    def top_x_items(self, locations: DataFrame, first_day: date, last_day: date, x: int = 10) -> DataFrame:
        """The top ``x`` of each known location over whole days, archived or not."""
        rows = self.remaining().select(utc_day(F.col(TS)).alias(DAY), LOC, ITEM, F.lit(1).cast("bigint").alias(DAY_COUNT))
        both = self.counts().union(rows).where(F.col(DAY).between(F.lit(first_day), F.lit(last_day)))
        return R.top_x_items(L.keep_known(both.groupBy(LOC, ITEM).agg(F.sum(DAY_COUNT).alias(COUNT)), locations), x)


def archive_detections_job(spark: SparkSession, folder: str, cutoff: date = CUTOFF) -> DataFrame:
    """The archive after a run over the detections of a data folder."""
    archive = DetectionArchive(spark, new_work_dir(spark, "archive_detections"))
    archive.run(Tables(spark, folder).detections_full, cutoff)
    return archive.counts()


USAGE = "Usage: archive <detections_path> <archive_dir> <cutoff_day, such as 2026-11-24>"


def main(argv: list[str] | None = None) -> int:
    """python -m sightline.plans.archive <detections> <archive_dir> <cutoff_day>"""
    args = list(sys.argv[1:] if argv is None else argv)
    try:
        detections, root, cutoff = args[0], args[1], date.fromisoformat(args[2])
    except (IndexError, ValueError):
        print(USAGE)
        return 1
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(app_name="archive-detections")
    try:
        done = DetectionArchive(spark, root).run(read_detections(spark, detections, DETECTION_SCHEMA.names), cutoff)
        print(f"Archived the days before {cutoff} under {root}" if done else f"Nothing to archive before {cutoff}")
        return 0
    except Exception:
        traceback.print_exc()
        return 2
    finally:
        if owns_session:
            spark.stop()


ARCHIVE_DETECTIONS_JOB_SQL = """
WITH survivors AS (
  SELECT *, CAST(make_timestamp(timestamp_detected * 1000) AS DATE) AS day FROM detections
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY geographical_location_oid ASC NULLS LAST,
    item_name ASC NULLS LAST, timestamp_detected ASC NULLS LAST, video_camera_oid ASC NULLS LAST) = 1
)
SELECT day, geographical_location_oid, item_name, count(*) AS detection_count
FROM survivors WHERE day < DATE '2026-11-24' GROUP BY ALL
"""


if __name__ == "__main__":
    sys.exit(main())
