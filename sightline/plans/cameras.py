"""What the cameras did: their periods of activity, and how things move from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.columns import CAM, DET, ITEM, LOC, TS
from sightline.functions.ordering import keep_first
from sightline.functions.timebins import DAY_MS, floor_ms
from sightline.plans.tables import Tables

SESSION_GAP_MS = 6 * 3_600_000
HANDOVER_MS = 60_000


def camera_activity(rows: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per session: a longest run of a camera's rows in which none comes more than ``gap_ms`` after the one before.

    Rows first shrink to one per camera, day and id. A camera's days are then put in order, not its
    rows: a session can only end inside a day or between two days that have rows, and both
    are found from times that lie next to each other, so a camera with very many rows is never sorted
    in one task.
    """
    timed = rows.where(F.col(TS).isNotNull()).select(CAM, TS, DET).withColumn("part", floor_ms(F.col(TS), DAY_MS))
    times = timed.select(CAM, "part", TS).distinct()
    # The last earlier time: within the day, or else the end of the camera's previous day.
    days = times.groupBy(CAM, "part").agg(F.max(TS).alias("day_end"))
    previous_day = F.lag("day_end").over(Window.partitionBy(CAM).orderBy("part"))
    days = days.select(CAM, "part", previous_day.alias("previous_end"))
    inside = F.lag(TS).over(Window.partitionBy(CAM, "part").orderBy(TS))
    steps = times.withColumn("inside", inside).join(days, [CAM, "part"])
    before = F.coalesce("inside", "previous_end")
    starts = steps.where(before.isNull() | (F.col(TS) - before > gap_ms)).select(CAM, F.col(TS).alias("session_start"))
    # Starts per camera and day; a time belongs to the last start up to it.
    starts = starts.withColumn("part", floor_ms(F.col("session_start"), DAY_MS))
    by_day = starts.groupBy(CAM, "part").agg(F.array_sort(F.collect_list("session_start")).alias("starts"))
    running = Window.partitionBy(CAM).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_day = days.select(CAM, "part").join(by_day, [CAM, "part"], "left")
    by_day = by_day.withColumn("open", F.max(F.array_max("starts")).over(running))
    own = F.array_max(F.filter("starts", lambda s: s <= F.col(TS)))
    placed = timed.join(by_day, [CAM, "part"]).withColumn("session_start", F.coalesce(own, "open"))
    ids = placed.groupBy(CAM, "session_start", DET).agg(F.max(TS).alias("latest"))
    return ids.groupBy(CAM, "session_start").agg(
        F.max("latest").alias("session_end"), F.count(DET).alias("detection_count")
    )


def camera_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each camera's periods of activity, ended by six hours without detections."""
    return camera_activity(Tables(spark, folder).detections_full)


CAMERA_SESSIONS_SQL = """
WITH steps AS (
  SELECT *, timestamp_detected - lag(timestamp_detected) OVER w > 21600000 AS later
  FROM detections WHERE timestamp_detected IS NOT NULL
  WINDOW w AS (PARTITION BY video_camera_oid ORDER BY timestamp_detected)
), numbered AS (
  SELECT *, count(*) FILTER (later) OVER (PARTITION BY video_camera_oid ORDER BY timestamp_detected) AS session
  FROM steps
)
SELECT video_camera_oid, min(timestamp_detected) AS session_start, max(timestamp_detected) AS session_end,
       count(DISTINCT detection_oid) AS detection_count
FROM numbered GROUP BY video_camera_oid, session
"""


def handovers(rows: DataFrame, within_ms: int = HANDOVER_MS) -> DataFrame:
    """Each detection with the next one of its item by another camera of its location, if that comes in time.

    Detections are never paired. Times are cut into slots as wide as the limit, and each slot also gets
    the times of the one after, which hold every answer. Inside a slot, the next time shows another
    camera, or only the same one; then the answer is the first time after it at which that changes. A window
    holds an item's times at a location in two slots, however many detections the location has.
    """
    first = keep_first(rows, [DET], (LOC, ITEM, TS, CAM))
    seen = first.where(F.col(LOC).isNotNull() & F.col(ITEM).isNotNull() & F.col(TS).isNotNull())
    seen = seen.groupBy(LOC, ITEM, TS, CAM).agg(F.count("*").alias("n"))
    # The two smallest cameras of each time are enough to name one that differs.
    times = seen.groupBy(LOC, ITEM, TS).agg(F.slice(F.array_sort(F.collect_set(CAM)), 1, 2).alias("cameras"))
    own = F.floor(F.col(TS) / F.lit(within_ms)).cast("bigint")
    times = times.withColumn("slot", F.explode(F.array(own, own - 1)))
    latest_first = Window.partitionBy(LOC, ITEM, "slot").orderBy(F.desc(TS))
    same = (F.size("cameras") == 1) & F.lead("cameras").over(latest_first).eqNullSafe(F.col("cameras"))
    time = F.struct(F.col(TS).alias("time"), "cameras")
    changes = F.last(F.when(~F.col("same"), time), ignorenulls=True)
    nexts = times.withColumn("same", same).select(
        LOC, ITEM, TS, "slot", F.lag(time).over(latest_first).alias("next"),
        changes.over(latest_first.rowsBetween(Window.unboundedPreceding, -2)).alias("change"),
    )
    found = seen.join(nexts.where(F.col("slot") == own).drop("slot"), [LOC, ITEM, TS])
    answer = F.when(F.col("next.cameras") == F.array(CAM), F.col("change")).otherwise(F.col("next"))
    found = found.withColumn("answer", answer).withColumn("gap_ms", F.col("answer.time") - F.col(TS))
    cameras = F.col("answer.cameras")
    other = F.when(cameras[0] != F.col(CAM), cameras[0]).otherwise(F.get(cameras, 1)).alias("to_camera")
    return found.where(F.col("gap_ms") <= within_ms).select(LOC, ITEM, TS, CAM, other, "gap_ms", "n")


def camera_handovers(spark: SparkSession, folder: str, within_ms: int = HANDOVER_MS) -> DataFrame:
    """How often, and how fast, an item seen by one camera is next seen by another of the same location."""
    found = handovers(Tables(spark, folder).detections_full, within_ms)
    return found.groupBy(LOC, F.col(CAM).alias("from_camera_oid"), F.col("to_camera").alias("to_camera_oid")).agg(
        F.sum("n").alias("handover_count"), (F.sum(F.col("gap_ms") * F.col("n")) / F.sum("n")).alias("mean_gap_ms")
    )


CAMERA_HANDOVERS_SQL = """
WITH firsts AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY geographical_location_oid ASC NULLS LAST,
    item_name ASC NULLS LAST, timestamp_detected ASC NULLS LAST, video_camera_oid ASC NULLS LAST) = 1
), seen AS (
  SELECT *, row_number() OVER () AS row_no FROM firsts
  WHERE geographical_location_oid IS NOT NULL AND item_name IS NOT NULL AND timestamp_detected IS NOT NULL
), nexts AS (
  SELECT a.geographical_location_oid, a.video_camera_oid AS from_camera_oid, b.video_camera_oid AS to_camera_oid,
         b.timestamp_detected - a.timestamp_detected AS gap
  FROM seen a JOIN seen b ON a.geographical_location_oid = b.geographical_location_oid AND a.item_name = b.item_name
    AND a.video_camera_oid <> b.video_camera_oid
    AND b.timestamp_detected > a.timestamp_detected AND b.timestamp_detected <= a.timestamp_detected + 60000
  QUALIFY row_number() OVER (PARTITION BY a.row_no ORDER BY b.timestamp_detected, b.video_camera_oid) = 1
)
SELECT geographical_location_oid, from_camera_oid, to_camera_oid, count(*) AS handover_count, avg(gap) AS mean_gap_ms
FROM nexts GROUP BY ALL
"""
