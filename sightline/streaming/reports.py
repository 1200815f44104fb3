"""The stream jobs over the tables of a data folder.

Each function takes (spark, folder), lands the folder's ``detection_batches`` as a
feed in a fresh work folder and returns the job's final result. The ``*_SQL``
constants state the same results over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.plans.tables import Tables
from sightline.session import new_work_dir
from sightline.streaming import jobs as S
from sightline.streaming.source import land_batches


def _prepare(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    feed = new_work_dir(spark, "feed")
    land_batches(Tables(spark, folder).batches, feed)
    return feed, new_work_dir(spark, name)


def _locations(folder: str) -> str:
    return f"{folder.rstrip('/')}/locations.parquet"


def streaming_dedup_detections(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_dedup_detections")
    return S.stream_first_deliveries(spark, feed, work)


def streaming_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_item_counts")
    return S.stream_item_counts(spark, feed, work)


def streaming_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_ranking_job")
    return S.stream_ranking(spark, feed, _locations(folder), work)


def streaming_orphan_detections(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_orphan_detections")
    return S.stream_orphans(spark, feed, _locations(folder), work)


def streaming_windowed_counts(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_windowed_counts")
    return S.stream_windowed_counts(spark, feed, work)


def streaming_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_sliding_counts")
    return S.stream_sliding_counts(spark, feed, work)


def streaming_late_detections(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_late_detections")
    return S.stream_late_detections(spark, feed, work)


def streaming_hourly_top_items(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_hourly_top_items")
    return S.stream_hourly_top_items(spark, feed, _locations(folder), work, stream_ended=True)


def streaming_silent_cameras(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_silent_cameras")
    return S.stream_silent_cameras(spark, feed, work)


def streaming_item_surges(spark: SparkSession, folder: str) -> DataFrame:
    feed, work = _prepare(spark, folder, "streaming_item_surges")
    return S.stream_item_surges(spark, feed, _locations(folder), work)


STREAMING_DEDUP_DETECTIONS_SQL = """
SELECT batch_id, timezone('UTC', received_at) AS received_at, geographical_location_oid, video_camera_oid, detection_oid, item_name,
       timestamp_detected
FROM detection_batches
QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY batch_id,
  geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST, timestamp_detected ASC NULLS LAST,
  video_camera_oid ASC NULLS LAST, received_at ASC NULLS LAST) = 1
"""

_FIRST_DELIVERY_COUNTS_CTE = """
WITH firsts AS (
  SELECT * FROM detection_batches
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY batch_id,
    geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) = 1
), counts AS (
  SELECT geographical_location_oid, item_name, count(*)::BIGINT AS item_count FROM firsts GROUP BY ALL
)
"""

STREAMING_ITEM_COUNTS_SQL = _FIRST_DELIVERY_COUNTS_CTE + "SELECT * FROM counts"

STREAMING_RANKING_JOB_SQL = (
    _FIRST_DELIVERY_COUNTS_CTE
    + """
SELECT geographical_location_oid, CAST(rn AS VARCHAR) AS item_rank, item_name FROM (
  SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
    ORDER BY item_count DESC, item_name ASC NULLS LAST) AS rn
  FROM counts WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
) WHERE rn <= 10
"""
)

STREAMING_ORPHAN_DETECTIONS_SQL = """
WITH firsts AS (
  SELECT * FROM detection_batches
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY batch_id,
    geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) = 1
)
SELECT geographical_location_oid, detection_oid, item_name,
       CASE WHEN geographical_location_oid IS NULL THEN 'null_location' ELSE 'unknown_location' END AS reason
FROM firsts
WHERE geographical_location_oid IS NULL OR geographical_location_oid NOT IN
  (SELECT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL)
"""

_WATERMARKED_CTE = """
WITH maxes AS (
  SELECT batch_id, max(timestamp_detected) AS mx FROM detection_batches GROUP BY 1
), marks AS (
  SELECT batch_id,
         max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm
  FROM maxes
), tagged AS (
  SELECT b.*, m.wm FROM detection_batches b JOIN marks m USING (batch_id)
), firsts AS (
  SELECT * FROM tagged
  WHERE timestamp_detected IS NOT NULL AND (wm IS NULL OR timestamp_detected >= wm)
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY batch_id,
    geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST, timestamp_detected ASC NULLS LAST) = 1
)
"""

STREAMING_LATE_DETECTIONS_SQL = (
    _WATERMARKED_CTE
    + """
SELECT batch_id, detection_oid, geographical_location_oid, item_name, timestamp_detected,
       wm AS watermark_ms, wm - timestamp_detected AS lateness_ms
FROM tagged WHERE timestamp_detected < wm
"""
)

STREAMING_WINDOWED_COUNTS_SQL = (
    _WATERMARKED_CTE
    + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       geographical_location_oid, item_name, count(*)::BIGINT AS item_count
FROM (SELECT *, timestamp_detected - ((timestamp_detected % 3600000) + 3600000) % 3600000 AS ws FROM firsts)
GROUP BY ALL
"""
)

STREAMING_SLIDING_COUNTS_SQL = (
    _WATERMARKED_CTE
    + """
, starts AS (
  SELECT geographical_location_oid, item_name,
         unnest([q, q - 900000, q - 1800000, q - 2700000]) AS ws
  FROM (SELECT *, timestamp_detected - ((timestamp_detected % 900000) + 900000) % 900000 AS q FROM firsts)
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       geographical_location_oid, item_name, count(*)::BIGINT AS item_count
FROM starts GROUP BY ALL
"""
)

STREAMING_HOURLY_TOP_ITEMS_SQL = (
    _WATERMARKED_CTE
    + """
, c AS (
  SELECT timestamp_detected - ((timestamp_detected % 3600000) + 3600000) % 3600000 AS ws,
         geographical_location_oid, item_name, count(*) AS item_count
  FROM firsts WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
  GROUP BY ALL
)
SELECT make_timestamp(ws * 1000) AS window_start, geographical_location_oid, CAST(rn AS VARCHAR) AS item_rank,
       item_name
FROM (SELECT *, row_number() OVER (PARTITION BY ws, geographical_location_oid
        ORDER BY item_count DESC, item_name ASC NULLS LAST) AS rn FROM c)
WHERE rn <= 10
"""
)

STREAMING_SILENT_CAMERAS_SQL = """
WITH places AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS place FROM (SELECT DISTINCT batch_id FROM detection_batches)
), reports AS (
  SELECT DISTINCT video_camera_oid, batch_id, place FROM detection_batches JOIN places USING (batch_id)
), gaps AS (
  SELECT video_camera_oid, batch_id AS last_batch_id, lead(batch_id) OVER w AS next_batch_id,
         coalesce(lead(place) OVER w, (SELECT max(place) + 1 FROM places)) - place - 1 AS silent_batches
  FROM reports WINDOW w AS (PARTITION BY video_camera_oid ORDER BY place)
)
SELECT * FROM gaps WHERE silent_batches >= 6
"""

STREAMING_ITEM_SURGES_SQL = """
WITH places AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS place FROM (SELECT DISTINCT batch_id FROM detection_batches)
), firsts AS (
  SELECT * FROM detection_batches
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY batch_id,
    geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) = 1
), counts AS (
  SELECT batch_id, place, geographical_location_oid, item_name, count(*)::BIGINT AS item_count
  FROM firsts JOIN places USING (batch_id)
  WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
  GROUP BY ALL
), means AS (
  SELECT *, coalesce(sum(item_count) OVER (PARTITION BY geographical_location_oid, item_name
    ORDER BY place RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) / 6.0::DOUBLE AS expected_count
  FROM counts
)
SELECT batch_id, geographical_location_oid, item_name, item_count, expected_count
FROM means WHERE place > 6 AND item_count >= 5 AND item_count >= 2 * expected_count
"""
