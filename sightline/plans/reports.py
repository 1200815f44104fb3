"""Batch reports over one data folder, each a function of (spark, folder).

Every function reads its tables from ``folder`` (``<name>.parquet`` each),
composes the operators of ``sightline.operators`` into one DataFrame plan and
returns it without running it. Next to each report that SQL can state, a
``*_SQL`` constant gives the same result in plain SQL over views named after
the tables; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import CAM, CNT, DET, ITEM, LOC, NAME, RANK, TS
from sightline.functions.timebins import utc_day
from sightline.operators import counts as C
from sightline.operators import dedup as D
from sightline.operators import locations as L
from sightline.operators import quality as Q
from sightline.operators import ranking as R
from sightline.plans.tables import Tables

# A week inside the detection span, used when no period is given.
DEFAULT_PERIOD_START_MS = 1794096000000  # 2026-11-08T00:00:00Z
DEFAULT_PERIOD_END_MS = 1794700800000  # 2026-11-15T00:00:00Z

# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------


def survivors(t: Tables) -> DataFrame:
    """One (location, id, item) row per detection id, the smallest (location, item) kept."""
    return D.dedup_detections(t.detections).select(LOC, DET, ITEM)


def counts(t: Tables) -> DataFrame:
    return C.item_counts(survivors(t))


def known_counts(t: Tables) -> DataFrame:
    return L.keep_known(counts(t), t.locations)


SURVIVORS_SQL_CTE = """
survivors AS (
  SELECT geographical_location_oid, detection_oid, item_name FROM detections
  QUALIFY row_number() OVER (PARTITION BY detection_oid
    ORDER BY geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) = 1
),
counts AS (
  SELECT geographical_location_oid, item_name, count(*)::BIGINT AS item_count
  FROM survivors GROUP BY geographical_location_oid, item_name
),
places AS (
  SELECT geographical_location_oid, min(geographical_location) AS geographical_location
  FROM locations GROUP BY geographical_location_oid
),
known AS (
  SELECT * FROM counts
  WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
    ORDER BY item_count DESC, item_name ASC NULLS LAST)::BIGINT AS rank_no
  FROM known
)
"""


def _with(select: str, extra_ctes: str = "") -> str:
    """The shared CTEs, optional further CTEs, then the final ``SELECT``."""
    ctes = SURVIVORS_SQL_CTE.rstrip()
    if extra_ctes:
        ctes += ",\n" + extra_ctes.strip()
    return "WITH " + ctes + "\n" + select


# ---------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------


def scan_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Detections as (location, id, item), typed and checked against the file schema."""
    return Tables(spark, folder).detections


SCAN_DETECTIONS_SQL = "SELECT geographical_location_oid, detection_oid, item_name FROM detections"


def scan_locations(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).locations


SCAN_LOCATIONS_SQL = "SELECT geographical_location_oid, geographical_location FROM locations"


def scan_detection_batches(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).batches


SCAN_DETECTION_BATCHES_SQL = """
SELECT batch_id, timezone('UTC', received_at) AS received_at, geographical_location_oid, video_camera_oid,
       detection_oid, item_name, timestamp_detected
FROM detection_batches
"""

# ---------------------------------------------------------------------------
# Deduplication, counts and the location match
# ---------------------------------------------------------------------------


def dedup_detections(spark: SparkSession, folder: str) -> DataFrame:
    return survivors(Tables(spark, folder))


DEDUP_DETECTIONS_SQL = _with("SELECT * FROM survivors")


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` surviving detections in id order, the null id last."""
    return D.preview_rows(Tables(spark, folder).detections, n)


PREVIEW_ROWS_SQL = _with("SELECT * FROM survivors ORDER BY detection_oid ASC NULLS LAST LIMIT 5")


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts(Tables(spark, folder))


ITEM_COUNTS_SQL = _with("SELECT * FROM counts")


def unique_locations(spark: SparkSession, folder: str) -> DataFrame:
    return L.unique_locations(Tables(spark, folder).locations)


UNIQUE_LOCATIONS_SQL = _with("SELECT * FROM places")


def known_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    return known_counts(Tables(spark, folder))


KNOWN_LOCATION_COUNTS_SQL = _with("SELECT * FROM known")


def enrich_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.enrich_counts(counts(t), t.locations).select(LOC, NAME, ITEM, CNT)


ENRICH_COUNTS_SQL = _with(
    "SELECT geographical_location_oid, geographical_location, item_name, item_count "
    "FROM counts JOIN places USING (geographical_location_oid)"
)


def merge_partial_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.merge_partial_counts(Tables(spark, folder).shard_counts)


MERGE_PARTIAL_COUNTS_SQL = """
SELECT geographical_location_oid, item_name, sum(item_count)::BIGINT AS item_count
FROM (SELECT DISTINCT report_id, shard_id, geographical_location_oid, item_name, item_count FROM shard_counts)
GROUP BY geographical_location_oid, item_name
"""


def location_totals(spark: SparkSession, folder: str) -> DataFrame:
    return C.location_totals(known_counts(Tables(spark, folder)))


LOCATION_TOTALS_SQL = _with(
    "SELECT geographical_location_oid, sum(item_count)::BIGINT AS detection_count, "
    "count(*)::BIGINT AS item_kinds FROM known GROUP BY geographical_location_oid"
)


def hourly_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    timed = D.dedup_detections(t.detections_with(TS), D.TIMED_SURVIVOR_ORDER)
    return C.hourly_item_counts(timed).select(LOC, "hour_start", ITEM, CNT)


HOURLY_ITEM_COUNTS_SQL = """
WITH s AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY geographical_location_oid ASC NULLS LAST,
    item_name ASC NULLS LAST, timestamp_detected ASC NULLS LAST) = 1
)
SELECT geographical_location_oid,
       make_timestamp((timestamp_detected - ((timestamp_detected % 3600000) + 3600000) % 3600000) * 1000)
         AS hour_start,
       item_name, count(*)::BIGINT AS item_count
FROM s WHERE timestamp_detected IS NOT NULL
GROUP BY ALL
"""


def hot_locations(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return C.hot_locations(survivors(Tables(spark, folder)), share)


HOT_LOCATIONS_SQL = _with(
    """
SELECT geographical_location_oid, detection_count,
       detection_count::DOUBLE / (SELECT sum(detection_count) FROM per)::DOUBLE AS share
FROM per WHERE detection_count::DOUBLE / (SELECT sum(detection_count) FROM per)::DOUBLE >= 0.01
""",
    "per AS (SELECT geographical_location_oid, count(*)::BIGINT AS detection_count FROM survivors GROUP BY 1)",
)

# ---------------------------------------------------------------------------
# Rankings
# ---------------------------------------------------------------------------


def rank_items(spark: SparkSession, folder: str) -> DataFrame:
    return R.rank_items(known_counts(Tables(spark, folder))).select(LOC, ITEM, CNT, R.RANK_NO)


RANK_ITEMS_SQL = _with("SELECT geographical_location_oid, item_name, item_count, rank_no FROM ranked")


def top_x_items(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """The project's result: the ``x`` most detected items of each known location."""
    return R.top_x_items(known_counts(Tables(spark, folder)), x)


TOP_X_ITEMS_SQL = _with(
    "SELECT geographical_location_oid, CAST(rank_no AS VARCHAR) AS item_rank, item_name "
    "FROM ranked WHERE rank_no <= 10"
)


def salt_buckets(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    return R.add_salt(known_counts(Tables(spark, folder)), buckets).select(LOC, ITEM, CNT, "salt")


SALT_BUCKETS_SQL = _with(
    "SELECT geographical_location_oid, item_name, item_count, "
    "(('0x' || substr(md5(item_name), 1, 8))::BIGINT % 10)::BIGINT AS salt FROM known"
)


def salted_candidates(spark: SparkSession, folder: str, x: int = 10, buckets: int = 10) -> DataFrame:
    salted = R.add_salt(known_counts(Tables(spark, folder)), buckets)
    return R.salted_candidates(salted, x).select(LOC, ITEM, CNT, "salt")


SALTED_CANDIDATES_SQL = _with(
    """
SELECT geographical_location_oid, item_name, item_count, salt FROM salted
QUALIFY row_number() OVER (PARTITION BY geographical_location_oid, salt
  ORDER BY item_count DESC, item_name ASC NULLS LAST) <= 10
""",
    "salted AS (SELECT *, (('0x' || substr(md5(item_name), 1, 8))::BIGINT % 10)::BIGINT AS salt FROM known)",
)


def top_x_items_salted(spark: SparkSession, folder: str, x: int = 10, buckets: int = 10) -> DataFrame:
    return R.top_x_items_salted(known_counts(Tables(spark, folder)), x, buckets)


TOP_X_ITEMS_SALTED_SQL = TOP_X_ITEMS_SQL


def top_x_items_enriched(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return R.top_x_enriched(known_counts(t), L.unique_locations(t.locations), x)


TOP_X_ITEMS_ENRICHED_SQL = _with(
    "SELECT geographical_location_oid, geographical_location, CAST(rank_no AS VARCHAR) AS item_rank, "
    "item_name, item_count FROM ranked JOIN places USING (geographical_location_oid) WHERE rank_no <= 10"
)


def cutoff_ties(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    return R.cutoff_ties(R.rank_items(known_counts(Tables(spark, folder))), x)


CUTOFF_TIES_SQL = _with(
    """
SELECT r.geographical_location_oid, e.at_x AS tied_count, count(*)::BIGINT AS tied_items,
       sum(CASE WHEN r.rank_no <= 10 THEN 1 ELSE 0 END)::BIGINT AS tied_inside
FROM ranked r JOIN edge e USING (geographical_location_oid)
WHERE e.at_x = e.after_x AND r.item_count = e.at_x
GROUP BY r.geographical_location_oid, e.at_x
""",
    """
edge AS (
  SELECT geographical_location_oid,
         max(CASE WHEN rank_no = 10 THEN item_count END) AS at_x,
         max(CASE WHEN rank_no = 11 THEN item_count END) AS after_x
  FROM ranked GROUP BY 1
)""",
)


def busiest_locations(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return R.busiest_locations(known_counts(t), t.locations, x)


BUSIEST_LOCATIONS_SQL = _with(
    """
SELECT row_number() OVER (ORDER BY detection_count DESC, geographical_location_oid)::BIGINT AS location_rank,
       geographical_location_oid, geographical_location, detection_count
FROM per JOIN places USING (geographical_location_oid)
QUALIFY location_rank <= 10
""",
    "per AS (SELECT geographical_location_oid, sum(item_count)::BIGINT AS detection_count FROM known GROUP BY 1)",
)


def global_top_items(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    return R.global_top_items(known_counts(Tables(spark, folder)), x)


GLOBAL_TOP_ITEMS_SQL = _with(
    """
SELECT row_number() OVER (ORDER BY item_count DESC, item_name ASC NULLS LAST)::BIGINT AS item_rank,
       item_name, item_count
FROM totals QUALIFY item_rank <= 10
""",
    "totals AS (SELECT item_name, sum(item_count)::BIGINT AS item_count FROM known GROUP BY 1)",
)


def top_locations_per_item(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    return R.top_locations_per_item(known_counts(Tables(spark, folder)), x)


TOP_LOCATIONS_PER_ITEM_SQL = _with(
    """
SELECT item_name,
       row_number() OVER (PARTITION BY item_name ORDER BY item_count DESC, geographical_location_oid)::BIGINT
         AS location_rank,
       geographical_location_oid, item_count
FROM known QUALIFY location_rank <= 10
"""
)


def top_items_per_camera(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    kept = D.dedup_detections(t.detections_with(CAM), D.CAMERA_SURVIVOR_ORDER)
    return R.top_x_items(R.camera_item_counts(kept), x, group=(CAM,))


TOP_ITEMS_PER_CAMERA_SQL = """
WITH s AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY geographical_location_oid ASC NULLS LAST,
    item_name ASC NULLS LAST, video_camera_oid ASC NULLS LAST) = 1
), c AS (
  SELECT video_camera_oid, item_name, count(*) AS item_count FROM s GROUP BY ALL
)
SELECT video_camera_oid, CAST(rn AS VARCHAR) AS item_rank, item_name FROM (
  SELECT *, row_number() OVER (PARTITION BY video_camera_oid ORDER BY item_count DESC, item_name ASC NULLS LAST) AS rn
  FROM c
) WHERE rn <= 10
"""


def top_x_items_daily(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    timed = D.dedup_detections(t.detections_with(TS), D.TIMED_SURVIVOR_ORDER)
    daily = (
        timed.where(F.col(TS).isNotNull())
        .groupBy(LOC, utc_day(F.col(TS)).alias("day"), ITEM)
        .agg(F.count(F.lit(1)).alias(CNT))
    )
    return R.top_x_items(L.keep_known(daily, t.locations), x, group=(LOC, "day"))


TOP_X_ITEMS_DAILY_SQL = """
WITH s AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY geographical_location_oid ASC NULLS LAST,
    item_name ASC NULLS LAST, timestamp_detected ASC NULLS LAST) = 1
), c AS (
  SELECT geographical_location_oid,
         (DATE '1970-01-01' + CAST(floor(timestamp_detected / 86400000.0) AS INTEGER)) AS day,
         item_name, count(*) AS item_count
  FROM s WHERE timestamp_detected IS NOT NULL
    AND geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
  GROUP BY ALL
)
SELECT geographical_location_oid, day, CAST(rn AS VARCHAR) AS item_rank, item_name FROM (
  SELECT *, row_number() OVER (PARTITION BY geographical_location_oid, day
    ORDER BY item_count DESC, item_name ASC NULLS LAST) AS rn FROM c
) WHERE rn <= 10
"""


def top_x_items_in_period(
    spark: SparkSession,
    folder: str,
    start_ms: int = DEFAULT_PERIOD_START_MS,
    end_ms: int = DEFAULT_PERIOD_END_MS,
    x: int = 10,
) -> DataFrame:
    """Top ``x`` per known location over detections made in ``[start_ms, end_ms)``.

    The period filter is on a raw column, so it reaches the Parquet scan as a
    pushed filter and row groups outside the period are skipped.
    """
    t = Tables(spark, folder)
    rows = t.detections_with(TS).where((F.col(TS) >= F.lit(start_ms)) & (F.col(TS) < F.lit(end_ms)))
    kept = D.dedup_detections(rows.select(LOC, DET, ITEM))
    return R.top_x_items(L.keep_known(C.item_counts(kept), t.locations), x)


TOP_X_ITEMS_IN_PERIOD_SQL = TOP_X_ITEMS_SQL.replace(
    "SELECT geographical_location_oid, detection_oid, item_name FROM detections\n",
    "SELECT geographical_location_oid, detection_oid, item_name FROM detections\n"
    f"  WHERE timestamp_detected >= {DEFAULT_PERIOD_START_MS} AND timestamp_detected < {DEFAULT_PERIOD_END_MS}\n",
)


def approx_top_items(spark: SparkSession, folder: str, x: int = 10, error: float = 0.001) -> DataFrame:
    """Top ``x`` per known location from summaries of bounded size, with counts within ``error * n`` of the truth."""
    t = Tables(spark, folder)
    summaries = R.item_summaries(D.dedup_detections(t.detections), error)
    ranked = R.approx_top_items(L.keep_known(summaries, t.locations), x, error)
    return ranked.select(LOC, F.col(R.RANK_NO).cast("string").alias(RANK), ITEM, CNT)


# A summary with room for all items of a location has exact counts, so this holds for fewer than about 5,000 items.
APPROX_TOP_ITEMS_SQL = _with(
    "SELECT geographical_location_oid, CAST(rank_no AS VARCHAR) AS item_rank, item_name, item_count "
    "FROM ranked WHERE rank_no <= 10"
)


# ---------------------------------------------------------------------------
# Data-quality reports
# ---------------------------------------------------------------------------


def conflicting_detections(spark: SparkSession, folder: str) -> DataFrame:
    return D.conflicting_detections(Tables(spark, folder).detections)


CONFLICTING_DETECTIONS_SQL = """
SELECT detection_oid, count(*)::BIGINT AS row_count,
       (count(DISTINCT geographical_location_oid) + max(CASE WHEN geographical_location_oid IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS location_values,
       (count(DISTINCT item_name) + max(CASE WHEN item_name IS NULL THEN 1 ELSE 0 END))::BIGINT AS item_values,
       arg_min_null(geographical_location_oid, (geographical_location_oid IS NULL, geographical_location_oid,
               item_name IS NULL, item_name)) AS kept_location_oid,
       arg_min_null(item_name, (geographical_location_oid IS NULL, geographical_location_oid,
               item_name IS NULL, item_name)) AS kept_item_name
FROM detections WHERE detection_oid IS NOT NULL
GROUP BY detection_oid
HAVING count(DISTINCT (geographical_location_oid, item_name)) > 1
"""


def orphan_detections(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.orphan_detections(survivors(t), t.locations)


ORPHAN_DETECTIONS_SQL = _with(
    "SELECT geographical_location_oid, detection_oid, item_name, "
    "CASE WHEN geographical_location_oid IS NULL THEN 'null_location' ELSE 'unknown_location' END AS reason "
    "FROM survivors WHERE geographical_location_oid IS NULL OR geographical_location_oid NOT IN "
    "(SELECT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL)"
)


def quarantine_detections(spark: SparkSession, folder: str) -> DataFrame:
    bad, _ = Q.split_quarantine(Tables(spark, folder).detections_full)
    return bad


QUARANTINE_DETECTIONS_SQL = """
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
       CASE WHEN detection_oid IS NULL THEN 'null_detection_oid'
            WHEN geographical_location_oid IS NULL THEN 'null_location'
            WHEN item_name IS NULL THEN 'null_item'
            ELSE 'null_time' END AS reason
FROM detections
WHERE detection_oid IS NULL OR geographical_location_oid IS NULL OR item_name IS NULL
   OR timestamp_detected IS NULL
"""


def idle_locations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.idle_locations(counts(t), t.locations)


IDLE_LOCATIONS_SQL = _with(
    "SELECT * FROM places WHERE geographical_location_oid NOT IN "
    "(SELECT geographical_location_oid FROM counts WHERE geographical_location_oid IS NOT NULL)"
)


def duplicate_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_location_ids(Tables(spark, folder).locations)


DUPLICATE_LOCATION_IDS_SQL = """
SELECT geographical_location_oid, count(*)::BIGINT AS row_count,
       (count(DISTINCT geographical_location)
        + max(CASE WHEN geographical_location IS NULL THEN 1 ELSE 0 END))::BIGINT AS name_values,
       min(geographical_location) AS kept_name
FROM locations GROUP BY geographical_location_oid HAVING count(*) >= 2
"""


def item_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.item_name_variants(Tables(spark, folder).detections)


ITEM_NAME_VARIANTS_SQL = """
WITH per AS (
  SELECT item_name, count(*)::BIGINT AS row_count,
         lower(regexp_replace(trim(nfc_normalize(item_name)), '\\s+', ' ', 'g')) AS normalized_name
  FROM detections WHERE item_name IS NOT NULL GROUP BY item_name
)
SELECT normalized_name, item_name, row_count FROM per
QUALIFY count(*) OVER (PARTITION BY normalized_name) > 1
"""


def camera_clock_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Cameras whose detections carry reset clocks (times before 2000), which skew time-based reports."""
    return Q.camera_clock_faults(Tables(spark, folder).detections_full)


CAMERA_CLOCK_FAULTS_SQL = """
SELECT video_camera_oid, count(*)::BIGINT AS rows,
       sum(CASE WHEN timestamp_detected IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_time_rows,
       sum(CASE WHEN timestamp_detected < 946684800000 THEN 1 ELSE 0 END)::BIGINT AS reset_clock_rows,
       sum(CASE WHEN timestamp_detected < 946684800000 THEN 1 ELSE 0 END)::DOUBLE / count(*)::DOUBLE AS reset_share
FROM detections GROUP BY video_camera_oid
HAVING sum(CASE WHEN timestamp_detected < 946684800000 THEN 1 ELSE 0 END) > 0
"""


def duplicate_shard_reports(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_shard_reports(Tables(spark, folder).shard_counts)


DUPLICATE_SHARD_REPORTS_SQL = """
SELECT report_id, count(*)::BIGINT AS copies, min(shard_id) AS shard_id, min(item_count) AS item_count
FROM shard_counts GROUP BY report_id HAVING count(*) >= 2
"""


def top_x_from_partial_counts(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    merged = C.merge_partial_counts(t.shard_counts)
    return R.top_x_items(L.keep_known(merged, t.locations), x)


TOP_X_FROM_PARTIAL_COUNTS_SQL = (
    "WITH merged AS ("
    + MERGE_PARTIAL_COUNTS_SQL
    + """)
SELECT geographical_location_oid, CAST(rn AS VARCHAR) AS item_rank, item_name FROM (
  SELECT *, row_number() OVER (PARTITION BY geographical_location_oid
    ORDER BY item_count DESC, item_name ASC NULLS LAST) AS rn
  FROM merged WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
) WHERE rn <= 10
"""
)


def batch_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.batch_quality_profile(t.detections, t.batches)


BATCH_QUALITY_PROFILE_SQL = """
WITH ids AS (
  SELECT DISTINCT detection_oid, batch_id FROM detection_batches WHERE detection_oid IS NOT NULL
), firsts AS (
  SELECT detection_oid, min(batch_id) AS first_batch FROM ids GROUP BY 1
), status AS (
  SELECT i.batch_id,
         sum(CASE WHEN i.batch_id = f.first_batch AND d.detection_oid IS NULL THEN 1 ELSE 0 END) AS new_ids,
         sum(CASE WHEN i.batch_id = f.first_batch AND d.detection_oid IS NULL THEN 0 ELSE 1 END) AS seen_ids
  FROM ids i JOIN firsts f USING (detection_oid)
  LEFT JOIN (SELECT DISTINCT detection_oid FROM detections WHERE detection_oid IS NOT NULL) d USING (detection_oid)
  GROUP BY 1
), maxes AS (
  SELECT batch_id, max(timestamp_detected) AS mx FROM detection_batches GROUP BY 1
), marks AS (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm
  FROM maxes
)
SELECT b.batch_id, count(*)::BIGINT AS rows,
       coalesce(any_value(s.new_ids), 0)::BIGINT AS new_ids,
       coalesce(any_value(s.seen_ids), 0)::BIGINT AS seen_ids,
       sum(CASE WHEN b.detection_oid IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_id_rows,
       sum(CASE WHEN b.timestamp_detected IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_time_rows,
       sum(CASE WHEN b.timestamp_detected < m.wm THEN 1 ELSE 0 END)::BIGINT AS late_rows
FROM detection_batches b JOIN marks m USING (batch_id) LEFT JOIN status s USING (batch_id)
GROUP BY b.batch_id
"""


# ---------------------------------------------------------------------------
# Approximate reports
# ---------------------------------------------------------------------------


def approx_distinct_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids seen per location, within a few per cent (here: exact, see ``distinct_ids_per_location``)."""
    return C.distinct_ids_per_location(Tables(spark, folder).detections)


APPROX_DISTINCT_DETECTIONS_SQL = """
SELECT geographical_location_oid, count(DISTINCT detection_oid)::BIGINT AS approx_distinct_ids
FROM detections WHERE detection_oid IS NOT NULL GROUP BY geographical_location_oid
"""


def approx_arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.arrival_lag_quantiles(Tables(spark, folder).batches)
