"""Reports that compare counts: with another day, another source, other locations or other names.

As in ``sightline.plans.reports``, each is a function of (spark, folder) with its
reference SQL beside it. All count a detection id once, by the ranking's rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.columns import CNT, DET, ITEM, LOC, NAME, RANK, TS
from sightline.functions.timebins import utc_day
from sightline.operators import counts as C
from sightline.operators import dedup as D
from sightline.operators import locations as L
from sightline.operators import ranking as R
from sightline.plans.ranking_job import run_ranking_job
from sightline.plans.reports import SURVIVORS_SQL_CTE, counts, known_counts
from sightline.plans.tables import Tables
from sightline.session import new_work_dir, spread

# Likelihood ratios from here on arise by chance in one case of a thousand.
CHANCE_LIMIT = 10.83

# 'number area street #unit, city postcode': the unit may be missing, the street is one word.
AREA_PATTERN = r"^\s*[0-9]+\s+([^,#]*[^,#\s])\s+[^,#\s]+\s*(#[^,]*)?,"


def location_item_trend(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """Per known location, item and day: the count, the day before's, and moves in or out of the top ``x``.

    Every counted day gives one row for itself and one for the day after, so a single
    aggregation brings both days together, without a join. The counts are dealt out by location
    once, for the match with the known locations, the ranking and that aggregation.
    """
    t = Tables(spark, folder)
    timed = D.dedup_detections(t.detections_with(TS), D.TIMED_SURVIVOR_ORDER).where(F.col(TS).isNotNull())
    daily = timed.groupBy(LOC, utc_day(F.col(TS)).alias("day"), ITEM).agg(F.count(F.lit(1)).alias(CNT))
    daily = L.keep_known(spread(daily, LOC), t.locations)
    last_day = daily.agg(F.max("day")).scalar()
    top = F.col(R.RANK_NO) <= x

    def seen_on(day: Column, now: Column, before: Column, top_now: Column, top_before: Column) -> Column:
        columns = {"day": day, "now": now, "before": before, "top_now": top_now, "top_before": top_before}
        return F.struct(*(value.alias(name) for name, value in columns.items()))

    none, no = F.lit(0).cast("bigint"), F.lit(False)
    both_days = F.array(
        seen_on(F.col("day"), F.col(CNT), none, top, no),
        seen_on(F.date_add("day", 1), none, F.col(CNT), no, top),
    )
    days = R.rank_items(daily, (LOC, "day")).select(LOC, ITEM, F.inline(both_days)).where(F.col("day") <= last_day)
    joined = days.groupBy(LOC, ITEM, "day").agg(
        F.sum("now").alias(CNT),
        F.sum("before").alias("previous_count"),
        F.max("top_now").alias("top_now"),
        F.max("top_before").alias("top_before"),
    )
    moved = F.when(F.expr("top_now AND NOT top_before"), "entered").when(F.expr("top_before AND NOT top_now"), "left")
    change = (F.col(CNT) - F.col("previous_count")).alias("count_change")
    return joined.select(LOC, ITEM, "day", CNT, "previous_count", change, moved.alias("top_x_change"))


LOCATION_ITEM_TREND_SQL = """
WITH survivors AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY geographical_location_oid ASC NULLS LAST,
    item_name ASC NULLS LAST, timestamp_detected ASC NULLS LAST) = 1
), daily AS (
  SELECT geographical_location_oid AS loc, item_name AS item,
         DATE '1970-01-01' + CAST(floor(timestamp_detected / 86400000.0) AS INTEGER) AS day, count(*) AS n
  FROM survivors WHERE timestamp_detected IS NOT NULL
    AND geographical_location_oid IN (SELECT geographical_location_oid FROM locations)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loc, day ORDER BY n DESC, item ASC NULLS LAST) <= 10 AS top FROM daily
), keys AS (
  SELECT loc, item, day FROM daily
  UNION SELECT loc, item, day + 1 FROM daily WHERE day < (SELECT max(day) FROM daily)
)
SELECT k.loc AS geographical_location_oid, k.item AS item_name, k.day, coalesce(a.n, 0)::BIGINT AS item_count,
       coalesce(b.n, 0)::BIGINT AS previous_count, (coalesce(a.n, 0) - coalesce(b.n, 0))::BIGINT AS count_change,
       CASE WHEN coalesce(a.top, false) AND NOT coalesce(b.top, false) THEN 'entered'
            WHEN coalesce(b.top, false) AND NOT coalesce(a.top, false) THEN 'left' END AS top_x_change
FROM keys k
LEFT JOIN ranked a ON a.loc = k.loc AND a.item IS NOT DISTINCT FROM k.item AND a.day = k.day
LEFT JOIN ranked b ON b.loc = k.loc AND b.item IS NOT DISTINCT FROM k.item AND b.day = k.day - 1
"""


def area_of(address: Column) -> Column:
    """The area named in an address, in lower case with single spaces; null if it names none."""
    area = F.nullif(F.regexp_extract(address, AREA_PATTERN, 1), F.lit(""))
    return F.lower(F.regexp_replace(area, r"\s+", " "))


def top_x_items_per_area(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """The ``x`` items detected most often in each area; known locations without an area are one area."""
    t = Tables(spark, folder)
    named = L.enrich_counts(counts(t), t.locations)
    per_area = named.groupBy(area_of(F.col(NAME)).alias("area"), ITEM).agg(F.sum(CNT).alias(CNT))
    ranked = R.rank_items(per_area, ("area",), limit=x)
    return ranked.select("area", F.col(R.RANK_NO).cast("string").alias(RANK), ITEM, CNT)


TOP_X_ITEMS_PER_AREA_SQL = f"""
WITH {SURVIVORS_SQL_CTE.rstrip()}, areas AS (
  SELECT geographical_location_oid,
         lower(regexp_replace(nullif(regexp_extract(geographical_location, '{AREA_PATTERN}', 1), ''), '\\s+', ' ', 'g'))
           AS area
  FROM places
), totals AS (
  SELECT area, item_name, sum(item_count)::BIGINT AS item_count
  FROM counts JOIN areas USING (geographical_location_oid) GROUP BY ALL
), per_area AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY item_count DESC, item_name ASC NULLS LAST) AS n FROM totals
)
SELECT area, CAST(n AS VARCHAR) AS item_rank, item_name, item_count FROM per_area WHERE n <= 10
"""


def reconcile_shard_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each (location, item) whose count reported by the shards differs from that of the detections.

    Both sides are stacked and summed, so null keys meet and a missing side counts 0.
    """
    t = Tables(spark, folder)
    none = F.lit(0).cast("bigint")
    detected = counts(t).select(LOC, ITEM, F.col(CNT).alias("detected"), none.alias("reported"))
    reported = C.merge_partial_counts(t.shard_counts).select(LOC, ITEM, none.alias("detected"), F.col(CNT).alias("reported"))
    sums = detected.union(reported).groupBy(LOC, ITEM).agg(
        F.sum("detected").alias("detected_count"), F.sum("reported").alias("reported_count")
    )
    difference = F.col("reported_count") - F.col("detected_count")
    return sums.withColumn("difference", difference).where(F.col("difference") != 0)


RECONCILE_SHARD_COUNTS_SQL = f"""
WITH {SURVIVORS_SQL_CTE.rstrip()}, reported AS (
  SELECT geographical_location_oid, item_name, sum(item_count) AS n FROM (
    SELECT DISTINCT report_id, geographical_location_oid, item_name, item_count FROM shard_counts
  ) GROUP BY ALL
), compared AS (
  SELECT coalesce(c.geographical_location_oid, r.geographical_location_oid) AS geographical_location_oid,
         coalesce(c.item_name, r.item_name) AS item_name,
         coalesce(c.item_count, 0)::BIGINT AS detected_count, coalesce(r.n, 0)::BIGINT AS reported_count
  FROM counts c FULL JOIN reported r
    ON c.geographical_location_oid IS NOT DISTINCT FROM r.geographical_location_oid
   AND c.item_name IS NOT DISTINCT FROM r.item_name
)
SELECT *, reported_count - detected_count AS difference FROM compared WHERE reported_count <> detected_count
"""


def distinctive_items(spark: SparkSession, folder: str, least_score: float = CHANCE_LIMIT) -> DataFrame:
    """Items that are more frequent at a known location than elsewhere, beyond what chance explains.

    The score is the log-likelihood ratio of the two-by-two table of this item or
    another, at this location or another.
    """
    known = known_counts(Tables(spark, folder))
    at_location = known.groupBy(LOC).agg(F.sum(CNT).cast("double").alias("n"))
    of_item = known.groupBy(F.col(ITEM).alias("item")).agg(F.sum(CNT).cast("double").alias("of_item"))
    total = at_location.agg(F.sum("n")).scalar()
    table = known.join(at_location, LOC).join(of_item, F.col(ITEM).eqNullSafe(F.col("item"))).withColumn("total", total)
    c, n, of_item, total = F.col(CNT).cast("double"), F.col("n"), F.col("of_item"), F.col("total")

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / (row * column / total))).otherwise(0.0)

    score = 2 * (
        cell(c, n, of_item)
        + cell(n - c, n, total - of_item)
        + cell(of_item - c, total - n, of_item)
        + cell(total - n - of_item + c, total - n, total - of_item)
    )
    frequent = table.where(c / n > of_item / total)
    scored = frequent.select(LOC, ITEM, CNT, ((c / n) / (of_item / total)).alias("lift"), score.alias("score"))
    return scored.where(F.col("score") >= least_score)


def confused_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of item names that the same detection id carries, with how many ids carry both.

    Only ids with several names are paired; most have one.
    """
    rows = Tables(spark, folder).detections.where(F.col(DET).isNotNull() & F.col(ITEM).isNotNull())
    names = rows.select(DET, ITEM).distinct()
    several = names.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy(DET))).where("names > 1")
    a, b = (several.select(DET, F.col(ITEM).alias(name)) for name in ("item_a", "item_b"))
    pairs = a.join(b, DET).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("detection_count"))
    ids = names.groupBy(ITEM).agg(F.count(F.lit(1)).alias("ids"))
    both = pairs.join(ids.toDF("item_a", "ids_a"), "item_a").join(ids.toDF("item_b", "ids_b"), "item_b")
    overlap = F.col("detection_count") / (F.col("ids_a") + F.col("ids_b") - F.col("detection_count"))
    return both.select("item_a", "item_b", "detection_count", overlap.alias("overlap"))


CONFUSED_ITEMS_SQL = """
WITH names AS (
  SELECT DISTINCT detection_oid, item_name FROM detections WHERE detection_oid IS NOT NULL AND item_name IS NOT NULL
), ids AS (
  SELECT item_name, count(*) AS n FROM names GROUP BY item_name
), pairs AS (
  SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS detection_count
  FROM names a JOIN names b ON a.detection_oid = b.detection_oid AND a.item_name < b.item_name GROUP BY ALL
)
SELECT item_a, item_b, detection_count, detection_count::DOUBLE / (x.n + y.n - detection_count) AS overlap
FROM pairs JOIN ids x ON x.item_name = item_a JOIN ids y ON y.item_name = item_b
"""


def audited_ranking_job(spark: SparkSession, folder: str, x: int = 10) -> DataFrame:
    """Run the ranking job with its orphan table, and say per location what became of every input row.

    A row is a repeat of its detection, an orphan, part of a top ``x`` item, or part of
    another item. All are counted from the tables as written, so that the rows are deduplicated once.
    """
    t, work = Tables(spark, folder), new_work_dir(spark, "audited_ranking_job")
    paths = t.path("detections"), t.path("locations"), f"{work}/result"
    top = run_ranking_job(spark, *paths, x, orphans_path=f"{work}/orphans", survivors_path=f"{work}/survivors")
    top = top.select(LOC, F.col(ITEM).alias("item"))
    kept, orphans = spark.read.parquet(f"{work}/survivors"), spark.read.parquet(f"{work}/orphans")
    items = C.item_counts(kept)
    ranked = items.join(top, [items[LOC] == top[LOC], items[ITEM].eqNullSafe(top["item"])], "left_semi")
    number = F.count(F.lit(1)).alias(CNT)
    parts = {
        "input_rows": t.detections.groupBy(LOC).agg(number),
        "survivors": kept.groupBy(LOC).agg(number),
        "orphan_rows": orphans.groupBy(LOC).agg(number),
        "ranked_rows": ranked,
    }
    stacked = None
    for part, rows in parts.items():
        rows = rows.select(LOC, *((F.col(CNT) if name == part else F.lit(0).cast("bigint")).alias(name) for name in parts))
        stacked = rows if stacked is None else stacked.union(rows)
    sums = stacked.groupBy(LOC).agg(*(F.sum(name).alias(name) for name in parts))
    repeated = (F.col("input_rows") - F.col("survivors")).alias("repeated_rows")
    unranked = (F.col("survivors") - F.col("orphan_rows") - F.col("ranked_rows")).alias("unranked_rows")
    return sums.select(LOC, "input_rows", repeated, "orphan_rows", "ranked_rows", unranked)


AUDITED_RANKING_JOB_SQL = f"""
WITH {SURVIVORS_SQL_CTE.rstrip()}, kept AS (
  SELECT c.geographical_location_oid, sum(c.item_count) AS survivors,
         sum(CASE WHEN r.rank_no IS NULL THEN c.item_count ELSE 0 END) AS orphan_rows,
         sum(CASE WHEN r.rank_no <= 10 THEN c.item_count ELSE 0 END) AS ranked_rows,
         sum(CASE WHEN r.rank_no > 10 THEN c.item_count ELSE 0 END) AS unranked_rows
  FROM counts c LEFT JOIN ranked r
    ON c.geographical_location_oid = r.geographical_location_oid AND c.item_name IS NOT DISTINCT FROM r.item_name
  GROUP BY ALL
), input AS (
  SELECT geographical_location_oid, count(*) AS input_rows FROM detections GROUP BY ALL
)
SELECT i.geographical_location_oid, input_rows, (input_rows - coalesce(survivors, 0))::BIGINT AS repeated_rows,
       coalesce(orphan_rows, 0)::BIGINT AS orphan_rows, coalesce(ranked_rows, 0)::BIGINT AS ranked_rows,
       coalesce(unranked_rows, 0)::BIGINT AS unranked_rows
FROM input i LEFT JOIN kept k ON i.geographical_location_oid IS NOT DISTINCT FROM k.geographical_location_oid
"""
