"""Data-quality reports over raw detections and the batch feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.columns import BATCH, CAM, DET, ITEM, LOC, RECEIVED, TS
from sightline.functions.text import normalized_item_name
from sightline.functions.timebins import epoch_millis
from sightline.session import spread

# Validation checks in the order they are applied; a row's reason is the first it fails.
QUARANTINE_CHECKS: tuple[tuple[str, str], ...] = (
    (DET, "null_detection_oid"),
    (LOC, "null_location"),
    (ITEM, "null_item"),
    (TS, "null_time"),
)


def quarantine_reason():
    """The first failed check of a detection row, or null when it passes all of them."""
    reason = F.lit(None).cast("string")
    for column, label in reversed(QUARANTINE_CHECKS):
        reason = F.when(F.col(column).isNull(), F.lit(label)).otherwise(reason)
    return reason


def split_quarantine(detections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reason, passing rows unchanged); together they are the input."""
    tagged = detections.select(LOC, CAM, DET, ITEM, TS, quarantine_reason().alias("reason"))
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


# Event times before this instant (2000-01-01T00:00:00Z) come from a camera whose clock was reset.
RESET_CLOCK_BEFORE_MS = 946_684_800_000


def camera_clock_faults(detections: DataFrame) -> DataFrame:
    """Cameras that uploaded detections with a reset clock, with their share of such rows.

    One hash aggregation per camera; only cameras with at least one reset-clock
    row are kept.
    """
    reset = (F.col(TS) < F.lit(RESET_CLOCK_BEFORE_MS)).cast("bigint")
    return (
        detections.groupBy(CAM)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col(TS).isNull().cast("bigint")).alias("null_time_rows"),
            F.coalesce(F.sum(reset), F.lit(0)).cast("bigint").alias("reset_clock_rows"),
        )
        .where(F.col("reset_clock_rows") > 0)
        .withColumn("reset_share", F.col("reset_clock_rows").cast("double") / F.col("rows").cast("double"))
    )


def item_name_variants(detections: DataFrame) -> DataFrame:
    """Stored item names that collide with another stored name once normalised.

    Rows are first counted per stored name (a hash aggregation), so the
    normalising UDF sees each distinct name once, not every detection.
    """
    per_name = (
        detections.where(F.col(ITEM).isNotNull())
        .groupBy(ITEM)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("normalized_name", normalized_item_name(F.col(ITEM)))
    )
    shared = Window.partitionBy("normalized_name")
    return (
        per_name.withColumn("_names", F.count(F.lit(1)).over(shared))
        .where(F.col("_names") > 1)
        .select("normalized_name", ITEM, "row_count")
    )


def batch_watermarks(batches: DataFrame, delay_ms: int = 600_000) -> DataFrame:
    """Per batch: the watermark, the largest event time of all earlier batches minus ``delay_ms``.

    Aggregates to one row per batch first; the running maximum then runs over
    that small table only. Batch 1, or any batch with no earlier event time,
    has a null watermark.
    """
    per_batch = batches.groupBy(BATCH).agg(F.max(TS).alias("_max_ts"))
    earlier = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        BATCH, (F.max("_max_ts").over(earlier) - F.lit(int(delay_ms))).alias("watermark_ms")
    )


def batch_quality_profile(detections: DataFrame, batches: DataFrame, delay_ms: int = 600_000) -> DataFrame:
    """One row per delivery batch: rows, new and repeated ids, null ids and times, late rows."""
    base = batches.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(DET).isNull().cast("bigint")).alias("null_id_rows"),
        F.sum(F.col(TS).isNull().cast("bigint")).alias("null_time_rows"),
    )
    # First batch of every id, and whether the first load already had it. The ids of both tables are
    # stacked and dealt out once, so that they meet without a join. A row without a batch is a loaded id.
    loaded = detections.select(DET, F.lit(None).cast("bigint").alias(BATCH))
    delivered = batches.select(DET, BATCH).where(F.col(BATCH).isNotNull())
    ids = spread(delivered.union(loaded).where(F.col(DET).isNotNull()), DET).distinct()
    same_id = Window.partitionBy(DET)
    new = (F.col(BATCH) == F.min(BATCH).over(same_id)) & ~F.bool_or(F.col(BATCH).isNull()).over(same_id)
    status = (
        ids.withColumn("_new", new)
        .where(F.col(BATCH).isNotNull())
        .groupBy(BATCH)
        .agg(
            F.sum(F.col("_new").cast("bigint")).alias("new_ids"),
            F.sum((~F.col("_new")).cast("bigint")).alias("seen_ids"),
        )
    )
    late = (
        batches.join(F.broadcast(batch_watermarks(batches, delay_ms)), BATCH)
        .groupBy(BATCH)
        .agg(F.sum((F.col(TS) < F.col("watermark_ms")).cast("bigint")).alias("late_rows"))
    )
    return (
        base.join(status, BATCH, "left")
        .join(late, BATCH, "left")
        .select(
            BATCH,
            "rows",
            F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
            F.coalesce("seen_ids", F.lit(0)).cast("bigint").alias("seen_ids"),
            "null_id_rows",
            "null_time_rows",
            F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        )
    )


def arrival_lag_quantiles(batches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per batch: approximate 50/95/99th percentiles of arrival minus detection time, in ms.

    ``percentile_approx`` keeps a mergeable quantile summary per batch; each
    returned value is a lag of the batch whose rank is within ``n / accuracy``
    of the exact rank.
    """
    lag = (epoch_millis(F.col(RECEIVED)) - F.col(TS)).alias("lag")
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        batches.select(BATCH, lag)
        .where(F.col("lag").isNotNull())
        .groupBy(BATCH)
        .agg(F.count(F.lit(1)).alias("lag_rows"), q.alias("_q"))
        .select(
            BATCH,
            "lag_rows",
            F.col("_q")[0].cast("bigint").alias("lag_p50_ms"),
            F.col("_q")[1].cast("bigint").alias("lag_p95_ms"),
            F.col("_q")[2].cast("bigint").alias("lag_p99_ms"),
        )
    )
