"""Grouped counts over surviving detections and over shard reports.

All counts are hash aggregations with a map-side partial step, so a hot
location or item is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.columns import CNT, DET, ITEM, LOC, REPORT, SHARD, TS
from sightline.functions.timebins import utc_hour_start


def item_counts(deduped: DataFrame) -> DataFrame:
    """Number of surviving detections per (location, item), 64-bit.

    A null location and a null item are groups of their own; names compare
    exactly. Counts rows, not distinct ids: the input is already one row per id.
    """
    return deduped.groupBy(LOC, ITEM).agg(F.count(F.lit(1)).alias(CNT))


def location_totals(known_counts: DataFrame) -> DataFrame:
    """Per location: surviving detections and distinct items, from (location, item) counts."""
    return known_counts.groupBy(LOC).agg(
        F.sum(CNT).cast("bigint").alias("detection_count"),
        F.count(F.lit(1)).alias("item_kinds"),
    )


def hourly_item_counts(deduped_timed: DataFrame) -> DataFrame:
    """Survivors per (location, UTC hour of detection, item); survivors without a time are left out."""
    return (
        deduped_timed.where(F.col(TS).isNotNull())
        .groupBy(LOC, utc_hour_start(F.col(TS)).alias("hour_start"), ITEM)
        .agg(F.count(F.lit(1)).alias(CNT))
    )


def hot_locations(deduped: DataFrame, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of all survivors, unknown and null locations included.

    The total is a scalar subquery over the per-location counts: Spark computes
    it once and hands it to every task, with no single-partition window.
    """
    per_location = deduped.groupBy(LOC).agg(F.count(F.lit(1)).alias("detection_count"))
    total = per_location.agg(F.sum("detection_count")).scalar()
    return (
        per_location.withColumn("share", F.col("detection_count").cast("double") / total.cast("double"))
        .where(F.col("share") >= F.lit(float(share)))
        .select(LOC, "detection_count", "share")
    )


def distinct_reports(shard_counts: DataFrame) -> DataFrame:
    """One row per report: copies of a re-sent report are equal in every column.

    Grouping on the whole row keeps this a hash aggregation whose map-side
    step drops most re-sends before the shuffle.
    """
    return shard_counts.select(REPORT, SHARD, LOC, ITEM, CNT).distinct()


def merge_partial_counts(shard_counts: DataFrame) -> DataFrame:
    """Total count per (location, item) over distinct reports (64-bit, may be 0).

    Duplicates are removed before summing, and the sum comes before any
    ranking, so pruning never drops part of a total.
    """
    return (
        distinct_reports(shard_counts)
        .groupBy(LOC, ITEM)
        .agg(F.sum(CNT).cast("bigint").alias(CNT))
    )


def duplicate_shard_reports(shard_counts: DataFrame) -> DataFrame:
    """Reports sent more than once, with their number of copies."""
    return (
        shard_counts.groupBy(REPORT)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(SHARD).alias(SHARD),
            F.min(CNT).alias(CNT),
        )
        .where(F.col("copies") >= 2)
    )


def distinct_ids_per_location(detections: DataFrame) -> DataFrame:
    """Distinct non-null ids per location (a null location is one group); no cross-location dedup.

    Counted exactly, in two hash aggregations: distinct (location, id) pairs,
    combined in every map task and shuffled by the pair (so a hot location is
    spread over many tasks), then a count per location. This meets any
    relative-error target with zero error, and costs less than a HyperLogLog
    sketch here: Spark's sketch buffer is dense (thousands of registers per
    group whatever its size), and locations are many and mostly small.
    """
    pairs = detections.where(F.col(DET).isNotNull()).select(LOC, DET).distinct()
    return pairs.groupBy(LOC).agg(F.count(F.lit(1)).alias("approx_distinct_ids"))
