"""Detection deduplication: one surviving row per detection id.

A detection id is the natural key of a detection. Uploads repeat rows and
re-classify detections, so an id can have several copies that disagree on
location or item. Every job that counts detections first keeps exactly one
copy per id, across all locations, before matching locations: a copy is never
rescued by the location table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.columns import CAM, DET, ITEM, LOC, TS
from sightline.functions.ordering import keep_first

# Survivor choice of the ranking: the copy with the smallest (location, item).
SURVIVOR_ORDER: tuple[str, ...] = (LOC, ITEM)


def dedup_detections(detections: DataFrame, order: Sequence[str] = SURVIVOR_ORDER) -> DataFrame:
    """Keep one row per ``detection_oid``: the copy with the smallest ``order`` tuple, nulls last.

    All rows with a null id together are one detection. The result keeps the
    input's columns; callers select what they need.
    """
    return keep_first(detections, [DET], order)


def _has_null(column: str):
    return F.max(F.col(column).isNull().cast("int"))


def conflicting_detections(detections: DataFrame) -> DataFrame:
    """Ids whose copies disagree on (location, item), with the copy the ranking keeps.

    Aggregations only, each combined in the map tasks before its shuffle: the
    rows are first reduced to distinct (id, location, item) pairs with their
    row counts, then summarised per id. No per-id value list is collected, so
    an id with very many copies or pairs is summed, never gathered in one task.
    """
    pairs = (
        detections.where(F.col(DET).isNotNull())
        .groupBy(DET, LOC, ITEM)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    # Few ids conflict: only their pairs go on to the distinct counts.
    pairs = pairs.withColumn("_pairs", F.count(F.lit(1)).over(Window.partitionBy(DET))).where(F.col("_pairs") > 1)
    kept = F.min(
        F.struct(
            F.col(LOC).isNull().alias("loc_null"),
            F.col(LOC).alias("loc"),
            F.col(ITEM).isNull().alias("item_null"),
            F.col(ITEM).alias("item"),
        )
    )
    per_id = pairs.groupBy(DET).agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        (F.count_distinct(LOC) + _has_null(LOC)).cast("bigint").alias("location_values"),
        (F.count_distinct(ITEM) + _has_null(ITEM)).cast("bigint").alias("item_values"),
        kept.alias("_kept"),
    )
    return per_id.select(
        DET,
        "row_count",
        "location_values",
        "item_values",
        F.col("_kept.loc").alias("kept_location_oid"),
        F.col("_kept.item").alias("kept_item_name"),
    )


def preview_rows(detections: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` surviving detections with the smallest ids, null id last.

    The ids are chosen first, so only the rows of ``n`` ids are deduplicated.
    """
    order = F.col(DET).asc_nulls_last()
    chosen = detections.select(DET).distinct().orderBy(order).limit(max(int(n), 0)).select(F.col(DET).alias("_id"))
    rows = detections.join(F.broadcast(chosen), detections[DET].eqNullSafe(chosen["_id"]), "left_semi")
    return dedup_detections(rows.select(LOC, DET, ITEM)).orderBy(order)


# Survivor orders of the time- and camera-based reports: the ranking's order,
# extended so that the extra column they read comes from the same copy.
TIMED_SURVIVOR_ORDER: tuple[str, ...] = (LOC, ITEM, TS)
CAMERA_SURVIVOR_ORDER: tuple[str, ...] = (LOC, ITEM, CAM)
