"""The location dimension: one name per id, and matching facts to known locations.

The dimension is dirty: an id can repeat, with another name or as an exact
copy, and names can be null. Matching never multiplies fact rows, and a null
location id never matches.

Join strategy: the matches below are plain equi-joins. Spark broadcasts the
location side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by adaptive
execution) and otherwise plans a sort-merge join, whose skewed partitions
adaptive execution splits. Facts are matched after they are aggregated per
(location, item), so the fact side of a non-broadcast join is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.columns import DET, ITEM, LOC, NAME


def unique_locations(locations: DataFrame) -> DataFrame:
    """One row per location id with its smallest non-null name (binary order), else null."""
    return locations.groupBy(LOC).agg(F.min(NAME).alias(NAME))


def location_ids(locations: DataFrame) -> DataFrame:
    """Distinct non-null location ids."""
    return locations.select(LOC).where(F.col(LOC).isNotNull()).distinct()


def keep_known(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows of ``facts`` whose location id is in ``locations``; never multiplies rows."""
    return facts.join(location_ids(locations), LOC, "inner")


def enrich_counts(counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach the location name to (location, item) counts, dropping unknown locations."""
    return counts.join(unique_locations(locations), LOC, "inner")


def duplicate_location_ids(locations: DataFrame) -> DataFrame:
    """Location ids on two or more rows: rows, distinct names (null as one) and the name kept."""
    return (
        locations.groupBy(LOC)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.count_distinct(NAME) + F.max(F.col(NAME).isNull().cast("int"))).cast("bigint").alias("name_values"),
            F.min(NAME).alias("kept_name"),
        )
        .where(F.col("row_count") >= 2)
    )


def idle_locations(counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Known locations that no surviving detection has, with their kept name."""
    active = counts.select(LOC).where(F.col(LOC).isNotNull()).distinct()
    return unique_locations(locations).join(active, LOC, "left_anti")


def orphan_detections(deduped: DataFrame, locations: DataFrame) -> DataFrame:
    """Surviving detections whose location is null or unknown, with the reason.

    These plus the survivors at known locations are exactly the survivors.
    """
    return deduped.join(location_ids(locations), LOC, "left_anti").select(
        LOC,
        DET,
        ITEM,
        F.when(F.col(LOC).isNull(), F.lit("null_location")).otherwise(F.lit("unknown_location")).alias("reason"),
    )
