"""Bounded training samples and the rows that are kept back from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for one row in five, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def labelled_ids(rows: DataFrame, label: str, most: int) -> DataFrame:
    """picked_id and picked_label of at most ``most`` rows of each label, those with the smallest hash of doc_id.

    Rows are first counted per label. About twice as many as wanted lie below a limit for the hash,
    and only those are put in order, so no task gets all rows of a frequent label.
    """
    labelled = rows.filter(F.col(label).isNotNull()).select(F.col("doc_id").alias("picked_id"), F.col(label).alias("picked_label"))
    place = F.xxhash64("picked_id")
    sizes = labelled.groupBy("picked_label").agg(F.count("*").alias("size"))
    # One row per label, fewer than the sample itself; without the hint Spark may deal all rows by label first.
    low = labelled.join(F.broadcast(sizes), "picked_label").filter((place / F.lit(2.0**64) + 0.5) * F.col("size") <= 2 * most + 100)
    ranked = low.withColumn("rank", F.row_number().over(Window.partitionBy("picked_label").orderBy(place, "picked_id")))
    return ranked.filter(F.col("rank") <= most).select("picked_id", "picked_label")
