"""Ranking: number items within a group by count and keep the top X.

Ranks are list positions (``row_number``): no gaps and no shared ranks. Ties
in count are broken by the item name ascending with nulls last, so the result
is the same in every run. Cut-offs compare the integer rank with a literal,
which Spark plans as a ``WindowGroupLimit`` before and after the shuffle; the
rank becomes a decimal string only for output, after the cut.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.columns import CAM, CNT, ITEM, LOC, NAME, RANK
from sightline.functions.hashing import salt_bucket
from sightline.functions.ordering import count_order, number_rows

RANK_NO = "rank_no"



def rank_items(counts: DataFrame, group: tuple[str, ...] = (LOC,), limit: int | None = None) -> DataFrame:
    """Add ``rank_no`` (bigint): 1.. per group by count descending, then item name, nulls last."""
    return number_rows(counts, list(group), count_order(CNT, ITEM), RANK_NO, limit)


def as_result(ranked: DataFrame, group: tuple[str, ...] = (LOC,)) -> DataFrame:
    """Shape ranked rows as (group..., item_rank, item_name) with the rank as a decimal string."""
    return ranked.select(*group, F.col(RANK_NO).cast("string").alias(RANK), ITEM)


def top_x_items(counts: DataFrame, x: int = 10, group: tuple[str, ...] = (LOC,)) -> DataFrame:
    """The ``x`` items with the highest counts per group, as result rows."""
    return as_result(rank_items(counts, group, limit=x), group)


def add_salt(counts: DataFrame, buckets: int = 10) -> DataFrame:
    """Tag each (location, item) count with a salt bucket that depends on the item only."""
    return counts.withColumn("salt", salt_bucket(F.col(ITEM), buckets))


def salted_candidates(salted: DataFrame, x: int = 10) -> DataFrame:
    """First phase of the skew-safe ranking: the local top ``x`` of each (location, salt).

    An item lives in exactly one bucket of its location, and its count is
    already complete there, so every item of the location's top ``x`` survives
    this phase. The shuffle key (location, salt) spreads a hot location over
    as many tasks as there are buckets.
    """
    return number_rows(salted, [LOC, "salt"], count_order(CNT, ITEM), "_local", x).drop("_local")


def top_x_items_salted(counts: DataFrame, x: int = 10, buckets: int = 10) -> DataFrame:
    """Top ``x`` per location in two phases over salt buckets; equal to ``top_x_items``.

    Counts must be complete per (location, item) before this runs: summing
    partial counts after pruning would drop parts of a sum.
    """
    candidates = salted_candidates(add_salt(counts, buckets), x)
    return top_x_items(candidates.drop("salt"), x)


def cutoff_ties(ranked: DataFrame, x: int = 10) -> DataFrame:
    """Locations whose items tie in count across the rank ``x`` / ``x + 1`` boundary.

    Works within the window partitioning of the ranking (by location), so it
    adds no shuffle after ``rank_items``.
    """
    if x < 1:
        raise ValueError("x must be at least 1")
    by_location = Window.partitionBy(LOC)

    def at(rank: int):
        return F.max(F.when(F.col(RANK_NO) == rank, F.col(CNT))).over(by_location)

    marked = ranked.withColumn("_at_x", at(x)).withColumn("_after_x", at(x + 1))
    tied = marked.where((F.col("_at_x") == F.col("_after_x")) & (F.col(CNT) == F.col("_at_x")))
    return tied.groupBy(LOC).agg(
        F.max("_at_x").alias("tied_count"),
        F.count(F.lit(1)).alias("tied_items"),
        F.sum((F.col(RANK_NO) <= x).cast("bigint")).alias("tied_inside"),
    )


def top_groups(df: DataFrame, order: list, x: int, rank_name: str) -> DataFrame:
    """Global top ``x`` rows by ``order`` with a 1..x rank column.

    A top-k, not a global sort: every task keeps its best ``x`` rows and one
    task merges at most ``x`` rows per task; the rank is then numbered over
    those ``x`` rows only.
    """
    if x <= 0:
        return df.where(F.lit(False)).withColumn(rank_name, F.lit(None).cast("bigint"))
    best = df.orderBy(*order).limit(int(x))
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def busiest_locations(known_counts: DataFrame, locations: DataFrame, x: int = 10) -> DataFrame:
    """The ``x`` known locations with the most surviving detections, with their names.

    Only the ``x`` winners are named: the location table is semi-joined to
    their ids before names are collapsed per id.
    """
    per_location = known_counts.groupBy(LOC).agg(F.sum(CNT).cast("bigint").alias("detection_count"))
    best = top_groups(per_location, [F.col("detection_count").desc(), F.col(LOC).asc()], x, "location_rank")
    ids = best.select(LOC)
    named = locations.join(ids, LOC, "left_semi").groupBy(LOC).agg(F.min(NAME).alias(NAME))
    return best.join(named, LOC, "left").select("location_rank", LOC, NAME, "detection_count")


def global_top_items(known_counts: DataFrame, x: int = 10) -> DataFrame:
    """The ``x`` items with the highest totals over all known locations."""
    totals = known_counts.groupBy(ITEM).agg(F.sum(CNT).cast("bigint").alias(CNT))
    best = top_groups(totals, count_order(CNT, ITEM), x, RANK)
    return best.select(RANK, ITEM, CNT)


def top_locations_per_item(known_counts: DataFrame, x: int = 10) -> DataFrame:
    """For each item, the ``x`` known locations where it was counted most often."""
    ranked = number_rows(
        known_counts, [ITEM], [F.col(CNT).desc(), F.col(LOC).asc()], "location_rank", x
    )
    return ranked.select(ITEM, "location_rank", LOC, CNT)


def camera_item_counts(deduped_with_camera: DataFrame) -> DataFrame:
    """Surviving detections per (camera, item)."""
    return deduped_with_camera.groupBy(CAM, ITEM).agg(F.count(F.lit(1)).alias(CNT))


def top_x_enriched(counts: DataFrame, locations_named: DataFrame, x: int = 10) -> DataFrame:
    """Top ``x`` rows with the location name and each item's count, for reports."""
    ranked = rank_items(counts, (LOC,), limit=x)
    return ranked.join(locations_named, LOC, "inner").select(
        LOC, NAME, F.col(RANK_NO).cast("string").alias(RANK), ITEM, CNT
    )


def listed_items(error: float) -> int:
    """How many items a summary must be able to list for counts within ``error`` of all its rows.

    A summary with m slots, three quarters of them in use, overstates a count by at most 3.5 / m of its rows. It
    leaves out items below twice that, so it gets the slots for half the error.
    """
    if error <= 0:
        raise ValueError("the error must be above zero")
    return math.ceil(0.75 * 3.5 / (error / 2))


def item_summaries(deduped: DataFrame, error: float = 0.001, group: tuple[str, ...] = (LOC,)) -> DataFrame:
    """Per group a ``summary`` of its most frequent items, whose size depends on ``error`` only.

    However many different items a group has, a task holds one summary of it, and those are what
    is shuffled. Summaries can be stored, for example one for each day, and merged later.
    """
    return deduped.groupBy(*group).agg(F.expr(f"approx_top_k_accumulate({ITEM}, {listed_items(error)})").alias("summary"))


def merge_summaries(summaries: DataFrame, group: tuple[str, ...] = (LOC,)) -> DataFrame:
    """One summary per group from several of equal ``error``, as if it had been made from all their rows."""
    return summaries.groupBy(*group).agg(F.expr("approx_top_k_combine(summary)").alias("summary"))


def approx_top_items(summaries: DataFrame, x: int = 10, error: float = 0.001, group: tuple[str, ...] = (LOC,)) -> DataFrame:
    """The ``x`` items with the highest counts in each summary made for ``error``, ranked as by ``rank_items``.

    With n rows in the group, a count is at most ``error * n`` too high and never too low. An item can
    only be missing, or be there wrongly, if its count is within ``error * n`` of the x-th largest.
    """
    # All listed items are read, so that ties are broken by name.
    listed = F.expr(f"approx_top_k_estimate(summary, {listed_items(error)})")
    return rank_items(summaries.select(*group, F.inline(listed).alias(ITEM, CNT)), group, limit=x)
