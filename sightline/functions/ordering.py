"""Deterministic orderings: survivor choice and ranks.

Spark sorts nulls first in ascending order; every ordering here spells out
``nulls last`` so that a rerun, a retried task or another engine gives the same
survivor and the same tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.columns import CNT, ITEM


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple, nulls last.

    Rows with a null key form one group, as in SQL ``GROUP BY``. Planned as a
    sort-based window with a row limit of one, which Spark splits into a
    map-side limit before the shuffle and a final one after it, so repeated
    keys (including the null key) are collapsed before they are shuffled.
    """
    w = Window.partitionBy(*key).orderBy(*asc_nulls_last(order))
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def count_order(count: str = CNT, tie: str = ITEM) -> list[Column]:
    """Count descending, then the tie-break column ascending with nulls last."""
    return [F.col(count).desc(), F.col(tie).asc_nulls_last()]


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str,
    limit: int | None = None,
) -> DataFrame:
    """Number rows 1..n within each group in ``order``; keep numbers up to ``limit``.

    The limit is a comparison of the row number with a literal, which Spark
    plans as a ``WindowGroupLimit`` on both sides of the shuffle: each map task
    ships at most ``limit`` rows per group, so a hot group cannot flood one
    reducer. A limit of zero or less keeps nothing.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    numbered = df.withColumn(name, F.row_number().over(w).cast("bigint"))
    if limit is None:
        return numbered
    if limit <= 0:
        return numbered.where(F.lit(False))
    return numbered.where(F.col(name) <= F.lit(int(limit)))
