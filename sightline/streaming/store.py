"""Versioned state tables for jobs that fold delivery batches into stored results.

Layout under one root folder (on the shared file system)::

    <root>/<table>/load=<n>/    the table as of load n (or the part load n added)
    <root>/commits/load=<n>/    written last; load n is committed once it exists

A load is applied at most once: a committed load is skipped when offered
again, and a load whose run stopped before its commit marker is recomputed
from the previous committed state, overwriting its own partial folders.
Readers only ever see committed loads, so a restart after a stop resumes after
the last committed load with the same final result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import BATCH, CNT, DET, ITEM, LOC, TS
from sightline.functions.ordering import asc_nulls_last, keep_first
from sightline.session import spread_rows

LOAD = "load"


class LoadStore:
    """State tables under ``root``; the commit log is read once, then tracked in memory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: list[int] | None = None
        self._values: dict[int, dict[str, int | None]] = {}

    def path(self, table: str, load: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if load is None else f"{base}/{LOAD}={int(load)}"

    def committed(self) -> list[int]:
        """Committed load numbers, ascending (one tiny row per load)."""
        if self._committed is None:
            try:
                marks = self.spark.read.parquet(self.path("commits"))
                self._committed = sorted(int(r[0]) for r in marks.select(LOAD).distinct().collect())
            except AnalysisException:
                self._committed = []
        return list(self._committed)

    def last_committed(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def write(self, table: str, load: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table, load))

    def read(self, table: str, load: int) -> DataFrame:
        return self.spark.read.parquet(self.path(table, load))

    def write_partitioned(self, table: str, load: int, df: DataFrame, column: str) -> None:
        """Write the load's folder split by ``column``, so readers prune to one side."""
        df.write.mode("overwrite").partitionBy(column).parquet(self.path(table, load))

    ROWS_SCHEMA = (
        f"{BATCH} bigint, {DET} bigint, {LOC} bigint, {ITEM} string, {TS} bigint, "
        "watermark_ms bigint, lateness_ms bigint, kind string"
    )
    WINDOWS_SCHEMA = f"_start bigint, {LOC} bigint, {ITEM} string, {CNT} bigint, closed boolean"
    SCHEMAS = {"rows": ROWS_SCHEMA, "windows": WINDOWS_SCHEMA}

    def read_rows(self, load: int, kind: str) -> DataFrame:
        """One side (``late`` or ``seen``) of a load's row table; empty when the load had none."""
        df = self.spark.read.schema(self.ROWS_SCHEMA).parquet(self.path("rows", load))
        return df.where(F.col("kind") == F.lit(kind)).drop("kind")

    def seen_ids(self, upto: int) -> DataFrame:
        """Ids of every row kept (``seen``) in committed loads up to ``upto``."""
        rows = self.history_with_load("rows", upto)
        return rows.where(F.col("kind") == F.lit("seen")).select(DET)

    def read_windows(self, load: int, closed: bool) -> DataFrame:
        """Window rows of ``load`` that closed in it (``closed``) or are still open.

        Read with a declared schema, so a load whose window table is empty
        still reads as an empty table.
        """
        df = self.spark.read.schema(self.WINDOWS_SCHEMA).parquet(self.path("windows", load))
        return df.where(F.col("closed") == F.lit(bool(closed))).drop("closed")

    def history(self, table: str, upto: int) -> DataFrame:
        """Union of the table's committed load folders up to ``upto``, without the load column.

        A filter on the partition column, so folders of later or uncommitted
        loads are pruned before any file is opened.
        """
        df = self.spark.read.parquet(self.path(table))
        return df.where(F.col(LOAD) <= F.lit(int(upto))).drop(LOAD)

    def history_with_load(self, table: str, upto: int | None) -> DataFrame:
        """The same with the load column, for tables with a declared schema; empty before the first load.

        The declared schema also holds where the first loads wrote no rows and so no files.
        """
        schema = f"{self.SCHEMAS[table]}, {LOAD} int"
        if upto is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table)).where(F.col(LOAD) <= F.lit(int(upto)))

    def commit(self, load: int, values: dict[str, int | None] | None = None) -> None:
        """Mark ``load`` committed, storing small per-load ``values`` (bigint) in the marker."""
        extra = [F.lit(v).cast("bigint").alias(k) for k, v in (values or {}).items()]
        marker = self.spark.range(1).select(F.lit(True).alias("committed"), *extra)
        marker.write.mode("overwrite").parquet(self.path("commits", load))
        self._committed = sorted({*self.committed(), int(load)})
        self._values[int(load)] = dict(values or {})

    def committed_value(self, load: int, name: str) -> int | None:
        """A value stored with the commit of ``load`` (read from the marker after a restart)."""
        if int(load) not in self._values:
            row = self.read("commits", load).first()
            self._values[int(load)] = {k: row[k] for k in row.asDict() if k != "committed"}
        value = self._values[int(load)].get(name)
        return None if value is None else int(value)

    def check_order(self, load: int) -> bool:
        """True when ``load`` is still to apply; False when already committed.

        Loads must arrive in ascending order: a load below the last committed
        one that was never applied would change earlier results, so it raises.
        """
        done = self.committed()
        if load in done:
            return False
        if done and load < done[-1]:
            raise ValueError(f"load {load} arrives after load {done[-1]} was committed")
        return True

    def waiting(self, loads: Iterable[tuple]) -> dict[int, DataFrame]:
        """The rows of each of ``loads`` that is still to apply; they must come in ascending order."""
        found: dict[int, DataFrame] = {}
        for load, rows, *_ in loads:
            if not self.check_order(load) or load in found:
                continue
            if found and load < max(found):
                raise ValueError(f"load {load} arrives after load {max(found)}")
            found[load] = rows
        return found


def first_held(loads: dict[int, DataFrame], columns: Iterable[str], order: Iterable[str]) -> DataFrame:
    """One row per detection id of all ``loads``, with the earliest ``load`` that holds it.

    Within that load, it is the row with the smallest ``order`` tuple, nulls last. However many
    loads there are, each id is shuffled once, to tasks of a bounded number of rows. Rows without an
    id, of which there can be very many, are one detection and never meet in a task.
    """
    rows = None
    for load, part in loads.items():
        part = part.select(*columns, F.lit(load).cast("int").alias(LOAD))
        rows = part if rows is None else rows.union(part)
    order = (LOAD, *order)
    named = spread_rows(rows.where(F.col(DET).isNotNull()), rows.count(), DET)
    unnamed = rows.where(F.col(DET).isNull()).orderBy(*asc_nulls_last(order)).limit(1)
    return keep_first(named, [DET], order).union(unnamed)
