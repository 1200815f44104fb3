"""The ids of all detections stored so far, kept so that a load reads only the part it needs.

Ids lie in hash buckets, one folder each. A load looks only into the buckets that its own
ids fall in, so a small load opens few files however long the history is. Within
those, Spark joins by broadcast or by shuffle, as the sizes ask for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.columns import DET
from sightline.streaming.store import LOAD, LoadStore

BUCKET = "bucket"


class IdHistory:
    """Ids of committed loads under ``store``; the bucket count is fixed for the life of a store."""

    def __init__(self, store: LoadStore, buckets: int = 16, table: str = "ids"):
        self.store = store
        self.buckets = int(buckets)
        self.table = table

    def _bucket(self) -> Column:
        """The bucket of an id; the null id has one too."""
        return F.pmod(F.xxhash64(DET), F.lit(self.buckets)).cast("int")

    def add(self, load: int, rows: DataFrame) -> None:
        """Store the ids of ``rows`` as part of ``load``; they count once the load is committed."""
        ids = rows.select(DET, self._bucket().alias(BUCKET)).hint("rebalance", BUCKET)
        self.store.write_partitioned(self.table, load, ids, BUCKET)

    def like(self, rows: DataFrame) -> DataFrame:
        """The stored ids in the buckets of ``rows``. At most one number per bucket comes to the driver."""
        spark, last = self.store.spark, self.store.last_committed()
        schema = f"{DET} bigint, {LOAD} int, {BUCKET} int"
        if last is None:
            return spark.createDataFrame([], schema).select(DET)
        own = [r[0] for r in rows.select(self._bucket()).distinct().collect()]
        ids = spark.read.schema(schema).parquet(self.store.path(self.table))
        return ids.where((F.col(LOAD) <= last) & F.col(BUCKET).isin(own)).select(DET)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """``rows`` whose id no committed load holds; a null id matches a stored null id."""
        seen = self.like(rows).select(F.col(DET).alias("_seen"))
        return rows.join(seen, rows[DET].eqNullSafe(seen["_seen"]), "left_anti")
