"""Items that suddenly appear much more often at a location than in the batches before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.columns import BATCH, CNT, DET, ITEM, LOC
from sightline.functions.ordering import keep_first
from sightline.operators.counts import item_counts
from sightline.operators.dedup import SURVIVOR_ORDER
from sightline.operators.locations import keep_known
from sightline.streaming.ids import IdHistory
from sightline.streaming.store import LOAD, LoadStore

PRECEDING = 6
FACTOR = 2
LEAST = 5


class ItemSurges:
    """Folds one batch at a time into counts per known location and item, and stores the surges it finds.

    A detection id counts once, in the earliest batch that holds it. An item surges if its count is at
    least ``least`` and at least ``factor`` times its mean over the ``preceding`` batches
    before, in which it may be missing. The first ``preceding`` batches raise nothing. A batch reads
    the counts of those batches only, not the whole history.
    """

    COUNTS = f"{LOC} bigint, {ITEM} string, {CNT} bigint"
    SURGES = f"{COUNTS}, expected_count double"

    def __init__(self, store: LoadStore, locations: DataFrame, preceding: int = PRECEDING, factor: float = FACTOR, least: int = LEAST):
        if preceding < 1:
            raise ValueError("a surge is measured against at least one batch")
        self.store = store
        self.ids = IdHistory(store)
        self.locations = locations
        self.preceding = int(preceding)
        self.factor = factor
        self.least = least

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.store.spark.read.schema(f"{schema}, {LOAD} int").parquet(self.store.path(table))

    def apply(self, batch: int, rows: DataFrame, row_count: int | None = None, max_event_ms: int | None = None) -> bool:
        """Apply one batch; returns False, and changes nothing, if it was committed before."""
        if not self.store.check_order(batch):
            return False
        new = self.ids.unseen(keep_first(rows.select(LOC, DET, ITEM), [DET], SURVIVOR_ORDER)).persist()
        try:
            self.store.write("counts", batch, keep_known(item_counts(new), self.locations).select(LOC, ITEM, CNT))
            self.ids.add(batch, new)
        finally:
            new.unpersist()
        self.store.write("surges", batch, self._surges(batch))
        self.store.commit(batch)
        return True

    def _surges(self, batch: int) -> DataFrame:
        before = self.store.committed()[-self.preceding :]
        counts = self._read("counts", self.COUNTS).where(F.col(LOAD).isin([*before, batch]))
        now = F.col(LOAD) == batch
        both = counts.groupBy(LOC, ITEM).agg(
            F.sum(F.when(now, F.col(CNT))).alias(CNT), F.coalesce(F.sum(F.when(~now, F.col(CNT))), F.lit(0)).alias("earlier")
        )
        surge = (F.col(CNT) >= self.least) & (F.col(CNT) * self.preceding >= F.col("earlier") * self.factor)
        found = both.where(surge & F.lit(len(before) == self.preceding))
        return found.select(LOC, ITEM, CNT, (F.col("earlier") / self.preceding).alias("expected_count"))

    def surges(self) -> DataFrame:
        """All surges of the committed batches."""
        last = self.store.last_committed()
        if last is None:
            found = self.store.spark.createDataFrame([], f"{self.SURGES}, {LOAD} int")
        else:
            found = self._read("surges", self.SURGES).where(F.col(LOAD) <= last)
        return found.select(F.col(LOAD).cast("bigint").alias(BATCH), LOC, ITEM, CNT, "expected_count")
