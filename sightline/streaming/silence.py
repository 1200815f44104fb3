"""Cameras that stop reporting: an alert comes from rows that are absent, so state is kept per camera.

A camera reports in a batch if any row of the batch names it, and is watched from its
first report on. Each batch takes one pass over the cameras: the batch's reports are
joined with the last report of every camera, and the batches in between are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.columns import CAM
from sightline.streaming.store import LOAD, LoadStore

SILENT_BATCHES = 6


class SilentCameras:
    """Folds one batch at a time into the last report of each camera.

    Each batch writes ``cameras``, split by ``kind``: ``state`` is every camera with its last report
    (the batch, and its place in the order of batches); ``alert`` is the cameras that have now been silent
    for ``silent`` batches; ``back`` is those that report again after at least as many.
    """

    SCHEMA = f"{CAM} bigint, last_batch_id bigint, place bigint, silent_batches bigint, {LOAD} int, kind string"

    def __init__(self, store: LoadStore, silent: int = SILENT_BATCHES):
        if silent < 1:
            raise ValueError("a camera can only be silent for at least one batch")
        self.store = store
        self.silent = int(silent)

    def _read(self, kind: str) -> DataFrame:
        """Rows of one kind from all committed batches."""
        rows = self.store.spark.read.schema(self.SCHEMA).parquet(self.store.path("cameras"))
        return rows.where((F.col(LOAD) <= self.store.last_committed()) & (F.col("kind") == kind)).drop("kind")

    def _state(self) -> DataFrame:
        last = self.store.last_committed()
        if last is None:
            return self.store.spark.createDataFrame([], self.SCHEMA).drop("kind")
        return self._read("state").where(F.col(LOAD) == last)

    def apply(self, batch: int, rows: DataFrame, row_count: int | None = None, max_event_ms: int | None = None) -> bool:
        """Apply one batch; returns False, and changes nothing, if it was committed before."""
        if not self.store.check_order(batch):
            return False
        place = F.lit(len(self.store.committed()) + 1).cast("bigint")
        reports = rows.where(F.col(CAM).isNotNull()).select(CAM).distinct().withColumn("now", F.lit(True))
        both = self._state().select(CAM, "last_batch_id", "place").join(reports, CAM, "full_outer")
        reported = F.col("now").isNotNull()
        # Batches without a report, this one included if it has none.
        missed = place - F.col("place") - reported.cast("bigint")
        this = F.struct(F.lit(batch).cast("bigint").alias("last_batch_id"), place.alias("place"))
        before = F.struct("last_batch_id", "place")
        state = F.struct(F.lit("state").alias("kind"), F.when(reported, this).otherwise(before).alias("last"))
        event = F.when(reported & (missed >= self.silent), "back").when(~reported & (missed == self.silent), "alert")
        found = both.select(CAM, missed.alias("silent_batches"), F.inline(F.array(state, F.struct(event.alias("kind"), before.alias("last")))))
        found = found.where("kind IS NOT NULL").select(CAM, "last.*", "silent_batches", "kind")
        self.store.write_partitioned("cameras", batch, found, "kind")
        self.store.commit(batch)
        return True

    def alerts(self) -> DataFrame:
        """The alerts raised so far: the camera, its last report and the batch that raised the alert."""
        found = self._read("alert") if self.store.committed() else self._state()
        return found.select(CAM, "last_batch_id", F.col(LOAD).cast("bigint").alias("alert_batch_id"))

    def runs(self) -> DataFrame:
        """Every unbroken run of silent batches that was long enough for an alert; open ones have no next report."""
        if not self.store.committed():
            return self._state().select(CAM, "last_batch_id", F.lit(None).cast("bigint").alias("next_batch_id"), "silent_batches")
        ended = self._read("back").select(CAM, "last_batch_id", F.col(LOAD).cast("bigint").alias("next_batch_id"), "silent_batches")
        since = F.lit(len(self.store.committed())) - F.col("place")
        still = self._state().where(since >= self.silent)
        return ended.union(still.select(CAM, "last_batch_id", F.lit(None).cast("bigint"), since.cast("bigint")))
