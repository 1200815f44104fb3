"""Per-batch folds of the detection stream over versioned state (``LoadStore``).

Each fold applies one delivery batch at a time, in ascending ``batch_id``
order, and commits it last; a committed batch offered again changes nothing.

Watermark: the watermark of batch b is the largest event time seen in all
batches before b minus a delay; batch 1 has none. A row is late when its
event time is below its batch's watermark. Late rows and rows without an
event time are set aside before deduplication, and a window closes (and is
emitted, once) when the watermark reaches its end. Closed windows never
receive rows again: a kept row's time is at least the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.columns import BATCH, BATCH_SCHEMA, CAM, CNT, DET, ITEM, LOC, RANK, RECEIVED, TS
from sightline.functions.ordering import keep_first
from sightline.functions.timebins import floor_ms
from sightline.operators import locations as L
from sightline.operators import ranking as R
from sightline.plans.incremental import drop_counted
from sightline.streaming.store import LOAD, LoadStore

# Within its first batch, the emitted copy of an id is the smallest by these columns, nulls last.
FIRST_DELIVERY_ORDER: tuple[str, ...] = (LOC, ITEM, TS, CAM, RECEIVED)
WINDOW_START = "window_start"
WINDOW_END = "window_end"


class FirstDeliveries:
    """Emit each detection id once, at its first delivery, with all its columns."""

    def __init__(self, store: LoadStore, order: Sequence[str] = FIRST_DELIVERY_ORDER):
        self.store = store
        self.order = tuple(order)

    def apply(self, batch: int, rows: DataFrame, row_count: int | None = None, max_event_ms: int | None = None) -> bool:
        store = self.store
        if not store.check_order(batch):
            return False
        last = store.last_committed()
        first = keep_first(rows, [DET], self.order)
        if last is not None:
            first = drop_counted(first, store.history("emitted", last).select(DET))
        store.write("emitted", batch, first)
        store.commit(batch)
        return True

    def result(self) -> DataFrame:
        last = self.store.last_committed()
        if last is None:
            return self.store.spark.createDataFrame([], BATCH_SCHEMA)
        return self.store.history("emitted", last)


def window_starts(ts_ms, width_ms: int, slide_ms: int):
    """Array of the starts of every ``width_ms`` window, sliding by ``slide_ms``, that holds ``ts_ms``."""
    if width_ms % slide_ms:
        raise ValueError("the window width must be a multiple of the slide")
    newest = floor_ms(ts_ms, slide_ms)
    return F.array(*[newest - F.lit(k * slide_ms) for k in range(width_ms // slide_ms)])


class WindowedCounts:
    """Counts of first deliveries per (event-time window, location, item) under a watermark.

    State per committed batch: the running maximum event time (stored with the
    commit), the batch's late rows and newly kept deduplicated rows (``rows``,
    split by ``kind``) and the
    window table (``windows``), partitioned into windows that closed in this
    batch and windows still open. With ``locations``, closed windows are also
    ranked and the top ``x`` per (window, known location) is emitted
    (``ranked``).
    """

    def __init__(
        self,
        store: LoadStore,
        width_ms: int = 3_600_000,
        slide_ms: int | None = None,
        delay_ms: int = 600_000,
        locations: DataFrame | None = None,
        x: int = 10,
    ):
        self.store = store
        self.width_ms = int(width_ms)
        self.slide_ms = int(slide_ms or width_ms)
        self.delay_ms = int(delay_ms)
        self.locations = locations
        self.x = x

    def _previous_max(self, last: int | None) -> int | None:
        return None if last is None else self.store.committed_value(last, "max_event_ms")

    def apply(
        self, batch: int, rows: DataFrame, row_count: int | None = None, max_event_ms: int | None = None
    ) -> bool:
        """Apply one batch. ``max_event_ms`` is the batch's largest event time when the
        caller already knows it (otherwise it is computed here)."""
        store = self.store
        if not store.check_order(batch):
            return False
        last = store.last_committed()
        previous_max = self._previous_max(last)
        watermark = None if previous_max is None else previous_max - self.delay_ms

        timed = rows.where(F.col(TS).isNotNull())
        if watermark is None:
            late = timed.where(F.lit(False))
            kept = timed
        else:
            late = timed.where(F.col(TS) < F.lit(watermark))
            kept = timed.where(F.col(TS) >= F.lit(watermark))
        late_rows = late.select(
            BATCH,
            DET,
            LOC,
            ITEM,
            TS,
            F.lit(watermark).cast("bigint").alias("watermark_ms"),
            (F.lit(watermark).cast("bigint") - F.col(TS)).alias("lateness_ms"),
        )
        first = keep_first(kept.select(LOC, DET, ITEM, TS), [DET], (LOC, ITEM, TS))
        if last is not None:
            first = drop_counted(first, store.seen_ids(last))
        # Late rows and newly kept rows leave in one job, split into two folders.
        both = late_rows.withColumn("kind", F.lit("late")).unionByName(
            first.select(
                F.lit(batch).cast("bigint").alias(BATCH),
                DET,
                LOC,
                ITEM,
                TS,
                F.lit(None).cast("bigint").alias("watermark_ms"),
                F.lit(None).cast("bigint").alias("lateness_ms"),
                F.lit("seen").alias("kind"),
            )
        )
        store.write_partitioned("rows", batch, both, "kind")

        batch_max = max_event_ms if row_count is not None else rows.agg(F.max(TS)).first()[0]
        candidates = [v for v in (previous_max, batch_max) if v is not None]
        new_max = max(candidates) if candidates else None
        new_watermark = None if new_max is None else new_max - self.delay_ms

        starts = window_starts(F.col(TS), self.width_ms, self.slide_ms)
        delta = (
            store.read_rows(batch, "seen")
            .select(LOC, ITEM, F.explode(starts).alias("_start"))
            .groupBy("_start", LOC, ITEM)
            .agg(F.count(F.lit(1)).alias(CNT))
        )
        if last is not None:
            still_open = store.read_windows(last, closed=False)
            delta = (
                still_open.select("_start", LOC, ITEM, CNT)
                .unionByName(delta)
                .groupBy("_start", LOC, ITEM)
                .agg(F.sum(CNT).cast("bigint").alias(CNT))
            )
        closes = (
            F.lit(False)
            if new_watermark is None
            else (F.col("_start") + F.lit(self.width_ms)) <= F.lit(new_watermark)
        )
        store.write_partitioned("windows", batch, delta.withColumn("closed", closes), "closed")
        if self.locations is not None:
            store.write("ranked", batch, self._rank(store.read_windows(batch, closed=True)))
        store.commit(batch, {"max_event_ms": new_max})
        return True

    @property
    def spark(self):
        return self.store.spark

    def _rank(self, windows: DataFrame) -> DataFrame:
        known = L.keep_known(windows.select("_start", LOC, ITEM, CNT), self.locations)
        ranked = R.rank_items(known, ("_start", LOC), limit=self.x)
        return ranked.select(
            F.timestamp_millis("_start").alias(WINDOW_START), LOC, F.col(R.RANK_NO).cast("string").alias(RANK), ITEM
        )

    def counts(self) -> DataFrame:
        """Final counts with every window closed: all windows closed on the way plus the last open ones."""
        last = self.store.last_committed()
        windows = self.store.history_with_load("windows", last).where(
            F.col("closed") | (F.col(LOAD) == F.lit(last))
        )
        return windows.select(
            F.timestamp_millis("_start").alias(WINDOW_START),
            F.timestamp_millis(F.col("_start") + F.lit(self.width_ms)).alias(WINDOW_END),
            LOC,
            ITEM,
            CNT,
        )

    def late_rows(self) -> DataFrame:
        last = self.store.last_committed()
        rows = self.store.history_with_load("rows", last).where(F.col("kind") == F.lit("late"))
        return rows.select(BATCH, DET, LOC, ITEM, TS, "watermark_ms", "lateness_ms")

    def rankings(self, stream_ended: bool = False) -> DataFrame:
        """Rankings of closed windows; with ``stream_ended``, windows still open close now."""
        last = self.store.last_committed()
        if last is None:
            return self._rank(self.store.history_with_load("windows", None))
        emitted = self.store.history("ranked", last)
        if stream_ended:
            emitted = emitted.unionByName(self._rank(self.store.read_windows(last, closed=False)))
        return emitted
