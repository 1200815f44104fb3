"""The detection batch feed as a Structured Streaming source.

A delivery batch can have any number of files. They lie in
``<feed>/batches/batch_id=<n>/``, and once all are there, a marker file with the
batch's number appears in ``<feed>/ready/``. The stream reads the markers, one per
trigger, and each trigger takes the whole folder of its batch. A batch without a
marker isn't complete and isn't read.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import BATCH, BATCH_SCHEMA, TS
from sightline.sources.parquet import read_declared


def publish_batch(spark: SparkSession, feed: str, batch: int) -> None:
    """Mark a batch as complete; a batch can be published once."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{feed}/ready/{batch:012d}")
    marker = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    marker.write(bytearray(str(batch), "ascii"))
    marker.close()
    time.sleep(0.002)  # markers are read in the order of their times, which count milliseconds


def land_batches(batches: DataFrame, feed: str) -> None:
    """Add batches to a feed: their rows in one parallel write, then their markers in order."""
    spark = batches.sparkSession
    batches.write.mode("append").partitionBy(BATCH).parquet(f"{feed}/batches")
    for batch in sorted(int(r[0]) for r in batches.select(BATCH).distinct().collect()):
        publish_batch(spark, feed, batch)


def read_batch(spark: SparkSession, feed: str, batch: int) -> DataFrame:
    """All rows of one complete batch."""
    path = f"{feed}/batches/{BATCH}={batch}"
    return read_declared(spark, path, BATCH_SCHEMA, "detection batch", f"{feed}/batches")


def read_ready_batches(spark: SparkSession, feed: str) -> DataFrame:
    """The numbers of complete batches as a stream, one per trigger."""
    return spark.readStream.option("maxFilesPerTrigger", 1).text(f"{feed}/ready")


def by_batch(
    feed: str, apply: Callable[[int, DataFrame, int, int | None], object]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that applies ``apply(batch_id, rows, row_count, max_event_ms)`` to each batch."""

    def handle(ready: DataFrame, epoch_id: int) -> None:
        for batch in sorted(int(r[0]) for r in ready.collect()):
            rows = read_batch(ready.sparkSession, feed, batch).persist()
            try:
                count, latest = rows.agg(F.count(F.lit(1)), F.max(TS)).first()
                apply(batch, rows, count, latest)
            finally:
                rows.unpersist()

    return handle


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, one trigger after another, then stop.

    The checkpoint records which markers each micro-batch read and which ones
    were committed, so a restart replays at most the last uncommitted
    micro-batch; the handler skips batches it has already committed.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
