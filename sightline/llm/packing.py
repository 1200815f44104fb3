"""Pack documents into training sequences of a fixed length: concatenate and cut.

The first pass tokenizes every text once and writes the ids, each document with
its start among the tokens of its own partition. Prefix sums over the partitions'
totals (one row per partition) turn those starts into positions in one stream of
all tokens. The second pass cuts the stream into windows of ``length``: a
document that crosses a window's end gives one piece per window. Only the last
sequence can be shorter than ``length``; no other has any padding.

Defined cases: a null or empty text is the end token alone; repeated rows are
packed as often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.staging import staged, table
from sightline.llm.tokens import batch_tokenizer

SEQUENCE_LENGTH = 2048
END_ID = 1
# Texts encoded together; a worker needs about ten times this memory.
TEXT_BYTES = 16_000_000


def tokenized(docs: DataFrame, ranks: str, end_id: int = END_ID) -> DataFrame:
    """Every document's ids with the end id, and its place among the tokens of its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        tokens = batch_tokenizer(ranks)
        width = tokens.dtype.itemsize
        for batch in batches:
            low, before = 0, np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            while low < batch.num_rows:
                done = before[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(before, done + TEXT_BYTES, side="right")))
                ids, sizes = tokens.encode(batch.column(1).slice(low, high - low), end_id)
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.append(0, ends * width).astype(np.int32))
                columns = [
                    pa.array(np.full(high - low, part, dtype=np.int32)),
                    pa.array(at + ends - sizes),
                    batch.column(0).slice(low, high - low),
                    pa.array(sizes),
                    pa.array(np.full(high - low, width, dtype=np.int32)),
                    pa.Array.from_buffers(pa.binary(), high - low, [None, offsets, pa.py_buffer(ids)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "part_start", "doc_id", "doc_tokens", "id_bytes", "ids"])
                low, at = high, at + int(ends[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"part int, part_start long, doc_id {id_type}, doc_tokens long, id_bytes int, ids binary"
    )


def pack(docs: DataFrame, ranks: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence, with the ids.

    ``ranks`` is the content of a file with a token and its id on each line. ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit integers.
    """
    tokens = staged(tokenized(docs, ranks, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition of the scan, whatever the size of the documents.
    bases = totals.select("part", F.coalesce(before, F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, at, size, width, ids in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                values = np.frombuffer(ids, dtype=f"<u{width}").astype("<u4")
                start = 0
                while start < size:
                    sequence, offset = divmod(at + start, length)
                    n = min(length - offset, size - start)
                    rows.append((doc_id, start, n, values[start : start + n].tobytes(), size, sequence, offset))
                    start += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds],
                names=names,
            )

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    placed = tokens.join(F.broadcast(bases), "part").select(
        F.col("doc_id").cast("long"), F.col("base") + F.col("part_start"), "doc_tokens", "id_bytes", "ids"
    )
    return placed.mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The tokenizer file's content, read once where the job starts and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, each piece with a checksum of its ids."""
    pieces = pack(table(spark, folder, "documents"), read_ranks(tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
