"""Secrets in whole texts, with the parts of a credential linked to each other.

Three kinds of spans are always reported: values assigned to a name like
``password``, access identifiers, and long hexadecimal runs. Other parts of a
credential look like ordinary text when they stand alone: a 40-character key
without a name, or the address of a service. These weak candidates are joined by
interval with the strong ones. A key is reported if an access identifier lies in
its scope, and an address if both an identifier and a secret value do. The scope of
a span is the text up to ``REACH`` characters before and after it.

A text is scanned by one task in one pass, and the join runs over its sorted spans,
so there is no shuffle. Defined cases: a null text counts as empty and has no
spans; spans of different kinds may overlap, since each kind is searched for by
itself; repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import table

REACH = 300
# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# An equals sign may stand before a key, as in NAME=key, but not after it.
KEY = re.compile(r"(?<![A-Za-z0-9/+])(?=[A-Za-z0-9/+]*[0-9])(?=[A-Za-z0-9/+]*[A-Z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
ENDPOINT = re.compile(r"https?://[^\s\"'<>]+")

Span = tuple[str, int, int]


def near(spans: list[Span], others: list[Span], reach: int = REACH) -> list[bool]:
    """For each span, whether one of ``others`` overlaps its scope; both lists are in order and free of overlaps."""
    if not others:
        return [False] * len(spans)
    starts, ends = np.array([x[1] for x in others]), np.array([x[2] for x in others])
    # Among spans that end after the scope begins, the first must start before the scope ends.
    first = np.searchsorted(ends, [x[1] - reach for x in spans], side="right")
    return [bool(i < len(others) and starts[i] < x[2] + reach) for i, x in zip(first, spans, strict=True)]


def find_spans(text: str) -> list[Span]:
    """All reported spans as (kind, start, end), by start and then kind; positions count code points."""
    assign: list[Span] = []
    if ":" in text or "=" in text:
        assign = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    access: list[Span] = [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans = [*assign, *access, *(("hex", *m.span()) for m in HEX.finditer(text))]
    if access:
        keys: list[Span] = [("key", *m.span()) for m in KEY.finditer(text)]
        keys = [x for x, linked in zip(keys, near(keys, access), strict=True) if linked]
        places: list[Span] = [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
        by_access, by_assign, by_key = near(places, access), near(places, assign), near(places, keys)
        spans += keys
        spans += [x for x, a, b, c in zip(places, by_access, by_assign, by_key, strict=True) if a and (b or c)]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def scan(docs: DataFrame) -> DataFrame:
    """Per row: doc_id and its spans (kind, start, end)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_spans(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the three strong kinds, a digest of their spans, and all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return scan(table(spark, folder, "documents")).select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(of(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
