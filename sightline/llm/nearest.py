"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: several learned rotations, each fitted so that the signs
of the rotated vectors lose as little as possible. A code is split into substrings of
eight bits, and each substring has an index from its value to the rows near it. Two
codes within a Hamming radius agree, up to a part of the radius, in at least one
substring, so probing every index finds all of them. These candidates are ranked by
their exact inner products in double precision.

The rotations and the radius are fitted on a bounded sample of at most ``SAMPLE``
vectors; the radius covers 98 % of the sample's own nearest neighbours. Every row is
indexed. Queries and rows are dealt into blocks of bounded size, and each pair of
blocks is one task with its own index. A task where fewer than k codes lie within the
radius of a query takes all its rows as candidates, so a query always gets k results
if there are so many rows.

Lengths of vectors may differ: one more dimension, the length that a row lacks to the
longest, makes the angle between codes follow the inner product.

Defined cases: null or zero vectors, those with null or non-finite components, and those
whose number of components isn't the most frequent one take no part; equal scores go
to the smaller id, also among thousands of equal vectors; ids are expected to be
unique; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.staging import staged, table

SAMPLE = 4000
ROTATIONS = 4
QUERY_BLOCK, ROW_BLOCK = 8192, 16384
NEAREST = 20


def usable(vectors: DataFrame) -> DataFrame:
    """(id, vector) of the rows that take part, as doubles."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(vectors["vec_id"].cast("long").alias("id"), vectors["embedding"].cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.agg(F.mode(F.size("vector"))).first()[0]
    return rows.filter(F.size("vector") == F.lit(usual or 0))


def rotation(rows: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """An orthogonal matrix whose products with ``rows`` lie near the corners of a cube (iterative quantisation)."""
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(rows.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(rows.T @ np.sign(rows @ turn))
        turn = left @ right
    return turn


class Codes:
    """Binary codes of rows and queries for one longest row length."""

    def __init__(self, sample: np.ndarray, longest: float, k: int = NEAREST):
        self.longest = longest
        rows = self.lifted(sample)
        self.turns = np.hstack([rotation(rows, seed) for seed in range(ROTATIONS)])
        codes, queries = self.of(rows), sample[:: max(1, len(sample) // 200)]
        asked = self.of(self.lifted(queries, query=True))
        near = np.argsort(-(queries @ sample.T), axis=1)[:, : k + 1]
        apart = [np.bitwise_count(a ^ codes[n]).sum(axis=1) for a, n in zip(asked, near, strict=True)]
        self.radius = int(np.ceil(np.quantile(apart, 0.98)))

    def lifted(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        if query:
            return np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1)))
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])

    def of(self, lifted: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector; each byte is a substring."""
        return np.packbits(lifted @ self.turns > 0, axis=1)


@lru_cache(1)
def _distance() -> np.ndarray:
    return np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class MultiIndex:
    """Per substring, a bit set of the rows near each of its 256 values."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        parts = codes.shape[1]
        # Of the radius, each substring gets its part; the first ones share the rest.
        part, rest = divmod(radius, parts)
        self.near = [np.packbits(_distance()[:, codes[:, j]] <= (part if j <= rest else part - 1), axis=1) for j in range(parts)]

    def within(self, asked: np.ndarray) -> np.ndarray:
        """For each query code, which rows lie within the radius."""
        found = self.near[0][asked[:, 0]]
        for j in range(1, len(self.near)):
            found = found | self.near[j][asked[:, j]]
        query, row = np.nonzero(np.unpackbits(found, axis=1, count=len(self.codes)))
        close = np.zeros((len(asked), len(self.codes)), dtype=bool)
        apart = np.bitwise_count(asked.view(np.uint64)[query] ^ self.codes.view(np.uint64)[row]).sum(axis=1, dtype=np.int64)
        close[query, row] = apart <= self.radius
        return close


def block_search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, codes: Codes, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of one block for each query: query ids, row ids and scores."""
    packed, asked = _padded(codes.of(codes.lifted(rows))), _padded(codes.of(codes.lifted(queries, query=True)))
    index, out, by_dimension = MultiIndex(packed, codes.radius), [], np.ascontiguousarray(rows.T)
    for low in range(0, len(queries), 64):
        close = index.within(asked[low : low + 64])
        close[close.sum(axis=1) <= k] = True
        close &= ids != query_ids[low : low + 64, None]
        query, row = np.nonzero(close)
        # Summed in the order of the dimensions, so that equal vectors have equal scores.
        score = np.zeros(len(row))
        for d, values in enumerate(by_dimension):
            score += values[row] * queries[low + query, d]
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < k
        out.append((query_ids[low + query[best]], ids[row[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _padded(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k rows with the largest inner product, for rows of ``vectors`` (id, vector)."""
    vectors = staged(vectors, "vectors")
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))), F.count("*"), F.count_if(is_query)).first()
    schema = "query_id long, vec_id long, score double"
    if not longest[2]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().column("vector").combine_chunks()
    codes = Codes(_matrix(sample), longest[0] * (1 + 1e-12), k)
    row_blocks, query_blocks = longest[1] // ROW_BLOCK + 1, longest[2] // QUERY_BLOCK + 1

    def dealt(rows: DataFrame, own: int, name: str, others: int, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.select("id", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(own)).cast("int").alias(name), every.alias(other))

    rows = dealt(vectors, row_blocks, "r", query_blocks, "q").groupBy("q", "r")
    queries = dealt(vectors.filter(is_query), query_blocks, "q", row_blocks, "r").groupBy("q", "r")
    best = queries.cogroup(rows).applyInArrow(_searcher(codes, k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _searcher(codes: Codes, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(queries) or not len(rows):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        ids, query_ids = rows.column("id").to_numpy(), queries.column("id").to_numpy()
        found = block_search(ids, _matrix(rows.column("vector")), query_ids, _matrix(queries.column("vector")), codes, k)
        return pa.table(list(found), names=names)

    return search


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector, among all others."""
    return nearest(usable(table(spark, folder, "embeddings")), F.col("id") % 20 == 0)
