"""All near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two documents link when at least 80 % of their distinct five-word shingles are
shared. Documents with equal shingle sets are one class from the start.

Tiles. Linked sets differ little in size, so documents are dealt into bands of
sizes, and a set near the upper end of its band also goes to the next one. Inside a
band the range of shingle hashes is cut into segments of about two or three shingles.
Documents that have one whole segment in common form a tile. A few differing
shingles can't touch all segments: of the 48 segments that stand for a document, a
linked one shares about half, and the chance that it shares none is below 1e-12. Small
sets use single shingles as segments, of which linked ones always share one.

Bounds. Each document has a bitmap of its shingles' hashes. Shingles whose bit is
missing in the other bitmap can't be shared, which bounds the overlap from above;
only pairs that could still reach 80 % are compared shingle by shingle.

Large groups. A first pass links each document of a tile to one leader only, so a
group of n near copies costs n comparisons of sets. A second pass compares what is
still in different components, in tiles that hold several of them. Its bitmaps grow
with the sets, so that the bound also tells apart texts that are only a little less
alike than 80 %. A large tile is cut into blocks, and each pair of blocks is a task of
its own.

Defined cases: a null text counts as empty; a text without words links with
nothing; one with fewer than five words has its whole word sequence as its only
shingle; repeated rows are copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.shingles import mix, shingle_sets
from sightline.llm.staging import staged, table
from sightline.operators.components import components

WIDTH = 5
# Sets of fewer shingles use single shingles as segments.
SMALL = 32
SEGMENTS = 48
BITMAP_BITS = 1024
# Bitmaps in a block, counted in kilobytes in the second pass, and pairs that a task holds.
TILE = 2048
HELD_PAIRS = 1 << 18


def could_link(shared: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Whether ``shared`` common shingles make a link of two sets with ``total`` shingles together."""
    return 100 * shared >= 80 * (total - shared)


def segments(shingles: np.ndarray) -> np.ndarray:
    """The segments that stand for a sorted set, as hashes that also hold the band."""
    size, found = len(shingles), []
    band = size.bit_length() - 1
    # A linked set has at most size / 0.8 shingles, which can lie in the next band.
    for b in {band, (size * 5 // 4).bit_length() - 1}:
        if 2 << b <= SMALL:
            chosen = np.sort(mix(shingles))[: size // 4 + 1]
        else:
            number = ((shingles >> np.uint64(32)) * np.uint64((2 << b) // 3)) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
            content = mix(np.add.reduceat(mix(shingles), first))
            single = np.diff(np.append(first, size)) < 2
            chosen = content[np.lexsort((content, single))[:SEGMENTS]]
        found.append(mix(chosen + np.uint64(b)))
    return np.concatenate(found)


def bitmap(shingles: np.ndarray, size: int = BITMAP_BITS) -> bytes:
    bits = np.zeros(size, dtype=bool)
    bits[shingles & np.uint64(size - 1)] = True
    return np.packbits(bits).tobytes()


def fine_bits(n_shingles: int) -> int:
    """Bits of a set's bitmap in the second pass: between 16 and 32 for each shingle."""
    return max(BITMAP_BITS, 32 << (n_shingles.bit_length() - 1))


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of its shingle set (null if empty), its segments and bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), segments(s).view(np.int64), bitmap(s))
                if len(s) else (0, None, None, None)
                for s in shingle_sets(batch.column(1), WIDTH)
            ]
            columns = zip(*sets, strict=True) if sets else [()] * 4
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_shingles", "set_key", "segments", "bitmap"],
            )

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"])
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, segments array<long>, bitmap binary")


def equal_bitmaps(maps: pa.Array) -> np.ndarray:
    """Bitmaps as rows of equal length; longer ones are folded, which keeps the bound valid."""
    rows = [np.frombuffer(m.as_buffer(), dtype=np.uint64) for m in maps]
    least = min(map(len, rows))
    return np.stack([r if len(r) == least else np.bitwise_or.reduce(r.reshape(-1, least), axis=0) for r in rows])


def tile_pairs(ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, bits: np.ndarray, leaders: bool) -> Iterator[np.ndarray]:
    """Rows of pairs of different groups in one tile that could link; with ``leaders``, one pair for each row at most."""
    order = np.argsort(ids)
    ids, groups, sizes, bits = ids[order], groups[order], sizes[order], bits[order]
    filled = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    left = np.arange(len(ids))
    while len(left) > 1:
        one, left = left[0], left[1:]
        others = left[groups[left] != groups[one]]
        others = others[could_link(np.minimum(sizes[one], sizes[others]), sizes[one] + sizes[others])]
        if not len(others):
            continue
        both = np.bitwise_count(bits[one] & bits[others]).sum(axis=1, dtype=np.int64)
        # A bit that only one side has stands for a shingle that only this side has.
        most = np.minimum(sizes[one] - filled[one], sizes[others] - filled[others]) + both
        others = others[could_link(most, sizes[one] + sizes[others])]
        yield np.stack([np.full(len(others), ids[one]), ids[others]], axis=1)
        if leaders:
            left = np.setdiff1d(left, others, assume_unique=True)


def distinct_pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def candidate_pairs(members: DataFrame, leaders: bool) -> DataFrame:
    """Distinct pairs (a, b) from ``members`` (segment, tile_size, id, group, n_shingles, bitmap)."""
    blocks = F.ceil(F.col("tile_size") / TILE)
    own = F.pmod(F.xxhash64("id"), blocks)
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    tiles = dealt.groupBy("segment", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        *(F.collect_list(c).alias(c) for c in ("id", "group", "n_shingles", "bitmap"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [np.empty((0, 2), dtype=np.int64)], 0
            for ids, groups, sizes, maps in zip(*batch.columns, strict=True):
                columns = (x.values.to_numpy() for x in (ids, groups, sizes))
                for pairs in tile_pairs(*columns, equal_bitmaps(maps.values), leaders):
                    found.append(pairs)
                    held += len(pairs)
                    if held >= HELD_PAIRS:
                        yield distinct_pairs(found)
                        found, held = found[:1], 0
            yield distinct_pairs(found)

    several = tiles.filter(F.array_min("group") < F.array_max("group")).select("id", "group", "n_shingles", "bitmap")
    return several.mapInArrow(run, "a long, b long").distinct()


def exact_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose sorted shingle sets really share enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                shared = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                kept.append(bool(could_link(shared, len(x) + len(y))))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def shingle_table(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """id and the whole sorted shingle set of the documents in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), WIDTH)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    rows = docs.select(docs["doc_id"].cast("long").alias("id"), docs["text"])
    return rows.join(ids, "id", "left_semi").mapInArrow(run, "id long, shingles binary")


def fine_bitmaps(sets: DataFrame) -> DataFrame:
    """id and the second pass's bitmap of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in batch.column(1))
            maps = pa.array([bitmap(s, fine_bits(len(s))) for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), maps], names=["id", "bitmap"])

    return sets.select("id", "shingles").mapInArrow(run, "id long, bitmap binary")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    sketch = staged(sketches(docs), "sketches")
    first = F.min_by(F.struct("n_shingles", "segments", "bitmap"), "doc_id").alias("first")
    classes = sketch.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"), first)
    classes = staged(classes.select("set_key", "id", "first.*"), "classes")
    tokens = classes.select("id", F.explode("segments").alias("segment"))
    common = tokens.groupBy("segment").agg(F.count("*").alias("tile_size")).filter("tile_size > 1")
    tiles = staged(tokens.join(common, "segment"), "tiles")
    sets = staged(shingle_table(docs, tiles.select("id").distinct()), "shingle-sets")
    about = classes.select("id", "n_shingles", "bitmap")
    members = tiles.join(about.withColumn("group", F.col("id")), "id")
    roots = components(exact_links(candidate_pairs(members, leaders=True), sets))

    grouped = classes.select("id", "n_shingles").join(roots.toDF("id", "root"), "id", "left")
    grouped = tiles.drop("tile_size").join(grouped.withColumn("group", F.coalesce("root", "id")).drop("root"), "id")
    # A kilobyte holds the bits of 256 shingles or more.
    size = F.sum(F.ceil(F.col("n_shingles") / 256)).alias("tile_size")
    several = grouped.groupBy("segment").agg(F.min("group").alias("a"), F.max("group").alias("b"), size).filter("a < b")
    mixed = staged(grouped.join(several.drop("a", "b"), "segment"), "mixed-tiles")
    members = mixed.join(fine_bitmaps(sets.join(mixed.select("id").distinct(), "id", "left_semi")), "id")
    more = staged(exact_links(candidate_pairs(members, leaders=False), sets), "links")
    if not more.isEmpty():
        roots = components(roots.toDF("a", "b").union(more))
    roots = classes.join(roots.toDF("id", "root"), "id", "left").select("set_key", F.coalesce("root", "id").alias("root"))
    found = sketch.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of linked ones: that with the smallest id."""
    found = near_duplicate_groups(docs).filter("component_id <> doc_id").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(found, docs["doc_id"] == found["dropped_id"], "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicate_groups(table(spark, folder, "documents"))
