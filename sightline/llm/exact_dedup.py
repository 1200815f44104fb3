"""Exact deduplication through a minimal perfect hash of the texts already seen more than once.

Two texts are equal when they are identical after deleting all spaces and ASCII
controls 9 to 13. A first pass reduces every text to a SHA-256 digest and keeps,
for each digest that recurs, its winner: the row with the longest original text,
then the smallest id. Those digests go into a minimal perfect hash: they are
dealt into buckets of about three, and each bucket stores a seed that sends its n
digests to n different slots. A slot holds the full digest and the winner.

A lookup costs one equi-join on the bucket number and one array access. The
digest in the slot is compared byte by byte, so a text that is not in the index
is never taken for a member. Spark can split the rows of a hot bucket over many
tasks, since nothing above the join needs them together.

Defined cases: a null text counts as empty; all empty or blank texts are equal;
rows that share both id and text are all marked as kept by ``exact_groups``, which
tells rows apart by id, while ``drop_exact_copies`` leaves one of them; an empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import staged, table

PRIME = 2**31 - 1
DIGESTS_PER_BUCKET = 3


def text_sha256(text: Column) -> Column:
    """The digest of a text without white space, in hexadecimal digits."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "").cast("binary"), 256)


def text_keys(docs: DataFrame) -> DataFrame:
    """Per row: its id, the digest of the text without white space, and the text's length in code points."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(
        docs["doc_id"].alias("doc_id"),
        F.unhex(text_sha256(docs["text"])).alias("digest"),
        F.length(text).cast("long").alias("chars"),
    )


def winners(keys: DataFrame) -> DataFrame:
    """Per digest: the id that stays and the number of rows; partial sums are made before the shuffle."""
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").alias("id")))
    return keys.groupBy("digest").agg(best["id"].alias("keep_id"), F.count("*").alias("group_size"))


def _residue(which: int) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit(which)), F.lit(PRIME))


def _slot(a: Column, b: Column, seed: Column, size: Column) -> Column:
    """The slot of a digest in its bucket; both factors stay below 2**31, so nothing overflows."""
    return ((a * (F.lit(1) + F.floor(seed / 1024)) + b * (seed % 1024)) % PRIME) % size


def perfect_seed(a: np.ndarray, b: np.ndarray) -> int:
    """The first seed that sends every pair to a slot of its own."""
    size, first, step = len(a), 0, 64
    while True:
        seeds = np.arange(first, first + step)[:, None]
        slots = (a * (1 + seeds // 1024) + b * (seeds % 1024)) % PRIME % size
        found = np.flatnonzero((np.sort(slots, axis=1) == np.arange(size)).all(axis=1))
        if len(found):
            return first + int(found[0])
        first, step = first + step, min(4096, step * 4)


def build_index(groups: DataFrame) -> DataFrame:
    """The perfect hash of (digest, keep_id, group_size) rows with distinct digests: one row per bucket."""
    groups = staged(groups, "digests")
    buckets = groups.count() // DIGESTS_PER_BUCKET + 1

    @F.pandas_udf("long")
    def seed(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([perfect_seed(np.asarray(x), np.asarray(y)) for x, y in zip(a, b, strict=True)], dtype="int64")

    entry = F.struct(_residue(1).alias("a"), _residue(2).alias("b"), "digest", "keep_id", "group_size")
    dealt = groups.groupBy(F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")).agg(
        F.collect_list(entry).alias("entries")
    )
    seeded = dealt.withColumn("seed", seed(F.col("entries.a"), F.col("entries.b")))
    size = F.size("entries")
    slots = F.array_sort(
        F.transform(
            "entries",
            lambda e: F.struct(
                _slot(e["a"], e["b"], F.col("seed"), size).alias("slot"), e["digest"].alias("digest"),
                e["keep_id"].alias("keep_id"), e["group_size"].alias("group_size"),
            ),
        )
    )
    return staged(seeded.select("bucket", F.lit(buckets).alias("buckets"), "seed", slots.alias("slots")), "perfect-hash")


def look_up(keys: DataFrame, index: DataFrame) -> DataFrame:
    """``keys`` with keep_id and group_size of their text in the index, null for texts that aren't in it."""
    head = index.select("buckets").first()
    if head is None:
        return keys.select("*", F.lit(None).cast("long").alias("keep_id"), F.lit(None).cast("long").alias("group_size"))
    bucket = F.pmod(F.xxhash64("digest"), F.lit(head["buckets"]))
    found = keys.withColumn("bucket", bucket).join(index.drop("buckets"), "bucket", "left")
    slot = F.get("slots", _slot(_residue(1), _residue(2), F.col("seed"), F.size("slots")).cast("int"))
    member = slot["digest"] == F.col("digest")
    return found.select(
        *keys.columns,
        F.when(member, slot["keep_id"]).alias("keep_id"),
        F.when(member, slot["group_size"]).alias("group_size"),
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """Every row with the id that stays of its text, the number of equal rows, and whether it stays itself."""
    keys = staged(text_keys(docs), "text-keys")
    index = build_index(winners(keys).filter("group_size > 1"))
    found = look_up(keys, index)
    return found.select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def new_texts(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Of a new load, one row per text that the index of earlier loads doesn't hold: (digest, keep_id, group_size)."""
    fresh = look_up(text_keys(docs), index).filter("keep_id IS NULL").drop("keep_id", "group_size")
    return winners(fresh)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, also where an id recurs.

    Of rows that share both id and text, the one with the longest original text stays.
    """
    rows = exact_groups(docs).groupBy("doc_id", "text_sha256").agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
    marked = staged(rows.filter("NOT kept OR rows > 1").toDF("marked_id", "marked_text", "kept", "rows"), "copies")

    def same(marks: DataFrame) -> Column:
        return (docs["doc_id"] == marks["marked_id"]) & (text_sha256(docs["text"]) == marks["marked_text"])

    single = docs.join(marked, same(marked), "left_anti")
    repeated = marked.filter("kept")
    if repeated.isEmpty():
        return single
    text = F.coalesce(docs["text"], F.lit(""))
    longest = F.max_by(F.struct(*(docs[c] for c in docs.columns)), F.struct(F.length(text), text))
    groups = docs.join(repeated, same(repeated), "left_semi").groupBy(docs["doc_id"], text_sha256(docs["text"]))
    return single.union(groups.agg(longest.alias("longest")).select("longest.*"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_groups(table(spark, folder, "documents"))


EXACT_DEDUP_SQL = """
WITH keys AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(translate(coalesce(text, ''), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), ''))
               AS text_sha256
    FROM documents
), ranked AS (
    SELECT doc_id, text_sha256, count(*) OVER (PARTITION BY text_sha256) AS group_size,
           first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id
    FROM keys
)
SELECT doc_id, keep_id, group_size, keep_id = doc_id AS kept, text_sha256 FROM ranked
"""
