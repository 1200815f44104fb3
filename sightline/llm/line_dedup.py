"""Lines that many documents repeat stay in one document only: menus, footers, notices.

A line's key is the line without white space at both ends and with A-Z in lower case.
Lines whose key has at least 40 characters and stands in at least five documents lose
all their places except those in the document with the largest id.

The keys found in several documents are dealt into shards by their hash. Each shard is a
minimal perfect hash over its keys with three arrays beside it: a 64-bit fingerprint, the
number of documents and the last document. The keys of the documents travel to the
shards as numbers and are looked up there by position, a whole array at a time, so lines
are never joined with each other. A key that isn't in the shard meets a fingerprint of
another one. What comes back is the places to drop. A shard that is asked very often, for
a line that stands in every document, is copied, and each copy answers a part.

Defined cases: a null or empty text is one empty line; rows that share both id and text
are one document; different texts with one id are different documents; a null id counts
as smaller than all others; an empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sightline.llm.shingles import mix
from sightline.llm.staging import staged, table

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
# Keys in a shard, and lookups that one copy of it answers.
SHARD_KEYS = 1 << 17
SHARD_LOOKUPS = 1 << 20
SPACES = " \t\n\v\f\r"


def _lines(docs: DataFrame) -> Column:
    return F.split(F.coalesce(docs["text"], F.lit("")), "\n", -1)


def _text_hash(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))


def line_keys(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per document and distinct key: doc_id, text_hash, the key's two hashes and its places in the document."""
    lines = docs.select(docs["doc_id"].cast("long").alias("doc_id"), _text_hash(docs).alias("text_hash"), F.posexplode(_lines(docs)))
    stripped = lines.withColumn("col", F.btrim("col", F.lit(SPACES))).filter(F.length("col") >= least_chars)
    key = F.translate("col", ascii_uppercase, ascii_lowercase)
    hashed = stripped.select("doc_id", "text_hash", "pos", F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("fingerprint"))
    return hashed.groupBy("key", "fingerprint", "doc_id", "text_hash").agg(F.collect_set("pos").alias("places"))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds and first slots of the buckets that send distinct ``keys`` to the slots 0..n-1, one each."""
    bucket = (mix(keys) % np.uint64(len(keys) // 2 + 1)).astype(np.int64)
    starts = np.append(0, np.cumsum(np.bincount(bucket, minlength=len(keys) // 2 + 1)))
    seeds = np.zeros(len(starts) - 1, dtype=np.uint64)
    left = np.argsort(bucket, kind="stable")
    while len(left):
        slot = slots(keys[left], seeds, starts)
        order = np.argsort(slot, kind="stable")
        clash = order[1:][slot[order[1:]] == slot[order[:-1]]]
        again = np.unique(bucket[left[clash]])
        seeds[again] += np.uint64(1)
        left = left[np.isin(bucket[left], again)]
    return seeds, starts


def slots(keys: np.ndarray, seeds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The slot of each key; keys outside the hashed set get a slot of another one, or of the next bucket."""
    bucket = (mix(keys) % np.uint64(len(seeds))).astype(np.int64)
    size = np.maximum(starts[bucket + 1] - starts[bucket], 1).astype(np.uint64)
    return starts[bucket] + (mix(keys ^ mix(seeds[bucket] + np.uint64(1))) % size).astype(np.int64)


ARRAYS = ("seeds", "starts", "fingerprints", "documents", "last")


def build_index(keys: DataFrame) -> DataFrame:
    """The keys that stand in several documents: one row per shard with its hash and arrays.

    ``keys`` is a result of ``line_keys``. Partial counts are made before the shuffle.
    """
    counted = keys.groupBy("key", "fingerprint").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
    counted = staged(counted.filter("documents > 1"), "repeated-lines")
    shards = counted.count() // SHARD_KEYS + 1

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.to_pandas().drop_duplicates("key")
        key = rows["key"].to_numpy().view(np.uint64)
        seeds, starts = perfect_hash(key)
        by_slot = rows.iloc[np.argsort(slots(key, seeds, starts))]
        last = by_slot["last"].fillna(np.iinfo(np.int64).min).astype(np.int64)
        arrays = (seeds, starts, by_slot["fingerprint"], by_slot["documents"], last)
        columns = [pa.array([np.asarray(x).tobytes()], pa.binary()) for x in arrays]
        return pa.Table.from_arrays([pa.array(rows["shard"][:1], pa.int64()), *columns], names=["shard", *ARRAYS])

    dealt = counted.withColumn("shard", F.pmod("key", F.lit(shards)))
    schema = "shard long, " + ", ".join(f"{a} binary" for a in ARRAYS)
    return staged(dealt.groupBy("shard").applyInArrow(build, schema).withColumn("shards", F.lit(shards)), "line-index")


def dropped_places(keys: DataFrame, index: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """dropped_id, dropped_text and the places of all lines to drop, for documents that have any."""
    head = index.select("shards").first()
    asked = keys.withColumn("shard", F.pmod("key", F.lit(head["shards"] if head else 1)))
    copies = asked.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_LOOKUPS).alias("copies"))
    asked = asked.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("doc_id", "text_hash"), "copies"))
    copied = index.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))

    def look_up(asked: pa.Table, shard: pa.Table) -> pa.Table:
        places = asked.select(["doc_id", "text_hash", "places"])
        if not len(asked) or not len(shard):
            return places.slice(0, 0)
        kinds = dict.fromkeys(ARRAYS, np.int64) | {"seeds": np.uint64}
        seeds, starts, fingerprints, documents, last = (np.frombuffer(shard[a][0].as_py(), dtype=kinds[a]) for a in ARRAYS)
        at = np.minimum(slots(asked["key"].to_numpy().view(np.uint64), seeds, starts), len(last) - 1)
        ids = asked["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        found = (fingerprints[at] == asked["fingerprint"].to_numpy()) & (documents[at] >= least_documents)
        return places.filter(pa.array(found & (last[at] != ids)))

    sides = (asked.groupBy("shard", "copy"), copied.select("shard", "copy", *ARRAYS).groupBy("shard", "copy"))
    found = sides[0].cogroup(sides[1]).applyInArrow(look_up, "doc_id long, text_hash long, places array<int>")
    places = F.flatten(F.collect_list("places")).alias("places")
    return found.groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_text")).agg(places)


@F.pandas_udf(StringType())
def _without(text: pd.Series, places: pd.Series) -> pd.Series:
    """``text`` without the lines at ``places``; only texts that lose lines are given."""

    def kept(one: str, dropped: np.ndarray) -> str:
        dropped = set(dropped.tolist())
        return "\n".join(line for i, line in enumerate(one.split("\n")) if i not in dropped)

    return pd.Series([None if d is None else kept(t, d) for t, d in zip(text, places, strict=True)], dtype=object)


def drop_repeated_lines(
    docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS, counts: bool = False
) -> DataFrame:
    """``docs`` with the texts that remain; with ``counts`` also n_lines (before) and n_dropped.

    Spark joins the places with the documents by id: by broadcast where they are few.
    """
    keys = staged(line_keys(docs, least_chars), "line-keys")
    drops = staged(dropped_places(keys, build_index(keys), least_documents), "dropped-lines")
    same = docs["doc_id"].cast("long").eqNullSafe(drops["dropped_id"]) & (_text_hash(docs) == drops["dropped_text"])
    text = F.coalesce(_without(F.when(drops["places"].isNotNull(), docs["text"]), drops["places"]), docs["text"])
    columns = [text.alias("text") if c == "text" else docs[c] for c in docs.columns]
    if counts:
        dropped = F.coalesce(F.size(drops["places"]), F.lit(0)).cast("long")
        columns += [F.size(_lines(docs)).cast("long").alias("n_lines"), dropped.alias("n_dropped")]
    return docs.join(drops, same, "left").select(*columns)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many go because other documents repeat them, and the digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    return drop_repeated_lines(docs, counts=True).select("doc_id", "n_lines", "n_dropped", digest)
