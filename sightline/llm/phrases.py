"""Frequent phrases whose words belong together, per language.

A phrase is two to four words in a row without punctuation or a line break between them.
Its score compares how often it occurs with how often its two parts do, at the cut where
that looks worst. Phrases that mostly occur inside one longer phrase are left out.

Stripes. Every prefix keys an associative counter of the words that follow it. A task
builds the stripes of its texts and passes on one entry per prefix and next word; entries
that agree in both are added, so the merged stripe of a frequent prefix is spread over
many tasks and never held in one place. From the merged stripes come the counts of all
phrases, the totals of their parts, and the most frequent extension of a phrase.

Prefixes grow by one word a pass. A phrase can only be frequent if both phrases that it
has one word less than are, so a pass counts only those. A bitmap of hashes tells them
apart; it has a fixed largest size, and what it lets through wrongly is too rare to stay.

Defined cases: a null text has no words; a null language is called ``und``; rows that
repeat count again; ties are broken by count, then by the phrase's bytes; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sightline.llm.shingles import STEP, mix, span_hashes, text_slices, word_spans
from sightline.llm.staging import staged, table

LEAST_COUNT = 30
MOST_WORDS = 4
MOST_PHRASES = 2000
BREAKS = b".,;:!?\n\v\f\r"
SPACES = b" \t"
# The bitmap has 16 bits for each phrase and at most this many (32 MB), in chunks of 64 kB.
BITMAP_BITS = 1 << 28
CHUNK_BITS = 1 << 19
# Occurrences that a task combines at a time.
COMBINED = 1 << 21


def chain(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of a phrase, from that of the phrase without its last word."""
    return mix(prefix * np.uint64(STEP) + word)


@F.pandas_udf(LongType())
def _chained(prefix: pd.Series, word: pd.Series) -> pd.Series:
    return pd.Series(chain(prefix.to_numpy().view(np.uint64), word.to_numpy().view(np.uint64)).view(np.int64))


def _language_number(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per slice of texts (lang, text): bytes, starts, ends, hashes, piece numbers and language numbers of its words."""
    langs = batch.column(0).dictionary_encode()
    numbers = np.array([_language_number(x) for x in langs.dictionary.to_pylist()], dtype=np.uint64)
    numbers = numbers[langs.indices.to_numpy()]
    breaks = np.zeros(256, dtype=np.int64)
    breaks[list(BREAKS)] = 1
    for at, data, bounds in text_slices(batch.column(1)):
        starts, ends = word_spans(data, bounds, BREAKS + SPACES)
        text = np.searchsorted(bounds, starts, side="right") - 1
        pieces = np.cumsum(breaks[data])[starts] + text if len(starts) else text
        yield data, starts, ends, span_hashes(data, starts, ends), pieces, numbers[at + text]


def word_counts(texts: DataFrame) -> DataFrame:
    """lang, word, its hash and n, for every word of ``texts`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = np.arange(256, dtype=np.uint8)
        lower[ord("A") : ord("Z") + 1] += 32
        for batch in batches:
            names = {_language_number(x): x for x in batch.column(0).unique().to_pylist()}
            for data, starts, ends, hashes, _, langs in _words(batch):
                data = lower[data].tobytes()
                _, first, n = np.unique(chain(langs, hashes), return_index=True, return_counts=True)
                words = [data[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                columns = [
                    pa.array([names[x] for x in langs[first].tolist()], pa.string()), pa.array(words, pa.string()),
                    pa.array(hashes[first].view(np.int64)), pa.array(langs[first].view(np.int64)), pa.array(n, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "hash", "number", "n"])

    rows = texts.mapInArrow(count, "lang string, word string, hash long, number long, n long")
    return rows.groupBy("lang", "word", "hash", "number").agg(F.sum("n").alias("n"))


def bitmap(ids: DataFrame) -> np.ndarray:
    """The bits of the numbers ``id``; a fixed most of 32 MB comes to the driver, in chunks."""
    bits = min(BITMAP_BITS, max(CHUNK_BITS, 1 << (16 * ids.count()).bit_length()))

    def fill(rows: pa.Table) -> pa.Table:
        chunk = np.zeros(CHUNK_BITS, dtype=bool)
        chunk[rows["bit"].to_numpy() % CHUNK_BITS] = True
        return pa.table({"chunk": rows["chunk"][:1], "bits": pa.array([np.packbits(chunk, bitorder="little").tobytes()])})

    bit = F.col("id").bitwiseAND(F.lit(bits - 1))
    places = ids.select(bit.alias("bit"), F.floor(bit / CHUNK_BITS).alias("chunk")).distinct()
    out = np.zeros(bits // 8, dtype=np.uint8)
    for chunk, filled in places.groupBy("chunk").applyInArrow(fill, "chunk long, bits binary").collect():
        out[chunk * CHUNK_BITS // 8 : (chunk + 1) * CHUNK_BITS // 8] = np.frombuffer(filled, dtype=np.uint8)
    return out


def stripes(texts: DataFrame, width: int, frequent: DataFrame) -> DataFrame:
    """The merged stripes of all prefixes one word shorter than ``width``: prefix, next and n.

    Only entries whose first and last ``width`` - 1 words are among ``frequent`` (id) are sure to be there.
    """
    known = texts.sparkSession.sparkContext.broadcast(bitmap(frequent))

    def combined(found: list[tuple]) -> pa.RecordBatch:
        prefix, word = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        _, first, n = np.unique(chain(prefix, word), return_index=True, return_counts=True)
        columns = (prefix[first].view(np.int64), word[first].view(np.int64), n.astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["prefix", "next", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, found, held = known.value, [], 0
        mask = np.uint64(8 * len(bits) - 1)
        for batch in batches:
            for _, _, _, hashes, pieces, langs in _words(batch):
                ids = chain(langs, hashes)
                for k in range(1, width - 1):
                    ids = chain(ids[:-1], hashes[k:])
                at = ids & mask
                often = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
                last = len(hashes) - width + 1
                kept = np.flatnonzero(often[:-1] & often[1:] & (pieces[: max(last, 0)] == pieces[width - 1 :]))
                found.append((ids[kept], hashes[kept + width - 1]))
                held += len(kept)
                if held >= COMBINED:
                    yield combined(found)
                    found, held = [], 0
        if held:
            yield combined(found)

    entries = texts.mapInArrow(count, "prefix long, next long, n long")
    return entries.groupBy("prefix", "next").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size and n of all phrases of one to four words that occur often enough."""
    single = staged(
        words.filter(F.col("n") >= least).select(
            "lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n", _chained("number", "hash").alias("id"), "hash"
        ),
        "frequent-words",
    )
    found, shorter = single.drop("hash"), single.drop("hash")
    next_words = single.select("lang", F.col("hash").alias("next"), F.col("phrase").alias("word"))
    for size in range(2, MOST_WORDS + 1):
        entries = stripes(texts, size, shorter.select("id")).filter(F.col("n") >= least)
        begun = shorter.select("lang", F.col("phrase").alias("begun"), F.col("id").alias("prefix"))
        longer = entries.join(begun, "prefix").join(next_words, ["lang", "next"])
        phrase = F.concat_ws(" ", "begun", "word").alias("phrase")
        shorter = staged(longer.select("lang", phrase, F.lit(size).alias("size"), "n", _chained("prefix", "next").alias("id")), "phrases")
        found = found.union(shorter)
    return found.drop("id")


def _part(words: int | Column) -> Column:
    """The first words of the phrase, or its last ones if the number is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with a (count), l and r (counts of the parts at the worst cut) and score.

    Left out are phrases of which at least 80 % lie inside one longer phrase. It is enough to look
    at phrases one word longer, since those are at least as frequent as even longer ones.
    """
    several = phrases.filter("size > 1")
    inside = several.filter("size > 2").withColumn("part", F.explode(F.array(_part(F.col("size") - 1), _part(1 - F.col("size")))))
    inside = inside.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("n").alias("longer"))
    free = several.join(inside, ["lang", "phrase"], "left").filter("longer IS NULL OR 5 * longer < 4 * n")
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", _part(F.col("k"))).withColumn("rest", _part(F.col("k") - F.col("size")))
    counts = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    cuts = cuts.join(counts, ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Decimals, as the products can pass 64 bits.
    score = F.expr("(cast(n AS decimal(20)) * 2000000) div (cast(l AS decimal(20)) + r)")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    found = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(worst.alias("cut"))
    return found.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n (all words of the language) and score."""
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    words = staged(word_counts(texts), "words")
    found = scored(staged(frequent_phrases(texts, words, least), "frequent-phrases"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language of the documents."""
    return collocations(table(spark, folder, "documents"))
