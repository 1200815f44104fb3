"""Mix the sources of a corpus by temperature.

The weight of a source is its share of all tokens raised to an exponent and
normalised. Exponent 1 keeps the corpus as it is, 0 gives every source the same
weight. The exponent is bisected to the target: an entropy of the weights, or the
most times that any source may be repeated. The sources' shares stay in a table;
each step evaluates sixteen exponents in one aggregation.

The weights become whole passes over the sources' documents. The source that needs
the fewest passes gets exactly one, so no document is lost, and the others are
repeated up to the limit; the last pass of a source ends where its budget does. Each
source is in the order of a hash of the ids, and the mixed corpus consists of
blocks: each takes from every source tokens in proportion to its weight.

Positions are prefix sums in two steps: over slices of a source's hash range, one
row each, and inside a slice. A slice holds about ``SLICE_TOKENS`` tokens, so a
source with a third of all rows only has more slices.

Defined cases: a null source is the source with an empty name; a null or empty text
has one token, so that it is placed too; ids are expected to be unique; equal
hashes are ordered by id; one source alone gets one pass; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.staging import staged, table

SLICE_TOKENS = 2_000_000
BLOCK_TOKENS = 1_000_000
MOST_REPEATS = 2.0


def token_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words, plus one for the end of the text."""
    words = F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(
        docs["doc_id"].alias("doc_id"), F.coalesce(docs["source"], F.lit("")).alias("source"), (words + 1).cast("long").alias("tokens")
    )


def _entropy(exponent: float) -> Column:
    """Of weights share**exponent / sum, over all rows of ``shares``."""
    power = F.pow("share", F.lit(exponent))
    return F.log(F.sum(power)) - exponent * F.sum(power * F.log("share")) / F.sum(power)


def _repeats(exponent: float) -> Column:
    """Passes of the most repeated source, when the least repeated has one."""
    return F.pow(F.max("share") / F.min("share"), F.lit(1 - exponent))


def exponent_for(shares: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The largest exponent in 0..1 that reaches the entropy, or the smallest within the limit on repeats.

    ``shares`` has a row for each source. Without a solution the nearer end of the
    range is returned.
    """
    measure, target = (_entropy, entropy) if repeats is None else (_repeats, repeats)
    low, high = 0.0, 1.0
    for _ in range(5):  # 16**5 steps: the sixth decimal
        grid = [low + (high - low) * i / 16 for i in range(17)]
        values = shares.agg(*(measure(x).alias(f"at_{i}") for i, x in enumerate(grid))).first()
        # Both measures fall as the exponent grows.
        above = sum(v is not None and v > target for v in values)
        if above in (0, 17):
            return grid[0] if above == 0 else grid[-1]
        low, high = grid[above - 1], grid[above]
    return high if repeats is not None else low


def mix(docs: DataFrame, entropy: float | None = None, repeats: float | None = MOST_REPEATS) -> DataFrame:
    """One row per use of a document: doc_id, source, tokens, pass (from 0), position in its source, block, weight."""
    counts = staged(token_counts(docs), "token-counts")
    totals = staged(counts.groupBy("source").agg(F.sum("tokens").alias("source_tokens")), "source-tokens")
    whole = totals.agg(F.sum("source_tokens")).first()[0] or 1
    shares = totals.withColumn("share", F.col("source_tokens") / F.lit(whole))
    exponent = exponent_for(shares, entropy, None if entropy is not None else repeats)
    power = F.pow("share", F.lit(exponent))
    scale = shares.agg(F.sum(power).alias("sum"), F.min(power / F.col("share")).alias("least")).first()
    sources = shares.select(
        "source",
        "source_tokens",
        (power / F.lit(scale["sum"] or 1.0)).alias("weight"),
        F.round(F.col("source_tokens") * power / F.col("share") / F.lit(scale["least"] or 1.0)).cast("long").alias("budget"),
        F.ceil(F.col("source_tokens") / SLICE_TOKENS).alias("slices"),
    )
    hashed = counts.join(sources, "source").withColumn("order", F.xxhash64("doc_id", F.lit(7)))
    # The hash range of a source in equal parts, in order.
    part = F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * F.col("slices"))
    hashed = hashed.withColumn("slice", F.least(part, F.col("slices") - 1))
    sums = hashed.groupBy("source", "slice").agg(F.sum("tokens").alias("slice_tokens"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("source", "slice", F.coalesce(F.sum("slice_tokens").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "slice").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = hashed.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(bases, ["source", "slice"])
    first = F.col("base") + F.col("before")
    passes = F.greatest(F.lit(1), F.ceil((F.col("budget") - first) / F.col("source_tokens"))).cast("int")
    used = placed.select(
        "doc_id", "source", "tokens", "source_tokens", "weight", first.alias("first"),
        F.explode(F.sequence(F.lit(0), passes - 1)).alias("pass"),
    )
    position = F.col("first") + F.col("pass") * F.col("source_tokens")
    return used.select(
        "doc_id", "source", "tokens", "pass", position.alias("position"),
        F.floor(position / (F.col("weight") * BLOCK_TOKENS)).alias("block"), "weight",
    )


def repeat_sources(docs: DataFrame, repeats: float = MOST_REPEATS) -> DataFrame:
    """``docs`` with each row as often as the mix uses it, at least once, in the order of the mix.

    The rows come block by block and shuffled within a block, so the uses of a document
    lie apart and the sources alternate. Written as files, each holds one stretch of this order.
    """
    uses = mix(docs, repeats=repeats).groupBy("doc_id", "pass").agg(F.min("block").alias("block"))
    places = uses.select(F.col("doc_id").alias("used_id"), "block", F.xxhash64("doc_id", "pass").alias("place"))
    found = docs.join(places, docs["doc_id"] == places["used_id"])
    order = [places["block"], places["place"]]
    return found.repartitionByRange(*order).sortWithinPartitions(*order).select(*(docs[c] for c in docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The plan of a mix of all documents in which no source is repeated more than twice."""
    return mix(table(spark, folder, "documents"))
