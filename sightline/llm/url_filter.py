"""Allow and block lists for URLs, held in a cascade of Bloom filters.

A rule is a host and the start of a path, such as ``example.com/en/``. It fits its
host and all subdomains if the URL's path starts with the rule's; the longest
rule that fits wins. Every URL has a few candidate keys: each parent domain of its
host joined with each leading part of its path.

A Bloom filter alone would also report some keys that nobody listed. The cascade
removes these errors: its first level encodes the listed keys, its second those
keys of the corpus that pass the first by mistake, its third the listed keys that
pass the second by mistake, and so on until a level makes no mistake. The number
of levels that a key passes in a row is then odd exactly if the key is listed,
for every key of the corpus. Judging a URL needs no join: the levels are a few
bits per listed key, sent along as constants.

Everything runs in DataFrame expressions. Defined cases: a null URL or one without
``://`` has an empty host and path and is allowed; a host with more labels, or a
path with more segments, than any rule only adds candidates up to the rules'
longest; repeated URLs are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import staged, table

# Rules as (verdict, host, start of the path).
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# A level travels as one constant, so a list that needs more bits must be split by the caller.
MOST_BITS = 1 << 27


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased, and the path up to ``?`` or ``#``."""
    address = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(address, "^([^/]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(address, "(?s)^[^/]*(.*)$", 1)


def candidate_keys(host: Column, path: Column, labels: int, segments: int) -> Column:
    """The key of every rule of up to so many host labels and path segments that would fit."""
    names, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(
        F.slice(F.array(*map(F.lit, range(1, labels + 1))), 1, F.size(names)),
        lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."),
    )
    paths = F.transform(
        F.slice(F.array(*map(F.lit, range(1, segments + 1))), 1, F.size(parts) - 1),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


class BloomFilter:
    """The keys of a DataFrame with one ``key`` column, as the words of a bit array."""

    def __init__(self, keys: DataFrame, size: int, error: float, seed: int):
        self.seed = seed
        self.hashes = max(1, round(-math.log2(error)))
        self.bits = max(64, math.ceil(size * self.hashes / math.log(2)))
        if self.bits > MOST_BITS:
            raise ValueError(f"{size} keys need {self.bits} bits; the most is {MOST_BITS}")
        place = F.explode(self._places(F.col("key")))
        bits = keys.select(place.alias("place")).select(
            F.floor(F.col("place") / 64).alias("word"),
            F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int")).alias("bits"),
        )
        blank = keys.sparkSession.range(math.ceil(self.bits / 64)).select("id", F.lit(0).cast("long"))
        words = bits.union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"]
        self.words = words.agg(F.to_json(in_order).alias("words")).first()["words"]

    def _places(self, key: Column) -> Column:
        return F.array(
            *(F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes))
        )

    def holds(self, key: Column) -> Column:
        """True for every key it was built from, and for few others."""
        words = F.from_json(F.lit(self.words), "array<bigint>")
        return F.forall(
            self._places(key),
            lambda p: F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1,
        )


class FilterCascade:
    """Exact membership in ``listed`` for all keys of ``universe``; both have one ``key`` column."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside, outside = staged(listed.distinct(), "listed-keys"), universe
        size, others = inside.count(), max(1, universe.count())
        # So small that about as many other keys as listed ones pass the first level.
        error = min(0.5, max(1, size) * math.sqrt(0.5) / others)
        self.levels: list[BloomFilter] = []
        while size:
            level = BloomFilter(inside, size, error, len(self.levels))
            wrong = staged(outside.filter(level.holds(F.col("key"))).join(inside, "key", "left_anti").distinct(), "mistaken-keys")
            self.levels.append(level)
            inside, outside, size, error = wrong, inside, wrong.count(), 0.5

    def holds(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.holds(key) & ~found
        return found


def judge(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with host, path, rule and verdict; ``rules`` has verdict, host and path.

    A rule's path starts and ends with ``/``. A URL that no rule fits is allowed. A
    key that is listed both ways blocks.
    """
    keys = rules.select("verdict", F.concat("host", "path").alias("key"))
    odd = ~(F.col("path").startswith("/") & F.col("path").endswith("/"))
    depth = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(F.size(F.split("path", "/")) - 1).alias("segments"),
        F.coalesce(F.max(odd), F.lit(False)).alias("odd"),
    ).first()
    if depth["odd"]:
        raise ValueError("the path of a rule must start and end with /")
    host, path = host_and_path(urls[url])
    parts = urls.select(*(urls[c].alias(f"in_{i}") for i, c in enumerate(urls.columns)), host.alias("host"), path.alias("path"))
    fitting = candidate_keys(F.col("host"), F.col("path"), depth["labels"] or 0, depth["segments"] or 0)
    listed = FilterCascade(keys.select("key"), parts.select(F.explode(fitting).alias("key")))
    blocked = FilterCascade(keys.filter("verdict = 'block'").select("key"), keys.select("key"))
    hits = F.filter(fitting, listed.holds)
    rule = F.array_max(F.transform(hits, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    judged = parts.withColumn("rule", rule)
    verdict = F.when(F.col("rule").isNotNull() & blocked.holds(F.col("rule")), "block").otherwise("allow")
    return judged.select(
        *(F.col(f"in_{i}").alias(c) for i, c in enumerate(urls.columns)), "host", "path", "rule", verdict.alias("verdict")
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    rows = F.array(*(F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules))
    return spark.range(1).select(F.inline(rows))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL under RULES."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge(pages, rule_table(spark, RULES)).drop("url")
