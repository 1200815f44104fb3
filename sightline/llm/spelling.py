"""Groups of spelling variants: words that differ by one letter, led by the most frequent one.

Words are runs of Latin letters with A-Z in lower case. A fixed share of the runs, chosen
by a checksum, loses one letter, as typing errors would do, so that a corpus without
errors has variants too.

Search. One edit changes the letter counts of a word by one (a letter more or less) or by
one each of two letters, so the squared distance of the counts is at most two. Words of
a length are dealt into blocks by how many letters they have of each of six groups of
letters; the blocks that an edit can reach are known, and only those are compared. A
task takes one block and its neighbours, gets all squared distances from one matrix
product, and compares the letters of the pairs that are close enough. A block with many
neighbours is cut into parts, and each pair of parts is a task of its own. No pair
within one edit is missed.

Groups. A word's form is its most frequent near word, if that is at least twice as
frequent. Forms are followed to the last one by pointer jumping, which takes about as
many joins as the logarithm of the longest chain.

Defined cases: a null text has no words; a null id counts as an empty one in the
checksum; rows that repeat count again; ties go to the smallest word in code-point
order; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import staged, table

LEAST_LETTERS = 5
LEAST_COUNT = 3
# One run in this many loses a letter.
ERRORS = 97
LETTERS = ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
GROUPS = 6
# Rows of a block and its neighbours that one task takes.
PART = 1 << 15
# Distances that are held at once, and distinct words that a task counts before it passes them on.
PRODUCT = 1 << 23
COUNTED = 1 << 19


def word_counts(docs: DataFrame, errors: int = ERRORS) -> DataFrame:
    """word and n, for all words that are long and frequent enough."""
    lower = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
    run = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}")

    def flush(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                found = Counter(run.findall(text.as_py().translate(lower).decode()))
                start = zlib.crc32(f"{'' if doc_id.as_py() is None else doc_id.as_py()}:".encode())
                for word, n in found.items():
                    check = zlib.crc32(word.encode(), start)
                    if check % errors == 0:
                        at = check % len(word)
                        word = word[:at] + word[at + 1 :]
                    total[word] += n
                if len(total) >= COUNTED:
                    yield flush(total)
                    total = Counter()
        yield flush(total)

    rows = docs.filter(docs["text"].isNotNull()).select(docs["doc_id"], docs["text"])
    counted = rows.mapInArrow(count, "word string, n long").filter(F.length("word") >= LEAST_LETTERS)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def blocks(codes: np.ndarray) -> np.ndarray:
    """How many letters of each group the words of equal length have, as a number.

    The number is a weighted sum, so an edit changes it by the same step in every word, however long.
    """
    return sum(np.count_nonzero(codes % GROUPS == g, axis=1).astype(np.int64) << (8 * g) for g in range(GROUPS))


def reachable() -> np.ndarray:
    """Rows of (letters added, change of the block's number): staying, and one of each two opposite edits."""
    one = np.int64(1) << (8 * np.arange(GROUPS, dtype=np.int64))
    return np.array([(0, 0)] + [(0, a - b) for a in one for b in one if a > b] + [(1, a) for a in one], dtype=np.int64)


def _codes(words: pa.Array, length: int) -> np.ndarray:
    """The letters of words of equal length, one row each."""
    start = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset]
    return np.frombuffer(words.buffers()[2], dtype=np.uint8)[start : start + len(words) * length].reshape(-1, length)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """Rows of letter counts; products of them are exact in the chosen type."""
    number = np.zeros(0x100, dtype=np.int64)
    number[list(LETTERS.encode("latin-1"))] = np.arange(len(LETTERS))
    flat = number[codes] + len(LETTERS) * np.arange(len(codes))[:, None]
    counts = np.bincount(flat.ravel(), minlength=len(codes) * len(LETTERS)).reshape(len(codes), -1)
    return counts.astype(np.float32 if codes.shape[1] < 2048 else np.float64)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of two rows of codes differ by exactly one replaced or inserted letter."""
    if short.shape[1] == long.shape[1]:
        return np.count_nonzero(short != long, axis=1) == 1
    head = np.cumprod(short == long[:, :-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    tail = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return head + tail >= short.shape[1]


def close_pairs(own: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``own`` and ``other`` whose words are one edit apart, a bounded number of distances at a time."""
    a = _letter_counts(own)
    ones = np.ones((len(a), 1), dtype=a.dtype)
    a = np.hstack([-2 * a, np.einsum("ij,ij->i", a, a)[:, None], ones])
    step = max(1, PRODUCT // len(own))
    for start in range(0, len(other), step):
        part = other[start : start + step]
        b = _letter_counts(part).astype(a.dtype, copy=False)
        b = np.hstack([b, np.ones((len(b), 1), dtype=b.dtype), np.einsum("ij,ij->i", b, b)[:, None]])
        # The last two columns add both squares to the product: what comes out is the squared distance.
        i, j = np.divmod(np.flatnonzero(a @ b.T <= 2), len(b))
        right = one_edit(own[i], part[j])
        yield i[right], j[right] + start


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for every ordered pair of ``words`` (word, n) that are one edit apart.

    Words are in Latin-1 here, one byte a letter.
    """
    longer, step = reachable().T
    # A word takes part at home (role 0), and as a neighbour wherever an edit leads to it from.
    roles = np.arange(len(step) + 1)
    longer, step = np.append(0, longer), np.append(0, step)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch.column(0)).to_numpy()
            for length in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
                block, n = blocks(_codes(rows.column(0), length)), len(rows)
                columns = (np.repeat(length - longer, n), (block - step[:, None]).ravel(), np.repeat(roles, n))
                every = rows.take(pa.array(np.tile(np.arange(n), len(roles))))
                columns = [pa.array(c, pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays([*columns, *every.columns], names=["length", "block", "role", "word", "n"])

    n_words = words.count()
    letters = words.select(F.encode("word", "ISO-8859-1").alias("word"), "n").repartition(n_words // PART + 1)
    dealt = letters.mapInArrow(deal, "length long, block long, role long, word binary, n long")
    sizes = dealt.groupBy("length", "block").agg(F.ceil(F.count("*") / PART).alias("parts"), F.min("role").alias("least"))
    dealt = dealt.join(sizes.filter("least = 0").drop("least"), ["length", "block"])
    part, every = F.pmod(F.xxhash64("word"), "parts"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    home = F.col("role") == 0
    sides = dealt.withColumn("i", F.explode(F.when(home, F.array(part)).otherwise(every)))
    sides = sides.withColumn("j", F.explode(F.when(home, every).otherwise(F.array(part))))

    def compare(rows: pa.Table) -> pa.Table:
        words, n = rows["word"].combine_chunks(), rows["n"].to_numpy()
        lengths, role, length = pc.binary_length(words).to_numpy(), rows["role"].to_numpy(), rows["length"][0].as_py()
        own, left, right = np.flatnonzero(role == 0), [], []
        for size in (length, length + 1) if len(own) else ():
            other = np.flatnonzero((role > 0) & (lengths == size))
            for i, j in close_pairs(_codes(words.take(pa.array(own)), length), _codes(words.take(pa.array(other)), size)):
                i, j = own[i], other[j]
                away = role[j] > 1  # two words of one block are found from both sides
                left += [i, j[away]]
                right += [j, i[away]]
        left, right = (np.concatenate([np.empty(0, np.int64), *x]) for x in (left, right))
        columns = [words.take(pa.array(left)), words.take(pa.array(right)), pa.array(n[right])]
        return pa.Table.from_arrays(columns, names=["word", "near", "near_n"])

    keys = ["length", "block", "i", "j"]
    tasks = sides.select(*keys, "role", "word", "n").repartition(n_words * len(roles) // (8 * PART) + 1, *keys)
    found = tasks.groupBy(*keys).applyInArrow(compare, "word binary, near binary, near_n long")
    return found.select(*(F.decode(c, "ISO-8859-1").alias(c) for c in ("word", "near")), "near_n")


def roots(forms: DataFrame) -> DataFrame:
    """word and the last word that ``forms`` (word, form) lead to."""
    at = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = at.join(after, "root", "left")
        if moved.filter("next IS NOT NULL").isEmpty():
            return at
        at = staged(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_groups(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n): form, root, n, n_near and form_n."""
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = words.join(near, "word", "left").withColumn("leads", -F.col("best.n") >= 2 * F.col("n"))
    form, form_n = F.when(F.col("leads"), F.col("best.word")), F.when(F.col("leads"), -F.col("best.n"))
    found = staged(near.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n")), "forms")
    last = found.join(roots(found.filter("form IS NOT NULL")), "word", "left")
    return last.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with the spelling that they are probably meant to have."""
    return spelling_groups(word_counts(table(spark, folder, "documents")))
