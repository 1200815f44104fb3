"""A quality classifier: a linear support vector machine on Naive Bayes features.

A text is the set of its byte trigrams, with one more mark if some word stands
five times in a row, brought to unit length. Each indicator is scaled by its class log-count ratio: how
much more often it occurs in good texts than in bad ones. A linear hinge-loss
model on these features is fitted by dual coordinate descent, and a logistic curve
fitted on the margins of rows that the model hasn't seen turns a margin into a
score between 0 and 1.

The model is fitted on a bounded sample of the labelled rows: at most
``PER_CLASS`` of each label, those with the smallest hash of their id. Every text
is then scored whole, in Arrow batches, without a shuffle.

Defined cases: a null text counts as empty and gets the score of a text without
any feature; with labels of one class only every score is near that class, and
without labels 0.5; rows without a label aren't used to learn; repeated
rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.ngrams import gram_numbers
from sightline.llm.samples import held_out, labelled_ids
from sightline.llm.shingles import text_slices, word_hashes
from sightline.llm.staging import table

PER_CLASS = 2500
WIDTH, SIZE = 3, 1 << 14
THRESHOLD = 0.3


def _has_run(words: np.ndarray) -> bool:
    """Whether a word stands five times in a row."""
    same = words[1:] == words[:-1]
    return bool((same[3:] & same[2:-1] & same[1:-2] & same[:-3]).any())


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text in order; number SIZE marks a word that stands five times in a row."""
    repeats = (
        _has_run(words[a:b])
        for _, data, bounds in text_slices(texts)
        for words, first in [word_hashes(data, bounds)]
        for a, b in zip(first[:-1], first[1:], strict=True)
    )
    seen = np.zeros(SIZE + 1, dtype=bool)
    for numbers, repeated in zip(gram_numbers(texts, WIDTH, SIZE, letters_only=False), repeats, strict=True):
        seen[:] = False
        seen[numbers] = True
        seen[SIZE] = repeated
        yield np.flatnonzero(seen)


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: float, epochs: int = 15) -> np.ndarray:
    """Weights that minimise |w|**2 / 2 + cost * the sum of squared hinge losses; the last weight is the bias.

    Row i has the values ``scale[rows[i]]`` brought to unit length, and 1 for the bias.
    """
    w = np.zeros(len(scale) + 1)
    lengths = np.array([np.sqrt((scale[r] ** 2).sum()) + 1e-9 for r in rows])
    norms = 2 + 0.5 / cost
    alpha = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            r = rows[i]
            gradient = y[i] * (w[r] @ scale[r] / lengths[i] + w[-1]) - 1 + alpha[i] * 0.5 / cost
            new = max(0.0, alpha[i] - gradient / norms)
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[r] += step / lengths[i] * scale[r]
                w[-1] += step
                alpha[i] = new
    return w


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, by Newton's method with a little damping."""
    # Softened targets keep the slope finite when the margins separate the classes.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, line = np.stack([margins, np.ones_like(margins)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        curve = (x * np.maximum(p * (1 - p), 1e-6)) @ x.T + 1e-6 * np.eye(2)
        line = line + np.linalg.solve(curve, x @ (target - p))
    return float(max(line[0], 0)), float(line[1])


@dataclass
class QualityModel:
    ratio: np.ndarray  # per feature, its class log-count ratio
    weights: np.ndarray  # per feature, and last the bias
    slope: float
    offset: float

    def margins(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        both, squares = self.ratio * self.weights[:-1], self.ratio**2
        return np.array([both[r].sum() / (np.sqrt(squares[r].sum()) + 1e-9) for r in rows]) + self.weights[-1]

    def score(self, texts: pa.Array) -> np.ndarray:
        margins = self.margins(features(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, good_share: float, cost: float = 1.0) -> QualityModel:
    """The model of texts with labels 1 (good) and 0; ``good_share`` is the share of 1 among all labelled rows."""
    good = np.asarray(labels, dtype=float) == 1
    odds = float(np.log((good_share + 1e-3) / (1 - good_share + 1e-3)))
    if good.all() or not good.any():
        return QualityModel(np.zeros(SIZE + 1), np.zeros(SIZE + 2), 0.0, odds)
    rows = list(features(texts))

    def learn(chosen: np.ndarray) -> QualityModel:
        seen = np.ones((2, SIZE + 1))
        for i in chosen:
            seen[int(good[i]), rows[i]] += 1
        ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
        y = np.where(good[chosen], 1.0, -1.0)
        return QualityModel(ratio, dual_coordinate_descent([rows[i] for i in chosen], ratio, y, cost), 1.0, 0.0)

    # The curve needs margins of rows that a model hasn't seen: learn on one half, measure the other, and the reverse.
    margins, half = np.zeros(len(rows)), np.arange(len(rows)) % 2 == 0
    for part in (half, ~half):
        margins[~part] = learn(np.flatnonzero(part)).margins(rows[i] for i in np.flatnonzero(~part))
    slope, offset = logistic_curve(margins, good)
    whole = learn(np.arange(len(rows)))
    # The sample has other class shares than the labelled rows; this puts the score back on theirs.
    offset += odds - float(np.log(good.sum() / (~good).sum()))
    return QualityModel(whole.ratio, whole.weights, slope, offset)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents that have a label; ids are chosen first, so only texts of the sample are gathered."""
    labels = labels.filter("quality IN (0, 1)")
    share = labels.agg(F.avg("quality")).first()[0]
    picked = labelled_ids(labels, "quality", PER_CLASS)
    # The sample's size is bounded by PER_CLASS.
    rows = docs.join(F.broadcast(picked), docs["doc_id"] == picked["picked_id"])
    rows = rows.select(docs["text"], "picked_id", "picked_label")
    sample = rows.toArrow().sort_by("picked_id")
    return fit(sample.column(0), sample.column(2).to_numpy(), 0.5 if share is None else share)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row: doc_id and score, higher for texts likelier to be good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(batch.column(1)), pa.float64())], names=["doc_id", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of the rows that aren't held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train(docs, labels.filter(~held_out()))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
