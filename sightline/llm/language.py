"""Language identification by the nearest centroid.

A text is the normalised TF-IDF vector of its byte trigrams (letters only, in
lower case, square roots of counts). Training clusters the vectors of each language, so that
a language with several kinds of text has several centroids, and a text takes the
language of the centroid with the largest cosine. Small clusters that lie nearer
to another language, or to a cluster of one, are dropped: they come from wrongly
labelled rows.

A text that lies too far from its centroid is rejected as none of the known
languages. Texts with few different trigrams have smaller cosines than others in the
same language, so a cosine is first divided by what such texts usually reach. The
limit of this closeness lies halfway between the texts of the centroid's language and
those of the other languages, which stand for languages that the model doesn't know.

The model is fitted on a bounded sample: at most ``PER_LANGUAGE`` texts of each
label, those with the smallest hash of their id. Every text is then scored whole,
in Arrow batches, without a shuffle.

Defined cases: a text that is null or has no letter is ``und`` with score 0 and
rejected; without any labelled row every text is; equal cosines go to the label
that comes first in order; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sightline.llm.ngrams import gram_numbers
from sightline.llm.samples import held_out, labelled_ids
from sightline.llm.staging import table

PER_LANGUAGE = 600
CENTROIDS = 4
WIDTH, SIZE = 3, 4096
UNKNOWN = "und"
# A cluster with less than this share of its language counts as noise if another language lies nearer.
LEAST_SHARE = 0.25
# The share of a language's own texts, and of each other language's, that its limit is set without.
TAIL = 0.05


def counts(texts: pa.Array) -> Iterator[np.ndarray]:
    for numbers in gram_numbers(texts, WIDTH, SIZE, letters_only=True):
        yield np.sqrt(np.bincount(numbers, minlength=SIZE).astype(np.float32))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    names: list[str]  # of each centroid's language
    weights: np.ndarray  # inverse document frequencies
    centroids: np.ndarray
    half: np.ndarray  # per centroid, the richness at which its language's texts reach a cosine of one half
    least: np.ndarray  # per centroid, the smallest closeness that isn't rejected

    def score(self, texts: pa.Array) -> Iterator[tuple[str, float, bool]]:
        """Per text: its language, the cosine to the nearest centroid, and whether it is rejected."""
        for text, row in zip(texts, counts(texts), strict=True):
            if not self.names or not any(map(str.isalpha, text.as_py() or "")):
                yield UNKNOWN, 0.0, True
                continue
            near = self.centroids @ _unit(row * self.weights)
            best = int(np.argmax(near))
            score = float(min(1.0, max(0.0, near[best])))
            yield self.names[best], score, bool(closeness(score, richness(row), self.half[best]) < self.least[best])


def richness(rows: np.ndarray) -> np.ndarray:
    """The number of different trigrams in each text, where rare ones beside very frequent ones count less."""
    return (rows**2).sum(axis=-1) ** 2 / np.maximum((rows**4).sum(axis=-1), 1)


def closeness(cosine: np.ndarray, rich: np.ndarray, half: float) -> np.ndarray:
    """Cosines as parts of those that texts of this richness usually reach."""
    return cosine * (1 + half / np.maximum(rich, 1))


def cluster(vectors: np.ndarray, most: int, rounds: int = 12) -> np.ndarray:
    """The cluster of each unit vector; the first centres are chosen far apart."""
    centres = [_unit(vectors.mean(axis=0))]
    nearest = vectors @ centres[0]
    while len(centres) < min(most, len(vectors)):
        centres.append(vectors[int(np.argmin(nearest))])
        nearest = np.maximum(nearest, vectors @ centres[-1])
    centre = np.array(centres)
    for _ in range(rounds):
        own = np.argmax(vectors @ centre.T, axis=1)
        centre = _unit(np.array([vectors[own == k].sum(axis=0) for k in range(len(centre))]))
    return own


def fit(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """The model of labelled texts; those without trigrams take no part."""
    rows = np.array(list(counts(texts)), dtype=np.float32).reshape(-1, SIZE)
    label = np.array(labels, dtype=object)[rows.any(axis=1)]
    rows = rows[rows.any(axis=1)]
    weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _unit(rows * weights)
    names = sorted(set(label))
    whole = np.array([_unit(vectors[label == x].mean(axis=0)) for x in names]).reshape(-1, SIZE)
    found = []
    for i, name in enumerate(names):
        own = vectors[label == name]
        groups = cluster(own, CENTROIDS)
        for k in np.unique(groups):
            members = own[groups == k]
            found.append((i, len(members) < LEAST_SHARE * len(own), _unit(members.mean(axis=0))))
    centre = np.array([x[2] for x in found], dtype=np.float32).reshape(-1, SIZE)
    language = np.array([x[0] for x in found], dtype=int)
    between = centre @ centre.T
    np.fill_diagonal(between, -1)
    noise = [
        small and (int(np.argmax(whole @ c)) != i or language[int(np.argmax(near))] != i)
        for (i, small, c), near in zip(found, between, strict=True)
    ]
    centre, kept = centre[~np.array(noise, dtype=bool)], [names[x[0]] for x, bad in zip(found, noise, strict=True) if not bad]
    half, least = limits(vectors @ centre.T, richness(rows), label, kept)
    return LanguageModel(kept, weights, centre, half, least)


def limits(cosines: np.ndarray, rich: np.ndarray, label: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``half`` and ``least`` of each centroid, from the cosines of all training texts to all centroids.

    The centroids of a language share the most tolerant values, since a centroid of
    repeated texts says little about others.
    """
    language, found = np.array(names, dtype=object), {}
    for k, name in enumerate(names):
        # The texts of this language that are nearest to this centroid among its own.
        own = label == name
        own[own] = np.argmax(np.where(language == name, cosines[own], -1), axis=1) == k
        if own.any():
            half = np.median(rich[own] * (1 / np.clip(cosines[own, k], 1e-3, 1) - 1))
            close = closeness(cosines[:, k], rich, half)
            low = np.quantile(close[own], TAIL)
            high = max((np.quantile(close[label == x], 1 - TAIL) for x in set(label) - {name}), default=0.0)
            found.setdefault(name, []).append((half, min(low, (low + high) / 2)))
    return np.array([max(x[0] for x in found[n]) for n in names]), np.array([min(x[1] for x in found[n]) for n in names])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, lang_pred, score (0 to 1) and rejected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.score(batch.column(1)))
            columns = zip(*found, strict=True) if found else ([], [], [])
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(columns, kinds, strict=True))],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, lang_pred string, score double, rejected boolean"
    )


def drop_unknown(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with all their columns, without the rows that the model rejects."""

    # Only the texts go through Python, and only their verdicts come back.
    @F.pandas_udf(BooleanType())
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([not rejected for _, _, rejected in model.score(pa.array(texts, pa.string()))], dtype=bool)

    return docs.filter(known(docs["text"]))


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from labelled documents; ids are chosen first, so only texts of the sample are gathered."""
    picked = labelled_ids(docs, "lang", per_language)
    # The sample's size is bounded by per_language.
    rows = docs.join(F.broadcast(picked), docs["doc_id"] == picked["picked_id"])
    sample = rows.select(docs["text"], "picked_id", "picked_label").toArrow().sort_by("picked_id")
    return fit(sample.column(0), sample.column(2).to_pylist())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the rows that aren't held out."""
    docs = table(spark, folder, "documents")
    found = identify(docs, train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
