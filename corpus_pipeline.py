"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a table on the shared file system,
so a job that loses executors only repeats the stage it is in:

1. language: documents in none of the known languages go.
2. exact copies: one document of each group of equal texts stays.
3. near copies: one document of each group of linked texts stays.
4. mix: small sources are repeated, at most twice, so that large ones don't dominate.
5. packing: the tokens of all documents in sequences of 2048.

Run it as ``spark-submit corpus_pipeline.py <folder> <output>``, where the folder holds
``documents.parquet`` and TOKENIZER_DIR names the folder of the tokenizer file.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from sightline.llm import exact_dedup, jaccard_join, language, mixing, packing
from sightline.llm.staging import staged, table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language.drop_unknown(docs, language.train(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jaccard_join.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.repeat_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, packing.read_ranks())


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result is the pieces of the packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)


if __name__ == "__main__":
    from sightline.session import build_session

    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py <folder> <output>")
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
