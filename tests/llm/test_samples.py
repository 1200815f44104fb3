"""The training sample: the rows with the smallest hashes of each label, also of a very frequent one."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from sightline.llm.samples import labelled_ids


def test_the_sample_is_the_lowest_hashes_of_each_label(spark):
    label = F.when(F.col("id") % 50 == 0, "rare").when(F.col("id") % 7 == 0, None).otherwise("frequent")
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), label.alias("label"), F.lit(1).alias("size"))
    found = defaultdict(list)
    for doc_id, name, _ in rows.withColumn("size", F.xxhash64("doc_id")).orderBy("size", "doc_id").collect():
        if name is not None:
            found[name].append(doc_id)
    for most in (0, 30, 1000):
        want = {(i, name) for name, ids in found.items() for i in ids[:most]}
        assert {tuple(r) for r in labelled_ids(rows, "label", most).collect()} == want
    assert labelled_ids(rows.limit(0), "label", 5).count() == 0
