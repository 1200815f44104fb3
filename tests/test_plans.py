"""The physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import re

from sightline.plans import comparisons as K
from sightline.plans import reports as P


def plan_text(df) -> str:
    df.sparkSession.catalog.clearCache()
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_x_plan(spark, sf01):
    text = plan_text(P.top_x_items(spark, sf01))
    # Two windows, each with a map-side and a final group limit.
    assert text.count("WindowGroupLimit") >= 4
    assert "Partial" in text and "Final" in text
    # Scans read only the columns they use.
    assert "ReadSchema: struct<geographical_location_oid:bigint,detection_oid:bigint,item_name:string>" in text
    assert "ReadSchema: struct<geographical_location_oid:bigint>" in text
    # No Python in the ranking.
    assert "Python" not in text and "ArrowEvalPython" not in text
    # Three shuffles of detection-derived data plus one of the location ids.
    exchanges = set(re.findall(r"\bExchange \((\d+)\)", text))
    broadcasts = set(re.findall(r"BroadcastExchange \((\d+)\)", text))
    assert len(exchanges) == 4 and len(broadcasts) <= 1


def test_period_filter_reaches_the_scan(spark, sf01):
    text = plan_text(P.top_x_items_in_period(spark, sf01))
    assert "PushedFilters: [IsNotNull(timestamp_detected), GreaterThanOrEqual(timestamp_detected" in text


def test_global_reports_use_top_k_not_a_global_sort(spark, sf01):
    for df in (P.global_top_items(spark, sf01), P.busiest_locations(spark, sf01)):
        assert "TakeOrderedAndProject" in plan_text(df)


def test_large_location_table_falls_back_to_a_sort_merge_join_on_counts(spark, sf01):
    """When the location side is over the broadcast size limit, the join moves to the count table
    and shares the ranking's partitioning: still three shuffles of detection-derived data."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(P.top_x_items(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "BroadcastExchange" not in text
    exchanges = set(re.findall(r"\bExchange \((\d+)\)", text))
    assert len(exchanges) == 4  # id, (location, item), location for the join and ranking; location ids


def test_small_batches_probe_the_stored_ids_without_shuffling_them(spark):
    from pyspark.sql import functions as F

    from sightline.columns import DET, ITEM, LOC
    from sightline.plans.incremental import drop_counted

    history = spark.range(0, 100_000).select(F.col("id").alias(DET))
    batch = spark.range(99_990, 100_010).select(F.col("id").alias(DET), F.lit(1).alias(LOC), F.lit("a").alias(ITEM))
    kept = drop_counted(batch, history)
    text = plan_text(kept)
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text and "SortMergeJoin" not in text
    assert sorted(r[0] for r in kept.collect()) == list(range(100_000, 100_010))
    # Without a known size, the same result through a plain anti-join.
    assert sorted(r[0] for r in drop_counted(batch, history).collect()) == list(range(100_000, 100_010))


def test_salted_ranking_spreads_a_location_over_its_buckets(spark, sf01):
    text = plan_text(P.top_x_items_salted(spark, sf01))
    # First phase shuffled by (location, salt bucket), second by location; both cut by a group limit.
    assert re.search(r"hashpartitioning\(geographical_location_oid#\d+L, salt#\d+L", text)
    assert text.count("WindowGroupLimit") >= 6


def test_ids_of_batches_and_first_load_are_dealt_out_once(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(P.batch_quality_profile(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(set(re.findall(r"hashpartitioning\(detection_oid#\d+L[^\]]*plan_id=\d+", text))) == 1


def test_trend_deals_out_its_counts_by_location_once(spark, sf01):
    text = plan_text(K.location_item_trend(spark, sf01))
    # The ranking by day and the sums over two days follow the partitions of that shuffle.
    assert re.search(r"hashpartitioning\(geographical_location_oid#\d+L, \d+\), REPARTITION_BY_NUM", text)
    assert not re.search(r"hashpartitioning\(geographical_location_oid#\d+L, day#\d+, \d+\)", text)
