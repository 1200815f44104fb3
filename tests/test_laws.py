"""Laws the ranking obeys whatever the data: checked on the test tables and on a skewed set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sightline.columns import CNT, DET, ITEM, LOC
from sightline.operators import counts as C
from sightline.operators import dedup as D
from sightline.operators import locations as L
from sightline.operators import ranking as R
from sightline.plans import reports as P
from sightline.plans.tables import Tables
from sightline.sources.synthetic import generate_detections, generate_locations


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def known(spark, sf01):
    cached = P.known_counts(Tables(spark, sf01)).cache()
    yield cached
    cached.unpersist()


@pytest.mark.parametrize("buckets", [1, 2, 7, 10, 64])
def test_salted_equals_plain(spark, known, buckets):
    assert rows(R.top_x_items_salted(known, 10, buckets)) == rows(R.top_x_items(known, 10))


def test_salted_equals_plain_above_the_window_limit_threshold(spark, known):
    assert rows(R.top_x_items_salted(known, 1001, 3)) == rows(R.top_x_items(known, 1001))


def test_top_x_is_a_prefix_of_top_x_plus_one(spark, known):
    small = set(rows(R.top_x_items(known, 3)))
    big = set(rows(R.top_x_items(known, 4)))
    assert small <= big
    assert all(int(r[1]) == 4 for r in big - small)


def test_counts_sum_to_distinct_ids(spark, sf01):
    t = Tables(spark, sf01)
    total = C.item_counts(P.survivors(t)).agg(F.sum(CNT)).first()[0]
    ids = t.detections.agg(F.countDistinct(DET), F.max(F.col(DET).isNull().cast("int"))).first()
    assert total == ids[0] + ids[1]


def test_counting_distinct_ids_per_pair_is_not_the_same(spark, sf01):
    t = Tables(spark, sf01)
    wrong = t.detections.groupBy(LOC, ITEM).agg(F.countDistinct(DET).alias(CNT))
    assert rows(wrong) != rows(C.item_counts(P.survivors(t)))


def test_repartitioning_and_repeating_input_changes_nothing(spark, sf01):
    t = Tables(spark, sf01)
    base = rows(R.top_x_items(L.keep_known(C.item_counts(D.dedup_detections(t.detections)), t.locations), 10))
    shuffled = t.detections.repartition(13, F.rand(3))
    doubled = shuffled.unionByName(t.detections.repartition(5))
    again = R.top_x_items(L.keep_known(C.item_counts(D.dedup_detections(doubled)), t.locations), 10)
    assert rows(again) == base


def test_idle_and_ranked_locations_split_the_location_ids(spark, sf01):
    idle = {r[0] for r in P.idle_locations(spark, sf01).collect()}
    ranked = {r[0] for r in P.top_x_items(spark, sf01, 1).collect()}
    every = {r[0] for r in Tables(spark, sf01).locations.select(LOC).distinct().collect()}
    assert idle.isdisjoint(ranked) and idle | ranked == every


def test_hot_location_shares_sum_to_one(spark, sf01):
    t = Tables(spark, sf01)
    shares = C.hot_locations(P.survivors(t), 0.0).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)


def test_skewed_location_with_many_items(spark):
    """Nine in ten rows at one location with thousands of distinct items: salted equals plain."""
    base = generate_detections(spark, 20_000, locations=20, items=[f"item-{i}" for i in range(40)])
    hot = generate_detections(spark, 180_000, locations=1, items=[f"label-{i}" for i in range(3000)], seed=9)
    hot = hot.withColumn(DET, F.col(DET) + F.lit(1_000_000))
    dets = base.unionByName(hot).select(LOC, DET, ITEM)
    locs = generate_locations(spark, 20)
    counts = L.keep_known(C.item_counts(D.dedup_detections(dets)), locs).cache()
    plain = rows(R.top_x_items(counts, 10))
    assert len([r for r in plain if r[0] == 1]) == 10
    for buckets in (3, 16):
        assert rows(R.top_x_items_salted(counts, 10, buckets)) == plain


def test_item_name_variants_group_spellings(spark):
    # Made-up names for the test: one class under four spellings, plus one unrelated name.
    names = ["fire hydrant", "Fire Hydrant", " fire  hydrant", "fire hydrant ", "bench"]
    dets = spark.createDataFrame([(1, i, n) for i, n in enumerate(names)], "geographical_location_oid bigint, detection_oid bigint, item_name string")
    from sightline.operators.quality import item_name_variants

    got = rows(item_name_variants(dets))
    assert [r[1] for r in got] == sorted(names[:4], key=repr) or {r[1] for r in got} == set(names[:4])
    assert {r[0] for r in got} == {"fire hydrant"}
