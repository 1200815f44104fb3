"""Approximate reports stay within their stated error, checked against brute force on the test tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.columns import BATCH, CNT, DET, ITEM, LOC, RECEIVED, TS
from sightline.operators import ranking as R
from sightline.plans import reports as P
from sightline.plans.tables import Tables


def test_distinct_ids_within_a_few_percent(spark, sf01):
    approx = {r[0]: r[1] for r in P.approx_distinct_detections(spark, sf01).collect()}
    exact = {
        r[0]: r[1]
        for r in Tables(spark, sf01).detections.groupBy(LOC).agg(F.countDistinct(DET)).collect()
        if r[1] > 0
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_lag_quantiles_within_rank_error(spark, sf01):
    got = {r[0]: r for r in P.approx_arrival_lag_quantiles(spark, sf01).collect()}
    lags = (
        Tables(spark, sf01)
        .batches.select(BATCH, (F.unix_millis(RECEIVED) - F.col(TS)).alias("lag"))
        .where(F.col("lag").isNotNull())
        .toPandas()
    )
    for batch, group in lags.groupby(BATCH):
        values = sorted(group["lag"].tolist())
        n = len(values)
        row = got[batch]
        assert row["lag_rows"] == n
        for q, value in ((0.5, row["lag_p50_ms"]), (0.95, row["lag_p95_ms"]), (0.99, row["lag_p99_ms"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, f"batch {batch}: {value} is not a lag of the batch"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def assert_within(exact: dict, rows, x: int, error: float):
    """Rows (location, rank, item, count) keep the error bounds against the exact count of every (location, item)."""
    for loc in {key[0] for key in exact}:
        true = {item: c for (place, item), c in exact.items() if place == loc}
        slack = error * sum(true.values())
        cutoff = sorted(true.values(), reverse=True)[x - 1] if len(true) >= x else 0
        found = {r[2]: r[3] for r in rows if r[0] == loc}
        assert len(found) <= x
        assert all(cutoff - slack <= true[item] <= count <= true[item] + slack for item, count in found.items())
        assert {item for item, c in true.items() if c > cutoff + slack} <= set(found)


def test_approx_top_items_within_bounds(spark, sf01):
    exact = {(r[0], r[1]): r[2] for r in P.known_location_counts(spark, sf01).collect()}
    assert_within(exact, P.approx_top_items(spark, sf01, 10, 0.001).collect(), 10, 0.001)


@pytest.mark.parametrize("error", [0.2, 0.02, 0.001])
def test_merged_summaries_of_many_items_keep_the_bounds(spark, scratch, error):
    rng = random.Random(1)
    rows = [(rng.randrange(2), rng.choice([None, f"item {int(rng.random() ** 5 * 9000)}"])) for _ in range(60_000)]
    days = []
    for day in range(3):
        part = spark.createDataFrame(rows[day::3], f"{LOC} long, {ITEM} string").repartition(4)
        R.item_summaries(part, error).write.parquet(f"{scratch}/{day}")
        days.append(f"{scratch}/{day}")
    found = R.approx_top_items(R.merge_summaries(spark.read.parquet(*days)), 10, error).select(LOC, R.RANK_NO, ITEM, CNT).collect()
    assert_within(Counter(rows), found, 10, error)
    assert all(a[3] >= b[3] for a in found for b in found if a[0] == b[0] and a[1] < b[1])
