"""Every report with reference SQL equals that SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck

from sightline.plans import incremental as I
from sightline.plans import reports as P
from sightline.plans import twins as G

REPORTS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(P)
    if name.endswith("_SQL") and hasattr(P, name[: -len("_SQL")].lower())
)


@pytest.fixture(scope="module")
def duck_sf01(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf01, duck_sf01, name):
    assert_same(getattr(P, name)(spark, sf01), duck_sf01, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_dirty_tables(spark, odd, duck_odd, name):
    assert_same(getattr(P, name)(spark, odd), duck_odd, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["incremental_item_counts", "incremental_ranking_job", "incremental_rank_changes"])
def test_incremental_matches_sql(spark, sf001, name):
    assert_same(getattr(I, name)(spark, sf001), duck(sf001), getattr(I, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["generate_detections", "generate_locations", "generate_job"])
def test_twins_match_sql(spark, sf001, name):
    assert_same(getattr(G, name)(spark, sf001), duck(sf001), getattr(G, name.upper() + "_SQL"))
