"""The ranking history: runs by hand, the ranking as of any load, restarts."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck, rows_of
from helpers import detections, locations

from sightline.plans import history
from sightline.streaming.store import LoadStore

LOADS = {
    0: [(1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (9, 4, "b")],
    1: [(1, 5, "b"), (1, 6, "b"), (2, 7, None)],  # b overtakes a
    2: [(1, 5, "a"), (1, 8, "c")],  # id 5 was counted
    4: [(1, 9, "a"), (1, 10, "a")],  # a leads again
}
RUNS = [
    (1, "1", "a", 0, 0, False), (1, "1", "a", 4, None, True), (1, "1", "b", 1, 2, False), (1, "2", "a", 1, 2, False),
    (1, "2", "b", 0, 0, False), (1, "2", "b", 4, None, True), (2, "1", None, 1, None, True),
]


def test_runs_and_past_rankings_after_a_stop(spark, scratch, monkeypatch):
    loads = [(n, detections(spark, rows)) for n, rows in LOADS.items()]
    known = locations(spark, [(1, "x"), (2, "y")])
    assert history.RankingHistory(spark, scratch, known, 2).runs().count() == 0
    history.keep_history(history.RankingHistory(spark, scratch, known, 2), loads[:2])

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(LoadStore, "write_partitioned", stopped)  # ranked, but not yet in the history
        history.RankingHistory(spark, scratch, known, 2).add(*loads[2])
    found = history.keep_history(history.RankingHistory(spark, scratch, known, 2), loads)
    assert rows_of(found.runs().collect()) == sorted(RUNS, key=repr)
    for load in LOADS:
        assert rows_of(found.as_of(load).collect()) == rows_of(found.rankings.read("ranking", load).collect())
    assert not found.add(*loads[1])


def test_history_matches_sql(spark, sf001):
    assert_same(history.ranking_history_job(spark, sf001), duck(sf001), history.RANKING_HISTORY_JOB_SQL)


def test_a_load_stores_only_ranks_that_change_hands(spark, scratch):
    loads = [(n, detections(spark, rows)) for n, rows in LOADS.items()]
    found = history.keep_history(history.RankingHistory(spark, scratch, locations(spark, [(1, "x"), (2, "y")]), 2), loads)
    # Load 2 leaves both ranks of location 1 and the one of location 2 as they were.
    assert [spark.read.schema(found.SCHEMA).parquet(found.store.path("ranks", n)).count() for n in LOADS] == [2, 3, 0, 2]
