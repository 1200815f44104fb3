"""The detection archive: several runs end as one, stops and reruns count nothing twice, periods span both tables."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from conftest import assert_same, duck, rows_of
from helpers import full_detections, locations

from sightline.operators import counts, ranking
from sightline.plans import archive
from sightline.streaming.store import LoadStore

DAY = 86_400_000
ROWS = [(i % 3, i % 5, i, "abcde"[i * i % 5], i * DAY // 4) for i in range(80)]
ROWS += [ROWS[5], (2, 9, 5, "z", 0), (None, 1, 90, None, 3), (1, 1, 91, "a", None), (1, 1, None, "n", 2 * DAY), (1, 1, None, "m", 9 * DAY)]


def day(n):
    return date(1970, 1, 1) + timedelta(n)


def state(found):
    return rows_of(found.counts().collect()), rows_of(found.remaining().collect())


def test_two_runs_end_as_one_and_reruns_change_nothing(spark, scratch, monkeypatch):
    rows = full_detections(spark, ROWS)
    once = archive.DetectionArchive(spark, f"{scratch}/once")
    assert state(once) == ([], [])
    assert once.run(rows, day(12))
    twice = archive.DetectionArchive(spark, f"{scratch}/twice")
    assert twice.run(rows, day(5))

    def stopped(*_):
        raise KeyboardInterrupt

    before = state(twice)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(LoadStore, "commit", stopped)
        twice.run(rows, day(11))
    restarted = archive.DetectionArchive(spark, f"{scratch}/twice")
    assert state(restarted) == before
    assert restarted.run(rows, day(12))
    assert state(restarted) == state(once)
    assert not restarted.run(rows, day(12)) and not restarted.run(rows, day(3))
    archived, left = state(restarted)
    assert sum(r[3] for r in archived) + len(left) == len({r[2] for r in ROWS})
    assert (1, 1, 91, "a", None) in left


def test_a_period_spans_archived_and_remaining_days(spark, scratch):
    found = archive.DetectionArchive(spark, scratch)
    found.run(full_detections(spark, ROWS[:80]), day(8))
    known = locations(spark, [(1, "a"), (2, "b")])
    inside = full_detections(spark, [r for r in ROWS[:80] if r[0] and 4 * DAY <= r[4] < 13 * DAY])
    want = ranking.top_x_items(counts.item_counts(inside), 2)
    assert rows_of(found.top_x_items(known, day(4), day(12), 2).collect()) == rows_of(want.collect())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_archive_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(archive.archive_detections_job(spark, folder), duck(folder), archive.ARCHIVE_DETECTIONS_JOB_SQL)
