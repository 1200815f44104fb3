"""Camera sessions and handovers: hand-worked rows, brute force on random ones, and the reference SQL."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same, duck, rows_of
from helpers import full_detections

from sightline.plans import cameras

HOUR = 3_600_000


def test_sessions_by_hand(spark):
    rows = [(1, 7, 1, "a", 0), (1, 7, 2, "a", 6 * HOUR), (1, 7, 2, "a", 6 * HOUR), (2, 7, 1, "b", 12 * HOUR + 1)]
    rows += [(1, 7, 3, "a", 40 * HOUR), (1, 7, 4, "a", 45 * HOUR), (1, 7, 3, None, 50 * HOUR)]  # over two midnights
    rows += [(1, 8, None, "a", 5), (1, 9, 9, "a", None), (None, 8, None, "a", -HOUR)]
    want = [(7, 0, 6 * HOUR, 2), (7, 12 * HOUR + 1, 12 * HOUR + 1, 1), (7, 40 * HOUR, 50 * HOUR, 2), (8, -HOUR, 5, 0)]
    found = cameras.camera_activity(full_detections(spark, rows))
    assert rows_of(found.collect()) == sorted(want, key=repr)


def test_handovers_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(2), rng.randrange(4), i, rng.choice("ab"), rng.randrange(400)) for i in range(500)]
    want = []
    for loc, camera, _, item, time in rows:
        later = [(t, c) for place, c, _, x, t in rows if (place, x) == (loc, item) and c != camera and 0 < t - time <= 9]
        if later:
            want.append((loc, item, time, camera, min(later)[1], min(later)[0] - time))
    found = cameras.handovers(full_detections(spark, rows), within_ms=9).collect()
    assert rows_of(tuple(r)[:6] for r in found for _ in range(r["n"])) == rows_of(want)


@pytest.mark.parametrize("name", ["camera_sessions", "camera_handovers"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_camera_reports_match_sql(spark, folder, name, request):
    folder = request.getfixturevalue(folder)
    assert_same(getattr(cameras, name)(spark, folder), duck(folder), getattr(cameras, f"{name.upper()}_SQL"))
