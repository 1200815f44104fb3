"""Item surges: the moment of the alert, repeats, batches of several files, restarts."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from conftest import assert_same, duck, rows_of
from helpers import locations

from sightline.columns import BATCH_SCHEMA
from sightline.streaming import reports
from sightline.streaming.jobs import stream_item_surges
from sightline.streaming.source import land_batches
from sightline.streaming.store import LoadStore
from sightline.streaming.surges import ItemSurges

# Detections of (location, item) by batch; there is no batch 4, and location 9 is unknown.
COUNTS = {
    1: {(1, "cat"): 2, (1, None): 1},
    2: {(1, "cat"): 1, (9, "cat"): 9},
    3: {(1, "cat"): 3, (1, None): 2, (9, "cat"): 50},
    5: {(1, "cat"): 3, (2, "dog"): 3, (1, None): 2},
    6: {(1, "cat"): 6, (2, "dog"): 2},
}
# At least three, and twice the mean of the two batches before.
SURGES = [(3, 1, "cat", 3, 1.5), (5, 2, "dog", 3, 0.0), (6, 1, "cat", 6, 3.0)]


def batch(spark, number):
    at = datetime(2026, 12, 1, tzinfo=timezone.utc)
    keys = [key for key, n in COUNTS[number].items() for _ in range(n)]
    rows = [(number, at, place, 1, 1000 * number + i, item, None) for i, (place, item) in enumerate(keys)]
    # Repeats of the batches before count nowhere.
    rows += [(number, at, 1, 1, 1000 * earlier, "dog", None) for earlier in COUNTS if earlier < number for _ in range(5)]
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def test_surges_by_hand(spark, scratch):
    known = locations(spark, [(1, "a"), (1, "b"), (2, None), (None, "c")])
    fold = ItemSurges(LoadStore(spark, scratch), known, preceding=2, least=3)
    assert fold.surges().count() == 0
    for number in COUNTS:
        assert fold.apply(number, batch(spark, number))
        assert not fold.apply(number, batch(spark, 1))
        assert rows_of(fold.surges().collect()) == [s for s in SURGES if s[0] <= number]


def test_a_stream_of_several_files_a_batch_resumes_after_a_stop(spark, scratch):
    rows = {n: spark.createDataFrame([(n, None, 1, 1, 100 * n + i, "cat", None) for i in range(12 if n == 8 else 2)], BATCH_SCHEMA) for n in range(1, 10)}
    locations(spark, [(1, "a")]).write.parquet(f"{scratch}/locations")
    for part in (range(1, 8), range(8, 10)):
        for number in part:
            land_batches(rows[number].repartition(3), f"{scratch}/feed")
        found = stream_item_surges(spark, f"{scratch}/feed", f"{scratch}/locations", f"{scratch}/work")
    assert rows_of(found.collect()) == [(8, 1, "cat", 12, 2.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_item_surges_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(reports.streaming_item_surges(spark, folder), duck(folder), reports.STREAMING_ITEM_SURGES_SQL)
