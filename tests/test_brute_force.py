"""The ranking equals a brute-force implementation of its rules on random small inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

from helpers import detections, locations
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from sightline.plans.ranking_job import ranking_plan

# Names that differ only by case, spacing or Unicode form, plus a null item.
ITEM_NAMES = ["a", "A", "b", " a", "a ", "\u00e9", "e\u0301", None]


def brute_force_top_x(dets, locs, x):
    """The rules, spelled out: one copy per id (smallest location then item, nulls last, strings by
    UTF-8 bytes), counts per (location, item), known locations only, rank by count then item."""

    def copy_order(pair):
        loc, item = pair
        return (loc is None, loc or 0, item is None, (item or "").encode())

    copies = defaultdict(list)
    for loc, det, item in dets:
        copies[det].append((loc, item))
    counts = Counter(min(pairs, key=copy_order) for pairs in copies.values())
    known = {loc for loc, _ in locs if loc is not None}
    per_location = defaultdict(list)
    for (loc, item), count in counts.items():
        if loc in known:
            per_location[loc].append((item, count))
    result = []
    for loc, items in per_location.items():
        items.sort(key=lambda t: (-t[1], t[0] is None, (t[0] or "").encode()))
        kept = items[: max(x, 0)]  # X of zero or less keeps nothing
        result += [(loc, str(rank), item) for rank, (item, _) in enumerate(kept, start=1)]
    return sorted(result, key=repr)


detection_rows = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3, 4]),
        st.sampled_from([None, 0, 1, 2, 3, 4, 5, 6, 7]),
        st.sampled_from(ITEM_NAMES),
    ),
    max_size=40,
)
location_rows = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3]), st.sampled_from(["p", "q", None, "p annex"])), max_size=6
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dets=detection_rows, locs=location_rows, x=st.integers(min_value=-1, max_value=4))
@example(dets=[(1, None, "a"), (1, 0, "A")], locs=[(1, "p")], x=-1)
@example(dets=[(2, 5, "e\u0301"), (2, 6, "\u00e9"), (None, 5, "a")], locs=[(2, None), (2, "q")], x=1)
def test_ranking_equals_brute_force(spark, dets, locs, x):
    got = ranking_plan(detections(spark, dets), locations(spark, locs), x).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force_top_x(dets, locs, x)
