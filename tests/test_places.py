"""Location ids of one place: brute force over random addresses, by pairs and by forms, and the rules for odd rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from conftest import rows_of
from helpers import locations

from sightline.functions.text import normalize_name
from sightline.plans import places
from sightline.plans.tables import Tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(rows):
    """Every pair of addresses is compared; ids take the smallest id they reach."""
    named = [(i, normalize_name(a)) for i, a in rows if a and a.strip()]
    root = {i: i for i, _ in named}
    for (i, a), (j, b) in combinations(named, 2):
        if root[i] != root[j] and [c for c in a if c in "0123456789"] == [c for c in b if c in "0123456789"] and edits(a, b) <= 2:
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    sizes = {r: list(root.values()).count(r) for r in root.values()}
    return [(i, r, sizes[r]) for i, r in root.items() if sizes[r] > 1]


@pytest.mark.parametrize("paired_group", [places.PAIRED_GROUP, 1])
@pytest.mark.parametrize("letters, length, n", [("ab1", 6, 40), ("abcd é", 7, 80), ("abcdefgh", 7, 300)])
def test_places_match_brute_force(spark, paired_group, letters, length, n):
    rng = random.Random(length + n)
    rows = [(rng.randrange(n), "".join(rng.choices(letters, k=rng.randrange(1, length + 1)))) for _ in range(n)]
    found = places.same_places(locations(spark, rows), paired_group)
    assert rows_of(found.collect()) == rows_of(brute_force(rows))


def test_odd_addresses(spark):
    rows = [(1, "12 Café Row"), (2, " 12  CAFÉ row "), (3, "21 Café Row"), (4, None), (5, " "), (6, ""), (None, "12 Café Row")]
    rows += [(7, "9 Elm"), (7, "8 Oak Road"), (8, "9 Elms"), (9, "8 Oak Raod"), (9, "8 Oak Raod"), (10, "77 Long Street"), (10, "77 Long Stret")]
    want = [(1, 1, 2), (2, 1, 2), (7, 7, 3), (8, 7, 3), (9, 7, 3)]
    assert rows_of(places.same_places(locations(spark, rows)).collect()) == rows_of(want)
    assert places.same_places(locations(spark, [])).count() == 0


def test_places_of_the_given_locations(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = {tuple(r) for r in Tables(spark, folder).locations.collect()}
        assert rows_of(places.same_place_ids(spark, folder).collect()) == rows_of(brute_force(rows))
