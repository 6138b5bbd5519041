"""Strongholds equal a search over all pairs of venues, in dense cities and across gaps."""

from __future__ import annotations

import math
import random

import pytest

from tallyspark.operators.strongholds import EARTH_KM, party_strongholds


def apart(a: tuple, b: tuple) -> float:
    (x, y), (u, v) = [(math.radians(p[0]), math.radians(p[1])) for p in (a, b)]
    return 2 * EARTH_KM * math.asin(math.sqrt(math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2))


@pytest.mark.parametrize("lon, lat, spread", [(-68.0, -16.5, 0.12), (180.0, 60.0, 0.2)])
def test_strongholds_equal_a_search_over_all_pairs(spark, lon, lat, spread):
    rng = random.Random(4)
    places = {}
    for i in range(160):
        middle = spread * (i % 3)
        wide = 0.004 if i % 2 else spread
        x = lon + middle + rng.uniform(-wide, wide)
        places[f"7.{i}"] = (x - 360 if x > 180 else x, lat + rng.uniform(-wide, wide), rng.choice(["A", "Á", "B"]))
    places["8.1"] = places["7.1"]
    won = spark.createDataFrame([(3, k, p, 5, 9) for k, (_, _, p) in places.items()] + [(3, "9.9", None, None, 0)], "dept int, venue_id string, winner string, winner_votes long, valid_votes long")
    points = spark.createDataFrame([(k, x, y) for k, (x, y, _) in places.items()] + [("9.9", lon, lat)], "venue_id string, x double, y double")
    found = {r.venue_id: (r.stronghold_id, r.venues, r.party_votes, r.valid_votes) for r in party_strongholds(spark, won, points).collect()}
    label = lambda k: "B" if places[k][2] == "B" else "A"
    expected: dict = {}
    for start in places:
        seen, todo = {start}, [start]
        while todo:
            at = todo.pop()
            new = {k for k in places if k not in seen and label(k) == label(at) and apart(places[at], places[k]) <= 2}
            seen |= new
            todo += new
        expected[start] = (min(seen), len(seen), 5 * len(seen), 9 * len(seen))
    assert found == expected and len({v[0] for v in found.values()}) > 5
