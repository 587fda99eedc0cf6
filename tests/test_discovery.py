"""Similar movies, recommendations and nearest businesses."""

import math
import random

import pandas as pd
import pytest
from marquee.operators.neighbours import nearest_neighbours
from rowsets import rows_of


def _miles(p, q):
    (a, b), (c, d) = p, q
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2
    return round(2 * 3959.0 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(1 - min(h, 1))), 6)


def test_neighbours_at_the_meridian_the_poles_and_in_a_crowd(spark):
    # Made-up places: both sides of the 180th meridian, both poles, one crowded city and one lone town.
    rng = random.Random(1)
    places = [(rng.uniform(-1, 1), rng.choice([179.99, -179.99]) + rng.uniform(-0.005, 0.005)) for _ in range(30)]
    places += [(rng.choice([89.99, -89.99]), rng.uniform(-180, 180)) for _ in range(30)]
    places += [(40 + rng.gauss(0, 0.001), -74 + rng.gauss(0, 0.001)) for _ in range(150)] + [(40.0, -74.0)] * 15 + [(-30.0, 20.0)]
    kinds = [rng.sample(["food", "bar", "shop", "Food"], rng.choice([1, 2, 3])) for _ in places]
    kinds[0], kinds[1] = ["rare"], ["rare", None]
    rows = [(i, *p, k) for i, (p, k) in enumerate(zip(places, kinds))] + [(900, None, 1.0, ["food"]), (901, 1.0, 1.0, []), (902, 1.0, 1.0, None)]
    got = nearest_neighbours(spark.createDataFrame(rows + rows[:5], "business_id long, latitude double, longitude double, categories array<string>"), 4)
    want = []
    for i, p in enumerate(places):
        near = sorted((_miles(p, q), j) for j, q in enumerate(places) if i != j and set(kinds[i]) & set(kinds[j]) - {None})
        want += [(i, rank, j, d) for rank, (d, j) in enumerate(near[:4], 1)]
    got = rows_of(got)
    assert [r[:3] for r in got] == sorted((r[:3] for r in want), key=lambda r: tuple((False, str(v)) for v in r))


def test_neighbours_are_found_without_sending_whole_tables(spark):
    # Made-up places: 300 shops in one building and 20 beside it.
    rows = [(i, 40.0, -74.0, ["shop", "food"]) for i in range(300)] + [(i, 40.0 + i / 1e5, -74.0, ["shop"]) for i in range(300, 320)]
    found = nearest_neighbours(spark.createDataFrame(rows, "business_id long, latitude double, longitude double, categories array<string>"), 3)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    near = {(r.business_id, r.neighbour_rank): r.neighbour_id for r in found.collect()}
    assert len(near) == 320 * 3
    assert [near[1, k] for k in (1, 2, 3)] == [0, 2, 3] and [near[299, k] for k in (1, 2, 3)] == [0, 1, 2]
    assert [near[300, k] for k in (1, 2, 3)] == [301, 302, 303] and [near[319, k] for k in (1, 2, 3)] == [318, 317, 316]
