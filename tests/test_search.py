"""Business search on hand-placed documents (0.1 degree of arc is about 6.9 miles)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rowsets import rows_of
from marquee.functions.geo import haversine_miles
from marquee.operators import search as S
from marquee.sources import schemas

# Made-up directory documents placed around the origin, the antimeridian and the pole.
DOCS = [
    (1, "Alpha", "a", "Northby", "NA", 0.0, 0.0, ["Food", "Bakeries"]),
    (2, "Alpha", "b", "Northby", "NA", 0.1, 0.0, ["Food"]),
    (3, "Beta", "c", "northby", "NA", 0.2, 0.0, ["Food"]),
    (4, "Cash$Co", "d", "Northby", "NA", 0.0, 0.1, ["Specialty Food"]),
    (5, "Delta", "e", "Southby", "NA", None, None, ["Food"]),
    (6, "East", "f", "Dateline", "NA", 0.0, 179.95, ["Food"]),
    (7, "Pole", "g", "Polar", "NA", 89.95, 180.0, ["Food"]),
    (8, "Empty", "h", "Southby", "NA", 0.0, 0.0, []),
    (9, "NoCats", "i", None, None, 0.0, 0.0, None),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, schemas.BUSINESSES)


def _py_miles(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    a = min(a, 1.0)
    return 2 * 3959 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_city_is_exact(docs):
    assert sorted(r.full_address for r in S.by_city(docs, "Northby").collect()) == ["a", "b", "d"]


@pytest.mark.parametrize(
    "centre,miles,wanted,names",
    [
        ((0.0, 0.0), 10, ["Food", "Bakeries"], ["Alpha", "Alpha"]),
        ((0.0, 0.0), 0, ["Food"], ["Alpha"]),
        ((0.0, -179.95), 10, ["Food"], ["East"]),
        ((89.95, 0.0), 10, ["Food"], ["Pole"]),
        ((0.0, 0.0), 10, [], []),
        ((0.0, 0.0), 100, ["Specialty"], []),
    ],
)
def test_radius_and_categories(docs, centre, miles, wanted, names):
    assert sorted(r.name for r in S.by_location(docs, centre[0], centre[1], miles, wanted).collect()) == names


def test_distance_laws(spark, docs):
    d = {r.business_id: r.distance_miles for r in S.distances(docs, 0.0, 0.0).collect()}
    assert d[5] is None
    assert abs(d[2] - 6.909759) < 1e-5
    pts = spark.createDataFrame([(10.0, 20.0, -30.0, 179.9), (89.99, 0.0, 89.99, 180.0), (0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double")
    for r in pts.select(haversine_miles("a", "b", "c", "d").alias("x"), haversine_miles("c", "d", "a", "b").alias("y"), "*").collect():
        assert r.x == pytest.approx(r.y) and not math.isnan(r.x)
        assert r.x == pytest.approx(_py_miles(r.a, r.b, r.c, r.d))


def test_city_category_counts(spark):
    rows = DOCS + [(1, "Alpha", "a", "Northby", "NA", 0.0, 0.0, ["Food", "Bakeries", "Food"])]
    got = {(r.city, r.category): r.businesses for r in S.city_category_counts(spark.createDataFrame(rows, schemas.BUSINESSES)).collect()}
    assert got[("Northby", "Food")] == 2 and got[("Northby", "Bakeries")] == 1 and ("None", "Food") not in got
    assert all(c is not None for c, _ in got)


def test_batch_search_matches_brute_force(spark):
    rng = random.Random(1)
    docs = []
    for i in range(600):
        lat = rng.choice([rng.uniform(-60, 60), rng.uniform(89.5, 90), rng.uniform(-1, 1)])
        lon = rng.choice([rng.uniform(-180, 180), rng.uniform(179.5, 180), rng.uniform(-180, -179.5)])
        cats = rng.sample(["Food", "Bars", "Pizza", "food"], rng.randint(0, 2))
        docs.append((i, f"b{i}", "x", rng.choice(["Northby", "Southby", "northby"]), "NA", lat, lon, cats))
    reqs = [(1, "city", "Northby", None, None, None, None), (2, "city", "Nowhere", None, None, None, None)]
    for j in range(3, 60):
        d = rng.choice(docs)
        reqs.append((j, "radius", None, d[5] + rng.uniform(-0.3, 0.3), d[6], rng.choice([0.0, 5.0, 50.0, 400.0, 9000.0]),
                     rng.sample(["Food", "Bars", "Pizza"], rng.randint(0, 2))))
    reqs.append((99, "radius", None, 90.0, 0.0, 100.0, ["Food"]))
    bdf = spark.createDataFrame(docs, schemas.BUSINESSES)
    rdf = spark.createDataFrame(reqs, schemas.SEARCH_REQUESTS)
    got = sorted(tuple(r) for r in S.batch_search(rdf, bdf).collect())
    expected = []
    for rid, kind, city, lat, lon, miles, wanted in reqs:
        for b in docs:
            if kind == "city" and b[3] == city:
                expected.append((rid, b[0]))
            elif kind == "radius" and set(b[7]) & set(wanted) and _py_miles(lat, lon, b[5], b[6]) <= miles:
                expected.append((rid, b[0]))
    assert got == sorted(expected)


def test_batch_search_plan_has_no_cartesian_product(spark, docs):
    reqs = spark.createDataFrame([(1, "radius", None, 0.0, 0.0, 10.0, ["Food"])], schemas.SEARCH_REQUESTS)
    plan = S.batch_search(reqs, docs)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_business_lines(docs):
    lines = {r.business_id: r.line for r in S.business_lines(docs).collect()}
    assert lines[4] == "Cash$Co$d$Northby$NA" and lines[9] == "NoCats$i$None$None"
    assert rows_of(S.business_lines(docs).where(F.col("business_id") == 1)) == [(1, "Alpha$a$Northby$NA")]
