"""Right-closed buckets compared with exact rational arithmetic."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.buckets import bucket_of, range_bucket


def _exact(value, n, lo=0, hi=5):
    v = Fraction(value)
    if v < lo or v > hi:
        return None
    if v == lo:
        return 0
    w = Fraction(hi - lo, n)
    k = 0
    while not (lo + k * w < v <= lo + (k + 1) * w):
        k += 1
    return k


def test_half_stars_for_every_fragment_count(spark):
    stars = [i / 2 for i in range(-2, 13)]
    rows = [(float(v), n) for n in range(1, 201) for v in stars]
    df = spark.createDataFrame(rows, "v double, n int")
    for n in (1, 2, 3, 5, 6, 7, 10, 11, 40, 199, 200):
        got = [r.b for r in df.where(F.col("n") == n).select(range_bucket(F.col("v"), n).alias("b")).collect()]
        assert got == [_exact(v, n) for v in stars]
    for n in range(1, 201):
        assert [bucket_of(v, n) for v in stars] == [_exact(v, n) for v in stars]


@settings(max_examples=300, deadline=None)
@given(st.integers(min_value=-20, max_value=120), st.integers(min_value=1, max_value=60))
def test_tenths(value, n):
    assert bucket_of(value / 10, n) == _exact(Fraction(value, 10), n)


def test_decimal_edges_in_spark(spark):
    values = [i / 100 for i in range(0, 501)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for n in (3, 7, 50, 125):
        got = [r.b for r in df.select(range_bucket(F.col("v"), n).alias("b")).collect()]
        assert got == [_exact(Fraction(i, 100), n) for i in range(0, 501)]


def test_large_keys_agree_with_lookups(spark):
    for lo in (0.0, 1e8, 1e12):
        values = [lo + i / 10 for i in range(51)]
        df = spark.createDataFrame([(v,) for v in values], "v double")
        got = [r.b for r in df.select(range_bucket("v", 50, lo, lo + 5).alias("b")).collect()]
        assert got == [bucket_of(v, 50, lo, lo + 5) for v in values]
