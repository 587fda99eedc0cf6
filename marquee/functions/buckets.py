"""Right-closed equal-width buckets, shared by layouts, appends and lookups."""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def check_fragment_count(n) -> int:
    """Fragment counts must be positive integers; anything else is an error."""
    if isinstance(n, bool) or not isinstance(n, int) or n <= 0:
        raise ValueError(f"fragment count must be a positive integer, got {n!r}")
    return n


def upper_edges(n: int, lo: float = 0.0, hi: float = 5.0) -> list[float]:
    """The largest double of every bucket.

    Edges ``lo + (k+1) * (hi-lo) / n`` and values compare as the decimal numbers
    they print as. Layouts and lookups both use this list, so they always agree.
    """
    check_fragment_count(n)
    if not hi > lo:
        raise ValueError("hi must be greater than lo")
    low, high = Fraction(repr(float(lo))), Fraction(repr(float(hi)))
    edges = []
    for k in range(1, n):
        edge = low + (high - low) * k / n
        value = float(edge)
        while Fraction(repr(value)) > edge:
            value = math.nextafter(value, -math.inf)
        while Fraction(repr(up := math.nextafter(value, math.inf))) <= edge:
            value = up
        edges.append(value)
    return [*edges, float(hi)]


def range_bucket(value: Column | str, n: int, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Bucket ``k`` in ``0..n-1`` with ``lo + k*w < v <= lo + (k+1)*w``, ``w = (hi-lo)/n``.

    The first bucket also holds ``v = lo``. NULL, below ``lo`` or above ``hi``
    give NULL. An estimate by division is corrected by comparing with the exact
    edges of its bucket. Unlike ``width_bucket`` the buckets are closed on the right.
    """
    edges = F.array(*map(F.lit, upper_edges(n, lo, hi)))
    v = F.col(value) if isinstance(value, str) else value
    estimate = F.ceil((v - F.lit(float(lo))) * F.lit(float(n)) / F.lit(float(hi - lo))).cast("int") - 1
    near = F.least(F.greatest(estimate, F.lit(0)), F.lit(n - 1))
    exact = F.when(v > F.get(edges, near), near + 1).when(v <= F.get(edges, near - 1), near - 1).otherwise(near)
    return F.when(v.between(F.lit(float(lo)), F.lit(float(hi))), exact).cast("int")


def bucket_of(value: float, n: int, lo: float = 0.0, hi: float = 5.0) -> int | None:
    """The same bucket for one Python number (used for lookup pruning)."""
    if value is None or math.isnan(value) or value < lo or value > hi:
        return None
    return bisect_left(upper_edges(n, lo, hi), value)


def bucket_bounds(n: int, lo: float = 0.0, hi: float = 5.0) -> list[tuple[int, float, float]]:
    """(index, lower bound, upper bound) of every bucket."""
    check_fragment_count(n)
    return [(k, lo + k * (hi - lo) / n, lo + (k + 1) * (hi - lo) / n) for k in range(n)]
