"""Checks of stored layouts: fragment sizes, completeness and placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.buckets import range_bucket
from marquee.operators.fragments import Layout, fragment_rows, fragment_sizes


def fragment_counts(layouts: Sequence[Layout]) -> DataFrame:
    """One row per (scheme, partition_num) of every layout; empty fragments show 0."""
    parts = [fragment_sizes(layout).select(F.lit(layout.scheme).alias("scheme"), "partition_num", "row_count") for layout in layouts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multiset_difference_counts(expected: DataFrame, stored: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: expected_rows, stored_rows, missing_rows (expected minus stored)
    and extra_rows (stored minus expected), comparing rows as multisets over
    ``cols``.

    A single aggregation on all compared columns replaces two ``exceptAll``
    passes and never materialises the differing rows.
    """
    tagged = expected.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_s")).unionByName(
        stored.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_s"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_e").alias("_e"), F.sum("_s").alias("_s"))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return per_row.agg(
        total(F.col("_e")).alias("expected_rows"),
        total(F.col("_s")).alias("stored_rows"),
        total(F.greatest(F.col("_e") - F.col("_s"), F.lit(0))).alias("missing_rows"),
        total(F.greatest(F.col("_s") - F.col("_e"), F.lit(0))).alias("extra_rows"),
    )


def audit_layout(layout: Layout, expected: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row for a layout: expected_rows, stored_rows, missing_rows, extra_rows, fragments.

    ``expected`` holds the rows that belong in the layout. Complete and
    disjoint fragments that rebuild the input give missing = extra = 0 and
    stored = expected.
    """
    diff = multiset_difference_counts(expected, fragment_rows(layout), cols)
    return diff.select(
        F.lit(layout.scheme).alias("scheme"),
        "expected_rows",
        "stored_rows",
        "missing_rows",
        "extra_rows",
        F.lit(layout.n).cast("int").alias("fragments"),
    )


def placement_check(layout: Layout, rows: DataFrame, keys: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """For each given row: its expected range fragment, how many stored copies
    sit there (``in_expected``) and how many in other fragments (``elsewhere``).

    ``rows`` is the input of the append, not what was stored: a lost row counts
    0, one stored twice counts 2. Rows outside the layout's range are left out.
    """
    keys = list(keys)
    bucket = range_bucket(F.col(layout.key), layout.n, layout.lo, layout.hi)
    expected = rows.select(*keys, bucket.alias("expected_partition")).where("expected_partition is not null").distinct()
    stored = fragment_rows(layout).join(expected.select(*keys), keys, "left_semi").groupBy(*keys, "partition_num").agg(F.count("*").alias("copies"))
    placed = expected.join(stored, keys, "left")
    there = F.col("partition_num").eqNullSafe(F.col("expected_partition"))
    copies = F.coalesce("copies", F.lit(0))
    return placed.groupBy(*keys, "expected_partition").agg(
        F.sum(F.when(there, copies).otherwise(0)).alias("in_expected"), F.sum(F.when(there, 0).otherwise(copies)).alias("elsewhere"))
