"""Range and point lookups over both fragment layouts, labelled by fragment.

Each layout is scanned once with the value filter pushed into Parquet. The
range layout also gets a partition filter: buckets are monotone in the
value, so only fragments ``bucket(low)..bucket(high)`` (with the bounds
clamped to the domain) can hold matches, and the other folders are never
listed or read. The round-robin layout has no such bound and is filtered by
value only. The two results are concatenated with ``UNION ALL`` semantics,
so a row stored in both layouts appears twice. No base table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.buckets import bucket_of
from marquee.operators.fragments import RANGE, Layout, fragment_rows

# Fragment labels of the two layouts.
RANGE_LABEL = "RangeRatingsPart"
ROUND_ROBIN_LABEL = "RoundRobinRatingsPart"


def _label(layout: Layout) -> str:
    return RANGE_LABEL if layout.scheme == RANGE else ROUND_ROBIN_LABEL


def _candidate_fragments(layout: Layout, low: float, high: float) -> list[int] | None:
    if layout.scheme != RANGE:
        return None
    lo_c = max(low, layout.lo)
    hi_c = min(high, layout.hi)
    if lo_c > hi_c:
        return []
    return list(range(bucket_of(lo_c, layout.n, layout.lo, layout.hi), bucket_of(hi_c, layout.n, layout.lo, layout.hi) + 1))


def layout_range_query(layout: Layout, low: float, high: float, columns=("userid", "movieid", "rating")) -> DataFrame:
    """Rows of one layout with ``low <= key <= high``, labelled ``<label><fragment>``."""
    key = layout.key or "rating"
    rows = fragment_rows(layout, _candidate_fragments(layout, low, high))
    rows = rows.where(F.col(key).between(F.lit(float(low)), F.lit(float(high))))
    tablename = F.concat(F.lit(_label(layout)), F.col("partition_num").cast("string"))
    return rows.select(tablename.alias("tablename"), *columns)


def range_query(layouts: list[Layout], low: float, high: float, columns=("userid", "movieid", "rating")) -> DataFrame:
    """Matches from every layout, one row per stored copy."""
    parts = [layout_range_query(layout, low, high, columns) for layout in layouts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def point_query(layouts: list[Layout], value: float, columns=("userid", "movieid", "rating")) -> DataFrame:
    """``range_query`` with ``low = high = value``."""
    return range_query(layouts, value, value, columns)
