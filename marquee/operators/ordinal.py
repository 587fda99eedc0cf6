"""Consecutive row numbers in a given order, without sending all rows to one task.

A window over the whole table (``row_number() over (order by ...)``) moves
every row into one partition. Instead rows are cut into *blocks* whose sizes
are bounded, e.g. ``(file_name, line_no div 2^20)``:

1. count the rows of every block (a partial aggregation, so a hot block costs
   one row per task, not one row per input row);
2. turn the counts into running offsets. Only the small count table, one row
   per block, is ordered, not the rows;
3. number rows within each block with a window partitioned by the block,
   which holds at most ``block_rows`` rows;
4. add the block offset.

The result is deterministic: a lost task recomputes the same numbers, unlike
``monotonically_increasing_id``, which depends on how the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    blocks: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "ordinal",
    start: int = 0,
    keep_range: tuple[int, int] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add ``name``: ``start`` + the number of earlier rows (in ``order_by``) with
    the same ``partition_by`` key, and with ``total`` the number of rows of the
    key (taken from the block counts, so it costs no extra pass).

    ``order_by`` must order the rows of a key totally. ``blocks`` are
    expressions that never decrease along ``order_by`` within a key and keep
    every (key, block) group to a bounded size. Keys and blocks must not be
    NULL. ``keep_range=(first, last)`` keeps only rows numbered in that
    inclusive range and skips the within-block numbering of every block that
    lies outside it.
    """
    partition_by = list(partition_by)
    # A block given as a column name is used as it is, so it is not shuffled twice.
    bcols = [b if isinstance(b, str) else f"_blk{i}" for i, b in enumerate(blocks)]
    made = [c for c, b in zip(bcols, blocks) if not isinstance(b, str)]
    keyed = df.withColumns({c: b for c, b in zip(bcols, blocks) if not isinstance(b, str)})
    group = partition_by + bcols

    counts = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    if partition_by:
        before = Window.partitionBy(*partition_by).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    extra = []
    if total:
        everything = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
        extra = [F.sum("_cnt").over(everything).alias(total)]
    offsets = counts.select(*group, "_cnt", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"), *extra)
    carried = ["_off"] + ([total] if total else [])

    if keep_range is not None:
        first, last = keep_range[0] - start, keep_range[1] - start
        offsets = offsets.where((F.col("_off") + F.col("_cnt") > F.lit(first)) & (F.col("_off") <= F.lit(last)))
        keyed = keyed.join(offsets.select(*group, *carried), group)
        ranked = keyed.withColumn(
            "_r", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        )
    else:
        ranked = keyed.withColumn(
            "_r", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        ).join(offsets.select(*group, *carried), group)

    out = ranked.withColumn(name, (F.col("_off") + F.col("_r") - F.lit(1) + F.lit(start)).cast("long"))
    if keep_range is not None:
        out = out.where(F.col(name).between(keep_range[0], keep_range[1]))
    return out.drop(*made, "_off", "_r")


def _file_blocks(block_rows: int) -> list:
    return ["file_name", F.floor(F.col("line_no") / F.lit(block_rows))]


def with_file_ordinal(
    lines: DataFrame,
    name: str = "ordinal",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep_range: tuple[int, int] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Zero-based position in file order: ``file_name`` byte-wise, then ``line_no``.

    ``(file_name, line_no)`` must be unique, which bounds every block by
    ``block_rows`` lines even when one file holds most of the data. With
    ``total`` the number of lines is added as a column.
    """
    return number_rows(
        lines, ["file_name", "line_no"], _file_blocks(block_rows), name=name, keep_range=keep_range, total=total
    )


def with_file_sequence(
    lines: DataFrame,
    key: str,
    name: str = "seq",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """One-based number of each line within its ``key`` in file order.

    No global position is needed: blocks are ``(file_name, line_no div
    block_rows)`` within a key, so a key holding a third of all lines is
    numbered by many tasks.
    """
    return number_rows(lines, ["file_name", "line_no"], _file_blocks(block_rows), partition_by=[key], name=name, start=1)


def with_key_sequence(
    df: DataFrame,
    key: str,
    ordinal: str = "ordinal",
    name: str = "seq",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """One-based number of each row within its ``key``, in ``ordinal`` order.

    Blocks are ``ordinal div block_rows`` within a key, so a key holding a
    third of all rows is numbered by many tasks, not one.
    """
    blocks = [F.floor(F.col(ordinal) / F.lit(block_rows))]
    return number_rows(df, [ordinal], blocks, partition_by=[key], name=name, start=1)


def with_ordinal_by(
    df: DataFrame,
    ordinal: str,
    name: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Renumber a subset of rows consecutively from zero, keeping the order of an
    existing unique numeric ``ordinal``."""
    blocks = [F.floor(F.col(ordinal) / F.lit(block_rows))]
    return number_rows(df, [ordinal], blocks, name=name)
