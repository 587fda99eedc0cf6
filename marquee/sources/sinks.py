"""Text sinks. Each write goes to a fresh run folder under the given root, so
earlier output is never deleted; ``read_latest_text`` returns the newest run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session
from marquee.functions.text import escaped_line, joined_fields, number_text


def write_lines(line: Column, df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write one text line per row into a new run folder under ``root``; return it."""
    out = session.new_run_dir(root)
    writer = df.select(*partition_by, line.alias("value")).write.mode("errorifexists").option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(out)
    return out


def write_joined_text(df: DataFrame, cols: Sequence[str], sep: str, root: str) -> str:
    """Fields joined by ``sep``, NULL as ``None``, nothing quoted or escaped."""
    return write_lines(joined_fields(cols, sep), df, root)


def write_escaped_text(df: DataFrame, cols: Sequence[str], root: str, numeric: Sequence[str] = ()) -> str:
    """Headerless comma-separated text: NULL as ``\\N``, special characters
    backslash-escaped, whole numbers in ``numeric`` without a decimal point."""
    parts = [number_text(c) if c in numeric else F.col(c) for c in cols]
    return write_lines(escaped_line(parts), df, root)


def read_latest_text(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the newest completed run under ``root``."""
    latest = session.latest_run_dir(spark, root, complete=True)
    if latest is None:
        raise FileNotFoundError(f"no output under {root}")
    return spark.read.option("lineSep", "\n").text(latest)
