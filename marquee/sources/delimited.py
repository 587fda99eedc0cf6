"""Headerless delimited text with backslash escapes (the ``COPY ... DELIMITER`` text format).

One line per row, fields separated by a one-character delimiter, NULL written
as ``\\N``, and backslash, the delimiter, line feed and carriage return inside
values written as ``\\\\``, ``\\<delim>``, ``\\n`` and ``\\r`` (``\\t`` for tab).
Spark's CSV reader cannot read this: with quoting off it ignores escaped
delimiters and turns empty fields into NULL. So lines are read as text and
split with a regular expression that treats ``\\x`` as one unit.

A malformed line -- too few or too many fields, or a value that does not fit
its declared type -- fails the whole read. The check sits in a filter, so it
also runs for queries that read no column, such as ``count()``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import NULL_TOKEN


def _field_pattern(delim: str) -> str:
    d = re.escape(delim)
    # Possessive runs: no field is too long, since nothing is kept for a second try.
    return rf"([^\\{d}]*+(?:\\.[^\\{d}]*+)*+)"


def line_pattern(delim: str, fields: int) -> str:
    """Whole-line pattern with one capture group per field."""
    f = _field_pattern(delim)
    return r"(?s)\A" + re.escape(delim).join([f] * fields) + r"\z"


def unescape(field: Column, delim: str) -> Column:
    """Undo the backslash escapes of one field; ``\\N`` alone is NULL.

    The field is cut at escaped backslashes first, so that ``\\\\n`` (an
    escaped backslash followed by ``n``) is not read as a line feed.
    """
    pieces = F.split(field, r"\\\\")
    mapping = [(f"\\{delim}", delim), ("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t")]

    def one(p: Column) -> Column:
        for esc, raw in mapping:
            p = F.replace(p, F.lit(esc), F.lit(raw))
        return p

    text = F.array_join(F.transform(pieces, one), "\\")
    return F.when(field == F.lit(NULL_TOKEN), F.lit(None).cast("string")).otherwise(text)


def parse_delimited(lines: DataFrame, schema: T.StructType, delim: str = "%", line_col: str = "value") -> DataFrame:
    """Parse a DataFrame of text lines into typed rows of ``schema``.

    Lines without a backslash (almost all of them) are split on the delimiter
    directly; only lines with escapes go through the escape-aware pattern.
    The fields are produced by a one-row generator, so the validity check
    does not evaluate the pattern again.
    """
    k = len(schema.fields)
    pat = line_pattern(delim, k)
    line = F.col(line_col)
    plain = ~line.contains("\\")
    simple = F.split(line, re.escape(delim), -1)
    escaped = F.array(*[F.regexp_extract(line, pat, i + 1) for i in range(k)])
    parsed = F.struct(
        plain.alias("_plain"),
        F.when(plain, F.size(simple) == F.lit(k)).otherwise(line.rlike(pat)).alias("_shaped"),
        F.when(plain, simple).otherwise(escaped).alias("_fields"),
    )
    fields = lines.select(line_col, F.inline(F.array(parsed)))
    raw = []
    for i in range(k):
        value = F.try_element_at(F.col("_fields"), F.lit(i + 1))
        raw.append(F.when(F.col("_plain"), value).otherwise(unescape(value, delim)))
    typed_ok = F.lit(True)
    for i, f in enumerate(schema.fields):
        if not isinstance(f.dataType, T.StringType):
            typed_ok = typed_ok & (raw[i].isNull() | raw[i].try_cast(f.dataType).isNotNull())
    ok = F.col("_shaped") & typed_ok
    guard = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed delimited line: "), F.substring(line, 1, 200)))
    )
    return fields.where(guard).select(
        *[raw[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, delim: str = "%") -> DataFrame:
    """Read headerless escaped delimited text files (UTF-8, lines end at ``\\n``)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_delimited(lines, schema, delim)


def delimited_line(df: DataFrame, delim: str = "%") -> Column:
    """The escaped delimited line of each row (the inverse of ``parse_delimited``)."""

    def esc(c: Column) -> Column:
        s = F.replace(c.cast("string"), F.lit("\\"), F.lit("\\\\"))
        for raw, e in ((delim, f"\\{delim}"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
            s = F.replace(s, F.lit(raw), F.lit(e))
        return F.coalesce(s, F.lit(NULL_TOKEN))

    return F.concat_ws(delim, *[esc(F.col(c)) for c in df.columns])


def write_delimited(df: DataFrame, path: str, delim: str = "%") -> None:
    """Write rows as escaped delimited text into a new folder ``path``."""
    df.select(delimited_line(df, delim).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)
