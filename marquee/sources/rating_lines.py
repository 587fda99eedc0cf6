"""Parsing raw ``UserID::MovieID::Rating::Timestamp`` lines.

Lines arrive as rows ``(file_name, line_no, line)``, one per physical line.
A line is valid when, after dropping one trailing carriage return and one
leading byte-order mark, it splits on ``::`` into exactly four fields:
integers (optional sign, fitting in 64 bits) for the user, movie and
timestamp, and a decimal number (``4``, ``4.0``, ``-0.5``) for the rating.
Spaces or tabs around a field are ignored. Everything else -- headers, blank
lines, commas, letters, empty fields, single colons, extra fields -- is
quarantined with its position and text, so valid plus quarantined lines give
back the input.

Parsing is one regular expression evaluated JVM-side per line; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import number_text
from marquee.sources import schemas

_BLANK = r"[ \t]*"
_INT = r"([+-]?[0-9]+)"
_NUM = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
# The whole line: an optional byte-order mark, four fields separated by "::"
# with blanks allowed around them, and an optional carriage return.
LINE_PATTERN = (
    r"\A\x{FEFF}?" + _BLANK + _INT + _BLANK + "::" + _BLANK + _INT + _BLANK + "::"
    + _BLANK + _NUM + _BLANK + "::" + _BLANK + _INT + _BLANK + r"\r?\z"
)
_SEP = "\u0001"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and a ``valid`` flag to ``(file_name, line_no, line)`` rows.

    Columns: file_name, line_no, line, userid, movieid, rating, timestamp, valid.
    Parsed fields are NULL on invalid lines.

    The pattern is evaluated once per line: a matching line is rewritten to
    its four fields joined by a control character and split (a changed line
    is a match). The fields are produced by a one-row generator, so filters
    on them stay above it instead of being rewritten into further regular
    expression evaluations.
    """
    rewritten = lines.select(
        "file_name", "line_no", "line",
        F.regexp_replace(F.col("line"), LINE_PATTERN, _SEP.join(["$1", "$2", "$3", "$4"])).alias("_rep"),
    )
    rewritten = rewritten.select("*", F.split(F.col("_rep"), _SEP).alias("_parts"))
    part = [F.try_element_at(F.col("_parts"), F.lit(i)) for i in (1, 2, 3, 4)]
    fields = F.struct(
        (F.col("_rep") != F.col("line")).alias("_shaped"),
        part[0].try_cast("bigint").alias("userid"),
        part[1].try_cast("bigint").alias("movieid"),
        part[2].try_cast("double").alias("rating"),
        part[3].try_cast("bigint").alias("timestamp"),
    )
    parsed = rewritten.select("file_name", "line_no", "line", F.inline(F.array(fields)))
    ok = (
        F.col("_shaped")
        & F.col("userid").isNotNull()
        & F.col("movieid").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    valid = F.coalesce(ok, F.lit(False))
    names = ["userid", "movieid", "rating", "timestamp"]
    return parsed.select(
        "file_name", "line_no", "line", *[F.when(valid, F.col(n)).alias(n) for n in names], valid.alias("valid")
    )


def valid_lines(lines: DataFrame, with_timestamp: bool = False) -> DataFrame:
    """Valid lines as flat ratings: file_name, line_no, userid, movieid, rating
    (and the parsed timestamp when asked for)."""
    cols = ["file_name", "line_no", "userid", "movieid", "rating"] + (["timestamp"] if with_timestamp else [])
    return parse_lines(lines).where(F.col("valid")).select(*cols)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with their position and text."""
    return parse_lines(lines).where(~F.col("valid")).select("file_name", "line_no", "line")


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``::``-delimited text files as ``(file_name, line_no, line)`` rows.

    Files are split across tasks as usual. ``line_no`` counts physical lines
    from 1 within each file: every split (``_metadata.file_block_start``) is a
    block whose lines are read in order, so lines are numbered within their
    split and shifted by the line counts of the earlier splits of the same
    file. Lines end at ``\\n`` only, so a carriage return before it stays in
    the line for the parser to drop.
    """
    from marquee.operators.ordinal import number_rows

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_read_order"),
        F.col("value").alias("line"),
    )
    numbered = number_rows(
        raw, ["_read_order"], ["_split"], partition_by=["_path"], name="line_no", start=1
    )
    return numbered.select("file_name", "line_no", "line")


def rating_line_text(userid="userid", movieid="movieid", rating="rating", timestamp="timestamp") -> Column:
    """``UserID::MovieID::Rating::Timestamp`` text of a parsed line; whole
    ratings print without a decimal point."""
    return F.concat_ws(
        "::",
        F.col(userid).cast("string"),
        F.col(movieid).cast("string"),
        number_text(rating),
        F.col(timestamp).cast("string"),
    )


PARSED_COLUMNS = [f.name for f in schemas.PARSED_LINES.fields]
