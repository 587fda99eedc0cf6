"""``MovieID::Title::Genres`` movie lines with a pipe-separated genre list.

The movie id is the text before the first ``::`` and the genre list the text
after the last ``::``; the title is everything between, so titles that
contain ``::`` come back whole. A line with an empty genre list gives one
row with a NULL genre. A line without two ``::`` or with a non-integer id
fails the whole load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session

# movie id (up to the first "::"), title (up to the last "::"), genre list.
MOVIE_LINE_PATTERN = r"(?s)\A(.*?)::(.*)::(.*)\z"


def parse_movie_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """movieid, title, genre: one row per (line, distinct listed genre).

    The pattern is applied by a one-row generator, so its groups are
    extracted once per line and the validity check reuses them.
    """
    line = F.col(line_col)
    parts = F.struct(
        line.rlike(MOVIE_LINE_PATTERN).alias("_shaped"),
        F.regexp_extract(line, MOVIE_LINE_PATTERN, 1).alias("_id"),
        F.regexp_extract(line, MOVIE_LINE_PATTERN, 2).alias("title"),
        F.regexp_extract(line, MOVIE_LINE_PATTERN, 3).alias("_genres"),
    )
    split = lines.select(line_col, F.inline(F.array(parts)))
    ok = F.col("_shaped") & F.col("_id").try_cast("bigint").isNotNull()
    guard = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed movie line: "), F.substring(line, 1, 200)))
    )
    listed = F.array_distinct(F.filter(F.split(F.col("_genres"), r"\|"), lambda g: g != F.lit("")))
    return split.where(guard).select(
        F.col("_id").cast("bigint").alias("movieid"),
        "title",
        F.explode_outer(listed).alias("genre"),
    )


def read_movie_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse movie line files (UTF-8, lines end at ``\\n``)."""
    return parse_movie_lines(spark.read.option("lineSep", "\n").text(path))


@dataclass(frozen=True)
class MovieLoad:
    rows: DataFrame
    movies: DataFrame
    links: DataFrame
    path: str


def load_movie_lines(lines: DataFrame, out_root: str, line_col: str = "value") -> MovieLoad:
    """Parse movie lines once and write the movies table and the movie-genre links.

    The parsed rows are stored once; the movies table (one row per line) and
    the links (one row per listed genre) are written from the stored rows.
    """
    spark = lines.sparkSession
    path = session.new_run_dir(out_root)
    parse_movie_lines(lines, line_col).write.mode("errorifexists").parquet(f"{path}/parsed")
    rows = spark.read.parquet(f"{path}/parsed")
    rows.groupBy("movieid", "title").agg(F.count(F.lit(1)).alias("_n")).drop("_n").write.mode("errorifexists").parquet(
        f"{path}/movies"
    )
    rows.where(F.col("genre").isNotNull()).select("movieid", "genre").write.mode("errorifexists").parquet(f"{path}/movie_genres")
    return MovieLoad(rows, spark.read.parquet(f"{path}/movies"), spark.read.parquet(f"{path}/movie_genres"), path)
