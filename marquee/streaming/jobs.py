"""Streaming jobs over a folder of tables: each runs its stream until every
file present has been processed (``availableNow``) and returns the stored
result. A real deployment starts the same queries with a processing-time
trigger on the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session
from marquee.operators import fragments
from marquee.plans import line_jobs, ratings_jobs
from marquee.sources import schemas
from marquee.sources.tables import read_table, table_path
from marquee.streaming import rating_streams as RS

FLAT_COLUMNS = RS.FLAT_COLUMNS


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table: its folder, or the one file in ``tables_dir``."""
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()
    if is_dir:
        return RS.read_stream(spark, path, schemas.ALL_TABLES[name], max_files_per_trigger=max_files_per_trigger)
    return RS.read_stream(spark, tables_dir, schemas.ALL_TABLES[name], glob=f"{name}.parquet",
                          max_files_per_trigger=max_files_per_trigger)


def _run_root(spark: SparkSession, job: str) -> str:
    return session.new_run_dir(session.job_dir(spark, job))


def rating_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the rating lines into the flat ratings table; return it once all lines are in."""
    root = _run_root(spark, "rating_stream_load")
    RS.start_line_load(table_stream(spark, tables_dir, "rating_lines"), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return RS.loaded_lines(spark, f"{root}/out")[0]


def rating_stream_range_append(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Stream the rating lines into a range layout; return the stored fragment rows."""
    root = _run_root(spark, "rating_stream_range_append")
    RS.start_range_append(table_stream(spark, tables_dir, "rating_lines"), f"{root}/layout", f"{root}/checkpoint", n).awaitTermination()
    layout = fragments.open_layout(spark, f"{root}/layout")
    return fragments.fragment_rows(layout).select(*FLAT_COLUMNS, "partition_num")


def rating_stream_round_robin_append(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Stream the rating lines into a round-robin layout; return the stored fragment rows."""
    root = _run_root(spark, "rating_stream_round_robin_append")
    RS.start_round_robin_append(table_stream(spark, tables_dir, "rating_lines"), f"{root}/layout", f"{root}/checkpoint", n).awaitTermination()
    layout = fragments.open_layout(spark, f"{root}/layout")
    return fragments.fragment_rows(layout).select(*FLAT_COLUMNS, "partition_num")


def rating_stream_genre_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ratings and keep the per-genre mean; return the last published table."""
    root = _run_root(spark, "rating_stream_genre_avg")
    hasagenre = read_table(spark, tables_dir, "hasagenre")
    genres = read_table(spark, tables_dir, "genres")
    RS.start_genre_average(table_stream(spark, tables_dir, "ratings"), hasagenre, genres, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return RS.published_genre_average(spark, f"{root}/out").select("name", F.col("rating"))



# A stream, once every line is processed, stores what the batch job stores.
RATING_STREAM_LOAD_SQL = line_jobs.RATING_LINES_LOAD_SQL
RATING_STREAM_RANGE_APPEND_SQL = line_jobs.RANGE_FRAGMENT_LAYOUT_SQL
RATING_STREAM_ROUND_ROBIN_APPEND_SQL = line_jobs.ROUND_ROBIN_FRAGMENT_LAYOUT_SQL
RATING_STREAM_GENRE_AVG_SQL = ratings_jobs.AVG_RATING_PER_GENRE_SQL
