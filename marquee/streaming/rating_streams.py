"""Structured Streaming versions of the rating-line load, the routed appends
and the per-genre mean.

Each stream is a file source of rating-line (or ratings) Parquet files, read
with a declared schema, and a ``foreachBatch`` sink. Spark's checkpoint
records which files each micro-batch covered, so a restarted query replays
the last unfinished batch with the same id. The sinks make that replay
harmless: every batch writes its rows under a fresh commit id and then
records ``(batch id, commit id)`` in a small ledger; readers keep only
committed rows, and a batch already in the ledger is skipped. Rows are thus
written exactly once whatever the batch sizes, stops and restarts.

* ``start_line_load`` -- valid lines to the flat ratings table, invalid lines
  to the quarantine, as in the batch load.
* ``start_range_append`` -- valid lines into a range layout (out-of-domain
  lines are stored as rejected).
* ``start_round_robin_append`` -- valid lines dealt into a round-robin layout
  in arrival order; the cursor is committed with each batch.
* ``start_genre_average`` -- running per-genre sums (a table with one row per
  genre), merged batch by batch; the full result is published after each
  batch.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee import session
from marquee.operators import fragments
from marquee.operators.genres import movie_totals
from marquee.sources import schemas
from marquee.sources.rating_lines import parse_lines

FLAT_COLUMNS = ["file_name", "line_no", "userid", "movieid", "rating"]
_FLAT_SCHEMA = T.StructType([f for f in schemas.PARSED_LINES.fields if f.name in FLAT_COLUMNS])


class Ledger:
    """Committed micro-batches of one sink: ``<root>/_ledger/<number>-<batch>-<commit>.json``.

    A batch is named by its stream and its number there, since numbers start
    again with every new checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self) -> list[str]:
        return [f[: -len(".json")] for f in session.list_files(self.spark, f"{self.root}/_ledger") if f.endswith(".json")]

    def done(self, batch_id: str) -> bool:
        return any(e.split("-")[1] == str(batch_id) for e in self._entries())

    def commits(self) -> list[str]:
        return [e.split("-")[2] for e in self._entries()]

    def last_commit(self) -> str | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def record(self, batch_id: str, commit_id: str) -> None:
        body = json.dumps({"batch_id": str(batch_id), "commit_id": commit_id})
        session.write_small_file(self.spark, f"{self.root}/_ledger/{len(self._entries()):012d}-{batch_id}-{commit_id}.json", body)


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source_dir`` (optionally only files matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``handler`` on every micro-batch, named ``<stream>.<number>``."""
    def named(batch: DataFrame, number: int) -> None:
        stream_id = json.loads(session.read_small_file(batch.sparkSession, f"{checkpoint}/metadata"))["id"]
        handler(batch, f"{stream_id.replace('-', '')}.{number}")

    writer = stream.writeStream.foreachBatch(named).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def load_batch(batch: DataFrame, batch_id: str, out_root: str) -> None:
    """Parse one micro-batch of lines and store it under the ledger of ``out_root``."""
    spark = batch.sparkSession
    ledger = Ledger(spark, out_root)
    if ledger.done(batch_id):
        return
    commit_id = uuid.uuid4().hex
    parsed = parse_lines(batch).withColumn("line", F.when(~F.col("valid"), F.col("line")))
    parsed.withColumn("commit_id", F.lit(commit_id)).write.mode("append").partitionBy("valid").parquet(f"{out_root}/parsed")
    ledger.record(batch_id, commit_id)


def loaded_lines(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame]:
    """(flat ratings, quarantined lines) committed so far by a load stream."""
    commits = Ledger(spark, out_root).commits()
    schema = T.StructType(
        list(schemas.PARSED_LINES.fields[:2]) + [T.StructField("line", T.StringType())] + list(schemas.PARSED_LINES.fields[2:])
        + [T.StructField("commit_id", T.StringType()), T.StructField("valid", T.BooleanType())]
    )
    if not session.path_exists(spark, f"{out_root}/parsed"):
        empty = spark.createDataFrame([], schema)
        return empty.select(*FLAT_COLUMNS), empty.select("file_name", "line_no", "line")
    stored = spark.read.schema(schema).parquet(f"{out_root}/parsed").where(F.col("commit_id").isin(commits))
    return stored.where(F.col("valid")).select(*FLAT_COLUMNS), stored.where(~F.col("valid")).select("file_name", "line_no", "line")


def start_line_load(lines_stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving lines into the flat ratings table and the quarantine."""
    return _start(lines_stream, lambda df, bid: load_batch(df, bid, out_root), checkpoint, available_now)


def _flat_valid(batch: DataFrame) -> DataFrame:
    return parse_lines(batch).where(F.col("valid")).select(*FLAT_COLUMNS)


def open_or_create_layout(spark: SparkSession, root: str, scheme: str, n: int) -> fragments.Layout:
    """The newest committed layout under ``root``, or a new empty one."""
    try:
        return fragments.open_layout(spark, root)
    except FileNotFoundError:
        pass
    empty = spark.createDataFrame([], _FLAT_SCHEMA)
    if scheme == fragments.RANGE:
        return fragments.build_range_layout(empty, root, n).layout
    return fragments.build_round_robin_layout(empty, root, n)


def range_append_batch(batch: DataFrame, batch_id: str, root: str) -> None:
    """Route one micro-batch of lines into the range layout under ``root``."""
    layout = fragments.open_layout(batch.sparkSession, root)
    fragments.append_range(layout, _flat_valid(batch), batch_id=batch_id, keep_rejected=True)


def start_range_append(lines_stream: DataFrame, root: str, checkpoint: str, n: int = 5, available_now: bool = True) -> StreamingQuery:
    """Append arriving valid lines to the range layout under ``root`` (created if absent)."""
    open_or_create_layout(lines_stream.sparkSession, root, fragments.RANGE, n)
    return _start(lines_stream, lambda df, bid: range_append_batch(df, bid, root), checkpoint, available_now)


def round_robin_append_batch(batch: DataFrame, batch_id: str, root: str) -> None:
    """Deal one micro-batch of lines, in file order, continuing from the committed cursor."""
    layout = fragments.open_layout(batch.sparkSession, root)
    fragments.append_round_robin(layout, _flat_valid(batch), lo=float("-inf"), hi=float("inf"), batch_id=batch_id)


def start_round_robin_append(lines_stream: DataFrame, root: str, checkpoint: str, n: int = 5,
                             available_now: bool = True) -> StreamingQuery:
    """Deal arriving valid lines into the round-robin layout under ``root`` (created if absent)."""
    open_or_create_layout(lines_stream.sparkSession, root, fragments.ROUND_ROBIN, n)
    return _start(lines_stream, lambda df, bid: round_robin_append_batch(df, bid, root), checkpoint, available_now)


_STATE_SCHEMA = "genreid bigint, _sum double, _cnt bigint, _rows bigint"


def genre_state(spark: SparkSession, root: str) -> DataFrame:
    """Running per-genre sums as of the last committed batch."""
    last = Ledger(spark, root).last_commit()
    if last is None:
        return spark.createDataFrame([], _STATE_SCHEMA)
    return spark.read.schema(_STATE_SCHEMA).parquet(f"{root}/state/{last}")


def genre_average(state: DataFrame, genres: DataFrame) -> DataFrame:
    """name, rating from running sums: one row per known genre id with pairs."""
    mean = F.when(F.col("_cnt") > 0, F.col("_sum") / F.col("_cnt")).cast("double")
    return state.where(F.col("_rows") > 0).join(genres, "genreid").select("name", mean.alias("rating"))


def genre_average_batch(batch: DataFrame, batch_id: str, root: str, hasagenre: DataFrame, genres: DataFrame) -> None:
    """Merge one micro-batch of ratings into the running per-genre sums and publish the result.

    The batch is summed per movie first, so a blockbuster adds one row per
    task; the per-genre state has one row per genre.
    """
    spark = batch.sparkSession
    ledger = Ledger(spark, root)
    if ledger.done(batch_id):
        return
    links = hasagenre.groupBy("movieid", "genreid").agg(F.count(F.lit(1)).alias("_copies"))
    delta = links.join(movie_totals(batch), "movieid").groupBy("genreid").agg(
        F.sum(F.col("_sum") * F.col("_copies")).alias("_sum"),
        F.sum(F.col("_cnt") * F.col("_copies")).alias("_cnt"),
        F.sum(F.col("_rows") * F.col("_copies")).alias("_rows"),
    )
    merged = genre_state(spark, root).unionByName(delta).groupBy("genreid").agg(
        F.sum("_sum").alias("_sum"), F.sum("_cnt").cast("long").alias("_cnt"), F.sum("_rows").cast("long").alias("_rows")
    )
    commit_id = uuid.uuid4().hex
    merged.write.mode("errorifexists").parquet(f"{root}/state/{commit_id}")
    stored = spark.read.schema(_STATE_SCHEMA).parquet(f"{root}/state/{commit_id}")
    genre_average(stored, genres).write.mode("errorifexists").parquet(f"{root}/published/{commit_id}")
    ledger.record(batch_id, commit_id)


def published_genre_average(spark: SparkSession, root: str) -> DataFrame:
    """The result table published after the last committed batch."""
    last = Ledger(spark, root).last_commit()
    if last is None:
        return spark.createDataFrame([], "name string, rating double")
    return spark.read.schema("name string, rating double").parquet(f"{root}/published/{last}")


def start_genre_average(ratings_stream: DataFrame, hasagenre: DataFrame, genres: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the mean rating per genre up to date as ratings arrive."""
    return _start(
        ratings_stream, lambda df, bid: genre_average_batch(df, bid, root, hasagenre, genres), checkpoint, available_now
    )
