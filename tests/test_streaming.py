"""Streams give the batch result whatever the batching, stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from rowsets import rows_of
from marquee.operators import fragments
from marquee.operators.genres import avg_rating_per_genre
from marquee.operators.ordinal import with_file_ordinal
from marquee.sources import schemas
from marquee.sources.rating_lines import valid_lines
from marquee.streaming import rating_streams as RS

FLAT = ["file_name", "line_no", "userid", "movieid", "rating"]


def _stage(spark, lines, src, parts):
    """Write ``lines`` into ``src`` as ``parts`` Parquet files, in file order."""
    ordered = with_file_ordinal(lines, name="_o")
    total = lines.count()
    step = -(-total // parts)
    for k in range(parts):
        ordered.where((F.col("_o") >= k * step) & (F.col("_o") < (k + 1) * step)).drop("_o").coalesce(1).write.parquet(
            f"{src}/part{k:03d}"
        )


def _copy_parts(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for name in names:
        for f in os.listdir(f"{src}/{name}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/{name}/{f}", f"{dst}/{name}-{f}")


def _dirty_or_small(data_dir):
    return f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.01"


@pytest.fixture()
def raw_lines(spark, data_dir):
    return spark.read.schema(schemas.RATING_LINES).parquet(f"{_dirty_or_small(data_dir)}/rating_lines.parquet")


def _run(spark, start, landing, out, ck, max_files=1):
    stream = RS.read_stream(spark, landing, schemas.RATING_LINES, max_files_per_trigger=max_files)
    start(stream, out, ck).awaitTermination()


def test_load_survives_restart(spark, raw_lines, scratch):
    _stage(spark, raw_lines, f"{scratch}/staged", 4)
    landing = f"{scratch}/landing"
    _copy_parts(f"{scratch}/staged", landing, ["part000", "part001"])
    _run(spark, RS.start_line_load, landing, f"{scratch}/out", f"{scratch}/ck")
    _copy_parts(f"{scratch}/staged", landing, ["part002", "part003"])
    _run(spark, RS.start_line_load, landing, f"{scratch}/out", f"{scratch}/ck", max_files=2)
    flat, bad = RS.loaded_lines(spark, f"{scratch}/out")
    assert rows_of(flat) == rows_of(valid_lines(raw_lines))
    assert flat.count() + bad.count() == raw_lines.count()


def test_replayed_batch_is_written_once(spark, raw_lines, scratch):
    batch = raw_lines.limit(200)
    RS.load_batch(batch, 0, f"{scratch}/out")
    RS.load_batch(batch, 0, f"{scratch}/out")
    flat, bad = RS.loaded_lines(spark, f"{scratch}/out")
    assert flat.count() + bad.count() == 200


def test_round_robin_stream_keeps_cursor(spark, raw_lines, scratch):
    _stage(spark, raw_lines, f"{scratch}/staged", 5)
    landing = f"{scratch}/landing"
    _copy_parts(f"{scratch}/staged", landing, ["part000", "part001"])

    def start(s, out, ck):
        return RS.start_round_robin_append(s, out, ck, n=5)

    _run(spark, start, landing, f"{scratch}/rr", f"{scratch}/ck")
    _copy_parts(f"{scratch}/staged", landing, ["part002", "part003", "part004"])
    _run(spark, start, landing, f"{scratch}/rr", f"{scratch}/ck", max_files=2)
    layout = fragments.open_layout(spark, f"{scratch}/rr")
    flat = with_file_ordinal(valid_lines(raw_lines)).withColumn("partition_num", (F.col("ordinal") % 5).cast("int")).drop("ordinal")
    assert rows_of(fragments.fragment_rows(layout).select(*FLAT, "partition_num")) == rows_of(flat)
    assert layout.cursor == flat.count() % 5


def test_range_stream_rejects_out_of_domain(spark, raw_lines, scratch):
    _stage(spark, raw_lines, f"{scratch}/staged", 3)

    def start(s, out, ck):
        return RS.start_range_append(s, out, ck, n=5)

    _copy_parts(f"{scratch}/staged", f"{scratch}/landing", ["part000", "part001", "part002"])
    _run(spark, start, f"{scratch}/landing", f"{scratch}/range", f"{scratch}/ck")
    layout = fragments.open_layout(spark, f"{scratch}/range")
    valid = valid_lines(raw_lines)
    inside = valid.where(F.col("rating").between(0.0, 5.0))
    assert rows_of(fragments.fragment_rows(layout).select(*FLAT)) == rows_of(inside)
    assert rows_of(fragments.rejected_rows(layout).select(*FLAT)) == rows_of(valid.where(~F.col("rating").between(0.0, 5.0)))


def test_genre_average_stream(spark, data_dir, scratch):
    tables = _dirty_or_small(data_dir)
    ratings = spark.read.schema(schemas.RATINGS).parquet(f"{tables}/ratings.parquet")
    hasagenre = spark.read.schema(schemas.HASAGENRE).parquet(f"{tables}/hasagenre.parquet")
    genres = spark.read.schema(schemas.GENRES).parquet(f"{tables}/genres.parquet")
    src = f"{scratch}/ratings"
    ratings.repartition(4).write.parquet(src)
    stream = RS.read_stream(spark, src, schemas.RATINGS, max_files_per_trigger=1)
    RS.start_genre_average(stream, hasagenre, genres, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert rows_of(RS.published_genre_average(spark, f"{scratch}/out")) == rows_of(avg_rating_per_genre(genres, hasagenre, ratings))


def test_genre_average_survives_restart(spark, data_dir, scratch):
    tables = _dirty_or_small(data_dir)
    ratings = spark.read.schema(schemas.RATINGS).parquet(f"{tables}/ratings.parquet")
    hasagenre = spark.read.schema(schemas.HASAGENRE).parquet(f"{tables}/hasagenre.parquet")
    genres = spark.read.schema(schemas.GENRES).parquet(f"{tables}/genres.parquet")
    ratings.repartition(4).write.parquet(f"{scratch}/staged/all")
    parts = sorted(f for f in os.listdir(f"{scratch}/staged/all") if f.endswith(".parquet"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def run():
        stream = RS.read_stream(spark, landing, schemas.RATINGS, max_files_per_trigger=1)
        RS.start_genre_average(stream, hasagenre, genres, f"{scratch}/out", f"{scratch}/ck").awaitTermination()

    for f in parts[:2]:
        os.link(f"{scratch}/staged/all/{f}", f"{landing}/{f}")
    run()
    # A batch replayed after a stop must not be counted twice.
    last = RS.Ledger(spark, f"{scratch}/out")._entries()[-1]
    RS.genre_average_batch(spark.read.parquet(f"{landing}/{parts[1]}"), last.split("-")[1], f"{scratch}/out", hasagenre, genres)
    for f in parts[2:]:
        os.link(f"{scratch}/staged/all/{f}", f"{landing}/{f}")
    run()
    assert rows_of(RS.published_genre_average(spark, f"{scratch}/out")) == rows_of(avg_rating_per_genre(genres, hasagenre, ratings))
