"""Readers and writers: rating lines, delimited text, JSON documents, movie lines, text sinks."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import number_text, strip_trailing_spaces
from marquee.sources import schemas
from marquee.sources.delimited import read_delimited, write_delimited
from marquee.sources.documents import read_documents, write_documents
from marquee.sources.movie_lines import load_movie_lines, parse_movie_lines
from marquee.sources.rating_lines import parse_lines, quarantined_lines, read_rating_files, valid_lines
from marquee.sources.sinks import read_latest_text, write_escaped_text, write_joined_text

LINES = "file_name string, line_no long, line string"


def test_line_rules(spark):
    # Made-up delivery lines, valid and deliberately malformed.
    cases = [
        ("1::2::3.5::100", (1, 2, 3.5)),
        ("1::2::4::100\r", (1, 2, 4.0)),
        ("﻿1::2::4.0::100", (1, 2, 4.0)),
        (" 7 :: 8 ::5:: 100 ", (7, 8, 5.0)),
        ("+3::-4::-0.5::0", (3, -4, -0.5)),
        ("UserID::MovieID::Rating::Timestamp\r", None),
        ("", None),
        ("\r", None),
        ("1::2::3::4::5", None),
        ("1::2::3", None),
        ("1:2:3:4", None),
        ("1::x2::3::4", None),
        ("1::2::3,5::4", None),
        ("1::2::::4", None),
        ("1::2::3.::4", None),
        ("1::2::3::4\r\r", None),
        ("99999999999999999999::2::3::4", None),
    ]
    df = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(cases)], LINES)
    got = {r.line_no: (r.userid, r.movieid, r.rating) for r in valid_lines(df).collect()}
    expected = {i: v for i, (_, v) in enumerate(cases) if v is not None}
    assert got == expected
    bad = {r.line_no for r in quarantined_lines(df).collect()}
    assert bad == {i for i, (_, v) in enumerate(cases) if v is None}
    assert parse_lines(df).count() == len(cases)


def test_read_rating_files_numbers_lines(spark, scratch):
    # Two made-up deliveries: CRLF line ends without a final newline, and plain LF.
    ratings = [2.5, 0, 4.5, 1, 3, 5, 0.5, 3.5, 2, 1.5, 4, 4.5, 1, 2, 3, 0.5, 4, 2.5, 1.5, 3.5]
    body = "\r\n".join(f"1::{i + 1}::{r}::978300760" for i, r in enumerate(ratings))
    with open(os.path.join(scratch, "a.dat"), "w", newline="") as f:
        f.write(body)
    with open(os.path.join(scratch, "b.dat"), "w", newline="") as f:
        f.write("2::1::4::1\n\n2::2::x::1\n")
    raw = read_rating_files(spark, scratch)
    assert raw.count() == 23
    flat = {(r.file_name, r.line_no): r.rating for r in valid_lines(raw).collect()}
    assert len(flat) == 21
    assert flat[("a.dat", 1)] == 2.5 and flat[("a.dat", 20)] == 3.5 and flat[("b.dat", 1)] == 4.0
    bad = sorted((r.file_name, r.line_no) for r in quarantined_lines(raw).collect())
    assert bad == [("b.dat", 2), ("b.dat", 3)]


def test_delimited_round_trip(spark, scratch):
    # Made-up titles with every character the format escapes.
    rows = [
        (1, "Plain"),
        (2, 'Say "Hi": Two'),
        (3, "100% back\\slash"),
        (4, "line\nfeed and\rreturn"),
        (5, None),
        (6, "trailing  "),
        (7, ""),
        (8, "Accents: été ñ"),
        (9, "\\N"),
        (10, "ends with backslash\\"),
    ]
    df = spark.createDataFrame(rows, schemas.MOVIES)
    write_delimited(df, f"{scratch}/movies")
    back = read_delimited(spark, f"{scratch}/movies", schemas.MOVIES)
    assert sorted(back.collect(), key=lambda r: r.movieid) == sorted(df.collect(), key=lambda r: r.movieid)


@pytest.mark.parametrize("bad", ["1%a%b", "no delimiter", "x1%title"])
def test_delimited_malformed_fails_whole_read(spark, scratch, bad):
    os.makedirs(f"{scratch}/m")
    with open(f"{scratch}/m/part.txt", "w") as f:
        f.write(f"1%fine\n{bad}\n2%also fine\n")
    with pytest.raises(Exception):
        read_delimited(spark, f"{scratch}/m", schemas.MOVIES).collect()
    with pytest.raises(Exception):
        read_delimited(spark, f"{scratch}/m", schemas.MOVIES).count()


def test_documents_round_trip(spark, scratch):
    # Made-up business documents with missing fields and odd text.
    rows = [
        (1, "Alpha", "1 Main St\nNorthby", "Northby", "NA", 0.0, 0.0, ["Food", "Bakeries"]),
        (1, "Alpha", "1 Main St\nNorthby", "Northby", "NA", 0.0, 0.0, ["Food", "Bakeries"]),
        (2, "Cash$Co", None, "Northby ", None, None, None, []),
        (3, "Été", "x", None, "NA", 1.0, 2.0, None),
        (4, "Dup", "y", "Southby", "NA", 1.0, 2.0, ["Food", "Food"]),
    ]
    df = spark.createDataFrame(rows, schemas.BUSINESSES)
    write_documents(df, f"{scratch}/docs")
    with open(f"{scratch}/docs/extra.json", "w") as f:
        f.write('{"business_id": 5, "name": "Extra", "unknown": {"a": 1}, "categories": ["Food"]}\n')
    back = read_documents(spark, f"{scratch}/docs")
    got = sorted((tuple(r) for r in back.collect()), key=str)
    expected = sorted([tuple(r) for r in df.collect()] + [(5, "Extra", None, None, None, None, None, ["Food"])], key=str)
    assert got == expected
    assert [r.categories for r in back.where("business_id = 2").collect()] == [[]]


def test_movie_lines(spark, scratch):
    # Made-up movie lines: a title with "::" inside, an empty genre list, repeated genres.
    lines = spark.createDataFrame(
        [("1::Foo:: The Sequel (1999)::Comedy|Drama",), ("2::Bar (2001)::",), ("3::Baz:::Action|Action",)], "value string"
    )
    got = sorted((tuple(r) for r in parse_movie_lines(lines).collect()), key=str)
    assert got == sorted(
        [(1, "Foo:: The Sequel (1999)", "Comedy"), (1, "Foo:: The Sequel (1999)", "Drama"), (2, "Bar (2001)", None),
         (3, "Baz:", "Action")], key=str)
    load = load_movie_lines(lines, f"{scratch}/movies")
    assert load.movies.count() == 3 and load.links.count() == 3
    with pytest.raises(Exception):
        parse_movie_lines(spark.createDataFrame([("x::y::z",)], "value string")).collect()


def test_text_sinks(spark, scratch):
    # Made-up values containing separators and line breaks.
    df = spark.createDataFrame([("A$B", "1\nSt", None, "S"), ("C", "D", "E", "F")], "name string, full_address string, city string, state string")
    write_joined_text(df, ["name", "full_address", "city", "state"], "$", f"{scratch}/city")
    text = "\n".join(sorted(r.value for r in read_latest_text(spark, f"{scratch}/city").collect()))
    assert "A$B$1" in text and "St$None$S" in text and "C$D$E$F" in text
    nums = spark.createDataFrame([("t", 1, 5.0), ("u,v", None, 4.5)], "tablename string, userid long, rating double")
    write_escaped_text(nums, ["tablename", "userid", "rating"], f"{scratch}/esc", numeric=["rating"])
    assert sorted(r.value for r in read_latest_text(spark, f"{scratch}/esc").collect()) == ["t,1,5", "u\\,v,\\N,4.5"]
    write_joined_text(df.limit(1), ["name"], "$", f"{scratch}/city")
    assert [r.value for r in read_latest_text(spark, f"{scratch}/city").collect()] == ["A$B"]


def test_flat_lines_keep_columns(spark):
    df = spark.createDataFrame([("f", 1, "1::2::3::4")], LINES)
    assert valid_lines(df, with_timestamp=True).columns == ["file_name", "line_no", "userid", "movieid", "rating", "timestamp"]
    assert valid_lines(df).where(F.col("rating") == 3.0).count() == 1


def test_line_numbers_survive_file_splits(spark, scratch):
    # A made-up delivery large enough to be cut into many splits.
    lines = [f"{i % 97}::{i}::{(i % 11) / 2}::{1000 + i}" for i in range(1, 3001)]
    with open(os.path.join(scratch, "big.dat"), "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
        got = {r.line_no: r.line for r in read_rating_files(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {i: f"{line}\r" for i, line in enumerate(lines, start=1)}


def test_failed_export_is_not_read(spark, scratch):
    df = spark.createDataFrame([("A", "B", "C", "D")], "name string, full_address string, city string, state string")
    write_joined_text(df, ["name", "city"], "$", f"{scratch}/out")
    # A newer run folder without a finished write, as left by a failed job.
    os.makedirs(f"{scratch}/out/run=99999999T999999999999999-deadbeef")
    assert [r.value for r in read_latest_text(spark, f"{scratch}/out").collect()] == ["A$C"]


def test_long_escaped_field(spark, scratch):
    rows = [(1, "a\\b" + "x" * 100_000)]
    df = spark.createDataFrame(rows, schemas.CATALOG["movies"])
    write_delimited(df, f"{scratch}/movies")
    assert [tuple(r) for r in read_delimited(spark, f"{scratch}/movies", schemas.CATALOG["movies"]).collect()] == rows


def test_number_text_reads_back(spark):
    values = [5.0, 4.5, 0.0, 1e7, 12345678.5, 5e-4, 3.71, -0.5, 1e15]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "v double").select(number_text("v").alias("t")).collect()]
    assert [float(t) for t in got] == values
    assert not any("E" in t for t in got) and got[0] == "5" and got[3] == "10000000"


def test_only_trailing_spaces_are_stripped(spark):
    df = spark.createDataFrame([("name  ",), ("name  \n",), ("name\t ",)], "v string")
    assert [r.n for r in df.select(F.length(strip_trailing_spaces("v")).alias("n")).collect()] == [4, 7, 5]
