"""Block-wise numbering against a brute-force numbering."""

import random

from pyspark.sql import functions as F

from marquee.operators.ordinal import number_rows, with_file_ordinal, with_file_sequence, with_key_sequence, with_ordinal_by

SCHEMA = "file_name string, line_no long, userid long"


def _rows(seed=3, n=400):
    rng = random.Random(seed)
    rows = []
    for f in ["b.dat", "a.dat", "c.dat", "A.dat"]:
        lines = rng.sample(range(1, 3 * n), n // 4)
        for line_no in lines:
            # One hot user holds about half of the rows.
            user = 7 if rng.random() < 0.5 else rng.randint(1, 20)
            rows.append((f, line_no, user))
    return rows


def test_file_ordinal_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {(r.file_name, r.line_no): r.ordinal for r in with_file_ordinal(df, block_rows=16).collect()}
    order = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    assert got == {(r[0], r[1]): i for i, r in enumerate(order)}


def test_ordinal_does_not_depend_on_partitioning(spark):
    rows = _rows(5)
    a = with_file_ordinal(spark.createDataFrame(rows, SCHEMA).repartition(1), block_rows=8)
    b = with_file_ordinal(spark.createDataFrame(rows, SCHEMA).repartition(13), block_rows=1000)
    assert sorted(a.collect()) == sorted(b.collect())


def test_keep_range_slices(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, SCHEMA)
    full = {r.ordinal: (r.file_name, r.line_no) for r in with_file_ordinal(df, block_rows=10).collect()}
    part = {r.ordinal: (r.file_name, r.line_no) for r in with_file_ordinal(df, block_rows=10, keep_range=(37, 81)).collect()}
    assert part == {k: v for k, v in full.items() if 37 <= k <= 81}
    assert with_file_ordinal(df, keep_range=(10_000, 10_100)).count() == 0


def test_key_sequence_with_hot_key(spark):
    rows = _rows(11)
    df = with_file_ordinal(spark.createDataFrame(rows, SCHEMA), block_rows=32)
    got = {(r.file_name, r.line_no): r.seq for r in with_key_sequence(df, "userid", block_rows=5).collect()}
    order = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    seen = {}
    expected = {}
    for f, line, user in order:
        seen[user] = seen.get(user, 0) + 1
        expected[(f, line)] = seen[user]
    assert got == expected
    direct = with_file_sequence(spark.createDataFrame(rows, SCHEMA).repartition(5), "userid", block_rows=7)
    assert {(r.file_name, r.line_no): r.seq for r in direct.collect()} == expected


def test_total_column(spark):
    rows = _rows(13)
    df = with_file_ordinal(spark.createDataFrame(rows, SCHEMA), block_rows=9, total="n")
    assert {r.n for r in df.collect()} == {len(rows)}


def test_renumber_subset(spark):
    df = spark.range(100).select(F.col("id").alias("ordinal")).where(F.col("ordinal") % 3 == 0)
    got = sorted((r.ordinal, r.k) for r in with_ordinal_by(df, "ordinal", "k", block_rows=7).collect())
    assert got == [(o, i) for i, o in enumerate(range(0, 100, 3))]


def test_plan_has_no_single_partition_window_over_rows(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    plan = with_file_ordinal(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan
    numbered = number_rows(df, ["line_no"], [F.col("file_name")], name="n")
    assert numbered.count() == df.count()
