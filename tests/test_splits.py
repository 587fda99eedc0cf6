"""Train/test splits and their evaluation against brute-force versions."""

import math
import random

from pyspark.sql import functions as F

from marquee.operators import evaluation, splits

FLAT = "file_name string, line_no long, userid long, movieid long, rating double"


def _lines(spark, n, users=1, seed=0):
    rng = random.Random(seed)
    rows = [("f", i + 1, rng.randint(1, users), rng.randint(1, 6), rng.choice([1.0, 2.5, 4.0, 5.0])) for i in range(n)]
    return rows, spark.createDataFrame(rows, FLAT)


def test_kfold_sizes_with_remainder(spark):
    _rows, numbered = _lines(spark, 23)
    labelled = splits.kfold_labels(numbered)
    sizes = {r.fold: r.c for r in labelled.groupBy("fold").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert [sizes[i] for i in range(1, 6)] == [4, 4, 4, 4, 7]
    table = splits.kfold_sizes(numbered).orderBy("fold").collect()
    assert [(r.test_rows, r.train_rows) for r in table] == [(4, 19), (4, 19), (4, 19), (4, 19), (7, 16)]
    sets = splits.kfold_sets(labelled)
    assert sets.count() == 115
    assert sets.where("fold = 5 AND split = 'test'").count() == 7


def test_kfold_few_lines_all_in_last_fold(spark):
    _rows, numbered = _lines(spark, 3)
    assert {r.fold for r in splits.kfold_labels(numbered).collect()} == {5}
    assert [r.test_rows for r in splits.kfold_sizes(numbered).orderBy("fold").collect()] == [0, 0, 0, 0, 3]


def test_holdout_presets_and_cap(spark):
    _rows, numbered = _lines(spark, 25)
    ra = splits.per_user_holdout(numbered, 1, 10)
    assert sorted(r.line_no for r in ra.where("split = 'test'").collect()) == list(range(1, 11))
    rb = splits.per_user_holdout(numbered, 11, 20)
    assert sorted(r.line_no for r in rb.where("split = 'test'").collect()) == list(range(11, 21))
    capped = splits.per_user_holdout(numbered, 1, 10, max_test=3)
    assert sorted(r.line_no for r in capped.where("split = 'test'").collect()) == [1, 2, 3]
    assert capped.count() == 25


def test_holdout_interleaved_users(spark):
    rows, numbered = _lines(spark, 200, users=4, seed=2)
    got = {r.line_no: r.split for r in splits.per_user_holdout(numbered, 2, 3, max_test=5).collect()}
    seen, cands = {}, []
    for f, line, user, _m, _r in rows:
        seen[user] = seen.get(user, 0) + 1
        if 2 <= seen[user] <= 3:
            cands.append(line)
    assert {k for k, v in got.items() if v == "test"} == set(cands[:5])


def _brute_rmse(train, test):
    per = {}
    for _u, m, r in train:
        per.setdefault(m, []).append(r)
    g = sum(r for *_x, r in train) / len(train) if train else None
    errs = []
    for _u, m, r in test:
        p = sum(per[m]) / len(per[m]) if m in per else g
        errs.append((r - p) ** 2)
    return (len(test), math.sqrt(sum(errs) / len(errs)) if errs else None)


def test_kfold_rmse_matches_brute_force(spark):
    rows, numbered = _lines(spark, 97, users=5, seed=4)
    labelled = splits.kfold_labels(numbered)
    folds = {(r.line_no): r.fold for r in labelled.collect()}
    got = {r.fold: (r.test_rows, r.rmse) for r in evaluation.kfold_item_mean_rmse(spark, labelled).collect()}
    for i in range(1, 6):
        test = [(u, m, r) for f, ln, u, m, r in rows if folds[ln] == i]
        train = [(u, m, r) for f, ln, u, m, r in rows if folds[ln] != i]
        n, rmse = _brute_rmse(train, test)
        assert got[i][0] == n and abs(got[i][1] - rmse) < 1e-9


def test_holdout_rmse_matches_brute_force(spark):
    rows, numbered = _lines(spark, 80, users=3, seed=6)
    labelled = splits.holdout_presets(numbered)
    got = {r.preset: (r.test_rows, r.rmse) for r in evaluation.holdout_item_mean_rmse(spark, labelled, ["ra", "rb"]).collect()}
    marks = {(r.preset, r.line_no): r.split for r in labelled.collect()}
    for preset in ("ra", "rb"):
        test = [(u, m, r) for f, ln, u, m, r in rows if marks[(preset, ln)] == "test"]
        train = [(u, m, r) for f, ln, u, m, r in rows if marks[(preset, ln)] == "train"]
        n, rmse = _brute_rmse(train, test)
        assert got[preset][0] == n
        assert (got[preset][1] is None and rmse is None) or abs(got[preset][1] - rmse) < 1e-9


def test_no_rmse_without_train_lines(spark):
    labelled = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0)], "fold int, movieid long, rating double")
    got = {r.fold: (r.test_rows, r.rmse) for r in evaluation.kfold_item_mean_rmse(spark, labelled).collect()}
    assert got[1] == (2, None)
