"""Deterministic train/test splits of rating lines in file order.

* k-fold: ``size = N div k``; line ``ordinal`` is in fold
  ``min(ordinal div size, k-1) + 1`` (everything in fold k when size is 0),
  so the last fold takes the remainder. Test set i is fold i and train set i
  its exact complement.
* per-user holdout: each user's lines numbered ``start..stop`` (in file
  order) are test candidates; with ``max_test > 0`` only the first
  ``max_test`` candidates in file order are test. All other lines are train.

The numbering passes are the block-wise ones of ``marquee.operators.ordinal``:
no step puts a whole table or a whole user into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordinal import with_file_ordinal, with_file_sequence

# Preset holdouts: name, first and last held-out line of each user, global cap.
HOLDOUT_PRESETS = [("ra", 1, 10, 0), ("rb", 11, 20, 0)]
DEFAULT_FOLDS = 5


def fold_of(ordinal: Column, total: Column, k: int = DEFAULT_FOLDS) -> Column:
    """Fold number (1..k) of a zero-based position among ``total`` lines."""
    size = F.floor(total / F.lit(k))
    return F.when(size == 0, F.lit(k)).otherwise(F.least(F.floor(ordinal / size), F.lit(k - 1)) + 1).cast("int")


def kfold_labels(lines: DataFrame, k: int = DEFAULT_FOLDS) -> DataFrame:
    """Add ``ordinal`` (file order) and ``fold`` to lines with ``file_name``, ``line_no``.

    N comes from the same block counts that give the positions.
    """
    numbered = with_file_ordinal(lines, total="_lines")
    return numbered.withColumn("fold", fold_of(F.col("ordinal"), F.col("_lines"), k)).drop("_lines")


def kfold_sizes(lines: DataFrame, k: int = DEFAULT_FOLDS) -> DataFrame:
    """fold, test_rows, train_rows for each of the k folds, from N alone.

    N is counted in one aggregation; the k rows are generated from it.
    """
    counted = lines.agg(F.count(F.lit(1)).alias("_n"))
    total = F.col("_n")
    size = F.floor(total / F.lit(k))
    folds = counted.select("_n", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    test = F.when(F.col("fold") < k, size).otherwise(total - F.lit(k - 1) * size)
    return folds.select("fold", test.cast("long").alias("test_rows"), (total - test).cast("long").alias("train_rows"))


def kfold_sets(labelled: DataFrame, k: int = DEFAULT_FOLDS) -> DataFrame:
    """One row per (fold i, line): ``split`` is test for lines of fold i, train otherwise."""
    expanded = labelled.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_set"))
    split = F.when(F.col("fold") == F.col("_set"), F.lit("test")).otherwise(F.lit("train"))
    return expanded.withColumn("split", split).drop("fold").withColumnRenamed("_set", "fold")


def per_user_holdout(lines: DataFrame, start: int, stop: int, max_test: int = 0, user: str = "userid") -> DataFrame:
    """Add ``seq`` (per-user line number from 1, file order) and ``split`` (test or train).

    With ``max_test > 0`` the candidates are numbered in file order and only
    blocks holding the first ``max_test`` are numbered line by line.
    """
    seq = with_file_sequence(lines, user)
    candidate = F.col("seq").between(F.lit(start), F.lit(stop))
    if max_test <= 0:
        return seq.withColumn("split", F.when(candidate, F.lit("test")).otherwise(F.lit("train")))
    first = with_file_ordinal(seq.where(candidate), name="_cand", keep_range=(0, max_test - 1))
    test = first.select("file_name", "line_no", F.lit(True).alias("_test"))
    marked = seq.join(test, ["file_name", "line_no"], "left")
    split = F.when(F.coalesce(F.col("_test"), F.lit(False)), F.lit("test")).otherwise(F.lit("train"))
    return marked.withColumn("split", split).drop("_test")


def holdout_presets(lines: DataFrame, presets=HOLDOUT_PRESETS, user: str = "userid") -> DataFrame:
    """Every line once per preset, with ``preset``, ``seq`` and ``split``.

    The per-user numbering is computed once; presets without a cap are
    applied to it in one pass by pairing each line with every preset.
    """
    seq = with_file_sequence(lines, user)
    uncapped = [p for p in presets if p[3] <= 0]
    parts = []
    if uncapped:
        ranges = F.array(*[F.struct(F.lit(n).alias("preset"), F.lit(a).alias("lo"), F.lit(b).alias("hi")) for n, a, b, _c in uncapped])
        paired = seq.select("*", F.inline(ranges))
        split = F.when(F.col("seq").between(F.col("lo"), F.col("hi")), F.lit("test")).otherwise(F.lit("train"))
        parts.append(paired.withColumn("split", split).drop("lo", "hi"))
    for name, start, stop, cap in presets:
        if cap > 0:
            parts.append(per_user_holdout(lines, start, stop, cap, user).withColumn("preset", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
