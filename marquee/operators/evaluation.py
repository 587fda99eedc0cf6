"""Held-out error of a per-movie mean-rating predictor.

The prediction for a test line is the mean train rating of its movie, or the
mean of all train ratings when the movie has no train line. The error is
``rmse = sqrt(mean((rating - prediction)^2))`` over the test lines, and NULL
without train lines, since nothing can be predicted then.

Nothing is joined row by row. Lines are summed per (group, movie, side)
into count, sum and sum of squares, so the squared error of a movie's test
lines follows from ``sum r^2 - 2 p sum r + c p^2``. A hot movie becomes a few
partial sums per task, and the work after the first aggregation grows with
the number of movies, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import session


def _rmse(test: DataFrame, train_movie: DataFrame, train_all: DataFrame, group: str) -> DataFrame:
    """test: (group, movieid, t_c, t_s, t_q); train_movie: (group, movieid, m_c, m_s);
    train_all: (group, a_c, a_s)."""
    j = test.join(train_movie, [group, "movieid"], "left").join(train_all, group, "left")
    movie_mean = F.when(F.col("m_c") > 0, F.col("m_s") / F.col("m_c"))
    global_mean = F.when(F.col("a_c") > 0, F.col("a_s") / F.col("a_c"))
    p = F.coalesce(movie_mean, global_mean)
    sse = F.col("t_q") - F.lit(2.0) * p * F.col("t_s") + F.col("t_c") * p * p
    per = j.groupBy(group).agg(F.sum("t_c").alias("test_rows"), F.sum(sse).alias("_sse"))
    rmse = F.when(F.col("test_rows") > 0, F.sqrt(F.when(F.col("_sse") < 0, 0.0).otherwise(F.col("_sse")) / F.col("test_rows")))
    return per.select(group, F.col("test_rows").cast("long"), rmse.cast("double").alias("rmse"))


def _sums(df: DataFrame, keys, prefix: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}_c"),
        F.sum("rating").alias(f"{prefix}_s"),
        F.sum(F.col("rating") * F.col("rating")).alias(f"{prefix}_q"),
    )


def kfold_item_mean_rmse(spark: SparkSession, labelled: DataFrame, k: int = 5) -> DataFrame:
    """fold, test_rows, rmse for lines labelled with ``fold`` (train i = not fold i).

    The per-(fold, movie) sums feed three branches; they are checkpointed (one
    row per fold and movie) so the lines are labelled and summed once.
    """
    session.shared_dir(spark)
    per = _sums(labelled, ["fold", "movieid"], "t").checkpoint()
    movie_all = per.groupBy("movieid").agg(F.sum("t_c").alias("all_c"), F.sum("t_s").alias("all_s"))
    fold_all = per.groupBy("fold").agg(F.sum("t_c").alias("f_c"), F.sum("t_s").alias("f_s"))
    everything = Window.partitionBy()
    train_all = fold_all.select(
        "fold",
        (F.sum("f_c").over(everything) - F.col("f_c")).alias("a_c"),
        (F.sum("f_s").over(everything) - F.col("f_s")).alias("a_s"),
    )
    train_movie = per.join(movie_all, "movieid").select(
        "fold", "movieid", (F.col("all_c") - F.col("t_c")).alias("m_c"), (F.col("all_s") - F.col("t_s")).alias("m_s")
    )
    scored = _rmse(per, train_movie, train_all, "fold")
    folds = spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    return folds.join(scored, "fold", "left").select(
        "fold", F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"), "rmse"
    )


def holdout_item_mean_rmse(spark: SparkSession, split: DataFrame, presets: list[str]) -> DataFrame:
    """preset, test_rows, rmse for lines labelled with ``preset`` and ``split``.

    The per-(preset, split, movie) sums are checkpointed, so the lines are
    numbered and summed once for all branches.
    """
    session.shared_dir(spark)
    per = _sums(split, ["preset", "split", "movieid"], "x").checkpoint()
    test = per.where(F.col("split") == "test").select(
        "preset", "movieid", F.col("x_c").alias("t_c"), F.col("x_s").alias("t_s"), F.col("x_q").alias("t_q")
    )
    train = per.where(F.col("split") == "train")
    train_movie = train.select("preset", "movieid", F.col("x_c").alias("m_c"), F.col("x_s").alias("m_s"))
    train_all = train.groupBy("preset").agg(F.sum("x_c").alias("a_c"), F.sum("x_s").alias("a_s"))
    scored = _rmse(test, train_movie, train_all, "preset")
    names = spark.createDataFrame([(p,) for p in presets], "preset string")
    return names.join(scored, "preset", "left").select(
        "preset", F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"), "rmse"
    )
