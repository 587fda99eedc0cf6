"""Train/test split jobs over the valid rating lines, and their evaluation.

Split files are written as ``UserID::MovieID::Rating::Timestamp`` text, one
folder per set (``set=r1.test``, ``set=ra.train``, ...) in one partitioned
write, so the lines are numbered once for all sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session
from marquee.operators import evaluation, splits
from marquee.plans.line_jobs import VALID_LINES_SQL
from marquee.sources.rating_lines import rating_line_text, valid_lines
from marquee.sources.published import name_folder
from marquee.sources.sinks import write_lines
from marquee.sources.tables import read_table

FOLDS = splits.DEFAULT_FOLDS


def flat_lines(spark: SparkSession, tables_dir: str, with_timestamp: bool = False) -> DataFrame:
    """Valid lines (file_name, line_no, userid, movieid, rating[, timestamp])."""
    return valid_lines(read_table(spark, tables_dir, "rating_lines"), with_timestamp)


def kfold_fold_labels(spark: SparkSession, tables_dir: str, k: int = FOLDS) -> DataFrame:
    """Each valid line with its test fold."""
    labelled = splits.kfold_labels(flat_lines(spark, tables_dir), k)
    return labelled.select("file_name", "line_no", "userid", "movieid", "rating", "fold")


_FOLD_SQL = """,
sized AS (SELECT *, (SELECT COUNT(*) FROM valid_lines) // 5 AS size FROM numbered),
folded AS (SELECT *, CAST(CASE WHEN size = 0 THEN 5 ELSE LEAST(ordinal // size, 4) + 1 END AS INTEGER) AS fold FROM sized)
"""

KFOLD_FOLD_LABELS_SQL = "WITH " + VALID_LINES_SQL + _FOLD_SQL + "SELECT file_name, line_no, userid, movieid, rating, fold FROM folded"


def kfold_fold_sizes(spark: SparkSession, tables_dir: str, k: int = FOLDS) -> DataFrame:
    """Test and train sizes of each fold, from the number of valid lines alone."""
    return splits.kfold_sizes(flat_lines(spark, tables_dir), k)


KFOLD_FOLD_SIZES_SQL = "WITH " + VALID_LINES_SQL + _FOLD_SQL + """,
folds AS (SELECT CAST(i AS INTEGER) AS fold FROM range(1, 6) t(i)),
counts AS (SELECT fold, COUNT(*) AS c FROM folded GROUP BY fold)
SELECT folds.fold, COALESCE(c, 0) AS test_rows, (SELECT COUNT(*) FROM valid_lines) - COALESCE(c, 0) AS train_rows
FROM folds LEFT JOIN counts USING (fold)
"""


def kfold_split_files(spark: SparkSession, tables_dir: str, k: int = FOLDS, out_root: str | None = None) -> DataFrame:
    """Write the k train and test sets; return (fold, split, file_name, line_no) of every set line."""
    labelled = session.kept(splits.kfold_labels(flat_lines(spark, tables_dir, with_timestamp=True), k))
    sets = splits.kfold_sets(labelled, k)
    named = sets.withColumn("set", F.concat(F.lit("r"), F.col("fold").cast("string"), F.lit("."), F.col("split")))
    path = write_lines(rating_line_text(), named, out_root or session.job_dir(spark, "kfold_split_files"), partition_by=["set"])
    name_folder(spark, "exports", "kfold_split_files", path, "text", partitioned=True)
    return sets.select("fold", "split", "file_name", "line_no")


KFOLD_SPLIT_FILES_SQL = "WITH " + VALID_LINES_SQL + _FOLD_SQL + """
SELECT CAST(i AS INTEGER) AS fold, CASE WHEN fold = i THEN 'test' ELSE 'train' END AS split, file_name, line_no
FROM folded, range(1, 6) t(i)
"""


def per_user_holdout(spark: SparkSession, tables_dir: str, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    """Each valid line with its split: a user's lines start..stop are test (up to a global cap)."""
    out = splits.per_user_holdout(flat_lines(spark, tables_dir), start, stop, max_test)
    return out.select("file_name", "line_no", "userid", "split")


_SEQ_SQL = """,
seqd AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY userid ORDER BY file_name, line_no) AS seq FROM valid_lines)
"""

PER_USER_HOLDOUT_SQL = "WITH " + VALID_LINES_SQL + _SEQ_SQL + """
SELECT file_name, line_no, userid, CASE WHEN seq BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split FROM seqd
"""


def holdout_split_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the ra and rb holdout sets; return (preset, split, file_name, line_no)."""
    labelled = session.kept(splits.holdout_presets(flat_lines(spark, tables_dir, with_timestamp=True)))
    named = labelled.withColumn("set", F.concat(F.col("preset"), F.lit("."), F.col("split")))
    path = write_lines(rating_line_text(), named, out_root or session.job_dir(spark, "holdout_split_files"), partition_by=["set"])
    name_folder(spark, "exports", "holdout_split_files", path, "text", partitioned=True)
    return labelled.select("preset", "split", "file_name", "line_no")


HOLDOUT_SPLIT_FILES_SQL = "WITH " + VALID_LINES_SQL + _SEQ_SQL + """
SELECT 'ra' AS preset, CASE WHEN seq BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split, file_name, line_no FROM seqd
UNION ALL
SELECT 'rb', CASE WHEN seq BETWEEN 11 AND 20 THEN 'test' ELSE 'train' END, file_name, line_no FROM seqd
"""


def kfold_item_mean_rmse(spark: SparkSession, tables_dir: str, k: int = FOLDS) -> DataFrame:
    """RMSE of the per-movie mean predictor on each fold."""
    labelled = splits.kfold_labels(flat_lines(spark, tables_dir), k)
    return evaluation.kfold_item_mean_rmse(spark, labelled, k)


KFOLD_ITEM_MEAN_RMSE_SQL = "WITH " + VALID_LINES_SQL + _FOLD_SQL + """,
folds AS (SELECT CAST(i AS INTEGER) AS f FROM range(1, 6) t(i)),
train_movie AS (SELECT folds.f, movieid, AVG(rating) AS m FROM folds JOIN folded ON folded.fold <> folds.f GROUP BY folds.f, movieid),
train_all AS (SELECT folds.f, AVG(rating) AS g FROM folds JOIN folded ON folded.fold <> folds.f GROUP BY folds.f),
scored AS (SELECT t.fold, t.rating - COALESCE(tm.m, ta.g) AS e FROM folded t
           LEFT JOIN train_movie tm ON tm.f = t.fold AND tm.movieid = t.movieid
           LEFT JOIN train_all ta ON ta.f = t.fold)
SELECT folds.f AS fold, COUNT(e) AS test_rows, CAST(SQRT(AVG(e * e)) AS DOUBLE) AS rmse
FROM folds LEFT JOIN scored ON scored.fold = folds.f GROUP BY folds.f
"""


def holdout_item_mean_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the per-movie mean predictor on the ra and rb holdouts."""
    labelled = splits.holdout_presets(flat_lines(spark, tables_dir))
    return evaluation.holdout_item_mean_rmse(spark, labelled, [p[0] for p in splits.HOLDOUT_PRESETS])


HOLDOUT_ITEM_MEAN_RMSE_SQL = "WITH " + VALID_LINES_SQL + _SEQ_SQL + """,
lab AS (SELECT 'ra' AS preset, movieid, rating, seq BETWEEN 1 AND 10 AS is_test FROM seqd
        UNION ALL SELECT 'rb', movieid, rating, seq BETWEEN 11 AND 20 FROM seqd),
train_movie AS (SELECT preset, movieid, AVG(rating) AS m FROM lab WHERE NOT is_test GROUP BY preset, movieid),
train_all AS (SELECT preset, AVG(rating) AS g FROM lab WHERE NOT is_test GROUP BY preset),
scored AS (SELECT t.preset, t.rating - COALESCE(tm.m, ta.g) AS e FROM lab t
           LEFT JOIN train_movie tm ON tm.preset = t.preset AND tm.movieid = t.movieid
           LEFT JOIN train_all ta ON ta.preset = t.preset WHERE t.is_test),
presets AS (SELECT 'ra' AS preset UNION ALL SELECT 'rb')
SELECT presets.preset, COUNT(e) AS test_rows, CAST(SQRT(AVG(e * e)) AS DOUBLE) AS rmse
FROM presets LEFT JOIN scored ON scored.preset = presets.preset GROUP BY presets.preset
"""
