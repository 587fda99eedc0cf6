"""Helpers shared by the training-text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import job_dir, new_run_dir

#: Blanks are the six ASCII ones; a word is any run of other characters.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared scratch folder and read it back.

    This cuts the lineage at a copy that every executor can reach, fixes values
    that several later steps must agree on, and gives the planner the real size.
    """
    spark = df.sparkSession
    path = new_run_dir(job_dir(spark, f"llm/{name}"))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one-column table ``ids``.

    Rows without an id stay. All columns of ``docs`` keep their names.
    """
    gone = ids.toDF("id")
    return docs.join(gone, docs[id_col] == gone["id"], "left_anti")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; NULL counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
