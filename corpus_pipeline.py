"""From raw documents to a training mix.

Each stage takes the session, the documents that the stage before kept, and the
folder of input tables, and returns the documents it keeps, with their columns.
The last one returns every document as often as the mix takes it. Between
stages the documents are written as Parquet, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontamination, exact_dedup, language_id, mixing, simhash
from marquee.llm.common import stored, without
from marquee.sources.tables import table_path


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told stay; those without a letter go.

    Short texts that several languages could claim stay as well.

    The model learns from the documents' own language labels. Where there are
    none, nothing can be judged and all documents stay.
    """
    model = language_id.train(docs)
    return docs.where(language_id.language_column(docs, model)["lang"] != language_id.UNKNOWN) if model["langs"] else docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id stays."""
    found = exact_dedup.exact_duplicates(docs)
    return without(docs, found.where("doc_id <> keep_id").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with close fingerprints, the one with the smallest id stays."""
    found = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    return without(docs, found.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go. Items of under five words
    don't count, since any text may have them."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return without(docs, decontamination.benchmark_overlaps(docs, benchmark, least_tokens=5).select("doc_id").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that their sources come near their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("language", keep_identified),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the training mix."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
