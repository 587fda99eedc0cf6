"""Business documents stored as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import schemas


def read_documents(spark: SparkSession, path: str, schema=schemas.BUSINESSES) -> DataFrame:
    """Scan every document of a JSON-lines collection with a declared schema.

    No schema inference (which would read the data twice and guess types). A
    field missing from a document reads as NULL, unknown fields are ignored,
    strings and lists come back unchanged and an empty list stays empty.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_documents(df: DataFrame, path: str) -> None:
    """Write documents as JSON lines into a new folder; NULL fields are left out."""
    df.write.mode("errorifexists").json(path)
