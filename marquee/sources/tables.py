"""Reading the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    Declaring the schema keeps column types fixed whatever the files say and
    lets Parquet prune columns and push filters into the scan.
    """
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(tables_dir, name))


def read_catalog(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All seven catalog tables, keyed by name."""
    return {name: read_table(spark, tables_dir, name) for name in schemas.CATALOG}


def read_catalog_text(spark: SparkSession, folder: str, delim: str = "%") -> dict[str, DataFrame]:
    """All seven catalog tables from headerless delimited text, one path per
    table (``<folder>/<name>``, a file or a folder of files), each read with its
    declared schema. A malformed line fails the read of its table."""
    from marquee.sources.delimited import read_delimited

    return {name: read_delimited(spark, f"{folder.rstrip('/')}/{name}", schema, delim) for name, schema in schemas.CATALOG.items()}
