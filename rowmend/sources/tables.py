"""Readers for input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def row_locator_columns(name: str) -> list[Column]:
    """Return a location-independent row ID for a :func:`read_table` result: relative file path and row index."""
    return [
        F.substring_index("_metadata.file_path", f"/{name}.parquet", -1),
        F.col("_metadata.row_index"),
    ]


def read_tables(
    spark: SparkSession, directory: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables from one directory into a dict keyed by name."""
    return {name: read_table(spark, directory, name) for name in names}
