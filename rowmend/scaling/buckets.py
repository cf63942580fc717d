"""Parquet directories bucketed by a key, so that a join on that key shuffles only the other side.

Spark tracks bucketing only in its catalog, so each directory is registered as an external table just long enough
to write or open it. Dropping the table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowmend.functions.columns import quoted
from rowmend.sources.files import Folder


def get_bucket_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured number of shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"rowmend_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one file per bucket to a new directory. All rows for a key go to one task, so the key must not be skewed."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, quoted(key))
        .write.format("parquet")
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    with _temp_catalog_table(spark) as table_name:
        writer.option("path", Folder(spark, path).location).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by :func:`write_bucketed` with the same key and number of buckets."""
    table_ddl = f"({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS"
    location = Folder(spark, path).location.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(f"CREATE TABLE {table_name} {table_ddl} LOCATION '{location}'")
        return spark.table(table_name)


def filter_by_keys(
    bucketed_df: DataFrame, keys_df: DataFrame, num_buckets: int, keep: bool
) -> DataFrame:
    """Semi-join (if ``keep``) or anti-join a bucketed table with ``keys_df``, which must contain only the bucket column."""
    (key,) = keys_df.columns
    partitioned_keys_df = keys_df.repartition(num_buckets, quoted(key)).hint("merge")
    return bucketed_df.join(
        partitioned_keys_df, key, "left_semi" if keep else "left_anti"
    ).select(*map(quoted, bucketed_df.columns))
