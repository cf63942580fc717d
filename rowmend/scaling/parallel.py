"""Helpers for task parallelism and concurrent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_JOBS = 8


def get_task_count(spark: SparkSession) -> int:
    """Return the session's target number of tasks for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small materialized table across all cores, ahead of compute-intensive work.

    A large table already has enough partitions and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def union_table_reports(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``report_fn`` on each table and union the results, with a leading ``table_name`` column."""
    spark = next(iter(tables.values())).sparkSession
    reports = run_concurrently(
        spark, *[partial(report_fn, table) for table in tables.values()]
    )
    named_reports = [
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(tables, reports)
    ]
    return reduce(DataFrame.unionByName, named_reports)
