"""Uniform random shuffle into shards of exact size.

1. Each partition permutes its own rows. The result is materialized so that a retried task sees the same
   partitioning and row order that were counted.
2. A hypergeometric matrix determines how many rows each partition sends to each shard.
3. The rows are redistributed in a single exchange.
4. Each shard is permuted again in buckets, so that no task has to hold an entire shard.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.llm.expressions import uniform
from rowmend.llm.hypergeometric import communication_matrix
from rowmend.llm.passthrough import Passthrough
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.parallel import get_task_count
from rowmend.scaling.scratch import stage_with_metrics

# Partitions are coalesced until the matrix is this small and can be broadcast, unless that would leave cores idle.
MAX_MATRIX_CELLS = 1_000_000
ROWS_PER_BUCKET = 200_000
BUCKETS_PER_TASK = 8
# ``monotonically_increasing_id`` stores the row index within the partition in its low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    keyed_df = df.withColumn(
        "key", F.xxhash64(F.lit("send"), F.lit(seed), F.monotonically_increasing_id())
    )
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    position_cols = {"partition": F.spark_partition_id(), "position": position}
    return keyed_df.sortWithinPartitions("key").withColumns(position_cols).drop("key")


def _assign_shards(
    permuted_df: DataFrame, matrix: Lookup, num_shards: int
) -> DataFrame:
    """Assign each row a shard by binary search for its position in its partition's cumulative shard counts."""
    df = matrix.attach(permuted_df).withColumn("shard", F.lit(0))
    for level in reversed(range((num_shards - 1).bit_length())):
        step = 1 << level
        df = df.withColumn(
            "shard",
            F.expr(f"IF(owed[shard + {step}] <= position, shard + {step}, shard)"),
        )
    return df.drop("owed")


def _assign_slots(df: DataFrame, buckets_per_shard: int, seed: int) -> DataFrame:
    """Number each shard's rows in order of a new random key. Each bucket (``piece``) is one range of that key."""
    sort_key = uniform("receive", seed, F.col("partition"), F.col("position"))
    keyed_df = df.withColumn("key", sort_key).withColumn(
        "piece", F.floor(F.col("key") * buckets_per_shard)
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - F.col("count")
    offset_lookup = Lookup(
        keyed_df.groupBy("shard", "piece").count().withColumn("start", bucket_offset),
        ["shard", "piece"],
    )
    bucket_window = Window.partitionBy("shard", "piece").orderBy(
        "key", "partition", "position"
    )
    return offset_lookup.attach(keyed_df).withColumn(
        "slot", F.col("start") + F.row_number().over(bucket_window) - 1
    )


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a ``shard`` from 0 to ``num_shards - 1`` and a consecutive, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row, and every permutation of the rows is equally likely. The result is
    deterministic for a given seed and input partitioning.

    Assignment is independent of content: nulls, empty or long texts and duplicates are treated like any other row.
    Empty input gives empty output, and if there are fewer rows than shards, the last shards are empty. Existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_tasks = get_task_count(df.sparkSession)
    passthrough = Passthrough(df)
    coalesced_df = passthrough.rows.coalesce(
        max(MAX_MATRIX_CELLS // num_shards, num_tasks)
    )
    permuted_df, metrics = stage_with_metrics(
        _permute_within_partitions(coalesced_df, seed),
        rows=F.count("*"),
        last=F.max("partition"),
    )
    partition_sizes_df = permuted_df.groupBy("partition").agg(
        F.count("*").alias("rows")
    )
    matrix = Lookup(
        communication_matrix(
            partition_sizes_df, (metrics["last"] or 0) + 1, num_shards, seed
        ),
        ["partition"],
    )
    buckets_per_shard = math.ceil(
        max(metrics["rows"] / ROWS_PER_BUCKET, BUCKETS_PER_TASK * num_tasks)
        / num_shards
    )
    sharded_df = _assign_slots(
        _assign_shards(permuted_df, matrix, num_shards), buckets_per_shard, seed
    )
    return passthrough.restore(sharded_df, {"shard": "shard", "slot": "slot"})


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write shuffled rows as Parquet partitioned by shard, with each file sorted by slot. The path must not exist."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
