"""Shared vector index utilities: size-bounded shards, query blocks and merging of per-shard results.

An index is a DataFrame with one row per shard, whose columns are flat arrays. It can be saved as Parquet and
reused. A search runs every query block against every shard, and each task emits only the top k per query and shard.
"""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.columns import column
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.scratch import checkpoint

QUERIES_PER_BLOCK = 32_768
# Approximate cap on vector components per shard or block. Higher dimensions mean fewer vectors in each.
COMPONENTS_PER_SHARD = 1 << 21
MAX_TASKS = 100_000

Arrays = Mapping[str, np.ndarray]
# Maps a shard's ids and vector matrix to the arrays stored alongside the ids.
ShardBuilder = Callable[[np.ndarray, np.ndarray], Arrays]
# Maps a shard's arrays, query ids and a query matrix to each query's top ids and their scores.
ShardSearcher = Callable[
    [Arrays, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]


def select_valid_vectors(table: DataFrame, row_id: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with an id and a non-empty, finite vector. Float arrays aren't upcast."""
    vectors = table.select(column(row_id).cast("long"), column(vector_col)).toDF(
        "id", "vector"
    )
    if vector_type(vectors) != "array<float>":
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    return vectors.filter(
        "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> abs(x) < double('inf'))"
    )


def vector_type(vectors: DataFrame) -> str:
    return vectors.schema["vector"].dataType.simpleString()


def _make_shard_packer(
    build_fn: ShardBuilder,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        rows = pa.Table.from_batches(batch_list).sort_by("id")
        dims = pc.list_value_length(rows["vector"])
        for dim in pc.unique(dims).to_pylist():
            shard_rows = rows.filter(pc.equal(dims, dim))
            ids = shard_rows["id"].to_numpy()
            vectors = pc.list_flatten(shard_rows["vector"]).to_numpy().reshape(-1, dim)
            arrays = {"ids": ids, **build_fn(ids, vectors)}
            list_columns = {
                name: pa.ListArray.from_arrays([0, array.size], array.ravel())
                for name, array in arrays.items()
            }
            yield pa.record_batch(
                {"dimensions": pa.array([dim], pa.int32()), **list_columns}
            )

    return pack_partition


def _pack_into_shards(
    vectors: DataFrame,
    size: int,
    min_shards: int,
    build_fn: ShardBuilder,
    array_schema: str,
) -> DataFrame:
    """Pack vectors into one row per shard. Round-robin partitioning avoids skew from duplicate ids or vectors."""
    num_rows, num_components = vectors.agg(
        F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))
    ).first()
    num_shards = max(
        math.ceil(num_rows / size),
        math.ceil(num_components / COMPONENTS_PER_SHARD),
        min_shards,
    )
    return vectors.repartition(num_shards).mapInArrow(
        _make_shard_packer(build_fn), f"dimensions int, ids array<long>, {array_schema}"
    )


def build_shards(
    vectors: DataFrame, shard_size: int, build_fn: ShardBuilder, array_schema: str
) -> DataFrame:
    """Index all vectors, with at least one shard per core. ``array_schema`` describes the output of ``build_fn``."""
    return checkpoint(
        _pack_into_shards(
            vectors,
            shard_size,
            vectors.sparkSession.sparkContext.defaultParallelism,
            build_fn,
            array_schema,
        )
    )


def _join_shards_with_queries(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row per pair of shard and query block with the same dimensionality."""
    unique_queries = checkpoint(
        queries.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    array_schema = f"queries {vector_type(unique_queries)}"
    packed_df = _pack_into_shards(
        unique_queries,
        QUERIES_PER_BLOCK,
        1,
        lambda _, vectors: {"queries": vectors},
        array_schema,
    )
    blocks_df = packed_df.withColumnRenamed("ids", "query_ids").withColumn(
        "block", F.spark_partition_id()
    )
    blocks = Lookup(
        blocks_df, ["dimensions"], count=F.coalesce(F.max("block"), F.lit(0)) + 1
    )
    if blocks.is_small:
        return blocks.attach(index).filter("block IS NOT NULL")
    # The queries are too large to broadcast, so replicate both sides and join, with about one shard per hash bucket.
    join_keys = ["lane", "block", "dimensions"]
    num_buckets = max(index.count(), 1)
    num_blocks = blocks.measured["count"]
    shards = index.selectExpr(
        "*",
        f"int(pmod(xxhash64(ids), {num_buckets})) AS lane",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    query_blocks = blocks.table.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS lane"
    )
    shards, query_blocks = (
        df.repartition(min(num_buckets * num_blocks, MAX_TASKS), *join_keys)
        for df in (shards, query_blocks)
    )
    return shards.join(query_blocks.hint("merge"), join_keys)


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: ShardSearcher,
    score_type: str,
) -> DataFrame:
    """Return each query's top ``k`` results across all shards, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id. Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                array_cols = [
                    field.name for field in batch.schema if pa.types.is_list(field.type)
                ]
                arrays = {
                    name: batch[name][row].values.to_numpy() for name in array_cols
                }
                query_ids = arrays["query_ids"]
                query_matrix = (
                    arrays["queries"].reshape(len(query_ids), -1).astype(np.float64)
                )
                ids, scores = zip(*search_fn(arrays, query_ids, query_matrix))
                repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
                yield pa.record_batch(
                    {
                        "query_id": repeated_query_ids,
                        "vec_id": np.concatenate(ids),
                        "score": np.concatenate(scores),
                    }
                )

    candidates = _join_shards_with_queries(index, queries).mapInArrow(
        search_partition, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
