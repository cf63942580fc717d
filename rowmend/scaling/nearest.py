"""An exact k-nearest-neighbour join that avoids a cross join.

1. A bounded sample of the points partitions each search space into blocks of roughly equal size, as a
   range partitioner does in one dimension.
2. Among points at the same position, only the first ``k`` can be neighbours. If the sample shows
   heavily duplicated positions, the rest are dropped before the shuffle, so a position that holds a
   third of the table costs only ``k`` rows.
3. Each query is sent to every block within its search radius (``_reach``), the distance to its ``k``-th
   nearest sampled point. Sampled points are real points, so no true neighbour can lie outside that
   radius. The sample affects performance but never the result.
4. Queries are counted per block. Blocks without queries are not shuffled, and blocks with too many
   are searched by several tasks. Each task returns at most ``k`` candidates per query.

In a self-join, each point first searches its own block. This resolves all points except those near the
block boundary, and gives those a much smaller search radius. Only points near a boundary are shuffled
again, and each candidate is sent back once per requesting block rather than once per query.

From about a billion points, a bounded sample can't produce small enough blocks. Each block
is then subdivided inside tasks, using a finer sample that is never collected to the driver.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from rowmend.functions.keys import bernoulli_flag
from rowmend.scaling.blocks import (
    BlockLayout,
    collect_nearest,
    search_block,
    search_within_block,
)
from rowmend.scaling.kdforest import KdForest
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    stage_with_metrics,
)
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(BlockLayout.__module__, KdForest.__module__)

# A task holds one block's points, and at most as many queries, in memory at a time. Including the tree and
# the results, that is about 1 KB per point, outside the JVM heap and on every core.
MIN_BLOCK = 4_096
MAX_BLOCK = 50_000
BLOCKS_PER_TASK = 4
MAX_TASKS = 100_000

# The sample is collected and broadcast. More sampled points per block give queries a tighter search radius.
MAX_SAMPLE = 2_000_000
SAMPLE_PER_NEIGHBOUR = 16


@dataclass(frozen=True)
class NearestNeighbourSearch:
    """Search specification: find the ``k`` nearest points on ``axes``, breaking ties by ``order_by``.

    Queries and points must have a non-null ``space`` column of the same primitive type, and only match
    within the same space. Their ``axes`` must be non-null doubles.
    """

    axes: Sequence[str]
    order_by: Sequence[str]
    k: int


def _plan_partitioning(df: DataFrame, rows: int) -> tuple[int, int]:
    """Return the task count for ``rows`` rows, and a block size that gives each task a few blocks."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, min(rows // (BLOCKS_PER_TASK * MAX_BLOCK), MAX_TASKS))
    return num_tasks, min(
        max(rows // (BLOCKS_PER_TASK * num_tasks), MIN_BLOCK), MAX_BLOCK
    )


def _first_per_position(points: DataFrame, spec: NearestNeighbourSearch) -> DataFrame:
    """Keep the first ``k`` points at each position. Spark also applies this limit before the shuffle."""
    # Leading with the hash lets the sort distinguish positions by their eight-byte sort prefix.
    row_number = F.row_number().over(
        Window.partitionBy("_position_hash", "space", *spec.axes).orderBy(
            *spec.order_by
        )
    )
    hashed = points.withColumn("_position_hash", F.xxhash64("space", *spec.axes))
    return (
        hashed.withColumn("_place", row_number)
        .where(f"_place <= {spec.k}")
        .select(points.columns)
    )


def _sample_points(
    points: DataFrame, spec: NearestNeighbourSearch, rate: float
) -> tuple[pa.Table, bool]:
    """Return a sample of the points to be shuffled, and whether any position is heavily duplicated.

    A single pass samples both rows and positions. If the row sample shows heavy duplication, every
    position will be capped at ``k`` points, so the position sample is used. A position's probability is
    proportional to the points it retains, so blocks with duplicate positions are no larger than others.
    """

    def is_position_sampled(retained_count: int | Column) -> Column:
        return bernoulli_flag(retained_count * rate, 0, "blocks", "space", *spec.axes)

    sample = (
        points.withColumn("as_row", F.rand(0) < rate)
        .where(is_position_sampled(spec.k) | F.col("as_row"))
        .groupBy("space", *spec.axes)
        .agg(
            F.count_if("as_row").alias("hits"),
            F.least(F.count("*"), F.lit(spec.k)).alias("kept"),
        )
        .withColumn("as_position", is_position_sampled(F.col("kept")))
        .where("as_position OR hits > 0")
        .drop("kept")
        .toArrow()
    )
    is_skewed = bool(sample["hits"].to_numpy().max(initial=0) > spec.k)
    repeats = sample["as_position" if is_skewed else "hits"].to_numpy()
    return (
        sample.select(["space", *spec.axes]).take(
            np.repeat(np.arange(len(sample)), repeats)
        ),
        is_skewed,
    )


def _cogroup_by_block(
    rows: DataFrame, block_data: DataFrame, row_bound: int
) -> PandasCogroupedOps:
    """Split each block's ``rows`` into task-sized shards, and cogroup each with all of that block's ``block_data``."""
    rows, metrics = checkpoint_with_metrics(rows, rows=F.count("*"))
    num_tasks, rows_per_shard = _plan_partitioning(
        rows, max(row_bound, metrics["rows"])
    )
    shard_counts = Lookup(
        rows.groupBy("_block").agg(
            F.expr(f"ceil(count(*) / {rows_per_shard}) AS _shares")
        ),
        ["_block"],
    )

    def group_by_shard(df: DataFrame, shard_sql: str):
        sharded = shard_counts.attach(df).withColumn("_share", F.expr(shard_sql))
        # Blocks are similar in size, so round-robin assignment balances tasks better than hash partitioning.
        assigned = sharded.withColumn(
            "_task", F.expr(f"int((_block + _share) % {num_tasks})")
        ).drop("_shares")
        return assigned.repartitionById(num_tasks, "_task").groupBy(
            "_block", "_share", "_task"
        )

    row_shard_sql = f"pmod(xxhash64({', '.join(rows.columns)}), _shares)"
    return group_by_shard(rows, row_shard_sql).cogroup(
        group_by_shard(block_data, "explode(sequence(0, _shares - 1))")
    )


class PointIndex:
    """A spatial index of points partitioned into blocks. To reuse it, save its :meth:`tables` and :meth:`load` them."""

    def __init__(
        self,
        spec: NearestNeighbourSearch,
        layout: pa.Table,
        points: DataFrame,
        fine_sample: DataFrame | None = None,
    ):
        (sizes,) = layout["sizes"].drop_null().to_pylist()
        self._wanted = spec
        self._layout = layout
        self._points = points
        self._fine_sample = fine_sample
        self._row_bound = sizes["row_bound"]
        self._leaf_size = sizes["leaf_size"]
        sample = layout.drop_columns("sizes").drop_null()
        block_layout = BlockLayout(
            sample, spec.axes, self._leaf_size, sizes["shared_blocks"]
        )
        # The broadcast size is bounded by the sample size.
        self._blocks = points.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(block_layout)
        )

    @classmethod
    def build(
        cls,
        points: DataFrame,
        spec: NearestNeighbourSearch,
        row_bound: int,
        repartitioned_points: DataFrame | None = None,
    ) -> "PointIndex":
        """Build an index. ``row_bound`` is an upper bound on the point count, and keeps the sample within ``MAX_SAMPLE``.

        Capping duplicate positions sorts each partition. If the partitions of ``points`` are too large to
        sort, pass the same points in smaller partitions as ``repartitioned_points``.
        """
        leaf_size = SAMPLE_PER_NEIGHBOUR * spec.k
        capped_points = _first_per_position(
            points if repartitioned_points is None else repartitioned_points, spec
        )
        if row_bound * leaf_size > MAX_SAMPLE * MAX_BLOCK:
            # A sample this sparse could miss a heavily duplicated position.
            capped_points, metrics = stage_with_metrics(
                capped_points, rows=F.count("*")
            )
            points, row_bound = capped_points, metrics["rows"]
        _, rows_per_block = _plan_partitioning(points, row_bound)
        rate = min(1.0, leaf_size / rows_per_block)
        max_rate = MAX_SAMPLE / max(row_bound, 1)
        sample, is_skewed = _sample_points(points, spec, min(rate, max_rate))
        if is_skewed:
            # Size the search partitions by the estimated number of points left after capping.
            row_bound = min(row_bound, int((len(sample) + 1) / min(rate, max_rate)))
        sizes = {
            "row_bound": row_bound,
            "leaf_size": leaf_size,
            "shared_blocks": row_bound // rows_per_block + 1,
        }
        layout = pa.concat_tables(
            [sample, pa.table({"sizes": [sizes]})], promote_options="default"
        )
        index = cls(spec, layout, capped_points if is_skewed else points)
        index._lay_out(fine_rate=rate if rate > max_rate else None)
        return index

    def _lay_out(self, fine_rate: float | None) -> None:
        if fine_rate:
            sample = self._points.select("space", *self._wanted.axes).sample(
                fine_rate, seed=1
            )
            self._fine_sample = checkpoint(self._in_blocks(sample, None))
        self._points = self._in_blocks(self._points, None)

    def tables(self) -> dict[str, DataFrame]:
        """Return the indexed points, plus the samples and sizes needed to assign queries to blocks."""
        points = self._points.drop("_reach")
        tables = {
            "points": points,
            "layout": points.sparkSession.createDataFrame(self._layout),
        }
        return (
            tables
            if self._fine_sample is None
            else tables | {"fine_sample": self._fine_sample}
        )

    @classmethod
    def load(
        cls, tables: Mapping[str, DataFrame], spec: NearestNeighbourSearch
    ) -> "PointIndex":
        return cls(
            spec,
            tables["layout"].toArrow(),
            tables["points"],
            tables.get("fine_sample"),
        )

    def _in_blocks(self, df: DataFrame, k: int | None) -> DataFrame:
        """Assign points (``k`` is None) or queries to blocks, adding ``_block`` and ``_reach``."""
        layout_broadcast = self._blocks
        axes = self._wanted.axes
        leaf_size = self._leaf_size
        radius_exprs = [] if "_reach" in df.columns else ["double('inf') AS _reach"]
        unassigned = df.selectExpr(
            "*", "0L AS _block", *radius_exprs, "xxhash64(space) AS _space_hash"
        )
        columns = unassigned.columns

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_layout = pickle.loads(layout_broadcast.value)
            for batch in batches:
                for chunk in block_layout.place(pa.table(batch), k):
                    yield from chunk.to_batches()

        def assign_sub_blocks(rows: pa.Table, sample: pa.Table) -> pa.Table:
            block_layout = BlockLayout(
                sample, axes, leaf_size, len(sample) // leaf_size + 1
            )
            return pa.concat_tables(block_layout.place(rows.select(columns), k))

        assigned = unassigned.mapInArrow(assign_blocks, unassigned.schema)
        if self._fine_sample is not None:
            rehashed = assigned.withColumn("_space_hash", F.xxhash64("_space_hash"))
            assigned = _cogroup_by_block(
                rehashed, self._fine_sample, self._row_bound
            ).applyInArrow(assign_sub_blocks, unassigned.schema)
        return assigned.drop("_space_hash")

    def _per_block(self, df: DataFrame) -> GroupedData:
        num_tasks, _ = _plan_partitioning(df, self._row_bound)
        repartitioned = df.withColumn(
            "_task", F.expr(f"int(_block % {num_tasks})")
        ).repartitionById(num_tasks, "_task")
        return repartitioned.groupBy("_block", "_task")

    @property
    def _listed(self) -> StructType:
        """Schema of each element of the ``nearest`` array."""
        return self._points.drop("space", "_block", "_reach", *self._wanted.axes).schema

    def nearest_in_own_block(self) -> DataFrame:
        """Return the first ``k`` points at each position, each with a sorted array of the ``nearest`` points in its block.

        The array holds the neighbours' non-spatial columns. Where ``settled`` is true, these are the global ``k``
        nearest; other points need :meth:`nearest_across_borders`. Points are only dropped at positions flagged
        ``crowded``, where exactly one remaining point is flagged ``leads_crowd``. The index must come from
        :meth:`build`, not :meth:`load`.
        """
        axes = self._wanted.axes
        order_by = self._wanted.order_by
        k = self._wanted.k
        neighbour_schema = self._listed
        extra_fields = StructType.fromDDL(
            "_depth double, settled boolean, crowded boolean, leads_crowd boolean"
        )
        schema = StructType([*self._points.schema, *extra_fields]).add(
            "nearest", ArrayType(neighbour_schema)
        )

        def search(block: pa.Table) -> pa.Table:
            return search_within_block(
                block.drop_columns("_task"), axes, order_by, k, neighbour_schema.names
            )

        return self._per_block(self._points).applyInArrow(search, schema.toNullable())

    def _near_borders(self, local_results: DataFrame, queries: DataFrame) -> DataFrame:
        """Keep the points close enough to their block's boundary to be in range of a query from another ``_home`` block."""
        cross_block_queries = self._in_blocks(queries, self._wanted.k).where(
            "_block <> _home"
        )
        max_radii = Lookup(
            cross_block_queries.groupBy("_block").agg(
                F.max("_reach").alias("_deepest")
            ),
            ["_block"],
        )
        if not max_radii.is_small:
            # The join would shuffle more points than it prunes.
            return local_results
        return local_results.join(F.broadcast(max_radii.table), "_block", "left").where(
            "_depth <= coalesce(_deepest, 0)"
        )

    def nearest_across_borders(
        self, unresolved: DataFrame, local_results: DataFrame
    ) -> DataFrame:
        """Return the ``unresolved`` points, each with its ``k`` ``nearest`` across all blocks.

        ``local_results`` is the output of :meth:`nearest_in_own_block` without the ``nearest`` column, and
        ``unresolved`` is a subset of it. The points must not contain duplicate rows.
        """
        axes = self._wanted.axes
        order_by = self._wanted.order_by
        k = self._wanted.k
        neighbour_schema = self._listed
        queries = unresolved.selectExpr("space", *axes, "_reach", "_block AS _home")
        candidates = self.candidates(
            queries.distinct(),
            self._near_borders(local_results, queries),
            with_positions=True,
        )
        # Deduplicate per block, since nearby queries share most of their candidates.
        block_candidates = (
            candidates.drop("squared_distance")
            .distinct()
            .withColumnRenamed("_home", "_block")
        )

        def search(block_queries: pa.Table, points: pa.Table) -> pa.Table:
            return collect_nearest(
                block_queries.drop_columns("_task"),
                points,
                axes,
                order_by,
                k,
                neighbour_schema.names,
            )

        schema = StructType([*unresolved.schema]).add(
            "nearest", ArrayType(neighbour_schema)
        )
        return (
            self._per_block(unresolved)
            .cogroup(self._per_block(block_candidates))
            .applyInArrow(search, schema.toNullable())
        )

    def candidates(
        self,
        queries: DataFrame,
        among: DataFrame | None = None,
        with_positions: bool = False,
    ) -> DataFrame:
        """Return a small set of candidate points per query, guaranteed to include its ``k`` nearest.

        The result has ``squared_distance`` and both sides' non-spatial columns, whose names must not collide.
        There should be few queries per position. Queries may include a squared radius, ``_reach``, known to suffice.
        Pass the output of :meth:`nearest_in_own_block` as ``among`` to avoid recomputing block assignments.
        ``with_positions`` adds each point's ``space`` and axes to the result.
        """
        axes = self._wanted.axes
        order_by = self._wanted.order_by
        k = self._wanted.k
        points = (
            self._points if among is None else among.select(self._points.columns)
        ).drop("_reach")
        query_cols, point_cols = (
            side.drop("space", "_block", "_reach", *axes).columns
            for side in (queries, points)
        )
        if with_positions:
            point_cols = ["space", *axes, *point_cols]
        # Arrow functions don't support column names that contain dots or backticks.
        aliases = [f"_asked{i}" for i in range(len(query_cols))]
        queries = queries.withColumnsRenamed(dict(zip(query_cols, aliases)))

        def search(block_queries: pa.Table, block_points: pa.Table) -> pa.Table:
            left, right, sq_dist = search_block(
                block_queries, block_points, axes, order_by, k
            )
            columns = {name: left[name] for name in aliases} | {
                name: right[name] for name in point_cols
            }
            return pa.table(columns | {"squared_distance": sq_dist})

        fields = [
            *(queries.schema[name] for name in aliases),
            *(points.schema[name] for name in point_cols),
        ]
        cogrouped = _cogroup_by_block(
            self._in_blocks(queries, k), points, self._row_bound
        )
        matches = cogrouped.applyInArrow(
            search, StructType(fields).add("squared_distance", "double")
        )
        return matches.toDF(*query_cols, *point_cols, "squared_distance")
