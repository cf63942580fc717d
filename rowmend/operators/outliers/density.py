"""Exact grid-based DBSCAN (Ester et al., KDD 1996), following Gan and Tao, SIGMOD 2015.

Enumerating every row's neighbours would be quadratic in a dense region. Instead, the feature space
is divided into cells small enough that all rows in a cell are mutual neighbours. Rows in a dense
cell are core points without any search, and clusters are the connected components of a graph of
cells rather than rows. The remaining cases are resolved with a k-nearest-neighbour join.
"""

import itertools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import number, quoted
from rowmend.scaling.components import merge_labels
from rowmend.scaling.lookup import Lookup, semi_join, anti_join
from rowmend.scaling.nearest import NearestNeighbourSearch, PointIndex
from rowmend.scaling.ordering import add_row_numbers
from rowmend.scaling.parallel import repartition_if_small
from rowmend.scaling.scratch import checkpoint, checkpoint_with_metrics


def _squared_norm_sql(differences: Iterable[str]) -> str:
    return " + ".join(f"({difference}) * ({difference})" for difference in differences)


class _Grid:
    """Grid over the distinct ``points``, each with its row count (``weight``) and cell ID (``_cell``)."""

    def __init__(self, rows: DataFrame, axes: Sequence[str], radius: float):
        self.axes = list(axes)
        self.squared_radius = float(radius) ** 2
        self.side = radius / math.sqrt(len(axes)) * (1 - 1e-9)
        index_exprs = {axis: f"floor({axis} / {self.side!r}D)" for axis in axes}
        max_index_exprs = {
            axis: F.expr(f"coalesce(max(abs({index})), 0)")
            for axis, index in index_exprs.items()
        }
        points = rows.groupBy(*axes).agg(F.count("*").alias("weight"))
        points, metrics = checkpoint_with_metrics(
            points, points=F.count("*"), **max_index_exprs
        )
        self.point_count = metrics["points"]

        self._margin = math.isqrt(len(axes)) + 1
        extents = [2 * (metrics[axis] + self._margin) + 1 for axis in axes]
        if math.prod(extents) >= 2**63:
            raise ValueError("the radius is too small for the range of the features")
        self._strides = [math.prod(extents[i + 1 :]) for i in range(len(axes))]
        self.cell = F.expr(
            " + ".join(
                f"{index} * {stride}L"
                for index, stride in zip(index_exprs.values(), self._strides)
            )
        )
        self.points = points.withColumn("_cell", self.cell)

    @property
    def shifts(self) -> list[int]:
        """Positive cell ID offsets to the cells that can contain a neighbour."""
        offsets = itertools.product(
            range(-self._margin, self._margin + 1), repeat=len(self.axes)
        )
        in_range = (
            offset
            for offset in offsets
            if sum(max(abs(delta) - 1, 0) ** 2 for delta in offset) <= len(self.axes)
        )
        return [
            shift
            for offset in in_range
            if (shift := math.sumprod(offset, self._strides)) > 0
        ]

    def within_radius(
        self, queries: DataFrame, points: DataFrame, k: int, max_points: int
    ) -> DataFrame:
        candidates = PointIndex.build(
            points, NearestNeighbourSearch(self.axes, self.axes, k), max_points
        ).candidates(queries)
        return candidates.filter(F.col("squared_distance") <= self.squared_radius)


def _find_non_core_points(grid: _Grid, min_neighbours: int) -> DataFrame:
    """Return each non-core point with its ``neighbours`` list, which is short by definition."""
    sparse_cells = (
        grid.points.groupBy("_cell")
        .agg(F.sum("weight").alias("rows"))
        .filter(f"rows < {min_neighbours}")
    )
    points = grid.points.withColumns(
        {"space": F.lit(0), "position": F.struct(*grid.axes, "_cell")}
    )
    queries = semi_join(points, sparse_cells, ["_cell"]).select(
        "space", *grid.axes, "position"
    )
    targets = points.selectExpr("space", *grid.axes, "position AS neighbour", "weight")
    return checkpoint(
        grid.within_radius(queries, targets, min_neighbours, grid.point_count)
        .groupBy("position")
        .agg(
            F.sum("weight").alias("rows"),
            F.collect_list("neighbour").alias("neighbours"),
        )
        .filter(f"rows < {min_neighbours}")
        .select("position.*", "neighbours")
    )


def _summarise_core_cells(grid: _Grid, core_points: DataFrame) -> Lookup:
    """Summarise each cell's core points as ``shape``: count, bounding box, smallest and most central point."""
    centre_distance = F.expr(
        _squared_norm_sql(
            f"pmod({axis}, {grid.side!r}D) - {grid.side / 2!r}D" for axis in grid.axes
        )
    )
    summary = F.struct(
        F.count("*").alias("points"),
        F.struct(*[F.min(axis).alias(axis) for axis in grid.axes]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in grid.axes]).alias("high"),
        F.min(F.struct(*grid.axes)).alias("smallest"),
        F.min(F.struct(centre_distance, *grid.axes)).alias("central"),
    )
    return Lookup(core_points.groupBy("_cell").agg(summary.alias("shape")), ["_cell"])


def _find_adjacent_cells(grid: _Grid, cells: Lookup) -> DataFrame:
    """Return cell pairs ``a``, ``b`` with bounding boxes within the radius; ``sure`` if their central points are too."""
    box_distance = _squared_norm_sql(
        f"greatest(shape.low.{axis} - own.high.{axis}, own.low.{axis} - shape.high.{axis}, 0)"
        for axis in grid.axes
    )
    central_distance = _squared_norm_sql(
        f"own.central.{axis} - shape.central.{axis}" for axis in grid.axes
    )
    nearby_cells = (
        repartition_if_small(cells.table.toDF("a", "own"))
        .selectExpr("*", f"explode(array({', '.join(map(str, grid.shifts))})) AS shift")
        .withColumn("_cell", F.expr("a + shift"))
    )
    candidate_pairs = cells.attach(nearby_cells).filter(
        f"shape IS NOT NULL AND {box_distance} <= {grid.squared_radius!r}D"
    )
    is_confirmed = f"{central_distance} <= {grid.squared_radius!r}D AS sure"
    return checkpoint(
        candidate_pairs.selectExpr("a", "_cell AS b", is_confirmed, "shape.points")
    )


def _find_cell_components(grid: _Grid, core_points: DataFrame) -> DataFrame:
    """Return the connected ``component`` and ``smallest`` core point of each ``_cell`` with core points."""
    cells = _summarise_core_cells(grid, core_points)
    pairs = _find_adjacent_cells(grid, cells)
    singletons = cells.table.selectExpr("_cell", "shape.smallest", "_cell AS component")
    components = Lookup(
        merge_labels(singletons, "component", pairs.filter("sure")), ["_cell"]
    )

    # Only pairs not already connected through confirmed edges need a point-level search.
    unconfirmed = components.attach(
        pairs.filter("NOT sure").selectExpr("b AS _cell", "a", "points")
    )
    unconfirmed = components.attach(
        unconfirmed.selectExpr(
            "a AS _cell", "_cell AS space", "component AS b", "points"
        )
    )
    unresolved = unconfirmed.filter("component <> b").selectExpr(
        "_cell", "space", "component AS a", "b", "points"
    )
    unresolved = Lookup(unresolved, ["_cell"], points=F.sum("points"))
    if not unresolved.measured["points"]:
        return components.table
    queries = (
        unresolved.attach(core_points)
        .filter("space IS NOT NULL")
        .select("space", *grid.axes, "a", "b")
    )
    target_cells = unresolved.table.select("space").distinct()
    targets = semi_join(
        core_points.selectExpr("_cell AS space", *grid.axes), target_cells, ["space"]
    )
    edges = (
        grid.within_radius(queries, targets, 1, unresolved.measured["points"])
        .select("a", "b")
        .distinct()
    )
    return merge_labels(components.table, "component", edges)


def _assign_cluster_ids(components: DataFrame) -> Lookup:
    """Return a lookup from ``_cell`` to its ``_cluster`` ID."""
    min_points = components.groupBy("component").agg(
        F.min("smallest").alias("smallest")
    )
    cluster_ids = add_row_numbers(min_points, ["smallest"], "_cluster", start=1).select(
        "component", "_cluster"
    )
    return Lookup(
        Lookup(cluster_ids, ["component"])
        .attach(components)
        .select("_cell", "_cluster"),
        ["_cell"],
    )


def _assign_border_points(
    non_core_points: DataFrame, clusters: Lookup, axes: Sequence[str]
) -> Lookup:
    """Map each non-core point to ``_border_of``, the lowest cluster ID among its core neighbours, if any."""
    neighbours = non_core_points.select(
        F.struct(*axes).alias("position"), F.inline("neighbours")
    )
    adjacent_clusters = clusters.attach(
        anti_join(neighbours, non_core_points, axes)
    ).select("position.*", "_cluster")
    candidates = adjacent_clusters.unionByName(
        non_core_points.select(*axes), allowMissingColumns=True
    )
    assignments = candidates.groupBy(*axes).agg(F.min("_cluster").alias("_border_of"))
    return Lookup(assignments.withColumn("_in_fringe", F.lit(True)), axes)


def density_outliers(
    rows: DataFrame, features: Sequence[str], radius: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN and add each row's ``role`` (core, border or noise) and ``cluster_id``.

    A row is core if at least ``min_neighbours`` rows, itself included, lie within ``radius``.
    Clusters are numbered from 1 in order of their smallest core point. A border row gets the lowest
    cluster ID among its core neighbours, and noise rows get null.
    """
    axes = [f"_x{i}" for i in range(len(features))]
    with_coordinates = checkpoint(rows).withColumns(
        dict(zip(axes, map(number, features)))
    )
    grid = _Grid(with_coordinates, axes, radius)
    non_core_points = _find_non_core_points(grid, min_neighbours)
    clusters = _assign_cluster_ids(
        _find_cell_components(grid, anti_join(grid.points, non_core_points, axes))
    )
    labelled = _assign_border_points(non_core_points, clusters, axes).attach(
        clusters.attach(with_coordinates.withColumn("_cell", grid.cell))
    )
    return labelled.selectExpr(
        *map(quoted, rows.columns),
        "CASE WHEN _in_fringe IS NULL THEN 'core' WHEN _border_of IS NULL THEN 'noise' ELSE 'border' END AS role",
        "if(_in_fringe, _border_of, _cluster) AS cluster_id",
    )
