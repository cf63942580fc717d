"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies are isolated by few random splits.

Each tree is fitted in a task on its own small sample. The forest, whose size depends only on the
hyperparameters, is then serialised with the tasks that score all rows.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmend.functions.columns import unpivot_numeric, quoted
from rowmend.functions.keys import bernoulli_flag, seeded_hash
from rowmend.scaling.lookup import ScalarAggregates
from rowmend.scaling.parallel import repartition_if_small
from rowmend.scaling.quantiles import order_statistics
from rowmend.scaling.scratch import checkpoint, checkpoint_with_metrics
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_TREE_SCHEMA = "tree int, axis array<long>, cut array<double>, path array<double>"


def average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` rows."""
    return (
        2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
        if size > 2
        else float(size == 2)
    )


def _to_feature_matrix(
    batch: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in features])


def _build_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build an isolation tree as a complete binary tree, where node ``n`` has children ``2n`` and ``2n + 1``.

    A branch that ends early is padded to the left with infinite thresholds, so every row takes
    ``max_depth`` steps and reads its path length from the last level.
    """
    split_axes = np.zeros(1 << max_depth, dtype=np.int64)
    thresholds = np.full(1 << max_depth, np.inf)
    path_lengths = np.zeros(2 << max_depth)
    stack = [(1, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        splittable_axes = (
            np.flatnonzero(np.ptp(node_points, axis=0))
            if depth < max_depth and len(node_points)
            else ()
        )
        if len(splittable_axes):
            split_axes[node] = splittable_axes[rng.integers(len(splittable_axes))]
            values = node_points[:, split_axes[node]]
            thresholds[node] = rng.uniform(values.min(), values.max())
            left_mask = values < thresholds[node]
            stack += [
                (2 * node, depth + 1, node_points[left_mask]),
                (2 * node + 1, depth + 1, node_points[~left_mask]),
            ]
        else:
            path_lengths[node << (max_depth - depth)] = depth + average_path_length(
                len(node_points)
            )
    return {"axis": split_axes, "cut": thresholds, "path": path_lengths}


def _fit_forest(
    df: DataFrame,
    row_count: int,
    features: Sequence[str],
    num_trees: int,
    sample_size: int,
    seed: int,
) -> list[tuple]:
    hash_columns = [quoted(name) for name in df.columns]
    max_depth = math.ceil(math.log2(sample_size))
    pool_size = min(row_count, num_trees * sample_size)
    # Oversample by a wide margin so that every tree gets a full sample.
    candidates = (
        df.filter(bernoulli_flag(pool_size / row_count, seed, "pool", *hash_columns))
        .withColumn("_tree", F.explode(F.sequence(F.lit(1), F.lit(num_trees))))
        .filter(
            bernoulli_flag(
                (2 * sample_size + 64) / pool_size,
                seed,
                "offer",
                "_tree",
                *hash_columns,
            )
        )
        .repartition(
            min(num_trees, df.sparkSession.sparkContext.defaultParallelism), "_tree"
        )
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("_tree").orderBy(
            seeded_hash(seed, "turn", "_tree", *hash_columns)
        )
    )

    def fit_tree(key: tuple, sample: pa.Table) -> pa.Table:
        tree = _build_tree(
            _to_feature_matrix(sample, features),
            max_depth,
            np.random.default_rng([seed, key[0].as_py()]),
        )
        return pa.table(
            {"tree": [key[0]]} | {name: [values] for name, values in tree.items()}
        )

    forest = (
        candidates.withColumn("_turn", sample_rank)
        .filter(f"_turn <= {sample_size}")
        .groupBy("_tree")
        .applyInArrow(fit_tree, _TREE_SCHEMA)
    )
    return [tuple(map(np.array, arrays)) for _, *arrays in sorted(forest.collect())]


def _score_batches(
    forest: list[tuple],
    features: Sequence[str],
    expected_path_length: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _to_feature_matrix(batch, features).ravel()
        row_offsets = np.arange(len(batch)) * len(features)
        total_lengths = np.zeros(len(batch))
        for split_axes, thresholds, path_lengths in forest:
            node = np.ones(len(batch), dtype=np.int64)
            for _ in range(len(thresholds).bit_length() - 1):
                node = 2 * node + (
                    values[row_offsets + split_axes[node]] >= thresholds[node]
                )
            total_lengths += path_lengths[node]
        yield batch.append_column(
            "anomaly_score",
            pa.array(2 ** -(total_lengths / len(forest) / expected_path_length)),
        )


def isolation_outliers(
    df: DataFrame,
    features: Sequence[str],
    one_in: int = 100,
    num_trees: int = 128,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Add ``anomaly_score`` in (0, 1] and flag the top ``1 / one_in`` of rows as ``is_outlier``, including ties."""
    df, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
    if metrics["rows"] < 2:
        return df.withColumns({"anomaly_score": F.lit(0.5), "is_outlier": F.lit(True)})
    forest = _fit_forest(df, metrics["rows"], features, num_trees, sample_size, seed)
    scorer = partial(
        _score_batches,
        forest,
        features,
        average_path_length(min(sample_size, metrics["rows"])),
    )
    schema = StructType([*df.schema]).add("anomaly_score", "double")
    scored = checkpoint(repartition_if_small(df).mapInArrow(scorer, schema))

    outlier_count = -(-metrics["rows"] // one_in)
    scores = unpivot_numeric(scored, ["anomaly_score"])
    threshold = order_statistics(
        scores, ["column_name"], {"_bar": f"value_count - {outlier_count}"}
    ).select("_bar")
    return (
        ScalarAggregates(threshold)
        .attach(scored)
        .withColumn("is_outlier", F.expr("anomaly_score >= _bar"))
        .drop("_bar")
    )
