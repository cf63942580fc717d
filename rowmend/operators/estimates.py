"""Approximate statistics from sketches and samples, using a single scan, bounded memory and no row-level shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from rowmend.functions.columns import (
    aggregate_into_rows,
    column,
    add_placeholder_cells,
    nan_to_null,
    unpivot_numeric,
    numeric_columns,
    quoted,
    stack,
    unpivot_text,
    text_columns,
)
from rowmend.functions.keys import bernoulli_flag
from rowmend.functions.numbers import default_to_full_score
from rowmend.operators.rules import RangeRule

# HyperLogLog with 2^15 registers: 32 KB per sketch and a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# The rank error of a quantile sketch is at most the value count divided by this accuracy.
PERCENTILE_ACCURACY = 2_000
# A single task merges all partial sketches, so cap the number of tasks that produce them.
MAX_SKETCHING_TASKS = 10_000


def _hash_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Hash the columns to 64-bit values named ``hash0``, ``hash1`` and so on. Missing values become null."""
    hashes = []
    for i, name in enumerate(columns):
        # Serialize nested types to JSON, because xxhash64 skips nulls in arrays and structs and loses their positions.
        is_nested = isinstance(
            df.schema[name].dataType, ArrayType | StructType | MapType
        )
        value = f"to_json({quoted(name)})" if is_nested else quoted(name)
        hashes.append(
            F.expr(f"if({quoted(name)} IS NULL, NULL, xxhash64({value})) AS hash{i}")
        )
    return nan_to_null(df).select(*keep, *hashes).coalesce(MAX_SKETCHING_TASKS)


def _estimate(sketch: Column, at_most: Column) -> Column:
    return F.least(F.hll_sketch_estimate(sketch), at_most)


def approx_profile(df: DataFrame) -> DataFrame:
    """Return exact row and missing-value counts and an approximate distinct count for each column."""
    rows = [
        {
            "column_name": name,
            "row_count": F.expr("count(*)"),
            "missing_count": F.expr(f"count(*) - count(hash{i})"),
            "unique_estimate": _estimate(
                F.hll_sketch_agg(f"hash{i}", HLL_LG_CONFIG_K),
                at_most=F.count(f"hash{i}"),
            ),
        }
        for i, name in enumerate(df.columns)
    ]
    return aggregate_into_rows(_hash_columns(df, df.columns), rows)


def _approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    cells = add_placeholder_cells(unpivot_numeric(df, columns), columns).coalesce(
        MAX_SKETCHING_TASKS
    )
    estimates = F.percentile_approx("value", list(probabilities), PERCENTILE_ACCURACY)
    return cells.groupBy("column_name").agg(
        F.count("value").alias("value_count"), estimates.alias("estimates")
    )


def approx_quartiles(df: DataFrame) -> DataFrame:
    """Return the ``value_count`` and an ``estimate`` for each numeric column and ``quartile`` (1 to 3)."""
    quantiles_df = _approx_quantiles(df, numeric_columns(df), (0.25, 0.5, 0.75))
    count = F.col("value_count")
    rows = [
        {"quartile": i + 1, "value_count": count, "estimate": F.get("estimates", i)}
        for i in range(3)
    ]
    return stack(quantiles_df, rows, keep=["column_name"])


def approx_median_fill_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the approximate median of each ``column_name`` as its ``fill_value``."""
    return _approx_quantiles(df, columns, (0.5,)).select(
        "column_name", F.get("estimates", 0).alias("fill_value")
    )


def frequent_values(df: DataFrame, min_frequency: float = 0.01) -> DataFrame:
    """Return each text column's values with a relative frequency of at least ``min_frequency``, with a ``count_estimate``.

    The error is less than a tenth of that threshold, so values just below it may also be returned.
    """
    # The sketch's error is at most 3.5 * n / size, where size is at least 4/3 of the number of items tracked.
    max_items_tracked = round(30 / min_frequency)
    top_k = round(1.25 / min_frequency)
    cells = (
        unpivot_text(df, text_columns(df))
        .filter("value IS NOT NULL")
        .coalesce(MAX_SKETCHING_TASKS)
    )
    top_k_df = cells.groupBy("column_name").agg(
        F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked})").alias("top"),
        F.count("*").alias("present_count"),
    )
    values = top_k_df.select(
        "column_name",
        F.inline("top").alias("text_value", "count_estimate"),
        "present_count",
    )
    return values.filter(
        F.col("count_estimate") >= 0.9 * min_frequency * F.col("present_count")
    )


def daily_sketches(
    df: DataFrame, day_col: str, key_col: str, record_cols: Sequence[str]
) -> DataFrame:
    """Return one bounded-size summary per day: the row count and HyperLogLog sketches of the keys and records."""
    hashes = _hash_columns(
        df, [key_col, *record_cols], keep=[column(day_col).alias("day")]
    )
    record_hash = F.xxhash64(
        *[F.expr(f"coalesce(hash{i}, 0)") for i in range(1, len(record_cols) + 1)]
    )
    return hashes.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("hash0", HLL_LG_CONFIG_K).alias("keys"),
        F.hll_sketch_agg(record_hash, HLL_LG_CONFIG_K).alias("records"),
    )


def period_uniqueness(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys and records per day, per month and overall (``all``) by merging :func:`daily_sketches`."""
    periods = F.expr(
        "array(string(day), format_string('%04d-%02d', year(day), month(day)), 'all')"
    )
    row_count = F.sum("row_count")
    estimates = [
        _estimate(F.hll_union_agg(name), row_count).alias(f"{name}_estimate")
        for name in ("keys", "records")
    ]
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(row_count.alias("row_count"), *estimates)
    )


def sampled_quality(
    df: DataFrame,
    rules: Sequence[RangeRule],
    chance: float,
    seed: int,
    place: Sequence[Column | str],
) -> DataFrame:
    """Compute the unrounded completeness and validity of each rule's column on a Bernoulli sample of the rows.

    ``place`` must uniquely identify every row, including duplicates, for example by file path and row number.
    The file name is not enough, since it can repeat across the directories of a partitioned table.
    """
    rows = [
        {
            "column_name": rule.column,
            "sample_rows": F.count("*"),
            "completeness_pct": F.try_divide(F.count(rule.value), F.count("*")) * 100,
            "validity_pct": default_to_full_score(
                F.try_divide(F.count(rule.valid_value), F.count(rule.value)) * 100
            ),
        }
        for rule in rules
    ]
    return aggregate_into_rows(
        df.filter(bernoulli_flag(chance, seed, "sample", *place)), rows
    )
