"""Synthetic data generation and defect injection for testing data quality checks."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.columns import column, nan_to_null, quoted
from rowmend.functions.keys import permute_index, seeded_hash
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.quantiles import order_statistics

ROWS_PER_TASK = 5_000_000

ValuePool = range | Sequence[str]


def _sample_from_pool(pool: ValuePool, bits: Column) -> Column:
    if isinstance(pool, range):
        return (pool.start + pool.step * F.pmod(bits, F.lit(len(pool)))).cast("double")
    if not pool:
        return F.lit(None).cast("string")
    return F.get(F.lit(list(pool)), F.pmod(bits, F.lit(len(pool))).cast("int"))


def generate_synthetic_table(
    spark: SparkSession,
    row_count: int,
    row_id: str,
    pools: Mapping[str, ValuePool],
    seed: int,
) -> DataFrame:
    """Generate rows numbered from 1, sampling each column uniformly from an integer range or a list of strings."""
    if row_count < 0:
        raise ValueError(f"a table can't have {row_count} rows")
    sampled_columns = [
        _sample_from_pool(pool, seeded_hash(seed, name, "id")).alias(name)
        for name, pool in pools.items()
    ]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK
    )
    return spark.range(1, row_count + 1, numPartitions=num_partitions).select(
        F.col("id").alias(row_id), *sampled_columns
    )


def inject_nulls(
    df: DataFrame, row_id: str, shares: Mapping[str, Fraction], seed: int
) -> DataFrame:
    """Set each column to null in exactly its share of the rows, rounded down, with at most one column per row.

    Rows are ordered by a seeded hash of their unique ``row_id``, and each column is assigned the next
    range of ranks. Only the range boundaries are computed, so the table is never sorted or shuffled.
    The new column ``blanked`` names the column that was set to null in each row.
    """
    _validate_shares(shares)
    range_sizes = [
        f"value_count * {share.numerator} div {share.denominator}"
        for share in shares.values()
    ]
    last_ranks = {
        f"end{i}": f"{' + '.join(range_sizes[: i + 1])} - 1" for i in range(len(shares))
    }
    sort_key = seeded_hash(seed, "blanked", quoted(row_id))
    sort_keys_df = df.unpivot([], [sort_key.alias("ticket")], "column_name", "value")
    upper_bounds = (
        order_statistics(sort_keys_df, ["column_name"], last_ranks)
        .agg(*map(F.max, last_ranks))
        .first()
    )
    return _nullify_rank_ranges(df, sort_key, dict(zip(shares, upper_bounds)))


def inject_nulls_by_index(
    df: DataFrame,
    row_id: str,
    row_count: int,
    shares: Mapping[str, Fraction],
    seed: int,
) -> DataFrame:
    """Like :func:`inject_nulls`, but avoids scanning the table. Row IDs must run from 1 to ``row_count``."""
    _validate_shares(shares)
    upper_bounds = accumulate(int(row_count * share) for share in shares.values())
    return _nullify_rank_ranges(
        df,
        permute_index(column(row_id) - 1, max(row_count, 1), seed) + 1,
        dict(zip(shares, upper_bounds)),
    )


def _validate_shares(shares: Mapping[str, Fraction]) -> None:
    if sum(shares.values()) > 1:
        raise ValueError("the shares add up to more than the whole table")


def _nullify_rank_ranges(
    df: DataFrame, sort_key: Column, upper_bounds: Mapping[str, int | None]
) -> DataFrame:
    range_exprs = [
        F.when(F.col("_ticket") <= F.lit(bound), name)
        for name, bound in upper_bounds.items()
    ]
    tagged_df = (
        nan_to_null(df)
        .withColumn("_ticket", sort_key)
        .withColumn("blanked", F.coalesce(*range_exprs))
        .drop("_ticket")
    )
    return tagged_df.withColumns(
        {
            name: F.when(~F.col("blanked").eqNullSafe(name), column(name))
            for name in upper_bounds
        }
    )


def inject_value(
    df: DataFrame, column_name: str, value: object, condition: Column
) -> DataFrame:
    """Overwrite a column, including its nulls, in rows that match ``condition``."""
    replacement = F.lit(value).cast(df.schema[column_name].dataType)
    return nan_to_null(df).withColumn(
        column_name, F.when(condition, replacement).otherwise(column(column_name))
    )


def inject_value_by_key(
    df: DataFrame, column_name: str, value: object, keys: DataFrame
) -> DataFrame:
    """Overwrite a column in rows whose key appears in ``keys``. Null keys never match."""
    key_lookup = Lookup(
        keys.dropna().distinct().withColumn("_chosen", F.lit(True)), keys.columns
    )
    return inject_value(
        key_lookup.attach(df), column_name, value, F.col("_chosen")
    ).drop("_chosen")


def inject_duplicates(df: DataFrame, condition: Column) -> DataFrame:
    """Add one duplicate of each row that matches ``condition``, in a single scan."""
    copies = F.array_repeat(F.lit(0), F.when(condition, 2).otherwise(1))
    return nan_to_null(df).withColumn("_copy", F.explode(copies)).drop("_copy")
