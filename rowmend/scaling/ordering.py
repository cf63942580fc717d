"""Row numbers and running totals for data too large for a single window partition.

Rows are range-partitioned and each partition is processed independently. Subtotals per partition
and group provide each partition's starting offset.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.columns import quoted
from rowmend.functions.numbers import total
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.scratch import checkpoint


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sort_cols = [quoted(name) for name in order_by]
    partitioned = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    with_ids = partitioned.withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    # Range bounds come from a sample, so checkpoint to give both downstream reads the same partitioning.
    return checkpoint(with_ids)


def _value_for_partition(values: Iterable[int]) -> Column:
    return F.expr(f"get(array({', '.join(f'{value}L' for value in values)}), _range)")


def _with_global_offsets(partitioned: DataFrame, totals: DataFrame) -> DataFrame:
    """Add offsets for ungrouped data. There is only one total per partition, so they are summed on the driver."""
    stats = {
        partition_id: (weight, first_serial)
        for partition_id, weight, first_serial in totals.collect()
    }
    weights, first_serials = zip(
        *[
            stats.get(partition_id, (0, 0))
            for partition_id in range(max(stats, default=0) + 1)
        ]
    )
    return partitioned.withColumns(
        {
            "_offset": _value_for_partition(accumulate(weights, initial=0)),
            "_first_serial": _value_for_partition(first_serials),
            "group_total": F.lit(sum(weights)).cast("long"),
        }
    )


def _with_offsets(
    partitioned: DataFrame, by: Sequence[str], weight_sql: str
) -> DataFrame:
    keys = [quoted(name) for name in by]
    totals = partitioned.groupBy(*keys, "_range").agg(
        total(F.expr(weight_sql)).alias("_weight"),
        F.min("_serial").alias("_first_serial"),
    )
    if not by:
        return _with_global_offsets(partitioned, totals)
    group_window = Window.partitionBy(*keys)
    offsets = totals.withColumns(
        {
            "_offset": F.sum("_weight").over(group_window.orderBy("_range"))
            - F.col("_weight"),
            "group_total": F.sum("_weight").over(group_window),
        }
    )
    return Lookup(offsets.drop("_weight"), [*by, "_range"]).attach(partitioned)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group as ``output_col``, and the group size as ``group_total``."""
    offset_df = _with_offsets(_range_partition(df, [*by, *order_by]), by, "1")
    row_number = F.expr(f"{start} + _offset + (_serial - _first_serial)")
    return offset_df.select(
        *map(quoted, df.columns), row_number.alias(output_col), "group_total"
    )


def add_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of the integer ``weight_col`` as ``output_col``, and the group's sum as ``group_total``."""
    offset_df = _with_offsets(
        _range_partition(df, [*by, *order_by]), by, quoted(weight_col)
    )
    window = Window.partitionBy("_range", *map(quoted, by)).orderBy("_serial")
    running_total = F.col("_offset") + F.sum(quoted(weight_col)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return offset_df.select(
        *map(quoted, df.columns), running_total.alias(output_col), "group_total"
    )
