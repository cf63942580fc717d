"""Exact order statistics per group, without sorting a large group or holding it in one task.

Spark's ``percentile`` merges all distinct values of a group into one buffer. Here, each pass builds a
histogram over the *spans* (value ranges) that may still contain a requested rank, and keeps only the
buckets that do. A pass narrows a span by a factor of about a thousand and shuffles only counts. A span
is resolved once it has a single distinct value, which for scores and percentages takes one pass at
any table size, or once it is known to have at most ``SMALL_SPAN`` values and can be sorted.

The first pass finds each group's range. When there are few groups, it also builds a fixed-scale histogram.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.columns import quoted, union_by_name
from rowmend.scaling.lookup import Lookup

SMALL_SPAN = 50_000
BUCKETS = 4096
# Fixed-scale buckets per factor of e. This is enough to separate values 0.5 apart, up to 250.
BUCKETS_PER_LOG = 512

_LOG_SCALE = "signum({0}) * log1p(abs(double({0})))"
_BUCKET_FIGURES = ("count(value) AS _size", "min(value) AS _low", "max(value) AS _high")


def _build_span_lookup(spans: DataFrame, keys: Sequence[str]) -> Lookup:
    """Build a lookup of spans, each with ``_size`` values from ``_low`` to ``_high`` and ``_before`` smaller ones in its group."""
    any_large = F.expr(
        f"bool_or(_size > {SMALL_SPAN} AND double(_low) < double(_high))"
    )
    return Lookup(
        spans,
        keys,
        "value_count",
        any_large=any_large,
        any_mixed=F.expr("bool_or(_low < _high)"),
    )


def _contains_rank_sql(rank: str) -> str:
    return f"({rank}) BETWEEN _before AND _before + _size - 1"


def _bucket_index_sql(scale: str) -> str:
    """Return SQL for a value's bucket index, using equal-width buckets on a monotonically increasing ``scale``."""
    value, low, high = (scale.format(name) for name in ("value", "_low", "_high"))
    return f"floor(try_divide({value} - {low}, {high} - {low}) * {BUCKETS})"


def _select_buckets_with_ranks(
    buckets: DataFrame, keys: Sequence[str], ranks: Iterable[str]
) -> DataFrame:
    """Return the buckets that contain a requested rank, as spans. A group with no values keeps its one empty bucket."""
    running_window = (
        Window.partitionBy(*keys, "_before")
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_df = buckets.withColumn(
        "_before", F.sum("_size").over(running_window) + F.expr("_before - _size")
    )
    return offset_df.filter(
        " OR ".join(["value_count = 0", *map(_contains_rank_sql, ranks)])
    ).drop("_bucket")


def _fixed_scale_spans(
    cells: DataFrame, keys: Sequence[str], ranks: Iterable[str]
) -> DataFrame:
    """Compute the initial spans and each group's count and range, using buckets that depend on neither."""
    bucket = F.expr(
        f"floor({_LOG_SCALE.format('value')} * {BUCKETS_PER_LOG}) AS _bucket"
    )
    buckets = (
        cells.groupBy(*keys, bucket)
        .agg(*map(F.expr, _BUCKET_FIGURES))
        .selectExpr("*", "0L AS _before")
    )
    group_aggs = {
        "value_count": F.sum("_size"),
        "min_value": F.min("_low"),
        "max_value": F.max("_high"),
    }
    with_totals = buckets.withColumns(
        {name: agg.over(Window.partitionBy(*keys)) for name, agg in group_aggs.items()}
    )
    # Clamp the ranks so that a group keeps a span for its totals even if all ranks are out of range.
    return _select_buckets_with_ranks(
        with_totals,
        keys,
        [f"least(greatest({rank}, 0), value_count - 1)" for rank in ranks],
    )


def _narrow(cells: DataFrame, spans: Lookup, ranks: Iterable[str]) -> DataFrame:
    """Split each span into buckets, and return those that contain a requested rank as the new spans."""
    keys = [quoted(key) for key in spans.keys]
    # Halve the values to avoid overflow. One huge outlier would put all other values in the first linear bucket,
    # so a span covering many orders of magnitude is also split on a logarithmic scale.
    linear_index = _bucket_index_sql("{0} / 2")
    log_index = _bucket_index_sql(_LOG_SCALE)
    is_wide_range = f"_high / 2 - _low / 2 > {BUCKETS} * (1 + least(abs(double(_low)), abs(double(_high))))"
    interior_index = f"{linear_index} + if({is_wide_range}, {log_index}, 0)"
    # The endpoints get their own buckets, so that every pass makes progress.
    bucket = F.expr(
        f"CASE value WHEN _low THEN -1 WHEN _high THEN -2 ELSE {interior_index} END AS _bucket"
    )
    in_span = spans.attach(cells).filter("value BETWEEN _low AND _high")
    buckets = in_span.groupBy(*keys, "value_count", "_before", bucket).agg(
        *map(F.expr, _BUCKET_FIGURES)
    )
    return _select_buckets_with_ranks(buckets, keys, ranks)


def _sorted_values(cells: DataFrame, spans: Lookup) -> DataFrame:
    """Collect the sorted ``_values`` of each span with multiple distinct values. All such spans are known to be small."""
    in_span = spans.attach(cells).filter(
        "_low < _high AND value BETWEEN _low AND _high"
    )
    per_span = in_span.groupBy(
        *map(quoted, spans.keys), "value_count", "_before", "_size"
    )
    return per_span.agg(F.sort_array(F.collect_list("value")).alias("_values"))


def order_statistics(
    cells: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    aggregates: Sequence[Column] = (),
    few_groups: bool = False,
) -> DataFrame:
    """For each group of ``cells``, return the ``value`` at each named rank among its sorted non-null values.

    Ranks are zero-based SQL expressions over the group's ``value_count``, such as
    ``value_count - 1`` for the last value. An out-of-range rank gives null. The result also includes
    ``value_count``, ``min_value``, ``max_value`` and any extra ``aggregates``, all computed in the
    first pass. At least one key must not be a literal, for example the column name from an unpivot.

    Set ``few_groups`` if the group count doesn't grow with the table. Without ``aggregates``, this saves a pass.
    """
    key_cols = [quoted(key) for key in keys]
    summary = cells.groupBy(*key_cols).agg(
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *aggregates,
    )
    full_span_exprs = (
        "0L AS _before",
        "value_count AS _size",
        "min_value AS _low",
        "max_value AS _high",
    )
    if few_groups and not aggregates:
        spans = groups = _build_span_lookup(
            _fixed_scale_spans(cells, key_cols, ranks.values()), keys
        )
    else:
        spans = groups = _build_span_lookup(
            summary.selectExpr("*", *full_span_exprs), keys
        )
    while spans.measured["any_large"]:
        spans = _build_span_lookup(_narrow(cells, spans, ranks.values()), keys)

    def select_rank_values(resolved_spans: DataFrame, value_sql: str) -> DataFrame:
        rank_exprs = [
            f"if({_contains_rank_sql(rank)}, {value_sql.format(rank=rank)}, NULL) AS {name}"
            for name, rank in ranks.items()
        ]
        return resolved_spans.selectExpr(*key_cols, *rank_exprs)

    parts = [
        groups.table.select(*map(quoted, summary.columns)),
        select_rank_values(spans.table.filter("_low = _high"), "_low"),
    ]
    if spans.measured["any_mixed"]:
        parts.append(
            select_rank_values(
                _sorted_values(cells, spans), "get(_values, int(({rank}) - _before))"
            )
        )
    agg_exprs = [
        F.expr(f"max({name}) AS {name}")
        for name in map(quoted, (*summary.columns[len(keys) :], *ranks))
    ]
    combined = union_by_name(parts)
    fits_one_partition = few_groups and not spans.measured["any_mixed"]
    return (
        (combined.coalesce(1) if fits_one_partition else combined)
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )


def exact_quantiles(
    cells: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Like :func:`order_statistics`, but for named quantiles, linearly interpolated between adjacent values."""
    ranks, quantile_cols = {}, {}
    for i, (name, probability) in enumerate(quantiles.items()):
        lower = f"_below{i}"
        upper = f"_above{i}"
        position = f"(value_count - 1) * {probability}D"
        ranks |= {lower: f"floor({position})", upper: f"ceil({position})"}
        interpolated = f"{lower} * (1 - {position} % 1) + {upper} * ({position} % 1)"
        quantile_cols[name] = F.expr(f"if({lower} = {upper}, {lower}, {interpolated})")
    return (
        order_statistics(cells, keys, ranks, aggregates, few_groups)
        .withColumns(quantile_cols)
        .drop(*ranks)
    )
