"""DuckDB SQL for the data profiling queries."""

from collections.abc import Iterable

from rowmend.queries.shared_sql import (
    DAILY_FEED,
    FEED,
    FEED_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    RESULT_COLUMNS,
    RESULTS,
    STUDENTS,
    TABLES,
    cells,
    kurtosis,
    share,
    tenth,
    union_all,
    nan_to_null,
)

# Regex replacements that convert DuckDB type names to their Spark equivalents.
_TYPE_NAMES = (
    ("integer", "int"),
    ("varchar", "string"),
    ("timestamp", "timestamp_ntz"),
    (r"(\w+)\[\]", r"array<\1>"),
    (r"struct\((.*)\)", r"struct<\1>"),
    (", ", ","),
    (r'"?(\w+)"? ', r"\1:"),
)
_LINEITEM_NUMERIC_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
_PROFILED_TABLES = {
    "term_results": (RESULTS, RESULT_COLUMNS),
    "student_feed": (FEED, FEED_COLUMNS),
    "lineitem": (
        nan_to_null("lineitem", _LINEITEM_NUMERIC_COLUMNS),
        (
            "l_orderkey",
            "l_partkey",
            "l_suppkey",
            "l_linenumber",
            *_LINEITEM_NUMERIC_COLUMNS,
        )
        + ("l_returnflag", "l_linestatus", "l_shipdate"),
    ),
    "orders": (
        nan_to_null("orders", ["o_totalprice"]),
        (
            "o_orderkey",
            "o_custkey",
            "o_orderstatus",
            "o_totalprice",
            "o_orderdate",
            "o_orderpriority",
        ),
    ),
    "events": (
        nan_to_null("events", ["value"]),
        ("event_id", "ts", "user_id", "event_type", "value", "props"),
    ),
    "documents": ("documents", ("doc_id", "text", "lang", "source", "n_chars")),
    "embeddings": ("embeddings", ("vec_id", "embedding", "label")),
}


def _dtype(name: str) -> str:
    type_expr = f"lower(typeof(any_value({name})))"
    for pattern, replacement in _TYPE_NAMES:
        type_expr = f"regexp_replace({type_expr}, '{pattern}', '{replacement}', 'g')"
    return type_expr


def column_profiles(table: str, columns: Iterable[str]) -> str:
    return union_all(
        f"""SELECT '{name}' AS column_name, {_dtype(name)} AS dtype, count(*) AS row_count,
                   count(*) - count({name}) AS missing_count,
                   {tenth(f"{share('missing_count', 'row_count')} * 100")} AS missing_pct,
                   count(DISTINCT {name}) AS unique_values FROM {table}"""
        for name in columns
    )


SCHEMA_INFO = union_all(
    f"""SELECT '{name}' AS column_name, {position} AS column_position, {_dtype(name)} AS dtype,
               count({name}) AS present_count, count(*) AS row_count, {len(RESULT_COLUMNS)} AS column_count
        FROM {RESULTS}"""
    for position, name in enumerate(RESULT_COLUMNS)
)

DESCRIBE_NUMERIC = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean_value,
               stddev_samp(v) AS std_dev, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
               quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
        FROM {cells(TABLES[table], [name])}"""
    for table, columns in NUMERIC_COLUMNS.items()
    for name in columns
)

MISSING_REPORT = f"""
    SELECT column_name, missing_count, missing_pct FROM ({column_profiles(RESULTS, RESULT_COLUMNS)})
    WHERE missing_count > 0"""

MISSING_PATTERNS = f"""
    SELECT concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in RESULT_COLUMNS)})
               AS missing_columns,
           {" + ".join(f"({name} IS NULL)::INT" for name in RESULT_COLUMNS)} AS missing_count,
           count(*) AS row_count, count(*) / (SELECT count(*) FROM term_results) AS row_share
    FROM {RESULTS} GROUP BY 1, 2"""

TEXT_VALUES = union_all(
    f"""SELECT '{name}' AS column_name, {name} AS text_value, row_number() OVER (ORDER BY {name}) AS sort_position,
               count(*) OVER () AS unique_values
        FROM (SELECT DISTINCT {name} FROM students WHERE {name} IS NOT NULL)"""
    for name in ("city", "teacher_notes")
)

KURTOSIS_GATE = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(v) AS value_count, {kurtosis("v")} AS kurtosis,
               avg(v) AS mean_value, median(v) AS median_value, abs(mean_value - median_value) AS gap,
               coalesce(abs(kurtosis) > 3, false) AS tripped, if(tripped, 'median', 'mean') AS strategy
        FROM {cells(TABLES[table], [name])}"""
    for table, columns in NUMERIC_COLUMNS.items()
    for name in columns
    if not name.endswith("_id")
)

PROFILE_ANY_TABLE = union_all(
    f"SELECT '{name}' AS table_name, * FROM ({column_profiles(*table_spec)})"
    for name, table_spec in _PROFILED_TABLES.items()
)

PREVIEW_ROWS = f"""
    SELECT (row_number() OVER () - 1)::INT AS row_position, * FROM (FROM {STUDENTS} ORDER BY ALL NULLS LAST LIMIT 10)"""

DAILY_PROFILE_DRIFT = f"""
    WITH sides AS (
        SELECT batch_day, column_name, v, true AS own FROM {cells(DAILY_FEED, MEASURE_COLUMNS)}
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT batch_day) FROM {DAILY_FEED})), column_name, v, false
        FROM {cells(STUDENTS, MEASURE_COLUMNS)}
    ), curves AS (
        SELECT *, {share("count(v) FILTER (own) OVER so_far", "count(v) FILTER (own) OVER whole")}
                - {share("count(v) FILTER (NOT own) OVER so_far", "count(v) FILTER (NOT own) OVER whole")} AS gap
        FROM sides WINDOW whole AS (PARTITION BY batch_day, column_name), so_far AS (whole ORDER BY v)
    )
    SELECT batch_day, column_name,
           avg((v IS NULL)::INT) FILTER (own) AS missing_share,
           avg((v IS NULL)::INT) FILTER (NOT own) AS baseline_missing_share,
           median(v) FILTER (own) AS median_value, median(v) FILTER (NOT own) AS baseline_median,
           max(abs(gap)) AS distribution_gap
    FROM curves GROUP BY ALL"""
