"""DuckDB SQL for the data quality scorecards."""

from collections.abc import Sequence

from rowmend.queries.ranges_sql import rule_scores
from rowmend.queries.shared_sql import (
    DAILY_FEED,
    FEED,
    FEED_COLUMNS,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    RESULT_COLUMNS,
    RESULTS,
    STUDENTS,
    canonical,
    scorecard,
    share,
    tenth,
    union_all,
)


def _scorecard_with_rules(
    table_name: str,
    table: str,
    columns: Sequence[str],
    numeric_columns: Sequence[str],
    label_column: str,
) -> str:
    dedup_columns = [
        column
        for column in columns
        if column not in ("result_id", "submission_id", "received_at")
    ]
    validity_expr = f"(SELECT coalesce(max(table_validity_pct), 100) FROM ({rule_scores(table, numeric_columns)}))"
    return f"SELECT '{table_name}' AS table_name, * FROM ({scorecard(table, '', columns, dedup_columns, label_column, validity_expr)})"


COMPLETENESS_BY_COLUMN = union_all(f"""SELECT '{name}' AS column_name,
               {tenth(f"(1 - {share(f'count(*) - count({name})', 'count(*)')}) * 100")} AS completeness_pct,
               (SELECT completeness FROM ({scorecard(STUDENTS)})) AS table_completeness_pct
        FROM {STUDENTS}""" for name in RECORD_COLUMNS)

SCORECARD_ANY_TABLE = union_all(
    [
        _scorecard_with_rules(
            "students", STUDENTS, RECORD_COLUMNS, NUMERIC_COLUMNS["students"], "city"
        ),
        _scorecard_with_rules(
            "student_feed",
            FEED,
            FEED_COLUMNS,
            (*FEED_COLUMNS[:2], *NUMERIC_COLUMNS["students"]),
            "city",
        ),
        _scorecard_with_rules(
            "term_results",
            RESULTS,
            RESULT_COLUMNS,
            NUMERIC_COLUMNS["term_results"],
            "track",
        ),
    ]
)

SCORECARD_BY_CITY = f"""
    SELECT home AS city, * EXCLUDE (home)
    FROM ({scorecard(f"(SELECT * REPLACE (raw_city AS city), city AS home FROM {canonical(STUDENTS)})", "home")})"""

DAILY_QUALITY_TREND = f"""
    SELECT *, {tenth("overall - lag(overall) OVER (ORDER BY batch_day)")} AS overall_change
    FROM ({scorecard(DAILY_FEED, "batch_day")})"""

INCREMENTAL_SCORECARD = scorecard(
    f"(SELECT DISTINCT batch_day FROM {DAILY_FEED}) JOIN {FEED} ON received_at::DATE <= batch_day",
    "batch_day",
)
