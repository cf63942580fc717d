"""DuckDB SQL for the repair queries and their audit reports."""

from rowmend.queries.ranges_sql import capped_by_rule
from rowmend.queries.shared_sql import (
    MEASURE_COLUMNS,
    RECORD_COLUMNS,
    RESULT_COLUMNS,
    RESULT_MEASURE_COLUMNS,
    RESULTS,
    SCORE_COLUMNS,
    STUDENTS,
    WITH_REPAIR,
    capped,
    most_frequent_value,
    distinct_records,
    impute_from_neighbours,
    normalised,
    repair_step_ctes,
    rounded,
    scorecard,
    impute_median_and_mode,
    strip_whitespace,
    union_all,
)

_FILL_METHODS = {
    "marks_math": "knn",
    "marks_science": "knn",
    "attendance_pct": "median",
    "city": "mode",
}

IMPUTATION_AUDIT = f"WITH basis AS ({capped(distinct_records(STUDENTS))}) " + union_all(
    f"""SELECT '{name}' AS column_name, '{method}' AS method,
               if(count({name}) = 0, 0, count(*) - count({name})) AS cells_filled,
               if(method = 'median', median(attendance_pct), NULL) AS fill_number,
               if(method = 'mode', {most_frequent_value("basis", "city")}, NULL) AS fill_label,
               if(method = 'knn', 5, NULL) AS neighbours FROM basis"""
    for name, method in _FILL_METHODS.items()
)

_MISSING_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, (SELECT count(*) - count({name}) FROM step2) AS missing_before,
               count(*) - count({name}) AS missing_after FROM step6"""
    for name in RECORD_COLUMNS
)
RESIDUAL_MISSING = f"""{WITH_REPAIR}
    SELECT *, (sum(missing_after) OVER ())::BIGINT AS total_missing, total_missing = 0 AS is_complete FROM ({_MISSING_COUNTS})"""

_CAP_CONDITIONS = {
    "marks_science": "marks_science < 0",
    "attendance_pct": "attendance_pct > 100",
}
_STEP_METRICS = union_all(
    f"""SELECT '{name}' AS column_name,
               (SELECT count(*) FROM step2 WHERE {_CAP_CONDITIONS.get(name, "false")}) AS cells_capped,
               min({name if name in _CAP_CONDITIONS else "NULL"})::DOUBLE AS min_after,
               max({name if name in _CAP_CONDITIONS else "NULL"})::DOUBLE AS max_after FROM step3"""
    for name in RECORD_COLUMNS
)
REPAIR_RUN_SUMMARY = f"""{WITH_REPAIR}
    SELECT column_name, (SELECT count(*) FROM step0) AS rows_before, (SELECT count(*) FROM step2) AS rows_after,
           (SELECT count(*) FROM step0) - (SELECT count(*) FROM step2) AS rows_dropped, cells_capped, min_after,
           max_after, method, fill_number, fill_label, neighbours, missing_before - missing_after AS cells_filled,
           missing_after
    FROM ({_STEP_METRICS}) JOIN ({_MISSING_COUNTS}) USING (column_name) LEFT JOIN ({IMPUTATION_AUDIT}) USING (column_name)"""

SCORES_BY_REPAIR_STEP = WITH_REPAIR + union_all(
    f"SELECT {step} AS after_step, * FROM ({scorecard(f'step{step}')})"
    for step in range(7)
)

_NUMERIC_CHANGES = union_all(
    f"""SELECT student_id, '{name}' AS column_name,
               if(first.{name} IS NULL, '{_FILL_METHODS[name]}', '{change_kind}') AS change_kind,
               first.{name} AS old_number, {name}::DOUBLE AS new_number, NULL AS new_label
        FROM final WHERE {name} IS DISTINCT FROM first.{name}"""
    for name, change_kind in zip(MEASURE_COLUMNS, ("rounded", "capped", "capped"))
)
REPAIR_CHANGE_LOG = f"""
    WITH limited AS ({capped(f"(SELECT *, t AS first FROM {distinct_records(STUDENTS)} t)")}),
    filled AS ({impute_median_and_mode("limited", "limited")}),
    final AS ({rounded(f"({impute_from_neighbours('filled', 'filled', MEASURE_COLUMNS, MEASURE_COLUMNS[:2], 'student_id')})")})
    {_NUMERIC_CHANGES} UNION ALL
    SELECT student_id, 'city', 'mode', NULL, NULL, city FROM final WHERE city IS DISTINCT FROM first.city"""

RELEASE_VALIDATED_NOTES = f"""{WITH_REPAIR}
    SELECT DISTINCT *, CASE
        WHEN {" + ".join(MEASURE_COLUMNS)} IS NULL OR city IS NULL THEN 'incomplete'
        WHEN least({", ".join(MEASURE_COLUMNS)}) < 0 OR greatest({", ".join(MEASURE_COLUMNS)}) > 100 THEN 'out_of_range'
        WHEN coalesce({strip_whitespace("teacher_notes")}, '') = '' THEN 'no_notes'
        ELSE 'released' END AS verdict
    FROM step6"""

_PASSES = range(1, 11)
_CONVERGENCE_CASES = " ".join(
    f"""WHEN NOT EXISTS ((FROM pass{n}_6 EXCEPT ALL FROM pass{n}_0)
                         UNION ALL (FROM pass{n}_0 EXCEPT ALL FROM pass{n}_6)) THEN {n}"""
    for n in _PASSES
)
REPAIR_UNTIL_STABLE = f"""
    WITH pass0_6 AS {STUDENTS}, {", ".join(repair_step_ctes(f"pass{n - 1}_6", f"pass{n}_") for n in _PASSES)}
    SELECT *, CASE {_CONVERGENCE_CASES} ELSE 10 END AS rounds FROM pass10_6"""

_SIMPLE_FILLS = {
    name: f"median({name}) OVER ()"
    for name in ("study_hours", "days_absent", "fee_due")
} | {
    name: most_frequent_value("limited", name)
    for name in ("track", "grade_level", "boarder")
}
REPAIR_TERM_RESULTS = f"""
    WITH firsts AS (
        FROM (SELECT * REPLACE ({normalised("track")} AS track) FROM {RESULTS})
        QUALIFY result_id = min(result_id) OVER (PARTITION BY {", ".join(RESULT_COLUMNS[1:])})
    ), limited AS (
        SELECT * REPLACE ({", ".join(map(capped_by_rule, RESULT_MEASURE_COLUMNS))}) FROM firsts
    ), filled AS (
        SELECT * REPLACE ({", ".join(f"coalesce({name}, {fill}) AS {name}" for name, fill in _SIMPLE_FILLS.items())})
        FROM limited
    )
    SELECT * REPLACE (round_even(grade_level, 0)::BIGINT AS grade_level,
                      round_even(days_absent, 0)::BIGINT AS days_absent)
    FROM ({impute_from_neighbours("filled", "filled", SCORE_COLUMNS, SCORE_COLUMNS, "result_id")})"""
