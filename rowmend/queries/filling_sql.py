"""DuckDB SQL for the imputation queries and comparisons of imputation methods."""

from collections.abc import Mapping

from rowmend.queries.shared_sql import (
    DAILY_FEED,
    FEED,
    MEASURE_COLUMNS,
    RESULTS,
    SCORE_COLUMNS,
    STUDENTS,
    cells,
    most_frequent_value,
    kurtosis,
    impute_from_neighbours,
    union_all,
)

_ADAPTIVE_FILL_VALUE = f"if(abs({kurtosis('v')}) > 3, median(v), avg(v))"


def _results_statistic(statistic: str, name: str) -> str:
    return f"(SELECT {statistic} FROM {cells(RESULTS, [name])})"


def _filled(fill_values: Mapping[str, str]) -> str:
    imputed_columns = ", ".join(
        f"coalesce(t.{name}, {fill}) AS {name}" for name, fill in fill_values.items()
    )
    imputed_count = " + ".join(
        f"(t.{name} IS NULL AND {fill} IS NOT NULL)::INT"
        for name, fill in fill_values.items()
    )
    return f"SELECT result_id, {imputed_columns}, {imputed_count} AS cells_filled FROM {RESULTS} t"


def _source(name: str) -> str:
    return f"""CASE WHEN own_{name} IS NOT NULL THEN 'given' WHEN school_{name} IS NOT NULL THEN 'school'
                    WHEN table_{name} IS NOT NULL THEN 'table' ELSE 'none' END"""


IMPUTE_MEDIAN = _filled(
    {
        name: _results_statistic("median(v)", name)
        for name in ("score_reading", "study_hours", "days_absent", "fee_due")
    }
)

IMPUTE_MODE = _filled(
    {
        name: most_frequent_value(RESULTS, name)
        for name in ("track", "grade_level", "boarder")
    }
)

_ADAPTIVE_COLUMNS = (
    *SCORE_COLUMNS,
    "retest_score",
    "max_score",
    "study_hours",
    "days_absent",
)
IMPUTE_ADAPTIVE = f"""
    SELECT * EXCLUDE (cells_filled) FROM ({_filled({name: _results_statistic(_ADAPTIVE_FILL_VALUE, name) for name in _ADAPTIVE_COLUMNS})})"""

IMPUTE_BY_SCHOOL = f"""
    SELECT result_id,
           coalesce(own_hours, school_hours, table_hours) AS study_hours, {_source("hours")} AS hours_source,
           coalesce(own_track, school_track, table_track) AS track, {_source("track")} AS track_source
    FROM (SELECT result_id, study_hours AS own_hours, track AS own_track,
                 (SELECT median(m.study_hours) FROM {RESULTS} m WHERE m.school_id = t.school_id) AS school_hours,
                 {_results_statistic("median(v)", "study_hours")} AS table_hours,
                 {most_frequent_value(RESULTS, "track", "m.school_id = t.school_id")} AS school_track,
                 {most_frequent_value(RESULTS, "track")} AS table_track
          FROM {RESULTS} t)"""

ADAPTIVE_FILL_PER_BATCH = f"""
    SELECT submission_id, column_name, batch_day, strategy, fill_value
    FROM {cells(DAILY_FEED, MEASURE_COLUMNS)} JOIN (
        SELECT batch_day, column_name, {_ADAPTIVE_FILL_VALUE} AS fill_value,
               CASE WHEN count(v) = 0 THEN 'none' WHEN abs({kurtosis("v")}) > 3 THEN 'median' ELSE 'mean' END
                   AS strategy
        FROM {cells(DAILY_FEED, MEASURE_COLUMNS)} GROUP BY ALL
    ) USING (batch_day, column_name) WHERE v IS NULL"""

KNN_NEIGHBOURS = f"""
    WITH pairs AS (
        SELECT r.submission_id, d.submission_id AS donor_id, d.marks_math AS donor_math,
               r.marks_science - d.marks_science AS a, r.attendance_pct - d.attendance_pct AS b,
               sqrt(if(a + b IS NULL, 3, 1.5) * (coalesce(a * a, 0) + coalesce(b * b, 0))) AS distance
        FROM {FEED} r JOIN {FEED} d ON r.marks_math IS NULL AND d.marks_math IS NOT NULL
        WHERE coalesce(a, b) IS NOT NULL
    )
    SELECT submission_id,
           (row_number() OVER (PARTITION BY submission_id ORDER BY distance, donor_id))::INT AS neighbour_rank,
           donor_id, distance, donor_math
    FROM pairs QUALIFY neighbour_rank <= 5"""

IMPUTE_KNN = f"""
    SELECT result_id, {", ".join(f"f.{name}" for name in SCORE_COLUMNS)},
           {" + ".join(f"(t.{name} IS NULL AND f.{name} IS NOT NULL)::INT" for name in SCORE_COLUMNS)} AS cells_filled
    FROM {RESULTS} t JOIN ({impute_from_neighbours(RESULTS, RESULTS, SCORE_COLUMNS, SCORE_COLUMNS, "result_id")}) f USING (result_id)"""

_MATH_BY_METHOD = {
    "observed": f"SELECT score_math AS v FROM {RESULTS}",
    "mean": f"SELECT coalesce(score_math, avg(score_math) OVER ()) AS v FROM {RESULTS}",
    "median": f"SELECT coalesce(score_math, median(score_math) OVER ()) AS v FROM {RESULTS}",
    "knn": f"SELECT score_math AS v FROM ({impute_from_neighbours(RESULTS, RESULTS, SCORE_COLUMNS, SCORE_COLUMNS[:1], 'result_id')})",
}
IMPUTATION_SPREAD = union_all(
    f"""SELECT '{method}' AS method, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_dev,
               quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.75) AS p75 FROM ({query})"""
    for method, query in _MATH_BY_METHOD.items()
)

_PREDICTIONS = {"mean": "mean", "median": "median"} | {
    f"knn_{k}": f"list_avg(nearest[:{k}])" for k in (1, 5, 15)
}
_ERRORS = union_all(
    f"""SELECT '{method}' AS method, (SELECT count(*) FROM cases) AS case_count, avg(abs({predicted} - y)) AS mae,
               sqrt(avg(pow({predicted} - y, 2))) AS rmse FROM predictions"""
    for method, predicted in _PREDICTIONS.items()
)
IMPUTATION_BACKTEST = f"""
    WITH cases AS (
        SELECT min(result_id) AS id, score_math AS y, score_science AS a, score_reading AS b
        FROM {RESULTS} WHERE y + a + b IS NOT NULL GROUP BY ALL
    ), predictions AS MATERIALIZED (
        SELECT c.id, c.y, avg(o.y) AS mean, median(o.y) AS median,
               min_by(o.y, ((c.a - o.a) * (c.a - o.a) + (c.b - o.b) * (c.b - o.b), o.id), 15) AS nearest
        FROM cases c JOIN cases o ON c.id <> o.id GROUP BY ALL
    ) {_ERRORS}"""

GAP_BIAS = union_all(
    f"""SELECT '{name}' AS column_name, '{other}' AS compared_column, count({other}) AS gap_rows,
               avg({other}) AS mean_with_gap,
               (SELECT avg({other}) FROM {STUDENTS} WHERE {name} IS NOT NULL) AS mean_without_gap,
               (mean_with_gap - (SELECT avg({other}) FROM {STUDENTS} WHERE {name} IS NOT NULL))
                   / (SELECT nullif(stddev_samp({other}), 0) FROM {STUDENTS}) AS shift
        FROM {STUDENTS} WHERE {name} IS NULL"""
    for name in MEASURE_COLUMNS
    for other in MEASURE_COLUMNS
    if other != name
)
