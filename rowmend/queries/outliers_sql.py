"""DuckDB SQL for least-squares outlier detection. Predictors are fitted one at a time, on residuals."""

from rowmend.queries.shared_sql import MEASURE_COLUMNS, STUDENTS


def _residual(y: str, x: str) -> str:
    slope = f"if(var_pop({x}) OVER () > 1e-12, regr_slope({y}, {x}) OVER (), 0)"
    return f"{y} - avg({y}) OVER () - {slope} * ({x} - avg({x}) OVER ())"


CONTEXTUAL_MATH_OUTLIERS = f"""
    WITH plausible AS (
        SELECT DISTINCT student_id, {", ".join(MEASURE_COLUMNS)} FROM {STUDENTS}
        WHERE {" AND ".join(f"{name} BETWEEN 0 AND 100" for name in MEASURE_COLUMNS)}
    ), without_science AS (
        SELECT *, {_residual("marks_math", "marks_science")} AS y, {_residual("attendance_pct", "marks_science")} AS x
        FROM plausible
    ), fitted AS (SELECT *, {_residual("y", "x")} AS residual FROM without_science)
    SELECT student_id, {", ".join(MEASURE_COLUMNS)}, marks_math - residual AS expected_math,
           CASE WHEN abs(residual) <= greatest(3 * sqrt(avg(residual * residual) OVER ()), 1) THEN 'normal'
                WHEN residual < 0 THEN 'low' ELSE 'high' END AS verdict
    FROM fitted"""
