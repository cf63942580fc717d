"""DuckDB reference SQL for the final output of the streaming jobs, computed over the full feed."""

from rowmend.queries.ranges_sql import rule_bound, fault
from rowmend.queries.shared_sql import (
    FEED,
    MEASURE_COLUMNS,
    STUDENTS,
    canonical,
    capped,
    cells,
    distinct_records,
    kurtosis,
    impute_from_neighbours,
    rounded,
    scorecard,
    share,
    impute_median_and_mode,
    tenth,
)


def _latest_valid(name: str) -> str:
    latest_first = "ORDER BY submitted_at DESC NULLS LAST, submission_id DESC"
    return f"first({name} {latest_first}) FILTER ({name} BETWEEN 0 AND 100) AS {name}"


STREAM_VALIDATION_GATE = f"""
    SELECT submission_id, if(reasons = '', 'passed', 'quarantined') AS route, reasons FROM (
        SELECT *, concat_ws(',', if(student_id IS NULL, 'student_id:missing', NULL),
                            {", ".join(fault(name, rule_bound("lo", name), rule_bound("hi", name)) for name in MEASURE_COLUMNS)},
                            if(city IS NULL, 'city:missing', NULL)) AS reasons
        FROM {FEED})"""

STREAM_DEDUPLICATE = f"FROM {distinct_records(FEED)}"

STREAM_DAILY_QUALITY = f"""
    SELECT coalesce(submitted_at, received_at)::DATE AS event_day, column_name, count(*) AS row_count,
           count(*) FILTER (received_at - submitted_at > INTERVAL 24 HOURS) AS late_count,
           count(*) - count(v) AS missing_count, count(*) FILTER (v < 0 OR v > 100) AS invalid_count,
           {tenth(f"(1 - {share('missing_count', 'row_count')}) * 100")} AS completeness_pct,
           coalesce({tenth(f"(1 - {share('invalid_count', 'count(v)')}) * 100")}, 100) AS validity_pct
    FROM {cells(FEED, MEASURE_COLUMNS)} GROUP BY 1, 2"""

STREAM_SCHOOL_SCORECARDS = scorecard(FEED, "school_id")

STREAM_KURTOSIS_BREAKER = f"""
    SELECT school_id, column_name, count(v) AS value_count, avg(v) AS mean_value, {kurtosis("v")} AS kurtosis,
           coalesce(abs(kurtosis) > 3, false) AS tripped
    FROM {cells(FEED, MEASURE_COLUMNS)} GROUP BY 1, 2"""

STREAM_LATEST_VALID_VALUES = f"""
    SELECT student_id, {", ".join(map(_latest_valid, MEASURE_COLUMNS))}, count(*) AS submission_count
    FROM {FEED} WHERE student_id IS NOT NULL GROUP BY student_id"""

STREAM_REPAIR = f"""
    WITH register AS ({capped(distinct_records(STUDENTS))}),
    basis AS ({impute_median_and_mode("register", "register")}),
    arrived AS ({impute_median_and_mode(f"({capped(canonical(FEED))})", "register")})
    SELECT submission_id, {", ".join(MEASURE_COLUMNS)}, city
    FROM ({rounded(f"({impute_from_neighbours('arrived', 'basis', MEASURE_COLUMNS, MEASURE_COLUMNS[:2], 'student_id')})")})"""
