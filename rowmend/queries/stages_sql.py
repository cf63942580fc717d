"""DuckDB reference SQL for the pipeline stage queries."""

from rowmend.queries.profiling_sql import column_profiles
from rowmend.queries.shared_sql import (
    RECORD_COLUMNS,
    STUDENTS,
    WITH_REPAIR,
    distinct_records,
    scorecard,
    tenth,
)


def _unpivoted_scorecard(table: str) -> str:
    return f"""
        SELECT unnest(['Completeness', 'Validity', 'Uniqueness', 'Consistency', 'OVERALL']) AS dimension,
               unnest([completeness, validity, uniqueness, consistency, overall]) AS score_pct,
               unnest(['Share of cells that hold a value', 'Share of numbers that keep their range rule',
                       'Share of rows that are not a copy of another',
                       'Share of label spellings left after tidying case and white space',
                       'Mean of the four scores']) AS description
        FROM ({scorecard(table)})"""


PROFILE_STUDENTS = (
    f"SELECT * EXCLUDE (row_count) FROM ({column_profiles(STUDENTS, RECORD_COLUMNS)})"
)

AUDIT_STUDENTS = _unpivoted_scorecard(STUDENTS)

CLEAN_STUDENTS = f"{WITH_REPAIR} FROM step6"

BEFORE_AFTER_REPORT = f"""{WITH_REPAIR}
    SELECT dimension, b.score_pct AS before_pct, a.score_pct AS after_pct,
           {tenth("a.score_pct - b.score_pct")} AS change,
           if(change > 0, '+', '') || printf('%.1f', change) AS change_str
    FROM ({_unpivoted_scorecard("step0")}) b JOIN ({_unpivoted_scorecard("step6")}) a USING (dimension)"""

STAGED_RUN_WITH_RESTART = f"""
    FROM (VALUES
        ('profile', 'raw_data', (SELECT count(*) FROM students), 1),
        ('profile', 'profile_summary', 6, 1),
        ('audit', 'raw_data', (SELECT count(*) FROM students), 1),
        ('audit', 'scorecard', 4, 1),
        ('audit', 'validity_detail', 3, 1),
        ('audit', 'consistency_map', (SELECT count(DISTINCT city) FROM students), 1),
        ('repair', 'scores_before', 4, 2),
        ('repair', 'scores_after', 4, 2),
        ('repair', 'score_comparison', 5, 2),
        ('repair', 'clean_data', (SELECT count(*) FROM {distinct_records(STUDENTS)}), 2)
    ) saved(stage, table_name, row_count, written_in_run)"""

TABLE_ROUNDTRIP = "SELECT * FROM term_results"
