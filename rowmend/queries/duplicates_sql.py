"""DuckDB reference SQL for the deduplication and merge queries."""

from rowmend.queries.shared_sql import (
    FEED,
    RECORD_COLUMNS,
    RECORD_COLUMNS_SQL,
    RESULT_COLUMNS,
    RESULTS,
    STUDENTS,
    canonical,
    capped,
    distinct_records,
    share,
    tenth,
)

UNIQUENESS_SUMMARY = f"""
    SELECT count(*) AS row_count, count(*) - count(DISTINCT ({RECORD_COLUMNS_SQL})) AS surplus_rows,
           count(*) FILTER (copies > 1) AS duplicated_rows, count(*) - count(DISTINCT student_id) AS surplus_ids,
           {tenth(f"(1 - {share('surplus_rows', 'row_count')}) * 100")} AS uniqueness_pct
    FROM (SELECT *, count(*) OVER (PARTITION BY {RECORD_COLUMNS_SQL}) AS copies FROM {STUDENTS})"""

DUPLICATE_ROWS = f"SELECT *, count(*) OVER (PARTITION BY {RECORD_COLUMNS_SQL}) AS copies FROM {STUDENTS} QUALIFY copies > 1"

DUPLICATE_FLAGS = f"""
    SELECT submission_id, min(submission_id) OVER (PARTITION BY {RECORD_COLUMNS_SQL}) AS first_submission_id,
           row_number() OVER (PARTITION BY {RECORD_COLUMNS_SQL} ORDER BY submission_id) > 1 AS repeats_record,
           row_number() OVER (PARTITION BY student_id ORDER BY submission_id) > 1 AS repeats_student
    FROM {FEED}"""

CONFLICTING_STUDENT_IDS = f"""
    SELECT student_id, count(*) AS row_count, count(DISTINCT ({RECORD_COLUMNS_SQL})) AS version_count,
           concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in RECORD_COLUMNS[1:])})
               AS differing_columns
    FROM {STUDENTS} GROUP BY student_id HAVING version_count > 1"""

HIDDEN_DUPLICATES = f"""
    SELECT {RECORD_COLUMNS_SQL}, count(*) AS row_count, count(DISTINCT raw_city) AS raw_variants
    FROM {canonical(STUDENTS)} GROUP BY {RECORD_COLUMNS_SQL} HAVING raw_variants > 1"""

DEDUP_AUDIT = f"""
    SELECT rows_before, rows_after, rows_before - rows_after AS dropped, dropped_exact,
           dropped - dropped_exact AS dropped_hidden
    FROM (SELECT count(*) AS rows_before, (SELECT count(*) FROM {distinct_records(STUDENTS)}) AS rows_after,
                 count(*) - count(DISTINCT ({RECORD_COLUMNS_SQL})) AS dropped_exact FROM {STUDENTS})"""

KEEP_FIRST_OF_DUPLICATES = f"""
    SELECT min(result_id) AS result_id, student_id, count(*) AS copies,
           row_number() OVER (ORDER BY min(result_id)) - 1 AS row_position
    FROM {RESULTS} GROUP BY {", ".join(RESULT_COLUMNS[1:])}"""

MERGE_FEED_INTO_STUDENTS = f"""
    SELECT {RECORD_COLUMNS_SQL}, if(student_id IN (SELECT student_id FROM students), 'updated', 'inserted') AS outcome
    FROM {FEED} WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
    UNION ALL
    SELECT DISTINCT *, 'kept' FROM {STUDENTS} ANTI JOIN student_feed USING (student_id)"""

APPEND_UNSEEN_RECORDS = f"""
    SELECT min(submission_id) AS submission_id, {RECORD_COLUMNS_SQL}
    FROM {canonical(FEED)} f ANTI JOIN {canonical(STUDENTS)} s
        ON {" AND ".join(f"f.{name} IS NOT DISTINCT FROM s.{name}" for name in RECORD_COLUMNS)}
    GROUP BY ALL"""

RESOLVE_STUDENT_RECORDS = f"""
    SELECT *, CASE WHEN disputed_columns <> '' THEN 'disputed' WHEN row_count = 1 THEN 'single' ELSE 'merged' END
              AS outcome
    FROM (
        SELECT student_id,
               {", ".join(f"if(count(DISTINCT {name}) = 1, min({name}), NULL) AS {name}" for name in RECORD_COLUMNS[1:])},
               count(*) AS row_count,
               concat_ws(',', {", ".join(f"if(count(DISTINCT {name}) > 1, '{name}', NULL)" for name in RECORD_COLUMNS[1:])})
                   AS disputed_columns
        FROM ({capped(canonical(STUDENTS))}) GROUP BY student_id)"""
