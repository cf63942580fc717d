"""DuckDB reference SQL for the defect injection and defect summary queries."""

from rowmend.queries.shared_sql import RECORD_COLUMNS_SQL, STUDENTS

INJECT_VALUES = f"""
    SELECT * REPLACE (if(student_id IN (SELECT student_id FROM student_feed), -10, marks_science) AS marks_science,
                      if(marks_math >= 90, 141, attendance_pct) AS attendance_pct)
    FROM {STUDENTS}"""

INJECT_DUPLICATES = (
    f"FROM {STUDENTS} UNION ALL FROM {STUDENTS} WHERE attendance_pct < 60"
)

DEFECT_SUMMARY = f"""
    SELECT count(*) AS row_count,
           count(*) - count(marks_math) AS missing_math,
           count(*) - count(attendance_pct) AS missing_attendance,
           count(*) FILTER (marks_science < 0) AS science_below_zero,
           count(*) FILTER (attendance_pct > 100) AS attendance_above_100,
           count(*) - count(DISTINCT ({RECORD_COLUMNS_SQL})) AS duplicate_rows,
           count(DISTINCT city) AS city_spellings
    FROM {STUDENTS}"""
