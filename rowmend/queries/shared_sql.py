"""DuckDB SQL fragments shared by the reference queries.

The reference queries define expected results as simply as possible, using brute force where needed. They are
meant for validating results on small tables, and share no code with the Spark operators.
"""

from collections.abc import Iterable, Sequence

MEASURE_COLUMNS = ("marks_math", "marks_science", "attendance_pct")
RECORD_COLUMNS = ("student_id", *MEASURE_COLUMNS, "city", "teacher_notes")
RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)
FEED_COLUMNS = (
    "submission_id",
    "school_id",
    "submitted_at",
    "received_at",
    *RECORD_COLUMNS,
)
SCORE_COLUMNS = ("score_math", "score_science", "score_reading", "score_writing")
RESULT_MEASURE_COLUMNS = (
    "grade_level",
    *SCORE_COLUMNS,
    "retest_score",
    "max_score",
    "study_hours",
    "days_absent",
    "fee_due",
)
RESULT_COLUMNS = (
    *("result_id", "student_id", "school_id", "exam_date", "grade_level", "track"),
    *RESULT_MEASURE_COLUMNS[1:],
    *("boarder", "quiz_marks", "commute", "recorded_at"),
)
NUMERIC_COLUMNS = {
    "students": ("student_id", *MEASURE_COLUMNS),
    "term_results": ("result_id", "student_id", "school_id", *RESULT_MEASURE_COLUMNS),
}


def nan_to_null(table: str, double_columns: Iterable[str]) -> str:
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns
    )
    return (
        f"(SELECT * REPLACE ({replacements}) FROM {table})" if replacements else table
    )


STUDENTS = nan_to_null("students", MEASURE_COLUMNS)
FEED = nan_to_null("student_feed", MEASURE_COLUMNS)
DAILY_FEED = f"(SELECT *, received_at::DATE AS batch_day FROM {FEED})"
RESULTS = nan_to_null("term_results", (*SCORE_COLUMNS, "retest_score", "study_hours"))
TABLES = {"students": STUDENTS, "term_results": RESULTS}
RULES = nan_to_null("range_rules", ("lo", "hi"))


def union_all(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def cells(table: str, columns: Iterable[str]) -> str:
    """Return SQL that unpivots numeric columns into ``column_name`` and value ``v``, keeping the original columns."""
    return f"({union_all(f"SELECT *, '{name}' AS column_name, {name}::DOUBLE AS v FROM {table}" for name in columns)})"


def tenth(value: str) -> str:
    return f"(round_even(({value})::DOUBLE * 10, 0) / 10)"


def share(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def kurtosis(value: str) -> str:
    return f"CASE WHEN count({value}) < 4 THEN NULL WHEN min({value}) = max({value}) THEN 0 ELSE kurtosis({value}) END"


def strip_whitespace(text: str) -> str:
    whitespace = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def normalised(text: str) -> str:
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({strip_whitespace(text)}, '[{cased_letters}]+|[^{cased_letters}]+')"
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"if({text} IS NULL, NULL, coalesce({title_cased}, ''))"


def canonical(table: str) -> str:
    """Return SQL that canonicalises city names and adds ``raw_city`` and ``in_vocabulary``."""
    return f"""(
        SELECT t.* REPLACE (coalesce(canonical, {normalised("t.city")}) AS city),
               t.city AS raw_city, canonical IS NOT NULL AS in_vocabulary
        FROM {table} t LEFT JOIN city_aliases ON spelling = lower({strip_whitespace("t.city")}))"""


def distinct_records(table: str) -> str:
    return f"(SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM {canonical(table)})"


def most_frequent_value(table: str, column: str, where: str = "true") -> str:
    return f"""(SELECT m.{column} FROM {table} m WHERE m.{column} IS NOT NULL AND {where}
                GROUP BY m.{column} ORDER BY count(*) DESC, m.{column} LIMIT 1)"""


def scorecard(
    table: str,
    group_by: str = "",
    columns: Sequence[str] = RECORD_COLUMNS,
    dedup_columns: Sequence[str] = RECORD_COLUMNS,
    label_column: str = "city",
    validity: str | None = None,
) -> str:
    """Return SQL for the row count and five quality scores per group. ``validity`` defaults to that of the measure columns."""
    null_rate_sum = " + ".join(
        share(f"count(*) - count({name})", "count(*)") for name in columns
    )
    valid_pcts = [
        tenth(
            f"(1 - {share(f'count(*) FILTER ({m} < 0 OR {m} > 100)', f'count({m})')}) * 100"
        )
        for m in MEASURE_COLUMNS
    ]
    validity = validity or tenth(
        f"({' + '.join(f'coalesce({score}, 100)' for score in valid_pcts)}) / 3"
    )
    duplicate_rate = share(
        f"count(*) - count(DISTINCT ({', '.join(dedup_columns)}))", "count(*)"
    )
    consistency_ratio = share(
        f"count(DISTINCT {normalised(label_column)})", f"count(DISTINCT {label_column})"
    )
    return f"""
        SELECT *, {tenth("(completeness + validity + uniqueness + consistency) / 4")} AS overall FROM (
            SELECT {group_by and f"{group_by},"} count(*) AS row_count,
                   {tenth(f"(1 - ({null_rate_sum}) / {len(columns)}) * 100")} AS completeness,
                   {validity} AS validity,
                   {tenth(f"(1 - {duplicate_rate}) * 100")} AS uniqueness,
                   coalesce(printf('%.1f', {consistency_ratio} * 100)::DOUBLE, 100) AS consistency
            FROM {table} {group_by and f"GROUP BY {group_by}"})"""


def impute_from_neighbours(
    receivers: str,
    donors: str,
    features: Sequence[str],
    targets: Sequence[str],
    tie_break: str,
) -> str:
    """Return SQL that imputes the receivers' null targets from the five nearest donors, using brute-force KNN."""
    squared_distance = " + ".join(
        f"coalesce((r.{name} - d.{name}) * (r.{name} - d.{name}), 0)"
        for name in features
    )
    shared_count = " + ".join(
        f"(r.{name} + d.{name} IS NOT NULL)::INT" for name in features
    )
    fill_exprs, joins = [], []
    for name in targets:
        fill_exprs.append(
            f"coalesce(t.{name}, near_{name}.fill, (SELECT avg({name}) FROM {donors})) AS {name}"
        )
        joins.append(
            f"""
            LEFT JOIN (
                SELECT r.*, list_avg(min_by(d.{name}, (({squared_distance}) / ({shared_count}), d.{tie_break}, d.{name}), 5)) AS fill
                FROM (SELECT DISTINCT {", ".join(features)} FROM {receivers} WHERE {name} IS NULL) r
                JOIN (FROM {donors} WHERE {name} IS NOT NULL) d ON {shared_count} > 0 GROUP BY ALL
            ) near_{name} ON {" AND ".join(f"t.{f} IS NOT DISTINCT FROM near_{name}.{f}" for f in features)}"""
        )
    return f"SELECT t.* REPLACE ({', '.join(fill_exprs)}) FROM {receivers} t {' '.join(joins)}"


def capped(table: str) -> str:
    return f"""SELECT * REPLACE (if(marks_science < 0, 0, marks_science) AS marks_science,
                                 if(attendance_pct > 100, 100, attendance_pct) AS attendance_pct) FROM {table}"""


def impute_median_and_mode(table: str, reference_table: str) -> str:
    median = f"(SELECT median(attendance_pct) FROM {reference_table})"
    return f"""SELECT * REPLACE (coalesce(attendance_pct, {median}) AS attendance_pct,
                                 coalesce(city, {most_frequent_value(reference_table, "city")}) AS city) FROM {table}"""


def rounded(table: str) -> str:
    return f"SELECT * REPLACE (round_even(marks_math, 0)::BIGINT AS marks_math) FROM {table}"


def repair_step_ctes(table: str, prefix: str = "step") -> str:
    """Return CTEs ``<prefix>0`` to ``<prefix>6``: the input table followed by the output of each repair step."""
    steps = [
        f"FROM {table}",
        f"SELECT {RECORD_COLUMNS_SQL} FROM {canonical(f'{prefix}0')}",
        f"SELECT DISTINCT * FROM {prefix}1",
        capped(f"{prefix}2"),
        impute_median_and_mode(f"{prefix}3", f"{prefix}3"),
        impute_from_neighbours(
            f"{prefix}4",
            f"{prefix}4",
            MEASURE_COLUMNS,
            MEASURE_COLUMNS[:2],
            "student_id",
        ),
        rounded(f"{prefix}5"),
    ]
    return ", ".join(
        f"{prefix}{index} AS MATERIALIZED ({step})" for index, step in enumerate(steps)
    )


WITH_REPAIR = f"WITH {repair_step_ctes(STUDENTS)}"
