"""DuckDB SQL for the range validation queries."""

from collections.abc import Sequence

from rowmend.queries.shared_sql import (
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS_SQL,
    RESULTS,
    RULES,
    SCORE_COLUMNS,
    STUDENTS,
    TABLES,
    cells,
    distinct_records,
    share,
    tenth,
    union_all,
)

_CAPPED_COLUMNS = (
    "grade_level",
    *SCORE_COLUMNS,
    "study_hours",
    "days_absent",
    "fee_due",
)
_SHORT_NAMES = dict(zip(MEASURE_COLUMNS, ("math", "science", "attendance")))


def rule_bound(bound: str, name: str) -> str:
    return f"(SELECT {bound} FROM {RULES} WHERE column_name = '{name}')"


def rule_scores(table: str, columns: Sequence[str]) -> str:
    column_scores = union_all(
        f"""SELECT {position} AS position, '{name}' AS column_name, count({name}) AS checked,
                   count(*) FILTER ({name} < {rule_bound("lo", name)} OR {name} > {rule_bound("hi", name)}) AS invalid,
                   coalesce({tenth(f"(1 - {share('invalid', 'checked')}) * 100")}, 100) AS validity_pct FROM {table}"""
        for position, name in enumerate(columns)
    )
    ordered_scores = "list(validity_pct) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return rf"""
        SELECT column_name,
               concat(regexp_replace(lo::VARCHAR, '\.0$', '') || ' <= ', 'value',
                      ' <= ' || regexp_replace(hi::VARCHAR, '\.0$', '')) AS rule,
               checked, invalid, validity_pct,
               {tenth("list_reduce(scores, lambda a, b: a + b) / len(scores)")} AS table_validity_pct
        FROM (SELECT *, {ordered_scores} AS scores FROM ({column_scores}) JOIN {RULES} USING (column_name))"""


def _range_flag_columns(name: str) -> str:
    prefix = _SHORT_NAMES[name]
    return (
        f"({name} < 0) IS TRUE AS {prefix}_low, ({name} > 100) IS TRUE AS {prefix}_high"
    )


def capped_by_rule(name: str) -> str:
    lo = rule_bound("lo", name)
    hi = rule_bound("hi", name)
    return f"CASE WHEN {name} < {lo} THEN {lo} WHEN {name} > {hi} THEN {hi} ELSE {name}::DOUBLE END AS {name}"


def _is_capped(name: str) -> str:
    return f"((t.{name} < {rule_bound('lo', name)} OR t.{name} > {rule_bound('hi', name)}) IS TRUE)::INT"


def fault(name: str, lo: str = "0", hi: str = "100") -> str:
    range_cases = f"WHEN {name} < {lo} THEN 'low' WHEN {name} > {hi} THEN 'high'"
    return f"'{name}:' || CASE WHEN {name} IS NULL THEN 'missing' {range_cases} END"


RANGE_FLAGS = f"SELECT student_id, {', '.join(MEASURE_COLUMNS)}, {', '.join(map(_range_flag_columns, MEASURE_COLUMNS))} FROM {STUDENTS}"

RANGE_OFFENDERS = union_all(
    f"""SELECT '{table}' AS table_name, {columns[0]} AS row_id, column_name, v AS cell_value,
               if(v < lo, 'low', 'high') AS side
        FROM {cells(TABLES[table], columns)} JOIN {RULES} USING (column_name) WHERE v < lo OR v > hi"""
    for table, columns in NUMERIC_COLUMNS.items()
)

VALIDITY_DETAIL = union_all(
    f"SELECT '{table}' AS table_name, * FROM ({rule_scores(TABLES[table], columns)})"
    for table, columns in NUMERIC_COLUMNS.items()
)

CAP_TO_RULES = f"""
    SELECT result_id, {", ".join(map(capped_by_rule, _CAPPED_COLUMNS))}, {" + ".join(map(_is_capped, _CAPPED_COLUMNS))} AS cells_capped
    FROM {RESULTS} t"""

CAP_AUDIT = union_all(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (v <> {name}) AS cells_capped, min(v) AS min_after,
               max(v) AS max_after, count(*) FILTER (v < 0 OR v > 100) AS still_invalid
        FROM (SELECT *, if({name} {operator} {bound}, {bound}, {name}) AS v FROM {distinct_records(STUDENTS)})"""
    for name, operator, bound in (
        ("marks_science", "<", 0),
        ("attendance_pct", ">", 100),
    )
)

VALIDATION_GATE = f"""
    SELECT {RECORD_COLUMNS_SQL}, if(reasons = '', 'passed', 'quarantined') AS route, reasons FROM (
        SELECT *, concat_ws(',', {", ".join(map(fault, MEASURE_COLUMNS))}, if(city IS NULL, 'city:missing', NULL),
                            if(row_number() OVER (PARTITION BY {RECORD_COLUMNS_SQL}) > 1, 'duplicate', NULL)) AS reasons
        FROM {STUDENTS})"""
