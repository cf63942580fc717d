"""DuckDB SQL for the label consistency and canonicalization queries."""

from rowmend.queries.shared_sql import (
    canonical,
    normalised,
    share,
    strip_whitespace,
    union_all,
)


def _encode_single_byte(text: str) -> str:
    """Encode each code point as its index in the pair's ``letters``, since DuckDB measures edit distance in bytes."""
    encoded_chars = f"list_transform(regexp_extract_all({text}, '(?s).'), lambda c: chr(list_position(letters, c)))"
    return f"coalesce(array_to_string({encoded_chars}, ''), '')"


CONSISTENCY_SCORE = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(DISTINCT {name}) AS distinct_raw,
               count(DISTINCT {normalised(name)}) AS distinct_normalised,
               distinct_raw - distinct_normalised AS inconsistent,
               coalesce(printf('%.1f', {share("distinct_normalised", "distinct_raw")} * 100)::DOUBLE, 100)
                   AS consistency_pct
        FROM {table}"""
    for table, name in (
        ("students", "city"),
        ("students", "teacher_notes"),
        ("term_results", "track"),
    )
)

CONSISTENCY_MAP = f"""
    SELECT *, row_number() OVER (ORDER BY normalised, raw) - 1 AS sort_position
    FROM (SELECT DISTINCT city AS raw, {normalised("city")} AS normalised FROM students WHERE city IS NOT NULL)"""

CANONICALIZE_CITIES = (
    f"SELECT student_id, raw_city, city, in_vocabulary FROM {canonical('students')}"
)

UNMAPPED_CITIES = f"""
    WITH unlisted AS (
        SELECT lower({strip_whitespace("city")}) AS spelling, count(*) AS row_count, count(DISTINCT city) AS raw_variants
        FROM students WHERE city IS NOT NULL AND spelling NOT IN (SELECT spelling FROM city_aliases) GROUP BY 1
    ), pairs AS (
        SELECT u.spelling, a.spelling AS nearest_spelling, a.canonical AS suggested_city,
               list_distinct(regexp_extract_all(u.spelling || a.spelling, '(?s).')) AS letters
        FROM unlisted u JOIN city_aliases a ON levenshtein(u.spelling, a.spelling) <= 8
    ), closest AS (
        SELECT *, levenshtein({_encode_single_byte("spelling")}, {_encode_single_byte("nearest_spelling")})::INT AS edit_count
        FROM pairs WHERE edit_count <= 2
        QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY edit_count, nearest_spelling) = 1
    )
    SELECT unlisted.*, nearest_spelling, edit_count, suggested_city FROM unlisted LEFT JOIN closest USING (spelling)"""
