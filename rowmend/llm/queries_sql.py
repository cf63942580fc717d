"""DuckDB reference implementations of the corpus queries expressible in plain SQL, used to verify results in tests."""

LINE_DEDUP = r"""
WITH docs AS (SELECT *, row_number() OVER () AS row, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT row, source, line, place, trim(line, E' \t\r\f' || chr(11)) AS content
    FROM (SELECT row, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM docs)
),
boilerplate AS (SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT [source]) >= 5),
kept AS (
    SELECT row, string_agg(line, chr(10) ORDER BY place) AS remaining, count(*) AS n_kept
    FROM lines ANTI JOIN boilerplate USING (content)
    GROUP BY row
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL THEN coalesce(remaining, '') END AS text,
       coalesce(len(parts), 0)::INT AS n_lines,
       (coalesce(len(parts), 0) - coalesce(n_kept, 0))::INT AS n_removed
FROM docs LEFT JOIN kept USING (row)
"""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS whole
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.whole, other.whole)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id AND len(asked.whole) = len(other.whole)
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
