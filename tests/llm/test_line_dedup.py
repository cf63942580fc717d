import pytest

from rowmend.llm import line_dedup, queries, queries_sql
from rowmend.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.support.compare import assert_rows_equal, connect_duckdb, physical_plan


@pytest.fixture
def either_removal(either_join, monkeypatch):
    if either_join == "shuffled":
        monkeypatch.setattr(line_dedup, "MAX_INLINE_HASHES", -1)


def test_removes_lines_repeated_across_sites(table, either_removal):
    rows = [
        (1, "a", "Home\nfirst\n\nlocal"),
        (2, "b", "second \r\n\tHome \r\n"),
        (None, None, "Home\nHome"),
        *[(4, "a", "local\n\ntwo sites")] * 60,
        (5, "b", "two sites"),
        (6, "c", None),
        (7, "d", ""),
    ]
    expected = [
        (1, "a", "first\n\nlocal", 4, 1),
        (2, "b", "second \r\n", 3, 1),
        (None, None, "", 2, 2),
        *[(4, "a", "local\n\ntwo sites", 3, 0)] * 60,
        (5, "b", "two sites", 1, 0),
        (6, "c", None, 0, 0),
        (7, "d", "", 1, 0),
    ]
    assert_rows_equal(
        remove_boilerplate(
            table(rows, "doc_id long, source string, text string"), min_sites=3
        ),
        expected,
    )


def test_keep_mirrors_preserves_fully_duplicated_documents(table, either_removal):
    rows = [("a", "menu\n \nstory\n"), ("b", "story"), ("c", "menu\nown"), ("d", None)]
    cleaned = remove_boilerplate(
        table(rows, "source string, text string"), min_sites=2, keep_mirrors=True
    )
    assert_rows_equal(
        cleaned.drop("n_lines"),
        [(*rows[0], 0), (*rows[1], 0), ("c", "own", 1), ("d", None, 0)],
    )


def test_site_counts_are_exact_near_threshold_and_approximate_elsewhere(spark):
    line_hashes = spark.range(1, 400).selectExpr("id * 5 AS line_hash")
    occurrences = line_hashes.selectExpr(
        "line_hash", "explode(sequence(1, line_hash)) AS n"
    ).selectExpr("line_hash", "xxhash64(line_hash, n) AS site")
    boilerplate = find_boilerplate_lines(
        occurrences.union(occurrences), min_sites=1000
    ).collect()
    assert sorted(row.line_hash for row in boilerplate) == list(range(1000, 2000, 5))
    assert all(
        row.is_exact and row.sites == row.line_hash
        for row in boilerplate
        if row.line_hash < 1050
    )
    assert any(not row.is_exact and row.sites != row.line_hash for row in boilerplate)


def test_handles_very_long_text(table, either_removal):
    long_text = "\n".join(f"line {number}\nmenu" for number in range(50_000))
    cleaned = remove_boilerplate(
        table([("a", long_text), ("b", "menu")], "source string, text string"),
        min_sites=2,
    )
    assert {row.text for row in cleaned.collect()} == {
        long_text.replace("\nmenu", ""),
        "",
    }
    assert cleaned.filter("text <> ''").count() == 1


def test_handles_empty_input_and_column_name_collisions(
    table, cluttered, assert_clutter_kept, either_removal
):
    docs = cluttered(
        table([("a", "x", "old")], "source string, text string, n_removed string")
    )
    assert_clutter_kept(remove_boilerplate(docs))
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_report_matches_reference_sql(spark, medium, either_removal):
    with connect_duckdb(medium) as connection:
        expected = connection.sql(queries_sql.LINE_DEDUP).fetchall()
    assert 0 < sum(row[3] > 0 for row in expected) < len(expected)
    assert_rows_equal(queries.line_dedup(spark, str(medium)), expected)


def test_small_boilerplate_set_avoids_shuffling_documents(documents):
    assert "Exchange" not in physical_plan(remove_boilerplate(documents))
