"""Test workbook jobs on files with known cell values. The corrupt files are synthetic."""

import math
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from rowmend import school
from rowmend.operators.cell_issues import column_letters
from rowmend.plans import export, ingest
from rowmend.queries import shared_sql, streams, workbooks
from rowmend.sources import workbook_sink
from rowmend.sources.bundle import Bundle
from rowmend.sources.xlsx import Sheet
from rowmend.streaming.uploads import uploads_by_school, watch_uploads
from tests.support import made_up
from tests.support.compare import assert_rows_equal, connect_duckdb
from tests.support.spreadsheets import ERROR, RawCell, workbook

HEADER = list(school.RECORD_COLUMNS)
EDGE_CASE_WORKBOOK = workbook(
    {
        "About": [["not the data"]],
        "raw_data": [
            ["city", "extra", *HEADER[:4], "city", *[None] * 20, "teacher_notes"],
            [
                " Pune\t",
                1,
                2**53 + 1,
                " 72.5 ",
                "-3",
                RawCell("n", "1.5E+1"),
                "ignored",
                *[None] * 20,
                "a < b & more",
            ],
            [],
            [None, "only an extra cell", None, ERROR, ""],
            [
                411001,
                2.5,
                7.5,
                "1e3",
                "7.",
                "\t5",
                None,
                *[None] * 20,
                RawCell("b", "1"),
            ],
            [None, None, "12.0", "absent"],
        ],
    }
)
EDGE_CASE_ROWS = [
    (2, 2**53 + 1, 72.5, -3.0, 15.0, " Pune\t", "a < b & more"),
    (5, None, None, None, None, "411001", "TRUE"),
    (6, 12, None, None, None, None, None),
]
FILES = {
    1: EDGE_CASE_WORKBOOK,
    2: workbook(
        {
            "Marks": [HEADER, [1, 2, 3, 4, "x", "an inline note"]],
            "Other": [HEADER, [9]],
        },
        inline=True,
    ),
    3: workbook({"Sheet1": [HEADER]}),
    4: workbook({"Sheet1": [["Student_ID", *HEADER[1:4], "city "], [1, 2]]}),
    5: workbook({"Sheet1": [[], HEADER, [1]]}),
    6: EDGE_CASE_WORKBOOK[:400],
    7: b"student_id;marks_math",
    8: b"",
    9: None,
    10: EDGE_CASE_WORKBOOK,
    11: EDGE_CASE_WORKBOOK,
    -12: workbook({"Sheet1": [HEADER, [RawCell("s", "99")]]}),
}


def _write_upload_tables(
    files: dict[int, bytes | None], small, tmp_path_factory, **extra_tables
):
    uploads = [
        (
            n,
            2 if n == 11 else 1,
            "é 1.xlsx",
            made_up.START_TIME + timedelta(days=n),
            files[n],
        )
        for n in files
    ]
    return made_up.write_tables(
        {"workbooks": uploads, **extra_tables},
        small,
        tmp_path_factory.mktemp("uploads"),
    )


@pytest.fixture(scope="module")
def odd_files(small, tmp_path_factory):
    return str(_write_upload_tables(FILES, small, tmp_path_factory))


@pytest.fixture(scope="module")
def class_lists(small, tmp_path_factory):
    """Yield a dataset of edge-case workbooks and a DuckDB connection with the same records in table ``written``."""
    feed = made_up.generate_edge_case_tables()["student_feed"]
    records = [
        [
            None if v == "" or (isinstance(v, float) and math.isnan(v)) else v
            for v in row[4:]
        ]
        for row in feed
    ]
    rows_by_workbook = {
        1: records[:300],
        2: records[300:440],
        3: records[440:443],
        4: [[1, None, 5.0, None, None, None]] * 2,
    }
    files = {
        workbook_id: workbook({"Sheet1": [HEADER, *rows]})
        for workbook_id, rows in rows_by_workbook.items()
    } | {5: b"junk"}
    dataset_dir = _write_upload_tables(
        files, small, tmp_path_factory, city_aliases=list(made_up.ALIASES.items())
    )
    schema = pa.schema(
        [
            ("workbook_id", pa.int64()),
            ("sheet_row", pa.int32()),
            *to_arrow_schema(school.RECORD_SCHEMA),
        ]
    )
    rows = [
        dict(zip(schema.names, (n, i, *row)))
        for n, rows in rows_by_workbook.items()
        for i, row in enumerate(rows, 2)
    ]
    with connect_duckdb(dataset_dir) as connection:
        connection.from_arrow(pa.Table.from_pylist(rows, schema)).create("written")
        yield str(dataset_dir), connection


def test_cells_are_cast_to_schema_types(spark, odd_files):
    expected = [
        (2, 2, 1, 2.0, 3.0, 4.0, "x", "an inline note"),
        *((n, *row) for n in (1, 10, 11) for row in EDGE_CASE_ROWS),
    ]
    assert_rows_equal(workbooks.workbook_ingest(spark, odd_files), expected)


def test_intake_report_lists_issues_per_file(spark, odd_files):
    expected = [
        *((n, "ok", "raw_data", "", 2, 4, 1) for n in (1, 10, 11)),
        (2, "ok", "Marks", "", 0, 1, 2),
        (3, "ok", "Sheet1", "", 0, 0, 3),
        (4, "missing_columns", "Sheet1", "student_id,city,teacher_notes", 2, 1, 4),
        (5, "missing_columns", "Sheet1", ",".join(HEADER), 0, 2, 5),
        *(
            (n, "unreadable", None, None, None, None, None if n == 9 else n)
            for n in (6, 7, 8, 9, -12)
        ),
    ]
    assert_rows_equal(workbooks.workbook_intake_report(spark, odd_files), expected)


def test_types_are_inferred_per_file_and_widened_across_files(spark, odd_files):
    actual_df = workbooks.workbook_inferred_types(spark, odd_files).where(
        "workbook_id IN (1, 4, 5, 6)"
    )
    expected = [
        (1, 1, "city", 2, "string", "string"),
        (1, 2, "extra", 3, "string", "string"),
        (1, 3, "student_id", 3, "double", "double"),
        (1, 4, "marks_math", 3, "string", "string"),
        (1, 5, "marks_science", 2, "string", "string"),
        (1, 6, "attendance_pct", 2, "string", "string"),
        (1, 7, "city", 1, "string", "string"),
        (1, 28, "teacher_notes", 2, "string", "string"),
        (4, 1, "Student_ID", 1, "bigint", "bigint"),
        (4, 2, "marks_math", 1, "bigint", "string"),
        (4, 3, "marks_science", 0, "empty", "string"),
        (4, 4, "attendance_pct", 0, "empty", "string"),
        (4, 5, "city ", 0, "empty", "empty"),
    ]
    assert_rows_equal(actual_df, expected)


def test_streaming_ingest_deduplicates_identical_files_per_school(
    spark, odd_files, empty
):
    assert_rows_equal(
        streams.stream_workbook_ingest(spark, odd_files),
        [(1, 11, 7, 1, 3, 4), (2, 1, 0, 0, 1, 3)],
    )
    assert streams.stream_workbook_ingest(spark, str(empty)).count() == 0


def test_files_with_any_name_are_loaded_or_quarantined(spark, tmp_path):
    input_dir = tmp_path / "up loads é"
    (input_dir / "7b").mkdir(parents=True)
    file_ids_by_name = {
        "élèves (1).xlsx": 2,
        "7b/no city.XLSX": 4,
        "7b/empty 100%.xlsx": 8,
        "notes.txt": 7,
        ".hidden": 8,
    }
    loadable_names = [
        "_7b.xlsx",
        "7b/.a.xlsx",
        "_old/b.xlsx",
        "_a=b.xlsx",
        "_metadata.xlsx",
        "c.xlsx._COPYING_",
    ]
    for name, file_id in (
        file_ids_by_name | dict.fromkeys(loadable_names, 2) | {"_SUCCESS": 8}
    ).items():
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_bytes(FILES[file_id])
    batch_bundle = ingest.ingest_workbooks(spark, str(input_dir), tmp_path / "out")
    assert_rows_equal(
        batch_bundle.read("rows").drop("workbook_id"),
        [(2, 1, 2.0, 3.0, 4.0, "x", "an inline note")] * 7,
    )
    for _ in range(2):
        watch_uploads(
            spark, str(input_dir), str(tmp_path / "watched")
        ).awaitTermination()
    stream_bundle = Bundle(spark, tmp_path / "watched")
    assert_rows_equal(
        stream_bundle.read("uploads").select("file"),
        zip([*file_ids_by_name, *loadable_names]),
    )
    assert_rows_equal(uploads_by_school(stream_bundle), [(None, 11, 4, 6, 1, 1)])
    expected = [
        (".hidden", "unreadable: the file is empty"),
        ("7b/no city.XLSX", "missing_columns: student_id,city,teacher_notes"),
        ("7b/empty 100%.xlsx", "unreadable: the file is empty"),
        ("notes.txt", "unreadable: BadZipFile: File is not a zip file"),
    ]
    assert_rows_equal(
        batch_bundle.read("quarantined_files").drop("workbook_id"), expected
    )


def test_records_round_trip_across_multiple_pages(spark, class_lists, tiny_limits):
    dataset_dir, connection = class_lists
    assert_rows_equal(
        workbooks.workbook_ingest(spark, dataset_dir),
        connection.sql("FROM written").fetchall(),
    )


def test_scorecards_are_computed_per_file(spark, class_lists):
    dataset_dir, connection = class_lists
    expected = connection.sql(shared_sql.scorecard("written", "workbook_id"))
    assert_rows_equal(
        workbooks.workbook_scorecards(spark, dataset_dir), expected.fetchall()
    )


def test_all_files_are_repaired_as_one_dataset(spark, class_lists):
    dataset_dir, connection = class_lists
    repair_ctes = shared_sql.repair_step_ctes(
        "(FROM written WHERE student_id IS NOT NULL)"
    )
    assert_rows_equal(
        workbooks.workbooks_to_clean_data(spark, dataset_dir),
        connection.sql(f"WITH {repair_ctes} FROM step6").fetchall(),
    )


def test_each_file_is_repaired_independently(spark, class_lists):
    dataset_dir, connection = class_lists
    imputed_sql = shared_sql.impute_from_neighbours(
        "filled",
        "filled",
        school.MEASURE_COLUMNS,
        school.MEASURE_COLUMNS[:2],
        "sheet_row",
    )
    per_file_sql = f"""
        WITH firsts AS (SELECT workbook_id, min(sheet_row) AS sheet_row, {shared_sql.RECORD_COLUMNS_SQL}
                        FROM {shared_sql.canonical("written")} WHERE workbook_id = ? GROUP BY ALL),
        limited AS ({shared_sql.capped("firsts")}), filled AS ({shared_sql.impute_median_and_mode("limited", "limited")})
        {shared_sql.rounded(f"({imputed_sql})")}"""
    expected = [
        row
        for workbook_id in range(1, 5)
        for row in connection.execute(per_file_sql, [workbook_id]).fetchall()
    ]
    assert_rows_equal(workbooks.clean_each_workbook(spark, dataset_dir), expected)


def test_repaired_class_lists_round_trip_through_export(
    spark, class_lists, monkeypatch
):
    monkeypatch.setattr(workbook_sink, "ROWS_PER_FILE", 50)
    clean_rows = sorted(
        workbooks.clean_each_workbook(spark, class_lists[0]).collect(),
        key=lambda row: row[:2],
    )

    def to_expected_values(row) -> tuple:
        """Return the row as read back: XLSX has no integer type, and a blank city (empty string) becomes null."""
        math_mark = None if row.marks_math is None else float(row.marks_math)
        return (
            row.student_id,
            math_mark,
            row.marks_science,
            row.attendance_pct,
            row.city or None,
            row.teacher_notes,
        )

    expected = [
        (f"workbook{workbook_id}-{i // 50}.xlsx", i % 50 + 2, *to_expected_values(row))
        for workbook_id, rows in groupby(clean_rows, key=lambda row: row.workbook_id)
        for i, row in enumerate(rows)
    ]
    assert_rows_equal(workbooks.export_clean_workbooks(spark, class_lists[0]), expected)


def test_export_preserves_special_characters_and_extreme_numbers(
    spark, table, tmp_path
):
    records = [
        (2**62 + 1, 1e-9, -1.5e22, None, " <b>&amp; ", "a\r\nb\t\U0001f642"),
        (2, None, 0.1, 3.0, None, "12"),
    ]
    records.append(
        (3, None, None, None, "a\vb\0\uffff", "_x000D_ _x005F_x0041_ _x0041\x0b")
    )
    export.export_table(
        table(records, school.RECORD_SCHEMA), "raw_data", tmp_path / "files"
    )
    loaded_df = ingest.ingest_workbooks(
        spark, tmp_path / "files", tmp_path / "out"
    ).read("rows")
    assert_rows_equal(loaded_df.select(*HEADER), records)


def test_escaped_characters_are_decoded():
    rows = Sheet(
        workbook({"Sheet1": [["_x000D_", RawCell("str", "a_xD83D__xDE42__xD800_b")]]})
    ).rows()
    assert [text for _, text, _ in next(rows)[1]] == ["\r", "a\U0001f642\ufffdb"]


def test_smaller_export_fully_replaces_previous_export(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbook_sink, "ROWS_PER_FILE", 2)
    for row_count in (6, 1):
        records = [(student_id, *[None] * 5) for student_id in range(row_count)]
        export_dir = export.export_table(
            table(records, school.RECORD_SCHEMA), "t", tmp_path / "files"
        ).file_folder
    assert [path.name for path in Path(export_dir).iterdir()] == ["t-0.xlsx"]
    assert_rows_equal(
        ingest.ingest_workbooks(spark, tmp_path / "files", tmp_path / "out")
        .read("rows")
        .select(*HEADER),
        records,
    )


def test_each_exported_class_list_includes_score_comparison(
    table, vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbook_sink, "ROWS_PER_FILE", 1)
    rows_by_workbook = {
        1: [[1, 5, 5, 141, "Delhi", "a"], [2, 5, 5, 50, "delhi", "b"]],
        2: [[3, 5, 5, 5, "Delhi", "c"]] * 2,
    }
    files_df = table(
        [
            (n, workbook({"Sheet1": [HEADER, *rows]}))
            for n, rows in rows_by_workbook.items()
        ],
        "workbook_id long, content binary",
    )
    export_dir = Path(
        export.export_class_lists(
            ingest.parse_class_lists(files_df), vocabulary, tmp_path
        ).file_folder
    )
    score_changes = {
        path.name: [
            cells[4][1]
            for _, cells in Sheet(path.read_bytes(), "score_comparison").rows()
        ]
        for path in export_dir.iterdir()
    }
    expected_first = ["change_str", "0.0", "+50.0", "+16.7", "0.0", "+16.7"]
    expected_second = ["change_str", "0.0", "0.0", "+12.5", "+50.0", "0.0"]
    assert score_changes == {
        "workbook1-0.xlsx": expected_first,
        "workbook1-1.xlsx": expected_first,
        "workbook2-0.xlsx": expected_second,
    }


def test_corrupt_last_row_rejects_entire_sheet(table, tiny_limits):
    content = workbook({"Sheet1": [HEADER, *[[1]] * 50, [RawCell("s", "99")]]})
    assert (
        ingest.parse_class_lists(
            table([(1, content)], "workbook_id long, content binary")
        ).count()
        == 0
    )


def test_loads_only_selected_sheet_and_reports_status_for_every_file(spark, odd_files):
    marks_rows_by_file = {2: [(2, 1, 2.0, 3.0, 4.0, "x", "an inline note")]}
    raw_data_rows_by_file = dict.fromkeys((1, 10, 11), EDGE_CASE_ROWS)
    expected = []
    for sheet, loaded in {
        "raw_data": raw_data_rows_by_file,
        "Marks": marks_rows_by_file,
        "": marks_rows_by_file,
    }.items():
        statuses = dict.fromkeys(
            FILES, "no_such_sheet" if sheet else "missing_columns"
        ) | ({} if sheet else {3: "no_rows"})
        statuses |= dict.fromkeys(
            (6, 7, 8, 9) if sheet else (6, 7, 8, 9, -12), "unreadable"
        )
        expected += [
            (sheet, n, 0, status, *[None] * 6)
            for n, status in statuses.items()
            if n not in loaded
        ]
        expected += [
            (sheet, n, row[0], "loaded", *row[1:])
            for n, rows in loaded.items()
            for row in rows
        ]
    assert_rows_equal(workbooks.ingest_chosen_sheet(spark, odd_files), expected)


def test_cell_issues_are_flagged_with_cell_addresses(spark, small, tmp_path_factory):
    padding = [None] * 24
    rows = [
        [*HEADER[:3], *padding, *HEADER[3:]],
        [1, "absent", -3, *padding, " 141 ", "arv ", ERROR],
        [7.5, 0, 100, *padding, 50, 411001, "a"],
        [2, 5, 5, *padding, 5, "Arvale", "b"],
        ["2.0", "5", 5, *padding, 5, "Arvale", "b"],
    ]
    files = {
        1: workbook({"Sheet1": rows}),
        11: workbook({"Sheet1": [rows[0], rows[3]]}),
        3: b"junk",
    }
    dataset_dir = _write_upload_tables(
        files, small, tmp_path_factory, city_aliases=list(made_up.ALIASES.items())
    )
    expected = [
        (1, 2, "marks_math", 1, 1, "unparsable", "B2", "absent", None, None, None),
        (1, 2, "marks_science", 1, 1, "low", "C2", None, -3.0, None, None),
        (1, 2, "attendance_pct", 1, 1, "high", "AB2", " 141 ", None, None, None),
        (1, 2, "city", 1, 1, "spelling", "AC2", "arv ", None, "Arvale", None),
        (1, 2, "teacher_notes", 1, 1, "missing", "AD2", None, None, None, None),
        (1, 3, "student_id", 1, None, "unparsable", "A3", None, 7.5, None, None),
        *[
            (1, row, "*", 1, 2, "duplicate", None, None, None, None, 4)
            for row in (4, 5)
        ],
    ]
    assert_rows_equal(workbooks.flag_workbook_cells(spark, str(dataset_dir)), expected)


def test_column_letters(table):
    df = table(zip([1, 26, 27, 52, 702, 703, 16_384]), "n int")
    assert_rows_equal(
        df.select(column_letters(df.n)), zip(["A", "Z", "AA", "AZ", "ZZ", "AAA", "XFD"])
    )


@pytest.mark.parametrize(
    "query",
    [
        "ingest_chosen_sheet",
        "flag_workbook_cells",
        "workbook_ingest",
        "workbook_intake_report",
        "workbook_inferred_types",
        "export_clean_workbooks",
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert getattr(workbooks, query)(spark, str(empty)).count() == 0
