"""Check the workbook reports on the sample uploads against a simple, independent reference parser."""

import html
import io
import re
import zipfile
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from rowmend.queries import streams, workbooks
from rowmend.school import RECORD_COLUMNS
from tests.support.compare import assert_rows_equal

TYPES = ["empty", "bigint", "double", "string"]


def _extract_text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", xml)))


class NumericCell(str):
    """The text of a cell that is stored as a number."""


def _sheet(
    content: bytes | None, chosen: str | None
) -> tuple[str, dict[int, dict[int, tuple]]] | None:
    """Return the sheet name (empty if not found) and its (text, number) cells, keyed by row and column."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_rel_ids = dict(
        re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
    )
    name = (
        "raw_data"
        if chosen is None and "raw_data" in sheet_rel_ids
        else chosen or next(iter(sheet_rel_ids))
    )
    if name not in sheet_rel_ids:
        return "", {}
    target = re.search(
        rf'Id="{sheet_rel_ids[name]}".*?Target="(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    rows = defaultdict(dict)
    cells = re.findall(
        r'<c r="(\D)(\d+)"(?: t="(\w+)")?>(.*?)</c>', parts[f"xl/{target}"], re.DOTALL
    )
    for column_letter, row, cell_type, body in cells:
        text = _extract_text(
            shared_strings[int(_extract_text(body))] if cell_type == "s" else body
        )
        is_number = not cell_type or re.fullmatch(r" *-?\d+(\.\d+)? *", text)
        if text and cell_type != "e":
            rows[int(row)][ord(column_letter) - ord("A") + 1] = (
                text if cell_type else NumericCell(text),
                Fraction(text) if is_number else None,
            )
    return name, rows


class Upload:
    def __init__(
        self,
        workbook_id: int,
        school_id: int,
        content: bytes | None,
        chosen: str | None = None,
        **_,
    ):
        self.number = workbook_id
        self.school = school_id
        self.content = content
        self.sheet, self.body = _sheet(content, chosen) or (None, {})
        self.header = {
            column: text for column, (text, _) in self.body.pop(1, {}).items()
        }
        self.absent = [
            name for name in RECORD_COLUMNS if name not in self.header.values()
        ]

    def records(self) -> list[tuple]:
        if self.absent:
            return []
        column_indices = [
            min(column for column, text in self.header.items() if text == name)
            for name in RECORD_COLUMNS
        ]
        parsed_records = []
        for row, cells in self.body.items():
            texts, (raw_id, *numbers) = zip(
                *[cells.get(column, (None, None)) for column in column_indices]
            )
            student_id = (
                int(raw_id) if raw_id is not None and raw_id.denominator == 1 else None
            )
            measures = [
                None if number is None else float(number) for number in numbers[:3]
            ]
            parsed_records += (
                [
                    (
                        self.number,
                        row,
                        student_id,
                        *measures,
                        *[text and str(text) for text in texts[4:]],
                    )
                ]
                if any(texts)
                else []
            )
        return parsed_records


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def uploads(folder):
    return [
        Upload(**row)
        for row in pq.read_table(f"{folder}/workbooks.parquet").to_pylist()
    ]


def test_ingested_rows_match_reference(spark, folder, uploads):
    assert_rows_equal(
        workbooks.workbook_ingest(spark, folder),
        [row for upload in uploads for row in upload.records()],
    )


def test_sheet_selection_matches_reference(spark, folder, uploads):
    expected = []
    for sheet_name in ("raw_data", "Marks", ""):
        for upload in (
            Upload(original.number, original.school, original.content, sheet_name)
            for original in uploads
        ):
            status = {None: "unreadable", "": "no_such_sheet"}.get(
                upload.sheet, "missing_columns" if upload.absent else "no_rows"
            )
            loaded_rows = [
                (sheet_name, *row[:2], "loaded", *row[2:]) for row in upload.records()
            ]
            expected += loaded_rows or [
                (sheet_name, upload.number, 0, status, *[None] * 6)
            ]
    assert_rows_equal(workbooks.ingest_chosen_sheet(spark, folder), expected)


def test_flagged_cells_match_reference(spark, folder, uploads):
    aliases = dict(
        zip(*pq.read_table(f"{folder}/city_aliases.parquet").to_pydict().values())
    )
    expected = []

    def detect_issue(
        name: str, text: str | None, value
    ) -> tuple[str, str | None] | None:
        if value is None:
            return "unparsable" if text else "missing", None
        if isinstance(value, float) and not 0 <= value <= 100:
            return "low" if value < 0 else "high", None
        if (
            name == "city"
            and (canonical := aliases.get(value.strip().lower(), value.strip().title()))
            != value
        ):
            return "spelling", canonical
        return None

    for upload in uploads:
        rows_by_record = defaultdict(list)
        column_indices = {
            name: column for column, name in sorted(upload.header.items(), reverse=True)
        }
        for _, row, *record in upload.records():
            rows_by_record[tuple(record)].append(row)
            for name, value in zip(RECORD_COLUMNS, record):
                text, _ = upload.body[row].get(column_indices[name], (None, None))
                if issue := detect_issue(name, text, value):
                    cell = f"{chr(64 + column_indices[name])}{row}", *(
                        (None, float(text))
                        if isinstance(text, NumericCell)
                        else (text, None)
                    )
                    expected.append(
                        (
                            upload.number,
                            row,
                            name,
                            upload.school,
                            record[0],
                            issue[0],
                            *cell,
                            issue[1],
                            None,
                        )
                    )
        for record, rows in rows_by_record.items():
            duplicate_fields = (
                "*",
                upload.school,
                record[0],
                "duplicate",
                None,
                None,
                None,
                None,
                min(rows),
            )
            expected += [
                (upload.number, row, *duplicate_fields) for row in rows if len(rows) > 1
            ]
    assert_rows_equal(workbooks.flag_workbook_cells(spark, folder), expected)


def test_intake_report_matches_reference(spark, folder, uploads):
    def build_expected_row(upload: Upload) -> tuple:
        same_content_ids = [
            other.number
            for other in uploads
            if other.content is not None and other.content == upload.content
        ]
        if upload.sheet is None:
            return (
                upload.number,
                "unreadable",
                None,
                None,
                None,
                None,
                min(same_content_ids, default=None),
            )
        extra_column_count = len(upload.header) - len(
            set(upload.header.values()) & set(RECORD_COLUMNS)
        )
        status = "missing_columns" if upload.absent else "ok"
        return (
            upload.number,
            status,
            upload.sheet,
            ",".join(upload.absent),
            extra_column_count,
            len(upload.body),
            min(same_content_ids),
        )

    assert_rows_equal(
        workbooks.workbook_intake_report(spark, folder),
        map(build_expected_row, uploads),
    )


def test_inferred_types_match_reference(spark, folder, uploads):
    columns, max_type_ranks = [], defaultdict(int)
    for upload in uploads:
        for column_index, name in upload.header.items():
            numbers = [
                cells[column_index][1]
                for cells in upload.body.values()
                if column_index in cells
            ]
            type_rank = max(
                (3 if n is None else 1 if n.denominator == 1 else 2 for n in numbers),
                default=0,
            )
            columns.append(
                (upload.number, column_index, name, len(numbers), TYPES[type_rank])
            )
            max_type_ranks[name] = max(max_type_ranks[name], type_rank)
    assert_rows_equal(
        workbooks.workbook_inferred_types(spark, folder),
        [(*row, TYPES[max_type_ranks[row[2]]]) for row in columns],
    )


def test_streaming_ingest_matches_reference(spark, folder, uploads):
    expected = []
    for school_id in {upload.school for upload in uploads}:
        school_uploads = [upload for upload in uploads if upload.school == school_id]
        valid_uploads = [upload for upload in school_uploads if not upload.absent]
        row_counts_by_content = {
            upload.content: len(upload.records()) for upload in valid_uploads
        }
        status_counts = (
            len(school_uploads) - len(valid_uploads),
            len(valid_uploads) - len(row_counts_by_content),
            len(row_counts_by_content),
        )
        expected.append(
            (
                school_id,
                len(school_uploads),
                *status_counts,
                sum(row_counts_by_content.values()),
            )
        )
    assert_rows_equal(streams.stream_workbook_ingest(spark, folder), expected)
