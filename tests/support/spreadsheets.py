"""Helpers for building small xlsx files with known cell values."""

import io
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


@dataclass(frozen=True)
class RawCell:
    """A cell whose type and value are stored without conversion."""

    kind: str
    value: str


ERROR = RawCell("e", "#DIV/0!")


def _to_rich_text_xml(text: str) -> str:
    plain_xml = f'<t xml:space="preserve">{escape(text)}</t>'
    return (
        plain_xml
        if len(text) < 8
        else f"<r><rPr><b/></rPr>{_to_rich_text_xml(text[:3])}</r><r><t>{escape(text[3:])}</t></r>"
    )


def workbook(sheets: dict[str, list[list]], inline: bool = False) -> bytes:
    """Build an xlsx file. Worksheet files are numbered in reverse tab order, and None cells are omitted."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, str) and inline:
            return f'<c r="{address}" t="inlineStr"><is>{_to_rich_text_xml(value)}</is></c>'
        if isinstance(value, str):
            shared_strings.append(f"<si>{_to_rich_text_xml(value)}</si>")
            value = RawCell("s", str(len(shared_strings) - 1))
        raw_cell = value if isinstance(value, RawCell) else RawCell("n", repr(value))
        return (
            f'<c r="{address}" t="{raw_cell.kind}"><v>{escape(raw_cell.value)}</v></c>'
        )

    def render_row(row_number: int, values: list) -> str:
        column_letters = [
            f"{'A' * (i // 26)}{chr(ord('A') + i % 26)}" for i in range(len(values))
        ]
        cells = [
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(column_letters, values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    parts = {}
    tabs = []
    relationships = [
        f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/texts.xml"/>'
    ]
    for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        body = "".join(render_row(i, values) for i, values in enumerate(rows, 1))
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"
        )
        tabs.append(
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        relationships.append(
            f'<Relationship Id="r{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet{sheet_id}.xml"/>'
        )
    parts["xl/texts.xml"] = f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
    parts["xl/workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(tabs)}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()
