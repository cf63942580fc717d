"""Read and write the zip container of an xlsx file (ECMA-376). Type casting and header validation happen in Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

Cell = tuple[int, str, bool]
"""Column number (A is 1), raw text, and whether the value is stored as a number."""

# Namespaces and content types defined by the standard.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

# Characters that are illegal in XML are escaped as _xHHHH_, as is an underscore that could be read as starting an escape.
_ESCAPE_SEQUENCE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    "[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

DATA_SHEET = "raw_data"


class SheetNotFoundError(Exception):
    """Raised when a valid workbook does not contain the requested sheet."""


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> list[tuple[str, str, str]]:
    """Return the ID, type and target archive member of each of a part's relationships."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return [
        (
            rel.attrib["Id"],
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    ]


def _find_workbook_part(archive: zipfile.ZipFile) -> str:
    relationships = (
        _read_relationships(archive, "") if "_rels/.rels" in archive.namelist() else []
    )
    return next(
        (
            member
            for _, rel_type, member in relationships
            if rel_type == "officeDocument"
        ),
        "xl/workbook.xml",
    )


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _join_text_runs(item: ElementTree.Element, ns: str) -> str:
    return "".join(
        _unescape(run.findtext(f"{ns}t", "")) for run in (item, *item.findall(f"{ns}r"))
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPE_SEQUENCE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cells(row: ElementTree.Element, shared_strings: list[str], ns: str) -> list[Cell]:
    """Return the non-empty cells of a row. Error cells and empty strings are treated as empty."""
    cells, column = [], 0
    for cell in row.findall(f"{ns}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{ns}v")
        if cell_type == "inlineStr":
            text = "".join(
                _join_text_runs(item, ns) for item in cell.findall(f"{ns}is")
            )
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "str" and text:
            text = _unescape(text)
        elif cell_type == "b" and text:
            text = "FALSE" if text == "0" else "TRUE"
        if text and cell_type != "e":
            cells.append((_check_sheet_bounds(column), text, cell_type == "n"))
    return cells


def _check_sheet_bounds(number: int) -> int:
    if not 0 < number < 2**31:
        raise ValueError(f"row or column {number} lies outside any sheet")
    return number


def _iter_elements(
    archive: zipfile.ZipFile, member: str, parent_tag: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the ``tag`` elements of an archive member, releasing each one before reading the next."""
    with archive.open(member) as stream:
        parent = ElementTree.Element(parent_tag)
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if element.tag == parent_tag:
                parent = element
            elif element.tag == tag and event == "end":
                yield element
                parent.clear()


class Sheet:
    """Reader for one worksheet, selected by exact name.

    An empty name selects the first sheet. None selects ``DATA_SHEET``, falling back to the first sheet.
    """

    def __init__(self, content: bytes, name: str | None = None):
        self._archive = archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = _find_workbook_part(archive)
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        self._ns = ns = _namespace(workbook)
        sheets = list(workbook.iter(f"{ns}sheet"))
        relationships = _read_relationships(archive, workbook_part)
        sheet = next(
            (
                sheet
                for sheet in sheets
                if sheet.get("name") == (DATA_SHEET if name is None else name)
            ),
            sheets[0],
        )
        self.name = sheet.attrib["name"]
        if name and name != self.name:
            raise SheetNotFoundError(name)
        (sheet_rel_id,) = (
            value for key, value in sheet.attrib.items() if key.endswith("}id")
        )
        (self._member,) = (
            member for rel_id, _, member in relationships if rel_id == sheet_rel_id
        )
        self._shared = [
            _join_text_runs(item, ns)
            for _, rel_type, member in relationships
            if rel_type == "sharedStrings"
            for item in _iter_elements(archive, member, f"{ns}sst", f"{ns}si")
        ]

    def rows(self) -> Iterator[tuple[int, list[Cell]]]:
        """Lazily yield the row number and cells of each non-empty row."""
        row_number = 0
        for row in _iter_elements(
            self._archive, self._member, f"{self._ns}sheetData", f"{self._ns}row"
        ):
            row_number = _check_sheet_bounds(int(row.get("r", row_number + 1)))
            if cells := _cells(row, self._shared, self._ns):
                yield row_number, cells


def _relationships_xml(rel_type: str, targets: Iterable[str]) -> str:
    rels = [
        f'<Relationship Id="rId{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, target in enumerate(targets, 1)
    ]
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{"".join(rels)}</Relationships>'


def _content_types_xml(sheet_parts: Iterable[str]) -> str:
    part_types = {"workbook.xml": "sheet.main"} | dict.fromkeys(
        sheet_parts, "worksheet"
    )
    overrides = [
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part, part_type in part_types.items()
    ]
    default = f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
    return f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">{default}{"".join(overrides)}</Types>'


def _worksheet_xml(header: Iterable[str], rows: Iterable[str]) -> str:
    header_cells = "".join(
        f'<c t="inlineStr"><is><t>{escape(column_name)}</t></is></c>'
        for column_name in header
    )
    body = "".join(
        f'<row r="{row_number}">{cells}</row>'
        for row_number, cells in enumerate((header_cells, *rows), 1)
    )
    body = _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", body)
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'


def pack_sheets(
    headers: Mapping[str, Iterable[str]], rows: Mapping[str, Iterable[str]]
) -> bytes:
    """Build a workbook from headers and per-row cell XML, both keyed by sheet name. The output is deterministic."""
    members = {name: f"worksheets/sheet{i}.xml" for i, name in enumerate(headers, 1)}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>'
        for i, name in enumerate(headers, 1)
    )
    parts = {
        "[Content_Types].xml": _content_types_xml(members.values()),
        "_rels/.rels": _relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml("worksheet", members.values()),
        **{
            f"xl/{member}": _worksheet_xml(headers[name], rows[name])
            for name, member in members.items()
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, text in parts.items():
            archive.writestr(zipfile.ZipInfo(member), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
