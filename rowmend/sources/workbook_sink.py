"""Export rows as xlsx files for spreadsheet users. Spark expressions build the XML and Python tasks zip it."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmend.functions.columns import column, nan_to_null, numeric_columns, quoted
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.ordering import add_row_numbers
from rowmend.scaling.shipping import register_pickle_by_value
from rowmend.sources.xlsx import pack_sheets

register_pickle_by_value(pack_sheets.__module__)

ROWS_PER_FILE = 100_000

_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def _number_cell(value: Column) -> Column:
    return F.concat(F.lit("<c><v>"), value.cast("string"), F.lit("</v></c>"))


def _text_cell(value: Column) -> Column:
    text = value.cast("string")
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.concat(
        F.lit('<c t="inlineStr"><is><t xml:space="preserve">'),
        text,
        F.lit("</t></is></c>"),
    )


def _row_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    numeric_names = numeric_columns(df)
    cells = [
        (_number_cell if name in numeric_names else _text_cell)(column(name))
        for name in columns
    ]
    return F.concat(*[F.coalesce(cell, F.lit("<c/>")) for cell in cells]).alias(
        "_cells"
    )


def pack_workbooks(
    df: DataFrame,
    columns: Sequence[str],
    sheet: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    reports: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Build one xlsx ``content`` per group and ``part``, writing ``columns`` with a header row to ``sheet``.

    Each group is split into parts of ``ROWS_PER_FILE`` rows to limit task and sheet size. Nulls and
    NaNs become empty cells, and empty strings are read back as empty cells too. ``reports`` are
    DataFrames with a few rows per group. Each is added as an extra sheet to all of the group's
    parts, sorted by its leading text.
    """
    group_columns = [quoted(name) for name in by]
    file_key = [*by, "part"]
    headers = {sheet: list(columns)}
    numbered_df = add_row_numbers(nan_to_null(df), order_by, "_position", by)
    part_number = F.expr(f"_position div {ROWS_PER_FILE} AS part")
    rows_df = numbered_df.select(
        *group_columns,
        part_number,
        F.lit(sheet).alias("_sheet"),
        "_position",
        _row_cells(df, columns),
    )
    parts_df = rows_df.filter(f"_position % {ROWS_PER_FILE} = 0").select(
        *group_columns, "part", "_position"
    )
    for name, report_df in (reports or {}).items():
        headers[name] = [
            column_name for column_name in report_df.columns if column_name not in by
        ]
        report_rows_df = nan_to_null(report_df).select(
            *group_columns,
            F.lit(name).alias("_sheet"),
            _row_cells(report_df, headers[name]),
        )
        rows_df = rows_df.unionByName(
            Lookup(report_rows_df, by).attach(parts_df).filter("_sheet IS NOT NULL")
        )

    def build_workbook(table: pa.Table) -> pa.Table:
        rows_by_sheet = {name: [] for name in headers}
        sorted_table = table.sort_by(
            [("_position", "ascending"), ("_cells", "ascending")]
        )
        for name, cells in zip(
            sorted_table["_sheet"].to_pylist(), sorted_table["_cells"].to_pylist()
        ):
            rows_by_sheet[name].append(cells)
        return (
            table.select(file_key)
            .slice(0, 1)
            .append_column("content", pa.array([pack_sheets(headers, rows_by_sheet)]))
        )

    schema = StructType([rows_df.schema[name] for name in file_key]).add(
        "content", "binary"
    )
    return rows_df.groupBy(*map(quoted, file_key)).applyInArrow(build_workbook, schema)
