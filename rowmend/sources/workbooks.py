"""Parse a DataFrame of xlsx files into typed rows.

Python tasks unpack the files into raw cells. Header matching, casting and column type inference
are Spark expressions over those cells.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowmend.functions.columns import quoted
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.scratch import checkpoint
from rowmend.scaling.shipping import register_pickle_by_value
from rowmend.sources.xlsx import SheetNotFoundError, Sheet

register_pickle_by_value(__name__, Sheet.__module__)

ROWS_PER_PAGE = 2_000
ROWS_PER_BATCH = 20_000
TYPES_BY_WIDTH = ("empty", "bigint", "double", "string")

_CELLS = "array<struct<column_number: int, text: string, is_number: boolean>>"
_PAGE = f"""sheet_name string, failure string, error string, header {_CELLS}, data_rows bigint, page int,
    rows array<struct<sheet_row: int, cells: {_CELLS}>>"""
_PLAIN_DECIMAL = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def _read_validated_sheet(content: bytes, name: str | None) -> tuple[dict, Iterable]:
    """Return a sheet's metadata and its data rows.

    The sheet is parsed in full first, so that corruption anywhere rejects the whole file. If it is
    too large to buffer, its rows are then parsed a second time, lazily.
    """
    sheet = Sheet(content, name)
    header = []
    buffered_rows = []
    row_count = 0
    for row_number, cells in sheet.rows():
        if row_number == 1:
            header = header or cells
        elif (row_count := row_count + 1) <= ROWS_PER_BATCH:
            buffered_rows.append((row_number, cells))
    rows = (
        buffered_rows
        if row_count == len(buffered_rows)
        else (row for row in sheet.rows() if row[0] > 1)
    )
    return {"sheet_name": sheet.name, "header": header, "data_rows": row_count}, rows


def _paginate_sheet(content: bytes | None, sheet: str | None) -> Iterable[dict]:
    if not content:
        return [{"failure": "unreadable", "error": "the file is empty", "page": 0}]
    try:
        metadata, rows = _read_validated_sheet(content, sheet)
    except SheetNotFoundError:
        return [{"failure": "no_such_sheet", "error": sheet, "page": 0}]
    except Exception as error:
        # Corrupt archives and XML raise too many exception types to list, and none of them should fail the job.
        return [
            {
                "failure": "unreadable",
                "error": f"{type(error).__name__}: {error}",
                "page": 0,
            }
        ]
    pages = batched(rows, ROWS_PER_PAGE) if metadata["data_rows"] else [()]
    return (
        metadata | {"page": page_number, "rows": page_rows}
        for page_number, page_rows in enumerate(pages)
    )


def _unpack_batches(
    sheet: str | None, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_output_batch(
        batch: pa.RecordBatch, file_indices: list[int], pages: list[dict]
    ) -> pa.RecordBatch:
        file_batch = batch.drop_columns("content").take(file_indices)
        page_batch = pa.RecordBatch.from_pylist(pages, layout)
        return pa.record_batch(
            file_batch.columns + page_batch.columns,
            names=file_batch.column_names + page_batch.column_names,
        )

    for batch in batches:
        file_indices, pages, row_count = [], [], 0
        for index, content in enumerate(batch["content"]):
            for page in _paginate_sheet(content.as_py(), sheet):
                file_indices.append(index)
                pages.append(page)
                if (
                    row_count := row_count + len(page.get("rows", ()))
                ) >= ROWS_PER_BATCH:
                    yield build_output_batch(batch, file_indices, pages)
                    file_indices, pages, row_count = [], [], 0
        if pages:
            yield build_output_batch(batch, file_indices, pages)


def unpack_workbooks(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Replace each file's binary ``content`` with pages of raw cells. Also supports streaming DataFrames.

    ``sheet`` is an exact sheet name, or an empty string for the first sheet. The default is
    ``raw_data``, falling back to the first sheet. Row 1 is the ``header``. Every file produces a
    page 0; if the sheet can't be read, that page has only the ``failure`` type and the ``error``.
    """
    page_schema = StructType.fromDDL(_PAGE)
    schema = StructType([*files.drop("content").schema, *page_schema])
    return files.mapInArrow(
        partial(_unpack_batches, sheet, to_arrow_schema(page_schema)), schema
    )


def check_headers(pages: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Add ``status`` (ok, missing_columns, no_such_sheet or unreadable), ``missing_columns`` and ``extra_columns``."""
    missing_columns = F.array_except(F.lit(list(expected)), "header.text")
    return pages.withColumns(
        {
            "status": F.coalesce(
                "failure",
                F.when(F.size(missing_columns) > 0, "missing_columns").otherwise("ok"),
            ),
            "missing_columns": F.array_join(missing_columns, ","),
            "extra_columns": F.array_size("header")
            - (len(expected) - F.array_size(missing_columns)),
        }
    )


def rejection_reason() -> Column:
    """Return the reason a file failed :func:`check_headers`, or null if it passed."""
    detail = F.coalesce("error", "missing_columns")
    return F.when(F.col("status") != "ok", F.concat_ws(": ", "status", detail))


def _numeric_text(cell: Column) -> Column:
    """Return the cell's text if it is a number or a plain decimal stored as text, otherwise null."""
    return F.when(
        cell["is_number"] | cell["text"].rlike(_PLAIN_DECIMAL), F.trim(cell["text"])
    )


def _typed(cell: Column, kind: DataType) -> Column:
    if isinstance(kind, IntegralType):
        # Cast via decimal, because a double loses precision for IDs above 2^53.
        decimal_value = _numeric_text(cell).try_cast("decimal(38,18)")
        return F.when(decimal_value % 1 == 0, decimal_value.try_cast(kind))
    return (
        _numeric_text(cell) if isinstance(kind, NumericType) else cell["text"]
    ).try_cast(kind)


def typed_rows(pages: DataFrame, schema: StructType, keep: Sequence[str]) -> DataFrame:
    """Return typed rows from all sheets whose header contains every column of ``schema``.

    For duplicate column names, the leftmost is used. Cells that can't be cast become null, and rows
    with no cell in any schema column are skipped. The result has the file-level columns in
    ``keep``, then ``sheet_row``, then the schema's columns.
    """
    return typed_rows_with_cells(pages, schema, keep).select(
        *keep, "sheet_row", *map(quoted, schema.names)
    )


def _header_positions(names: Sequence[str]) -> Column:
    """Return the column number of each name in a page's header, with null for missing names."""
    return F.array(
        *[
            F.get(
                "header.column_number",
                F.array_position("header.text", name).cast("int") - 1,
            )
            for name in names
        ]
    )


def typed_rows_with_cells(
    pages: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Like :func:`typed_rows`, but also return the raw ``cells`` and their column numbers in ``places``."""
    selected_cells = F.expr(
        "transform(places, p -> get(filter(cells, cell -> cell.column_number = p), 0))"
    )
    rows_df = (
        pages.select(*keep, _header_positions(schema.names).alias("places"), "rows")
        .where("forall(places, p -> p IS NOT NULL)")
        .select(*keep, "places", F.inline("rows"))
        .where("arrays_overlap(places, cells.column_number)")
        .select(*keep, "sheet_row", "places", selected_cells.alias("cells"))
    )
    return rows_df.select(
        "*",
        *[
            _typed(F.col("cells")[i], field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ],
    )


def files_without_rows(
    checked: DataFrame, expected: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the files that pass :func:`check_headers` but have no data in any of the ``expected`` columns."""
    valid_df = checked.where("status = 'ok'").withColumn(
        "places", _header_positions(expected)
    )
    has_rows = F.expr(
        "bool_or(exists(rows, row -> arrays_overlap(places, row.cells.column_number))) AS has_rows"
    )
    return valid_df.groupBy(*keep).agg(has_rows).where("NOT has_rows").drop("has_rows")


def build_intake_report(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Report each workbook's load status, header differences and the lowest ``workbook_id`` with the same content."""
    pages = unpack_workbooks(
        files.select("workbook_id", F.sha2("content", 256).alias("digest"), "content")
    )
    report_columns = [
        "workbook_id",
        "status",
        "sheet_name",
        "missing_columns",
        "extra_columns",
        "data_rows",
    ]
    checked_df = checkpoint(
        check_headers(pages.where("page = 0"), expected).select(
            *report_columns, "digest"
        )
    )
    first_uploads_df = (
        checked_df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("workbook_id").alias("first_workbook_id"))
    )
    return Lookup(first_uploads_df, ["digest"]).attach(checked_df).drop("digest")


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type of each named column, both per ``workbook_id`` and across all files."""
    pages = unpack_workbooks(files.select("workbook_id", "content"))
    # Prepend the header as row 1, so that a single aggregation yields both column names and types.
    rows_with_header = "if(page = 0, array_prepend(rows, named_struct('sheet_row', 1, 'cells', header)), rows)"
    cells_df = pages.select("workbook_id", F.inline(F.expr(rows_with_header))).select(
        "workbook_id",
        (F.col("sheet_row") > 1).alias("is_value"),
        F.explode("cells").alias("cell"),
    )
    value = _numeric_text(F.col("cell")).try_cast("double")
    type_rank = (
        F.when(~F.col("is_value"), 0)
        .when(value % 1 == 0, 1)
        .when(value.isNotNull(), 2)
        .otherwise(3)
    )
    column_types_df = checkpoint(
        cells_df.groupBy("workbook_id", "cell.column_number")
        .agg(
            F.max(F.when(~F.col("is_value"), F.col("cell.text"))).alias("column_name"),
            F.count_if("is_value").alias("value_count"),
            F.max(type_rank).alias("inferred_type"),
        )
        .where("column_name IS NOT NULL")
    )
    common_types_df = column_types_df.groupBy("column_name").agg(
        F.max("inferred_type").alias("common_type")
    )
    type_names = F.lit(list(TYPES_BY_WIDTH))
    type_ranks_df = Lookup(common_types_df, ["column_name"]).attach(column_types_df)
    return type_ranks_df.withColumns(
        {name: F.get(type_names, name) for name in ("inferred_type", "common_type")}
    )
