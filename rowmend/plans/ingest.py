"""Jobs that ingest, validate and clean uploaded class list workbooks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowmend import school
from rowmend.functions.columns import union_by_name
from rowmend.operators.cell_issues import find_cell_issues
from rowmend.operators.labels import Vocabulary
from rowmend.operators.repair import Repair
from rowmend.plans.stages import run_stages
from rowmend.scaling.scratch import stage
from rowmend.sources.bundle import Bundle
from rowmend.sources.uploads import read_uploads
from rowmend.sources.workbooks import (
    check_headers,
    files_without_rows,
    rejection_reason,
    typed_rows,
    unpack_workbooks,
)


def parse_class_lists(files_df: DataFrame) -> DataFrame:
    """Parse workbook files into student records, each with its ``workbook_id`` and ``sheet_row``."""
    return typed_rows(
        unpack_workbooks(files_df.select("workbook_id", "content")),
        school.RECORD_SCHEMA,
        ["workbook_id"],
    )


def _read_validated_pages(
    spark: SparkSession, input_dir: str, sheet_name: str | None
) -> DataFrame:
    """Read each workbook once, validate its header and stage its cells.

    If ``input_dir`` is the output of an export, the latest exported files are read.
    """
    files_df = read_uploads(spark, Bundle(spark, input_dir).file_folder or input_dir)
    return stage(
        check_headers(unpack_workbooks(files_df, sheet_name), school.RECORD_COLUMNS)
    )


def _get_rejected_files(pages: DataFrame) -> DataFrame:
    return pages.filter("page = 0 AND status <> 'ok'").select(
        "workbook_id", "file", rejection_reason().alias("reason")
    )


def ingest_workbooks(
    spark: SparkSession, input_dir: str, output_path: str, sheet_name: str | None = None
) -> Bundle:
    """Write the typed ``rows`` from a directory of workbooks, and record every file that yields no rows.

    Invalid files go to ``quarantined_files`` with a rejection reason, and header-only files go to
    ``empty_files``. If ``sheet_name`` is set, only that sheet is read; an empty string selects the first sheet.
    """
    pages = _read_validated_pages(spark, input_dir, sheet_name)
    return Bundle(spark, output_path).save(
        {
            "rows": partial(typed_rows, pages, school.RECORD_SCHEMA, ["workbook_id"]),
            "quarantined_files": partial(_get_rejected_files, pages),
            "empty_files": partial(
                files_without_rows,
                pages,
                school.RECORD_COLUMNS,
                ["workbook_id", "file"],
            ),
        }
    )


def build_ingest_report(bundle: Bundle) -> DataFrame:
    """Return the rows loaded by :func:`ingest_workbooks`, plus a ``status`` row for each file that yielded none.

    File-level status rows have a ``sheet_row`` of 0.
    """
    loaded_df = bundle.read("rows").selectExpr(
        "workbook_id", "sheet_row", "'loaded' AS status", *school.RECORD_COLUMNS
    )
    status_exprs = {
        "quarantined_files": "substring_index(reason, ':', 1)",
        "empty_files": "'no_rows'",
    }
    file_status_dfs = [
        bundle.read(table_name).selectExpr(
            "workbook_id", "0 AS sheet_row", f"{status_expr} AS status"
        )
        for table_name, status_expr in status_exprs.items()
    ]
    return union_by_name([loaded_df, *file_status_dfs])


def flag_workbooks(
    spark: SparkSession,
    input_dir: str,
    vocabulary: Vocabulary,
    output_path: str,
    sheet_name: str | None = None,
) -> Bundle:
    """Write the cell- and row-level ``issues`` for submitters to correct, along with ``quarantined_files``."""
    pages = _read_validated_pages(spark, input_dir, sheet_name)
    cell_issues_df = find_cell_issues(
        pages,
        school.RECORD_SCHEMA,
        ["workbook_id", "school_id"],
        school.RANGE_RULES,
        "city",
        vocabulary,
    )
    location_cols = ["workbook_id", "sheet_row", "column_name"]
    issues_df = cell_issues_df.select(
        *location_cols, *cell_issues_df.drop(*location_cols).columns
    ).withColumnRenamed("suggestion", "suggested_city")
    return Bundle(spark, output_path).save(
        {"issues": issues_df, "quarantined_files": _get_rejected_files(pages)}
    )


def workbooks_to_clean_data(
    spark: SparkSession,
    input_dir: str,
    vocabulary: Vocabulary,
    output_path: str,
    sheet_name: str | None = None,
) -> dict[str, Bundle]:
    """Ingest a directory of workbooks as a single register, then profile, audit and repair it.

    Invalid files and rows with a null student id are quarantined in the ``ingest`` stage.
    """
    pages = _read_validated_pages(spark, input_dir, sheet_name)
    records_df = typed_rows(pages, school.RECORD_SCHEMA, ["workbook_id"])
    ingest_bundle = Bundle(spark, f"{output_path}/ingest").save(
        {
            "raw_data": records_df.filter("student_id IS NOT NULL").select(
                *school.RECORD_COLUMNS
            ),
            "quarantined_rows": records_df.filter("student_id IS NULL"),
            "quarantined_files": _get_rejected_files(pages),
        }
    )
    return {"ingest": ingest_bundle} | run_stages(
        spark, ingest_bundle.read("raw_data"), vocabulary, output_path, resume=False
    )


def clean_each_workbook(
    files_df: DataFrame, vocabulary: Vocabulary, output_path: str
) -> Bundle:
    """Repair each class list independently and write the combined result to ``clean_data``."""
    repair = Repair(
        parse_class_lists(files_df), vocabulary, school.WORKBOOK_REPAIR_SETTINGS
    )
    return Bundle(files_df.sparkSession, output_path).save({"clean_data": repair.clean})
