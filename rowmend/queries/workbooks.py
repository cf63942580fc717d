"""Queries that ingest, validate, score and repair uploaded class list workbooks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend import school
from rowmend.functions.columns import union_by_name
from rowmend.operators.scorecard import scorecard
from rowmend.plans import export, ingest
from rowmend.queries import inputs
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.uploads import write_uploads, read_uploads
from rowmend.sources.workbooks import (
    infer_column_types,
    build_intake_report,
    typed_rows,
    unpack_workbooks,
)


def _prepare_upload_folder(spark: SparkSession, sf_dir: str) -> str:
    upload_dir = new_scratch_path(spark, "uploads")
    write_uploads(inputs.workbooks(spark, sf_dir), upload_dir, F.spark_partition_id())
    return upload_dir


def workbook_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a directory of uploads and return the typed rows of the valid files. Invalid files are quarantined."""
    return ingest.ingest_workbooks(
        spark, _prepare_upload_folder(spark, sf_dir), new_scratch_path(spark, "ingest")
    ).read("rows")


def ingest_chosen_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the ``raw_data``, ``Marks`` and first sheets separately, and report each upload's rows or rejection reason."""
    upload_dir = _prepare_upload_folder(spark, sf_dir)

    def ingest_sheet(sheet: str) -> DataFrame:
        bundle = ingest.ingest_workbooks(
            spark, upload_dir, new_scratch_path(spark, "ingest"), sheet
        )
        return ingest.build_ingest_report(bundle).select(
            F.lit(sheet).alias("chosen_sheet"), "*"
        )

    return union_by_name(
        run_concurrently(
            spark,
            *[partial(ingest_sheet, sheet) for sheet in ("raw_data", "Marks", "")]
        )
    )


def flag_workbook_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the uploaded cells and rows that schools need to correct, with each one's address and contents."""
    upload_dir = _prepare_upload_folder(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    return ingest.flag_workbooks(
        spark, upload_dir, vocabulary, new_scratch_path(spark, "issues")
    ).read("issues")


def workbooks_to_clean_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all uploads through the ingest, profile, audit and repair stages, and return one clean students table."""
    upload_dir = _prepare_upload_folder(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    stage_outputs = ingest.workbooks_to_clean_data(
        spark, upload_dir, vocabulary, new_scratch_path(spark, "stages")
    )
    return stage_outputs["repair"].read("clean_data")


def workbook_intake_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each upload is usable, how its header differs from the schema, and the file's first submission."""
    return build_intake_report(inputs.workbooks(spark, sf_dir), school.RECORD_COLUMNS)


def workbook_inferred_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each uploaded column's inferred type, and the common type for that column name across all files."""
    return infer_column_types(inputs.workbooks(spark, sf_dir))


def workbook_scorecards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a data quality scorecard for each class list."""
    return scorecard(
        ingest.parse_class_lists(inputs.workbooks(spark, sf_dir)),
        school.QUALITY_CHECKS,
        ["workbook_id"],
    )


def clean_each_workbook(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair each class list independently, so missing values are imputed only from the same workbook."""
    workbooks_df = inputs.workbooks(spark, sf_dir)
    vocabulary = inputs.cities(spark, sf_dir)
    return ingest.clean_each_workbook(
        workbooks_df, vocabulary, new_scratch_path(spark, "clean")
    ).read("clean_data")


def export_clean_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each repaired class list as a workbook with its scores, and return the rows read back from those files."""
    class_lists_df = ingest.parse_class_lists(inputs.workbooks(spark, sf_dir))
    vocabulary = inputs.cities(spark, sf_dir)
    export_dir = export.export_class_lists(
        class_lists_df, vocabulary, new_scratch_path(spark, "exports")
    ).file_folder
    return typed_rows(
        unpack_workbooks(read_uploads(spark, export_dir)),
        school.RECORD_SCHEMA,
        ["file"],
    )
