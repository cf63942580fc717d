"""Export results as Excel workbooks.

Each export is written to a new directory within a bundle, so a smaller rerun is never mixed with stale files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend import school
from rowmend.operators.labels import Vocabulary
from rowmend.operators.repair import Repair
from rowmend.operators.scorecard import unpivot_scorecard, compare, scorecard
from rowmend.scaling.scratch import stage
from rowmend.sources.bundle import Bundle
from rowmend.sources.uploads import write_files
from rowmend.sources.workbook_sink import pack_workbooks


def _publish_workbooks(
    workbooks_df: DataFrame, file_name: Column, output: str
) -> Bundle:
    bundle = Bundle(workbooks_df.sparkSession, output)
    with bundle.change(from_scratch=True) as draft:
        write_files(workbooks_df.withColumn("file", file_name), draft.new_file_folder())
    return bundle


def export_table(df: DataFrame, name: str, output: str) -> Bundle:
    """Publish a table, sorted by its columns, as ``<name>-0.xlsx`` and further part files as needed."""
    workbooks_df = pack_workbooks(df, df.columns, name, order_by=df.columns)
    return _publish_workbooks(
        workbooks_df, F.format_string("%s-%d.xlsx", F.lit(name), "part"), output
    )


def export_class_lists(df: DataFrame, vocabulary: Vocabulary, output: str) -> Bundle:
    """Repair each class list independently and publish it as ``workbook<id>-<part>.xlsx``.

    The ``clean_data`` sheet holds the records in their original order, and ``score_comparison`` the list's scores.
    """
    by, raw_df = ["workbook_id"], stage(df)
    clean_df = stage(Repair(raw_df, vocabulary, school.WORKBOOK_REPAIR_SETTINGS).clean)
    before_df, after_df = (
        unpivot_scorecard(scorecard(records, school.QUALITY_CHECKS, by), by)
        for records in (raw_df, clean_df)
    )
    reports = {"score_comparison": compare(before_df, after_df, by)}
    workbooks_df = pack_workbooks(
        clean_df, school.RECORD_COLUMNS, "clean_data", ["sheet_row"], by, reports
    )
    return _publish_workbooks(
        workbooks_df,
        F.format_string("workbook%d-%d.xlsx", "workbook_id", "part"),
        output,
    )
