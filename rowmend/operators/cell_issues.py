"""Report invalid cells and duplicate rows in a workbook by sheet location, so the sender can correct them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmend.functions.columns import column, quoted, stack
from rowmend.functions.keys import row_key
from rowmend.operators.labels import Vocabulary
from rowmend.operators.rules import RangeRule
from rowmend.scaling.lookup import Lookup
from rowmend.sources.workbooks import typed_rows_with_cells

# Enough letters for any column number that fits in a 32-bit integer.
_MAX_LETTERS = 7


def column_letters(number: Column) -> Column:
    """Convert a 1-based column number to spreadsheet letters: 1 to A, 26 to Z, 27 to AA."""
    letters = []
    for position in reversed(range(_MAX_LETTERS)):
        offset = sum(26**exponent for exponent in range(position + 1))
        letters.append(
            F.when(
                number >= offset,
                F.char(ord("A") + F.floor((number - offset) / 26**position) % 26),
            )
        )
    return F.concat_ws("", *letters)


def find_cell_issues(
    pages: DataFrame,
    schema: StructType,
    file_cols: Sequence[str],
    rules: Sequence[RangeRule],
    label_col: str,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Return one row per invalid cell, plus one with ``column_name`` ``*`` for each row duplicated within its file.

    The ``issue`` is ``missing``, ``unparsable`` (a non-empty cell that loads as null), ``low``, ``high``, ``spelling``
    (with a ``suggestion``) or ``duplicate`` (with the ``first_row``). Cell issues include the ``cell_address`` and
    ``found_text`` or ``found_number``. ``file_cols`` identifies the file. The schema's first column is also included.
    """
    rows = typed_rows_with_cells(pages, schema, file_cols)
    context_cols = [*file_cols, "sheet_row", schema.names[0]]
    is_misspelled = column(label_col) != F.col("_canonical_label")
    issue_exprs = {rule.column: rule.side for rule in rules} | {
        label_col: F.when(is_misspelled, "spelling")
    }

    def build_issue_fields(position: int, name: str) -> dict:
        cell = F.col("cells")[position]
        null_issue = F.when(cell.isNull(), "missing").when(
            column(name).isNull(), "unparsable"
        )
        return {
            "column_name": name,
            "issue": null_issue.otherwise(issue_exprs.get(name)),
            "_place": F.col("places")[position],
            "_cell": cell,
        }

    canonical_df = vocabulary.canonicalize(
        rows.withColumn("_canonical_label", column(label_col)), "_canonical_label"
    )
    cells_df = stack(
        canonical_df,
        [build_issue_fields(*item) for item in enumerate(schema.names)],
        [*context_cols, "_canonical_label"],
    )
    issues_df = cells_df.filter("issue IS NOT NULL").select(
        *map(quoted, context_cols),
        "column_name",
        "issue",
        F.concat(column_letters(F.col("_place")), "sheet_row").alias("cell_address"),
        F.expr("if(_cell.is_number, NULL, _cell.text) AS found_text"),
        F.expr(
            "if(_cell.is_number, try_cast(_cell.text AS double), NULL) AS found_number"
        ),
        F.expr("if(issue = 'spelling', _canonical_label, NULL) AS suggestion"),
    )
    records = rows.select(
        *map(quoted, context_cols), row_key(rows, schema.names).alias("_record")
    )
    return issues_df.unionByName(
        _duplicate_row_issues(records, [*file_cols, "_record"]).drop("_record"),
        allowMissingColumns=True,
    )


def _duplicate_row_issues(records: DataFrame, key: Sequence[str]) -> DataFrame:
    counts_df = records.groupBy(*map(quoted, key)).agg(
        F.min("sheet_row").alias("first_row"), F.count("*").alias("_rows")
    )
    duplicates_df = (
        Lookup(counts_df.filter("_rows > 1"), key, rows_per_key="_rows")
        .attach(records)
        .filter("_rows > 1")
    )
    return duplicates_df.drop("_rows").withColumns(
        {"column_name": F.lit("*"), "issue": F.lit("duplicate")}
    )
