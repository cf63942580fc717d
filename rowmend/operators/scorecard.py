"""Score a table, or each of its groups, on four data quality dimensions.

Scoring has two stages: compute integer *counts* that are additive across batches, then derive
*scores* from those counts. The batch, incremental and streaming scorecards differ only in how they
deduplicate rows and labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    column,
    local_table,
    nan_to_null,
    quoted,
    require_columns,
    stack,
    union_by_name,
)
from rowmend.functions.keys import compact_key, fingerprint
from rowmend.functions.numbers import (
    row_mean,
    complement_percent,
    round_tenth_numpy,
    format_signed,
    total,
)
from rowmend.functions.text import normalise
from rowmend.operators.labels import consistency_score
from rowmend.operators.rules import RangeRule
from rowmend.operators.validity import rule_score, validity_score

# Maps each score column to its display name and description in reports.
DIMENSIONS = {
    "completeness": ("Completeness", "Share of cells that hold a value"),
    "validity": ("Validity", "Share of numbers that keep their range rule"),
    "uniqueness": ("Uniqueness", "Share of rows that are not a copy of another"),
    "consistency": (
        "Consistency",
        "Share of label spellings left after tidying case and white space",
    ),
    "overall": ("OVERALL", "Mean of the four scores"),
}
DISTINCT_COUNTERS = ("distinct_rows", "spellings", "labels")


@dataclass(frozen=True)
class QualityChecks:
    """The columns and rules that a scorecard evaluates.

    Completeness covers ``columns``, validity the ``rules`` and consistency the ``label`` column.
    Uniqueness compares ``columns`` excluding ``surrogates``, such as a row id or a load timestamp.
    """

    columns: Sequence[str]
    rules: Sequence[RangeRule]
    label: str
    surrogates: Sequence[str] = ()

    @property
    def compared(self) -> list[str]:
        return [name for name in self.columns if name not in self.surrogates]

    @property
    def needed(self) -> list[str]:
        return [*self.columns, self.label, *(rule.column for rule in self.rules)]

    @property
    def row_tests(self) -> dict[str, tuple[str, Column]]:
        """A mapping from each row-level counter to its source column and predicate."""
        tests = {
            f"missing{i}": (name, F.isnull(quoted(name)))
            for i, name in enumerate(self.columns)
        }
        for i, rule in enumerate(self.rules):
            tests |= {
                f"checked{i}": (rule.column, F.isnotnull(rule.value)),
                f"invalid{i}": (rule.column, rule.broken),
            }
        return tests


def row_level_counts(
    df: DataFrame, checks: QualityChecks, by: Sequence[str]
) -> DataFrame:
    """Return each row's increments to the row-level counters. Supports streaming DataFrames."""
    increments = [
        test.cast("long").alias(name) for name, (_, test) in checks.row_tests.items()
    ]
    return nan_to_null(df).select(
        *map(quoted, by), F.lit(1).cast("long").alias("row_count"), *increments
    )


def distinct_count_digests(
    df: DataFrame, checks: QualityChecks, by: Sequence[str]
) -> DataFrame:
    """For each row and distinct counter, return the counter name (``tally``) and the ``digest`` to deduplicate on."""
    rows_df = nan_to_null(df)
    label = quoted(checks.label)
    digests = [
        fingerprint(rows_df, checks.compared),
        *[F.unhex(F.sha2(text, 256)) for text in (label, normalise(label))],
    ]
    digest_rows = [
        {"tally": name, "digest": digest}
        for name, digest in zip(DISTINCT_COUNTERS, digests)
    ]
    return stack(rows_df, digest_rows, keep=by).filter("digest IS NOT NULL")


def distinct_count_increments(
    new_digests_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the increments to the distinct counters for each previously unseen digest."""
    increments = [f"bigint(tally = '{name}') AS {name}" for name in DISTINCT_COUNTERS]
    return new_digests_df.selectExpr(*map(quoted, by), *increments)


def sum_partial_counts(
    partial_counts: Sequence[DataFrame], by: Sequence[str]
) -> DataFrame:
    """Sum partial counts per group. An input may omit some of the counter columns."""
    combined_df = union_by_name(partial_counts)
    sums = [total(name).alias(name) for name in combined_df.columns if name not in by]
    return combined_df.groupBy(*map(quoted, by)).agg(*sums)


def _dedup_key_columns(
    df: DataFrame, checks: QualityChecks, by: Sequence[str] = ()
) -> dict[str, Column]:
    """Return the deduplication key columns. All except the grouping and label columns are compactly encoded."""
    compact_keys = {name: compact_key(df.schema[name]) for name in checks.compared}
    return {
        name: key.alias(name)
        for name, key in (
            compact_keys | {n: column(n) for n in (*by, checks.label)}
        ).items()
    }


def count_by_label_variant(
    deduped_df: DataFrame, checks: QualityChecks, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts per group and raw ``_label``. This is the first stage of :func:`counts_from_deduplicated`."""
    keys = [quoted(name) for name in by]
    tests = checks.row_tests
    copies = F.expr("_copies")
    counts = {
        name: name if name in deduped_df.columns else F.when(test, copies)
        for name, (_, test) in tests.items()
    }
    return deduped_df.groupBy(*keys, column(checks.label).alias("_label")).agg(
        F.sum(copies).alias("row_count"),
        *[F.sum(count).alias(name) for name, count in counts.items()],
        F.count("*").alias("distinct_rows"),
    )


def roll_up_variant_counts(
    variants_df: DataFrame, checks: QualityChecks, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up the output of :func:`count_by_label_variant` into all counts per group."""
    keys = [quoted(name) for name in by]
    tests = checks.row_tests
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("row_count", *tests, "distinct_rows")
    ]
    normalised_label = normalise("_label").alias("_tidy")
    labels_df = variants_df.groupBy(*keys, normalised_label).agg(
        *sums, F.count("_label").alias("spellings")
    )
    return labels_df.groupBy(*keys).agg(
        *sums, total("spellings").alias("spellings"), F.count("_tidy").alias("labels")
    )


def counts_from_deduplicated(
    deduped_df: DataFrame, checks: QualityChecks, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all counts from deduplicated rows, using their ``_copies`` and any pre-aggregated counters."""
    return roll_up_variant_counts(
        count_by_label_variant(deduped_df, checks, by), checks, by
    )


def collapse_duplicates(
    df: DataFrame, checks: QualityChecks, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows into the format expected by :func:`counts_from_deduplicated`."""
    require_columns(df, [*by, *checks.needed])
    dedup_keys = _dedup_key_columns(df, checks, by)
    # Defer tests on key columns until after deduplication to keep the shuffled rows narrow.
    tests = checks.row_tests.items()
    non_key_counts = [
        F.count_if(test).alias(name)
        for name, (source, test) in tests
        if source not in dedup_keys
    ]
    return (
        nan_to_null(df)
        .groupBy(*dedup_keys.values())
        .agg(F.count("*").alias("_copies"), *non_key_counts)
    )


def tally(df: DataFrame, checks: QualityChecks, by: Sequence[str] = ()) -> DataFrame:
    """Compute all counts per group with one scan and one shuffle of the input rows.

    Rows are deduplicated, then rolled up by raw label, by normalised label and finally by
    group. Each rollup yields one of the distinct counts.
    """
    return counts_from_deduplicated(collapse_duplicates(df, checks, by), checks, by)


def _completeness_score(column_count: int) -> Column:
    return round_tenth_numpy(
        (
            1
            - row_mean(
                [F.try_divide(f"missing{i}", "row_count") for i in range(column_count)]
            )
        )
        * 100
    )


def _with_overall_score(scores_df: DataFrame) -> DataFrame:
    return scores_df.withColumn(
        "overall",
        round_tenth_numpy(
            row_mean([F.col(name) for name in DIMENSIONS if name != "overall"])
        ),
    )


def scores(
    tallies: DataFrame, checks: QualityChecks, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and the five scores from counts. Scores that divide by a zero ``row_count`` are null."""
    score_cols = {
        "completeness": _completeness_score(len(checks.columns)),
        "validity": validity_score(
            [rule_score(f"invalid{i}", f"checked{i}") for i in range(len(checks.rules))]
        ),
        "uniqueness": complement_percent(
            F.expr("row_count - distinct_rows"), "row_count"
        ),
        "consistency": consistency_score("labels", "spellings"),
    }
    scores_df = tallies.select(
        *map(quoted, by),
        "row_count",
        *[score.alias(name) for name, score in score_cols.items()],
    )
    return _with_overall_score(scores_df)


def scorecard(
    df: DataFrame, checks: QualityChecks, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and the five scores, in one row per group or one row for the whole table."""
    return scores(tally(df, checks, by), checks, by)


def scorecard_by_version(
    df: DataFrame, checks: QualityChecks, version_col: str, num_versions: int
) -> DataFrame:
    """Compute a scorecard per zero-based version of a table whose rows are mostly identical across versions.

    Grouping by ``version_col`` would shuffle an unchanged row once per version. Instead it is shuffled once,
    with an array of per-version counts.
    """
    if not set(checks.needed) <= {*checks.compared, checks.label}:
        return scorecard(df, checks, [version_col])
    copies = F.array(
        *[F.expr(f"count_if({quoted(version_col)} = {i})") for i in range(num_versions)]
    ).alias("_per_version")
    deduped_df = (
        nan_to_null(df).groupBy(*_dedup_key_columns(df, checks).values()).agg(copies)
    )
    exploded_df = deduped_df.select(
        "*", F.posexplode("_per_version").alias(version_col, "_copies")
    ).filter("_copies > 0")
    versions_df = local_table(
        df.sparkSession,
        [(i,) for i in range(num_versions)],
        f"{quoted(version_col)} int",
    )
    return scores(
        sum_partial_counts(
            [counts_from_deduplicated(exploded_df, checks, [version_col]), versions_df],
            [version_col],
        ),
        checks,
        [version_col],
    )


def unpivot_scorecard(scorecard_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each scorecard row into five rows of ``dimension``, ``score_pct`` and ``description``."""
    rows = [
        {"dimension": name, "score_pct": F.col(score), "description": description}
        for score, (name, description) in DIMENSIONS.items()
    ]
    return stack(scorecard_df, rows, keep=by)


def pivot_dimension_scores(dimensions_df: DataFrame) -> DataFrame:
    """Pivot a whole table's four dimensions, in :func:`unpivot_scorecard` format, into one row of five scores."""
    score_cols = [
        F.max(F.when(F.col("dimension") == name, F.col("score_pct"))).alias(score)
        for score, (name, _) in DIMENSIONS.items()
    ]
    return _with_overall_score(dimensions_df.agg(*score_cols))


def compare(
    before_df: DataFrame, after_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join two scorecards in :func:`unpivot_scorecard` format and add the change in each score."""
    join_keys = [*by, "dimension"]
    joined_df = before_df.selectExpr(
        *map(quoted, join_keys), "score_pct AS before_pct"
    ).join(
        after_df.selectExpr(*map(quoted, join_keys), "score_pct AS after_pct"),
        join_keys,
    )
    change = round_tenth_numpy(F.expr("after_pct - before_pct"))
    return joined_df.withColumns(
        {"change": change, "change_str": format_signed(change)}
    )


def completeness_by_column(df: DataFrame) -> DataFrame:
    """Return each column's completeness alongside the table-level completeness."""
    null_counts = [
        F.count_if(F.isnull(quoted(name))).alias(f"missing{i}")
        for i, name in enumerate(df.columns)
    ]
    return completeness_of_tallies(
        nan_to_null(df).agg(F.count("*").alias("row_count"), *null_counts), df.columns
    )


def completeness_of_tallies(tallies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`completeness_by_column` from precomputed table-level counts."""
    rows = [
        {
            "column_name": name,
            "completeness_pct": complement_percent(f"missing{i}", "row_count"),
            "table_completeness_pct": F.col("overall"),
        }
        for i, name in enumerate(columns)
    ]
    return stack(tallies.withColumn("overall", _completeness_score(len(columns))), rows)
