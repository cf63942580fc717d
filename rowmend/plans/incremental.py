"""Incremental daily scorecard for a growing table, computed without rescanning its history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmend.functions.columns import quoted
from rowmend.operators.scorecard import (
    QualityChecks,
    sum_partial_counts,
    row_level_counts,
    scores,
    distinct_count_increments,
    distinct_count_digests,
)
from rowmend.scaling.lookup import anti_join
from rowmend.scaling.scratch import checkpoint
from rowmend.sources.bundle import Bundle


def score_new_days(
    df: DataFrame, checks: QualityChecks, date_col: str, location: str
) -> Bundle:
    """Append the cumulative quality scores as of the end of each new day to ``history``.

    Each run reads the input rows and two state tables: ``tallies`` (count increments per processed
    day) and ``seen`` (digests of the rows and labels processed so far). Days must arrive complete
    and in date order; rows for an already processed day are ignored.
    """
    bundle = Bundle(df.sparkSession, location)
    quoted_date_col = quoted(date_col)
    last_processed_day = bundle.notes.get("last_day")
    if last_processed_day:
        df = anti_join(df, bundle.read("tallies"), [date_col])
    min_day, max_day = df.agg(
        F.min(quoted_date_col).cast("string"), F.max(quoted_date_col).cast("string")
    ).first()
    if last_processed_day and min_day is None:
        return bundle
    if last_processed_day and min_day < last_processed_day:
        raise ValueError(
            f"{min_day} comes before {last_processed_day}, which has been scored already"
        )

    digests = distinct_count_digests(df, checks, [date_col]).withColumn(
        "digest", F.expr("concat(digest, binary(tally))")
    )
    new_digests = digests.groupBy("digest", "tally").agg(
        F.min(quoted_date_col).alias(date_col)
    )
    if last_processed_day:
        new_digests = checkpoint(new_digests)
        new_digests = new_digests.join(
            bundle.history_of("seen", new_digests.select("digest")).hint("merge"),
            "digest",
            "left_anti",
        )
    with bundle.change() as draft:
        distinct_increments = distinct_count_increments(
            draft.remember("seen", new_digests, "digest"), [date_col]
        )
        daily_counts = draft.append(
            "tallies",
            sum_partial_counts(
                [row_level_counts(df, checks, [date_col]), distinct_increments],
                [date_col],
            ),
        )
        # An unpartitioned window is safe here because there is only one row per day.
        running_sums = [
            F.sum(name).over(Window.orderBy(quoted_date_col)).alias(name)
            for name in daily_counts.drop(date_col).columns
        ]
        cumulative_counts = (
            draft.read("tallies")
            .select(quoted_date_col, *running_sums)
            .filter(F.col(quoted_date_col) >= F.lit(min_day).cast("date"))
        )
        draft.append("history", scores(cumulative_counts, checks, [date_col]))
        draft.notes["last_day"] = max_day
    return bundle
