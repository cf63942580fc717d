"""Streaming jobs that maintain data quality metrics.

These jobs use no watermark, so a record that arrives weeks late still updates the metrics for its group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowmend import school
from rowmend.functions.columns import unpivot_numeric, stack
from rowmend.functions.numbers import complement_percent, sample_kurtosis
from rowmend.operators.scorecard import (
    QualityChecks,
    sum_partial_counts,
    row_level_counts,
    scores,
    distinct_count_increments,
    distinct_count_digests,
)
from rowmend.operators.statistics import exceeds_kurtosis_limit
from rowmend.operators.validity import rule_score
from rowmend.sources.bundle import Draft
from rowmend.streaming.runner import deduplicate_stream, start

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def monitor_daily_quality(
    submissions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain lateness, completeness and validity metrics per submission date and measure in ``daily_quality``."""
    events = submissions.withColumns(
        {
            "event_day": F.to_date(F.coalesce("submitted_at", "received_at")),
            "late": F.expr(f"received_at > submitted_at + {LATE_ARRIVAL_THRESHOLD}"),
        }
    )
    rule_flags = [
        {
            "column_name": rule.column,
            "missing": F.isnull(rule.value),
            "invalid": rule.broken,
        }
        for rule in school.RANGE_RULES
    ]
    counts = [
        F.count_if(flag).alias(f"{flag}_count")
        for flag in ("late", "missing", "invalid")
    ]
    metrics = (
        stack(events, rule_flags, keep=["event_day", "late"])
        .groupBy("event_day", "column_name")
        .agg(F.count("*").alias("row_count"), *counts)
        .withColumn(
            "completeness_pct", complement_percent("missing_count", "row_count")
        )
        .withColumn(
            "validity_pct",
            rule_score("invalid_count", F.expr("row_count - missing_count")),
        )
    )
    return start(
        metrics,
        output,
        lambda batch, draft: draft.replace("daily_quality", batch),
        "complete",
        every,
    )


def monitor_kurtosis(
    stream: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the running mean, kurtosis and circuit breaker status per group and column in ``breakers``.

    The state holds only a few central moments per group and column, which merge without loss of precision.
    """
    key_columns = [*by, "column_name"]
    breakers = (
        unpivot_numeric(stream, columns, keep=by)
        .groupBy(*key_columns)
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            sample_kurtosis("value").alias("kurtosis"),
        )
        .withColumn("tripped", exceeds_kurtosis_limit(F.col("kurtosis")))
    )
    return start(
        breakers,
        output,
        lambda batch, draft: draft.upsert("breakers", batch, key_columns),
        "update",
        every,
    )


def monitor_scorecards(
    stream: DataFrame,
    checks: QualityChecks,
    by: Sequence[str],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the five cumulative quality scores for each group in ``scorecards``.

    The state store holds digests of each group's rows and labels. Each batch's counts are added to
    the ``tallies`` table, which has one row per group, and the scores are computed from those totals.
    """
    new_digests = deduplicate_stream(
        distinct_count_digests(stream, checks, by), [*by, "tally", "digest"]
    )
    increments = row_level_counts(stream, checks, by).unionByName(
        distinct_count_increments(new_digests, by), allowMissingColumns=True
    )

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        previous_totals = [draft.read("tallies")] if "tallies" in draft else []
        totals = draft.replace(
            "tallies", sum_partial_counts([batch, *previous_totals], by)
        )
        draft.replace("scorecards", scores(totals, checks, by))

    return start(increments, output, write_batch, "update", every)
