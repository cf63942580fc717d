"""Replay historical data into a streaming job's input directory, in arrival order.

Use this to backfill a new streaming job or to test one before it goes live. The history is
written to scratch storage once. Each step of the returned iterator then atomically moves the next
batch into the input directory.
"""

from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import quoted
from rowmend.scaling.scratch import new_scratch_path
from rowmend.sources.files import Folder
from rowmend.sources.uploads import write_uploads

NUM_DELIVERIES = 3


def day_range_filters(df: DataFrame, time_column: str, periods: int) -> list[Column]:
    """Return filters for ``periods`` equal date ranges. They compare the raw column to allow predicate pushdown."""
    timestamp = F.col(quoted(time_column))
    min_date, max_date = df.agg(
        F.to_date(F.min(timestamp)), F.to_date(F.max(timestamp))
    ).first()
    if min_date is None:
        return [F.lit(True)]
    days = [
        min_date + timedelta(((max_date - min_date).days + 1) * period // periods)
        for period in range(periods + 1)
    ]
    boundaries = [
        F.lit(day.isoformat()).cast(df.schema[time_column].dataType) for day in days
    ]
    return [
        (timestamp >= start) & (timestamp < end) for start, end in pairwise(boundaries)
    ]


def period_number(df: DataFrame, time_column: str, periods: int) -> Column:
    """Split the time range into ``periods`` equal intervals and return each row's zero-based interval index."""
    seconds = F.expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ'0001-01-01', CAST({quoted(time_column)} AS TIMESTAMP_NTZ))"
    )
    start, end = df.agg(F.min(seconds), F.max(seconds)).first()
    if start is None:
        return F.lit(0)
    return F.coalesce(
        F.floor((seconds - start) * periods / (end - start + 1)).cast("int"), F.lit(0)
    )


def _deliver_batches(
    staging_dir: Folder, input_dir: Folder, num_batches: int
) -> Iterator[int]:
    input_dir.create()
    for batch_id in range(num_batches):
        if staging_dir.holds(f"delivery={batch_id}"):
            input_dir.move_in(
                f"{staging_dir.location}/delivery={batch_id}", f"delivery{batch_id}"
            )
        yield batch_id


def replay_records(
    df: DataFrame, time_column: str, input_dir: str, num_batches: int = NUM_DELIVERIES
) -> Iterator[int]:
    """Replay a DataFrame as batches of Parquet files."""
    spark = df.sparkSession
    staging_dir = Folder(spark, new_scratch_path(spark, "replay"))
    batched_df = df.withColumn("delivery", period_number(df, time_column, num_batches))
    batched_df.write.partitionBy("delivery").parquet(staging_dir.location)
    if not staging_dir.holds("delivery=0"):
        # Write a batch even for empty input, so that the job still publishes its tables.
        df.write.parquet(f"{staging_dir.location}/delivery=0")
    return _deliver_batches(staging_dir, Folder(spark, input_dir), num_batches)


def replay_uploads(
    workbooks_df: DataFrame, input_dir: str, num_batches: int = NUM_DELIVERIES
) -> Iterator[int]:
    """Replay a DataFrame of uploaded workbooks as batches of xlsx files."""
    spark = workbooks_df.sparkSession
    staging_dir = new_scratch_path(spark, "replay")
    batch_id = period_number(workbooks_df, "uploaded_at", num_batches)
    write_uploads(workbooks_df, staging_dir, F.format_string("delivery=%d", batch_id))
    return _deliver_batches(
        Folder(spark, staging_dir), Folder(spark, input_dir), num_batches
    )
