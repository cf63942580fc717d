"""Collapse duplicate rows into counts, and expand counts back into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import nan_to_null, quoted
from rowmend.scaling.parallel import get_task_count

COPIES_PER_RUN = 1_000


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their count in ``copies``. Duplicates are aggregated map-side before the shuffle."""
    return (
        nan_to_null(df)
        .groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("copies"))
    )


def repeat_rows(df: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row ``repeat_count`` times. Large counts are split into chunks across tasks to avoid skew."""
    counted_df = df.withColumn("_times", repeat_count)
    chunk_size = f"greatest({COPIES_PER_RUN}, ceil(sqrt(_times)))"
    chunked_df = (
        counted_df.filter(f"_times > {COPIES_PER_RUN}")
        .withColumn("_start", F.expr(f"explode(sequence(0, _times - 1, {chunk_size}))"))
        .repartition(get_task_count(df.sparkSession))
        .withColumn("_times", F.expr(f"least({chunk_size}, _times - _start)"))
        .drop("_start")
    )
    low_count_df = counted_df.filter(f"_times BETWEEN 1 AND {COPIES_PER_RUN}")
    return (
        low_count_df.unionByName(chunked_df)
        .withColumn("_copy", F.expr("explode(sequence(1, _times))"))
        .drop("_times", "_copy")
    )
