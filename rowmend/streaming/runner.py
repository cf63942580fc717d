"""Shared streaming utilities: the submissions source, stateful deduplication and an exactly-once sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowmend import school
from rowmend.functions.columns import quoted
from rowmend.session import ROCKSDB_STATE_STORE_CONF, with_defaults
from rowmend.sources.bundle import Bundle, Draft
from rowmend.sources.files import FILE_STREAM_OPTIONS


def stream_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream submissions from Parquet files that arrive in ``input_dir`` or its subdirectories."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = with_defaults(spark, ROCKSDB_STATE_STORE_CONF).readStream.schema(
        school.FEED_SCHEMA
    )
    return reader.options(**FILE_STREAM_OPTIONS, **rate_limit).parquet(input_dir)


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task, whereas an aggregation
    combines them map-side first. A key is new if all of its occurrences have the same batch timestamp.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    seen_keys = timestamped.groupBy(*map(quoted, key_columns)).agg(
        F.expr("min(_batch_time) = max(_batch_time)").alias("_is_new")
    )
    return seen_keys.filter("_is_new").drop("_is_new")


def start(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, Draft], None],
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that commits each batch as one version of the bundle at ``output``, resuming from its checkpoint.

    The batch ID is committed with the tables, so a batch that Spark replays after a failure is not
    written twice. ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query
    processes all available input and stops.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        bundle = Bundle(batch.sparkSession, output)
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if bundle.notes.get("query_id", query_id) != query_id:
            raise RuntimeError(
                f"the tables at {output} were written from another checkpoint"
            )
        if batch_id <= bundle.notes.get("batch_id", -1):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()
            return
        with bundle.change() as draft:
            write_batch(batch, draft)
            draft.notes.update(query_id=query_id, batch_id=batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_batch).start()
