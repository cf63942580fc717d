"""Streaming ingestion of class list workbooks from an upload folder."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowmend import school
from rowmend.functions.columns import local_table
from rowmend.scaling.lookup import Lookup, semi_join
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.scratch import checkpoint, checkpoint_with_metrics, stage
from rowmend.sources.bundle import Bundle, Draft
from rowmend.sources.uploads import (
    list_skipped_files,
    read_listed_uploads,
    stream_uploads,
)
from rowmend.sources.workbooks import (
    check_headers,
    rejection_reason,
    typed_rows,
    unpack_workbooks,
)
from rowmend.streaming.runner import start

OUTCOMES = ("rejected", "repeated", "loaded")
# Files that the streaming source skips need a separate listing, which runs at startup and then at most this often.
SWEEP_SECONDS = 600


def _load_files(files: DataFrame, draft: Draft) -> None:
    """Deduplicate files by school and content hash, and parse only new ones. Duplicates reuse the validation result."""
    digest = F.concat_ws(":", F.sha2("content", 256), "school_id")
    incoming = checkpoint(files.withColumn("digest", digest))
    previous_results = local_table(
        files.sparkSession, [], "digest string, first_file string, reason string"
    )
    if "contents" in draft:
        previous_results = stage(
            draft.history_of("contents", incoming.select("digest"))
        )
    new_files = (
        incoming.groupBy("digest")
        .agg(F.min("file").alias("file"))
        .join(previous_results.hint("merge"), "digest", "left_anti")
    )
    pages = checkpoint(
        check_headers(
            unpack_workbooks(semi_join(incoming, new_files, ["file"])),
            school.RECORD_COLUMNS,
        )
    )
    new_results = pages.filter("page = 0").select(
        "digest", F.col("file").alias("first_file"), rejection_reason().alias("reason")
    )

    def write_file_outcomes() -> None:
        outcome = F.expr(
            "if(reason IS NOT NULL, 'rejected', if(file = first_file, 'loaded', 'repeated'))"
        )
        with_results = Lookup(
            previous_results.unionByName(new_results), ["digest"]
        ).attach(incoming.drop("content"))
        uploads = draft.append(
            "uploads", with_results.withColumn("outcome", outcome).drop("first_file")
        )
        draft.append(
            "quarantined_files",
            uploads.filter("outcome = 'rejected'").drop("digest", "outcome"),
        )

    run_concurrently(
        files.sparkSession,
        write_file_outcomes,
        lambda: draft.remember("contents", new_results, "digest"),
        lambda: draft.append(
            "rows",
            typed_rows(pages, school.RECORD_SCHEMA, ["school_id", "workbook_id"]),
        ),
    )


def _find_new_skipped_files(bundle: Bundle, upload_dir: str) -> DataFrame | None:
    """Return the empty and hidden files not yet recorded in ``uploads``, or None if there are none."""
    listing, metrics = checkpoint_with_metrics(
        list_skipped_files(bundle.spark, upload_dir), files=F.count("*")
    )
    if metrics["files"] and "uploads" in bundle:
        unprocessed = listing.join(
            bundle.history_of("uploads", listing).hint("merge"), "file", "left_anti"
        )
        listing, metrics = checkpoint_with_metrics(unprocessed, files=F.count("*"))
    return read_listed_uploads(listing, upload_dir) if metrics["files"] else None


def watch_uploads(
    spark: SparkSession, upload_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Load each valid workbook once per school, regardless of its file name.

    Typed records are appended to ``rows`` and invalid files to ``quarantined_files``. The ``uploads`` table
    logs the outcome of every file. ``contents`` stores the validation result for each school's distinct
    files, so duplicates are detected without being parsed, even after a restart.
    """
    stream, bundle, last_sweep_time = (
        stream_uploads(spark, upload_dir),
        Bundle(spark, output),
        time.monotonic(),
    )
    if (pending_files := _find_new_skipped_files(bundle, upload_dir)) is not None:
        with bundle.change() as draft:
            _load_files(pending_files, draft)

    def load_batch(batch: DataFrame, draft: Draft) -> None:
        nonlocal last_sweep_time
        if time.monotonic() - last_sweep_time >= SWEEP_SECONDS:
            last_sweep_time, skipped_files = time.monotonic(), _find_new_skipped_files(
                draft, upload_dir
            )
            batch = batch if skipped_files is None else batch.unionByName(skipped_files)
        _load_files(batch, draft)

    return start(stream, output, load_batch, "append", every)


def uploads_by_school(bundle: Bundle) -> DataFrame:
    """Count the files processed by :func:`watch_uploads`, their outcomes and the rows loaded for each school."""
    events = local_table(bundle.spark, [], "school_id long, outcome string")
    if bundle.version:
        files = bundle.read("uploads").select(events.columns)
        rows = bundle.read("rows").select("school_id")
        events = files.unionByName(rows, allowMissingColumns=True)
    return events.groupBy("school_id").agg(
        F.count("outcome").alias("uploads"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ],
        F.count_if(F.isnull("outcome")).alias("rows_loaded"),
    )
