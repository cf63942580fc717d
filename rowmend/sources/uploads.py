"""Read and write directories of uploaded workbook files.

The school and workbook IDs are parsed from file names like ``school<id>_workbook<id>.xlsx``. Any
other file gets a null school ID and a workbook ID hashed from its path relative to the directory.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.scaling.shipping import register_pickle_by_value
from rowmend.session import with_defaults
from rowmend.sources.files import FILE_STREAM_OPTIONS, Folder

register_pickle_by_value(__name__)

_UPLOAD_NAME_PATTERN = r"(?:\A|/)school(-?[0-9]+)_workbook(-?[0-9]+)\.xlsx\z"
# Paths that Spark's file sources treat as hidden or in progress, and Hadoop's own metadata files.
_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)(\.|_[^/=]*(/|\Z))|\._COPYING_(/|\Z)")
_METADATA_FILE_PATTERN = re.compile(r"(\A|/)(_SUCCESS|\.[^/]*\.crc)\Z")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, for use inside Python tasks."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _write_batches(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(location)
    for batch in batches:
        paths = [f"{root}/{name}" for name in batch["file"].to_pylist()]
        for directory in set(map(posixpath.dirname, paths)):
            filesystem.create_dir(directory)
        for path, content in zip(paths, batch["content"]):
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_py() or b"")
        yield batch.select(["file"])


def write_files(files_df: DataFrame, directory: str) -> None:
    """Write each row's ``content`` to its ``file`` under ``directory``, from the executors.

    Null content produces an empty file. Task retries are idempotent: they write the same bytes to the same paths.
    """
    output_dir = Folder(files_df.sparkSession, directory)
    output_dir.create()
    written_df = files_df.select("file", "content").mapInArrow(
        partial(_write_batches, output_dir.location), "file string"
    )
    written_df.write.format("noop").mode("append").save()


def write_uploads(
    workbooks_df: DataFrame, directory: str, subdirectory: Column
) -> None:
    """Write a DataFrame of uploads as files named by school ID and workbook ID."""
    path = F.format_string(
        "%s/school%d_workbook%d.xlsx", subdirectory, "school_id", "workbook_id"
    )
    write_files(workbooks_df.withColumn("file", path), directory)


def _parse_upload_ids(files_df: DataFrame) -> DataFrame:
    school_id, parsed_id = (
        F.regexp_extract("file", _UPLOAD_NAME_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    workbook_id = F.coalesce(parsed_id, F.xxhash64("file"))
    return files_df.select(
        workbook_id.alias("workbook_id"),
        school_id.alias("school_id"),
        "file",
        "content",
    )


def _scan_uploads(spark: SparkSession, reader, directory: str) -> DataFrame:
    location = Folder(spark, directory).location
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**FILE_STREAM_OPTIONS)
        .load(location)
    )
    return _parse_upload_ids(
        files_df.withColumn("file", F.substr("path", F.lit(len(location) + 2)))
    )


def _is_skipped_by_spark(path: str, size: int) -> bool:
    return bool(
        size == 0 or _HIDDEN_PATH_PATTERN.search(path)
    ) and not _METADATA_FILE_PATTERN.search(path)


def _expand_folders(
    location: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each directory into the files in it that Spark skips and, unless ``recursive``, its subdirectories."""
    filesystem, root = _resolve_filesystem(location)
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for directory in batch["file"].filter(pc.invert(batch["is_file"])).to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{directory}", recursive=recursive)
            )
            rows = [
                {"file": path, "is_file": entry.is_file}
                for path, entry in (
                    (entry.path[len(root) :].lstrip("/"), entry) for entry in entries
                )
                if (
                    _is_skipped_by_spark(path, entry.size)
                    if entry.is_file
                    else not recursive
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def list_skipped_files(spark: SparkSession, directory: str) -> DataFrame:
    """List each ``file`` that Spark's file sources silently skip: empty files and hidden names like ``_7b.xlsx``."""
    expand_dirs = partial(_expand_folders, Folder(spark, directory).location)
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file", "false AS is_file"
    )
    return (
        root_df.mapInArrow(partial(expand_dirs, False), root_df.schema)
        .repartition(spark.sparkContext.defaultParallelism, "file")
        .mapInArrow(partial(expand_dirs, True), root_df.schema)
        .select("file")
    )


def _read_batches(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(location)
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        # An in-progress upload may have been renamed since it was listed.
        with suppress(FileNotFoundError), filesystem.open_input_stream(
            f"{root}/{name}", compression=None
        ) as stream:
            yield pa.record_batch({"file": [name], "content": [stream.read()]})


def read_listed_uploads(paths_df: DataFrame, directory: str) -> DataFrame:
    """Read the uploads listed in the ``file`` column, with the same schema as :func:`read_uploads`."""
    read_files = partial(
        _read_batches, Folder(paths_df.sparkSession, directory).location
    )
    return _parse_upload_ids(
        paths_df.mapInArrow(read_files, "file string, content binary")
    )


def read_uploads(spark: SparkSession, directory: str) -> DataFrame:
    """Read all uploads, even those Spark skips, as ``workbook_id``, ``school_id``, ``file`` and ``content``."""
    return _scan_uploads(spark, spark.read, directory).unionByName(
        read_listed_uploads(list_skipped_files(spark, directory), directory)
    )


def stream_uploads(spark: SparkSession, directory: str) -> DataFrame:
    """Stream non-empty, non-hidden files as they arrive. See :func:`list_skipped_files` for the others."""
    parallelism = spark.sparkContext.defaultParallelism
    # Spark would otherwise start a task per file just to look up each batch's file sizes.
    spark = with_defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)},
    )
    return _scan_uploads(spark, spark.readStream, directory)
