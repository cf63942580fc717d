"""Versioned sets of named Parquet tables, committed atomically. Every job writes its output as a bundle.

Tables are written to new directories, then committed by adding a small, numbered JSON manifest
that lists those directories. Readers use the highest-numbered manifest. As a result, changes are
atomic, a failed job leaves the previous version readable, and a rerun replaces its output without
deleting anything::

    <location>/_versions/2.json
    <location>/clean_data/v2-3fa4c1d8/part-00000-....parquet
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmend.functions.columns import local_table, quoted, union_by_name
from rowmend.scaling.buckets import (
    get_bucket_count,
    filter_by_keys,
    read_bucketed,
    write_bucketed,
)
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.scratch import stage
from rowmend.sources.files import Folder

MAX_UPSERT_PARTS = 16
HEAVY_KEY_ROWS = 100_000

TableSource = DataFrame | Callable[[], DataFrame]


def _find_latest_version(versions_dir: Folder) -> int:
    """Find the latest version by binary search. Versions are consecutive from 1, so no directory listing is needed."""
    latest, step = 0, 1
    while versions_dir.holds(f"{latest + step}.json"):
        latest, step = latest + step, step * 2
    while step := step // 2:
        latest += step if versions_dir.holds(f"{latest + step}.json") else 0
    return latest


def _get_latest_records(
    upsert_dfs: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Return each key's row from the most recent upsert that contains it."""
    if len(upsert_dfs) == 1:
        return upsert_dfs[0]
    combined_df = union_by_name(
        df.withColumn("_part", F.lit(i)) for i, df in enumerate(upsert_dfs)
    )
    row = F.struct(*map(quoted, upsert_dfs[0].columns))
    return (
        combined_df.groupBy(*map(quoted, key))
        .agg(F.max_by(row, "_part").alias("_row"))
        .select("_row.*")
    )


class Bundle:
    """The latest committed version of the tables at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._versions = Folder(spark, f"{self.location}/_versions")
        self.version = _find_latest_version(self._versions)
        manifest = (
            json.loads(self._versions.read_text(f"{self.version}.json"))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def in_session(self, spark: SparkSession) -> "Bundle":
        """Return a copy of this version that reads with another session's config."""
        bundle = copy.copy(self)
        bundle.spark = spark
        return bundle

    def _table(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(
                f"no table named {name} has been published at {self.location}"
            )
        return self._tables[name]

    def paths(self, name: str) -> list[str]:
        """Return the Parquet directories that make up a table, oldest first."""
        return [f"{self.location}/{part}" for part in self._table(name)["parts"]]

    @property
    def file_folder(self) -> str | None:
        """The directory of this version's files, such as exported workbooks, or None if it has none."""
        return (
            f"{self.location}/{self.notes['files']}" if "files" in self.notes else None
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _scan(self, name: str, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return local_table(self.spark, [], self._schema(name))
        return self.spark.read.schema(self._schema(name)).parquet(
            *[f"{self.location}/{part}" for part in parts]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its saved schema, merging in any upserts."""
        metadata = self._table(name)
        num_base_parts = (
            metadata.get("base_parts", 1)
            if "key" in metadata
            else len(metadata["parts"])
        )
        base_parts = metadata["parts"][:num_base_parts]
        upsert_parts = metadata["parts"][num_base_parts:]
        if not upsert_parts:
            return self._scan(name, base_parts)
        upsert_keys_df = self._scan(name, upsert_parts).select(
            *map(quoted, metadata["key"])
        )
        latest_df = _get_latest_records(
            [self._scan(name, [part]) for part in upsert_parts], metadata["key"]
        )
        return self._filtered(name, base_parts, upsert_keys_df, keep=False).unionByName(
            latest_df
        )

    def history_of(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return all stored rows for the given keys, including rows superseded by upserts.

        ``keys_df`` must contain only the key columns. A table bucketed by that key is not shuffled.
        """
        return self._filtered(name, self._table(name)["parts"], keys_df, keep=True)

    def _filtered(
        self, name: str, parts: Sequence[str], keys_df: DataFrame, keep: bool
    ) -> DataFrame:
        """Semi-join (``keep``) or anti-join on keys: broadcast if few, otherwise per bucket for bucketed parts."""
        metadata = self._tables[name]
        lookup = Lookup(
            keys_df.distinct().withColumn("_listed", F.lit(True)), keys_df.columns
        )
        bucket_counts = (
            metadata["buckets"]
            if not lookup.is_small and keys_df.columns == [metadata.get("bucket_by")]
            else {}
        )
        unbucketed_parts = [part for part in parts if part not in bucket_counts]
        filtered_dfs = []
        if unbucketed_parts or not parts:
            filtered_dfs.append(
                lookup.attach(self._scan(name, unbucketed_parts))
                .filter(F.isnotnull("_listed") == keep)
                .drop("_listed")
            )
        for part in (part for part in parts if part in bucket_counts):
            part_df = read_bucketed(
                self.spark,
                f"{self.location}/{part}",
                self._schema(name),
                *keys_df.columns,
                bucket_counts[part],
            )
            filtered_dfs.append(
                filter_by_keys(
                    part_df, lookup.table.drop("_listed"), bucket_counts[part], keep
                )
            )
        return union_by_name(filtered_dfs)

    @contextmanager
    def change(self, from_scratch: bool = False) -> Iterator["Draft"]:
        """Yield a draft of the next version, and commit it if the block exits without an error."""
        draft = Draft(self, from_scratch)
        yield draft
        manifest_json = json.dumps({"tables": draft._tables, "notes": draft.notes})
        self._versions.publish_text(f"{draft.version}.json", manifest_json)
        self.version, self._tables, self.notes = (
            draft.version,
            draft._tables,
            draft.notes,
        )

    def save(self, tables: Mapping[str, TableSource]) -> "Bundle":
        """Commit a new version that contains only these tables."""
        with self.change(from_scratch=True) as draft:
            draft.replace_all(tables)
        return self


class Draft(Bundle):
    """An uncommitted version. It reads its own writes, which are not yet visible to other readers."""

    def __init__(self, bundle: Bundle, from_scratch: bool):
        self.spark = bundle.spark
        self.location = bundle.location
        self.version = bundle.version + 1
        self._tables, self.notes = (
            ({}, {}) if from_scratch else copy.deepcopy((bundle._tables, bundle.notes))
        )

    def _new_part(self, name: str) -> str:
        return f"{name}/v{self.version}-{uuid.uuid4().hex[:8]}"

    def _add(self, name: str, schema: StructType, parts: list[str]) -> None:
        metadata = self._tables.setdefault(
            name, {"schema": schema.jsonValue(), "parts": []}
        )
        if (
            StructType.fromJson(metadata["schema"]).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"rows of type {schema.simpleString()} don't fit the saved table {name}"
            )
        metadata["parts"] += parts

    def new_file_folder(self) -> str:
        """Return a new directory path for output files and set it as this version's :attr:`file_folder`."""
        self.notes["files"] = self._new_part("files")
        return self.file_folder

    def append(
        self, name: str, df: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table and return just those rows as saved. ``bucket_by`` must have no skewed keys."""
        part = self._new_part(name)
        num_buckets = get_bucket_count(self.spark)
        if bucket_by:
            write_bucketed(df, f"{self.location}/{part}", bucket_by, num_buckets)
        else:
            df.write.parquet(f"{self.location}/{part}")
        self._add(name, df.schema, [part])
        if bucket_by:
            metadata = self._tables[name]
            metadata.update(
                bucket_by=bucket_by,
                buckets=metadata.get("buckets", {}) | {part: num_buckets},
            )
        return self._scan(name, [part])

    def remember(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append rows with new keys to a table used for :meth:`history_of` lookups, and return them as saved.

        When the table reaches ``MAX_UPSERT_PARTS`` parts, the existing rows are first compacted into one.
        """
        if name in self and len(self.paths(name)) >= MAX_UPSERT_PARTS:
            existing_df = self.read(name)
            del self._tables[name]
            self.append(name, existing_df, key)
        return self.append(name, df, key)

    def replace_bucketed(self, name: str, df: DataFrame, key: str) -> None:
        """Overwrite a table with ``df``, bucketed by ``key``. Rows with skewed keys go to an unbucketed part."""
        staged_df = stage(df)
        self._tables.pop(name, None)
        key_counts_df = staged_df.groupBy(quoted(key)).agg(F.count("*").alias("_rows"))
        skewed_keys = Lookup(
            key_counts_df.filter(f"_rows > {HEAVY_KEY_ROWS}"),
            [key],
            rows_per_key="_rows",
        )
        if skewed_keys.measured["bytes"]:
            self.append(
                name,
                skewed_keys.attach(staged_df).filter("_rows IS NOT NULL").drop("_rows"),
            )
            staged_df = (
                skewed_keys.attach(staged_df).filter("_rows IS NULL").drop("_rows")
            )
        self.append(name, staged_df, key)
        self._tables[name]["base_parts"] = len(self.paths(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return it as saved."""
        self._tables.pop(name, None)
        return self.append(name, df)

    def replace_all(self, tables: Mapping[str, TableSource]) -> None:
        """Overwrite several tables concurrently. A table given as a callable is built just before it is written."""

        def write_table(name: str, source: TableSource) -> None:
            self.replace(name, source if isinstance(source, DataFrame) else source())

        run_concurrently(
            self.spark,
            *[partial(write_table, name, source) for name, source in tables.items()],
        )

    def append_split(
        self, df: DataFrame, table_name: Column, names: Sequence[str]
    ) -> None:
        """In a single pass, append each row to the table in ``names`` that its ``table_name`` value selects."""
        part = self._new_part("-".join(names))
        df.withColumn("table", table_name).write.partitionBy("table").parquet(
            f"{self.location}/{part}"
        )
        output_dir = Folder(self.spark, f"{self.location}/{part}")
        for name in names:
            self._add(
                name,
                df.schema,
                [f"{part}/table={name}"] if output_dir.holds(f"table={name}") else [],
            )

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df``, which must be unique by ``key``. Each row replaces all existing rows with that key.

        Only the new rows are written. The table is compacted every ``MAX_UPSERT_PARTS`` upserts
        to keep reads cheap.
        """
        bucket_by = self._tables.get(name, {}).get("bucket_by")
        self.append(name, df, bucket_by)
        self._tables[name]["key"] = list(key)
        if len(self.paths(name)) <= MAX_UPSERT_PARTS:
            return
        if bucket_by:
            self.replace_bucketed(name, self.read(name), bucket_by)
        else:
            self.replace(name, self.read(name))
