"""Count, list, flag and remove duplicate rows. Comparisons are null-safe, and strings must match exactly.

Every operator starts with an aggregation, which combines duplicates map-side before the shuffle. A window
partitioned by row content would instead send all copies of a row to one task, causing skew.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    column,
    nan_to_null,
    quoted,
    normalize_negative_zeros,
)
from rowmend.functions.keys import compact_key, fingerprint
from rowmend.functions.numbers import complement_percent, total
from rowmend.operators.labels import Vocabulary
from rowmend.scaling.copies import count_copies, repeat_rows
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.parallel import run_concurrently
from rowmend.scaling.scratch import checkpoint


def _versions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return distinct rows and their counts, with the non-``key`` columns in compact form."""
    fields = [
        column(f.name) if f.name in key else compact_key(f).alias(f.name)
        for f in df.schema
    ]
    return count_copies(df.select(*fields))


def uniqueness_summary(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicate row counts, duplicate key counts and the uniqueness score."""
    return uniqueness_of_counted(_versions(df, key), key)


def uniqueness_of_counted(counts_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute :func:`uniqueness_summary` from distinct rows and their ``copies`` counts."""
    per_key = counts_df.groupBy(*map(quoted, key)).agg(
        F.sum("copies").alias("_rows"),
        F.count("*").alias("_versions"),
        F.expr("sum(if(copies > 1, copies, 0))").alias("_duplicated"),
    )
    summary_df = per_key.agg(
        total("_rows").alias("row_count"),
        total(F.expr("_rows - _versions")).alias("surplus_rows"),
        total("_duplicated").alias("duplicated_rows"),
        total(F.expr("_rows - 1")).alias("surplus_ids"),
    )
    return summary_df.withColumn(
        "uniqueness_pct", complement_percent("surplus_rows", "row_count")
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every copy of each row that occurs more than once, with its number of ``copies``."""
    return duplicates_of_counted(count_copies(df))


def duplicates_of_counted(counts_df: DataFrame) -> DataFrame:
    """Compute :func:`duplicate_rows` from distinct rows and their ``copies`` counts."""
    return repeat_rows(counts_df.filter("copies > 1"), F.col("copies"))


def min_ids_per_group(
    df: DataFrame, row_id: str, comparisons: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each ``row_id`` and each named column list, return the smallest id among rows matching on those columns."""
    keys = {
        name: fingerprint(df, columns).alias(f"_{name}")
        for name, columns in comparisons.items()
    }
    rows = checkpoint(
        nan_to_null(df).select(column(row_id).alias("_id"), *keys.values())
    )

    def build_min_id_lookup(name: str) -> Lookup:
        groups = rows.groupBy(quoted(f"_{name}")).agg(
            F.min("_id").alias(name), F.count("*").alias("_copies")
        )
        return Lookup(
            groups.filter("_copies > 1"), [f"_{name}"], rows_per_key="_copies"
        )

    joined_df = rows
    for lookup in run_concurrently(
        df.sparkSession, *[partial(build_min_id_lookup, name) for name in keys]
    ):
        joined_df = lookup.attach(joined_df).drop("_copies")
    return joined_df.select(
        F.col("_id").alias(row_id),
        *[F.coalesce(quoted(name), "_id").alias(name) for name in keys],
    )


def find_conflicting_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with conflicting rows, along with their row count, distinct version count and differing columns."""

    def get_name_if_differing(name: str) -> Column:
        quoted_name = quoted(name)
        return F.when(
            F.expr(
                f"min({quoted_name}) <> max({quoted_name}) OR count({quoted_name}) NOT IN (0, count(*))"
            ),
            name,
        )

    differing_cols = [
        get_name_if_differing(name) for name in df.columns if name not in key
    ]
    return (
        _versions(df, key)
        .groupBy(*map(quoted, key))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .filter("version_count > 1")
    )


def deduplicate_with_counts(
    df: DataFrame, row_id: str | None, count_col: str = "copies"
) -> DataFrame:
    """Deduplicate on all columns except an optional surrogate ``row_id``, keeping the smallest id and a row count."""
    content_cols = [quoted(name) for name in df.columns if name != row_id]
    min_id_aggs = [F.min(quoted(row_id)).alias(row_id)] if row_id else []
    deduplicated_df = (
        nan_to_null(df)
        .groupBy(*content_cols)
        .agg(*min_id_aggs, F.count("*").alias(count_col))
    )
    return deduplicated_df.select(*map(quoted, df.columns), count_col)


def flag_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for rows that match another row on ``columns``. False positives are possible.

    NaN is converted to null. Only a 64-bit hash of each row is shuffled.
    """
    hashed_df = nan_to_null(df).withColumn(
        "_hash", F.xxhash64(F.lit(0), *map(quoted, columns))
    )
    duplicate_hashes = Lookup(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash"),
        ["_hash"],
    )
    return duplicate_hashes.mark(hashed_df, flag_col).drop("_hash")


def deduplicate_flagged(
    df: DataFrame, flag_col: str, row_id: str | None, count_col: str = "copies"
) -> DataFrame:
    """Apply :func:`deduplicate_with_counts`, shuffling only flagged rows. Every duplicate must have ``flag_col`` set."""
    unique_df = normalize_negative_zeros(
        nan_to_null(df.filter(~column(flag_col)))
    ).withColumn(count_col, F.lit(1))
    return deduplicate_with_counts(
        df.filter(column(flag_col)), row_id, count_col
    ).unionByName(unique_df)


def drop_duplicates(df: DataFrame, row_id: str | None = None) -> DataFrame:
    """Remove duplicate rows. A surrogate ``row_id`` is excluded from the comparison, and the smallest id is kept."""
    return deduplicate_with_counts(df, row_id, "_copies").drop("_copies")


def _merge_label_variants(
    counts_df: DataFrame, label_col: str, vocabulary: Vocabulary
) -> DataFrame:
    content_cols = [quoted(name) for name in counts_df.columns if name != "copies"]
    grouped = vocabulary.canonicalize(counts_df, label_col).groupBy(*content_cols)
    return grouped.agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("raw_variants")
    )


def hidden_duplicates(
    df: DataFrame, label_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return rows that occur with multiple spellings of the same label, with ``row_count`` and ``raw_variants``."""
    return _merge_label_variants(count_copies(df), label_col, vocabulary).filter(
        "raw_variants > 1"
    )


def dedup_audit(df: DataFrame, label_col: str, vocabulary: Vocabulary) -> DataFrame:
    """Return a single-row summary of the rows deduplication drops, split into exact duplicates and label variants."""
    return _merge_label_variants(_versions(df, [label_col]), label_col, vocabulary).agg(
        total("row_count").alias("rows_before"),
        F.count("*").alias("rows_after"),
        total(F.expr("row_count - 1")).alias("dropped"),
        total(F.expr("row_count - raw_variants")).alias("dropped_exact"),
        total(F.expr("raw_variants - 1")).alias("dropped_hidden"),
    )
