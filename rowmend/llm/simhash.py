"""Near-duplicate document detection with SimHash (Charikar, 2002).

A fingerprint bit is set when it is set in more than half of the text's word shingle hashes. Fingerprints within a
small Hamming distance are linked, and each connected component forms a group. Finding the groups never shuffles the
texts, and fingerprints are deduplicated before the search, regardless of how many documents share them.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowmend.functions.columns import column
from rowmend.llm.batches import iter_chunks, iter_utf8_bytes
from rowmend.llm.passthrough import Passthrough
from rowmend.llm.popcount_grid import find_near_duplicate_edges
from rowmend.scaling.components import merge_labels
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.scratch import stage
from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
PIECE_BYTES = 1 << 18


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_chunks(text, PIECE_BYTES):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*[words[start:] for start in range(shingle_words)])
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace, and only A to Z are lowercased. Every shingle, including repeats,
    contributes the XXH64 hash of its space-joined words. A text with fewer than ``shingle_words`` words is treated as
    one shingle; null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = map(
            _compute_fingerprint, iter_utf8_bytes(texts), repeat(shingle_words)
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    return simhash(text)


def _assign_groups(
    fingerprints_df: DataFrame, max_distance: int, sort_key: Column
) -> DataFrame:
    """Add each group's minimum ``sort_key`` as ``first``, and its ``group_size``. Both are null for singletons."""
    edges_df = find_near_duplicate_edges(fingerprints_df, max_distance)
    grouped_df = merge_labels(
        fingerprints_df.withColumn("group", F.col("fingerprint")), "group", edges_df
    )
    group_stats_df = grouped_df.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return Lookup(
        group_stats_df.filter("group_size > 1"), ["group"], rows_per_key="group_size"
    ).attach(grouped_df)


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (its group's smallest id) and ``group_size``.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives. Null and empty texts
    have fingerprint 0 and therefore share a group. Duplicate rows are preserved. Grouping depends only on the text,
    and ``component_id`` is null only if every id in the group is null. Other columns are ignored. Empty input gives
    empty output.
    """
    fingerprints_df = stage(
        docs.select(column(doc_id), fingerprint(column(text), shingle_words)).toDF(
            "doc_id", "fingerprint"
        )
    )
    return _assign_groups(fingerprints_df, max_distance, F.col("doc_id")).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(first, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each of the :func:`near_duplicate_groups` to the one row with the smallest id, keeping all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    join_keys = ["doc_id", "text_hash"]
    passthrough = Passthrough(
        docs,
        doc_id=column(doc_id),
        text=column(text),
        text_hash=F.xxhash64(column(text)),
    )
    fingerprints_df = stage(
        passthrough.rows.select(
            *join_keys, fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *join_keys)
    duplicates_df = _assign_groups(fingerprints_df, max_distance, sort_key).filter(
        "first IS NOT NULL"
    )
    drop_flags_df = duplicates_df.groupBy(*join_keys).agg(
        F.bool_or(sort_key != F.col("first")).alias("loses"), F.count("*").alias("rows")
    )
    duplicate_lookup = Lookup(
        drop_flags_df.filter("loses OR rows > 1"),
        join_keys,
        rows_per_key="rows",
        repeated=F.count_if(~F.col("loses")),
    )
    flagged_df = duplicate_lookup.attach(passthrough.rows.drop("text"))
    deduplicated_df = flagged_df.filter("loses IS NULL")
    if duplicate_lookup.measured["repeated"]:
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("NOT loses").dropDuplicates(join_keys)
        )
    return passthrough.restore(deduplicated_df)
