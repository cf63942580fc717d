import math
import statistics
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowmend.llm import queries
from rowmend.llm.hypergeometric import communication_matrix, hypergeometric
from rowmend.llm.sharding import shuffle_into_shards, write_shards
from tests.support.compare import assert_rows_equal


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def draws(spark, num_samples, *distribution_params):
    sample_col = hypergeometric(
        *[F.lit(param).cast("long") for param in distribution_params], F.col("id")
    )
    return [row[0] for row in spark.range(num_samples).select(sample_col).collect()]


@pytest.mark.parametrize(
    "marked, population, taken",
    [(7, 20, 12), (18, 20, 15), (0, 5, 3), (5, 5, 5), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, marked, population, taken):
    observed = Counter(draws(spark, 20_000, marked, population, taken))
    for outcome in range(taken + 1):
        expected = (
            20_000
            * math.comb(marked, outcome)
            * math.comb(population - marked, taken - outcome)
            / math.comb(population, taken)
        )
        assert abs(observed[outcome] - expected) <= 4.5 * math.sqrt(expected)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    values = draws(spark, 400, 10**10, 4 * 10**10, 10**5)
    stddev = math.sqrt(10**5 * 0.25 * 0.75)
    assert (
        abs(statistics.mean(values) - 25_000) < 4 * stddev / 20
        and 0.85 < statistics.stdev(values) / stddev < 1.15
    )


def test_communication_matrix_has_exact_marginals_and_random_shuffle_variance(table):
    sizes = {partition * 3: 500 + 7 * partition for partition in range(100)}
    rows = communication_matrix(
        table(sizes.items(), "partition int, rows long"), 300, shards=11, seed=1
    ).collect()
    matrix = np.diff([row.owed[:12] for row in sorted(rows)])
    total = sum(sizes.values())
    assert matrix.min() >= 0 and list(matrix.sum(axis=1)) == list(sizes.values())
    assert list(matrix.sum(axis=0)) == [
        total // 11 + (shard < total % 11) for shard in range(11)
    ]
    expected = np.outer(matrix.sum(axis=1), matrix.sum(axis=0)) / total
    degrees_of_freedom = 99 * 10
    assert abs(
        ((matrix - expected) ** 2 / expected).sum() - degrees_of_freedom
    ) < 4 * math.sqrt(2 * degrees_of_freedom)


def test_shuffles_sorted_input_deterministically_per_seed(spark, either_join):
    sorted_df = spark.range(6_007, numPartitions=5)
    rows = sorted(shuffle_into_shards(sorted_df, 7).collect())
    assert [row.id for row in rows] == list(range(6_007))
    assert_shards_balanced_and_contiguous(rows, 7)
    ids, shards, slots = np.array(rows).T
    pairs = [
        (ids, shards),
        (ids, slots),
        (shards[1:], shards[:-1]),
        (slots[1:], slots[:-1]),
    ]
    assert all(abs(np.corrcoef(*pair)[0, 1]) < 0.05 for pair in pairs)
    assert (
        rows
        == sorted(shuffle_into_shards(sorted_df, 7).collect())
        != sorted(shuffle_into_shards(sorted_df, 7, seed=1).collect())
    )


@pytest.mark.parametrize("rows, shards", [(0, 3), (2, 5), (30, 1), (64, 8)])
def test_duplicate_and_null_rows_are_sharded_evenly(table, rows, shards):
    sharded_rows = shuffle_into_shards(
        table([(None, None)] * rows, "doc_id long, text string"), shards
    ).collect()
    assert len(sharded_rows) == rows
    assert_shards_balanced_and_contiguous(sharded_rows, shards)


def test_write_shards_preserves_all_columns(
    spark, table, cluttered, assert_clutter_kept, tmp_path
):
    docs_df = cluttered(
        table(
            [("x" * 2_000_000, "old"), ("", "old"), ("y", "old")],
            "text string, shard string",
        )
    )
    sharded_df = shuffle_into_shards(docs_df, 2)
    write_shards(sharded_df, str(tmp_path / "shards"))
    saved_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_clutter_kept(saved_df)
    assert_rows_equal(
        saved_df.select("text", "shard", "slot"),
        sharded_df.select("text", "shard", "slot"),
    )


def test_report_assigns_every_document_to_a_shard(spark, medium, documents):
    rows = queries.shuffled_shards(spark, str(medium)).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 16, zlib.crc32(doc.text.encode()), "rows")
        for doc in documents.collect()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
