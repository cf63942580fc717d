import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from rowmend.llm import queries
from rowmend.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    compute_source_targets,
)
from tests.support.compare import assert_rows_equal

MIX = MixConfig(cyclic_weights([5, 2, 1]))
SCHEMA = "doc_id long, source string, text string"


def compute_reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: (sum(sizes.values()) - sum(capped.values()))
            * weight
            / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3.0 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_redistributes_excess_until_no_source_exceeds_cap(table, either_join):
    sizes = {"B": 10, "a": 70, "é": 900, "\uffff": 0, "😀": 110, None: 200}
    expected = {
        "B": 30.0,
        "a": 210.0,
        "é": 360.0,
        "\uffff": 0.0,
        "😀": 330.0,
        None: 360.0,
    }
    assert compute_reference_targets(sizes) == expected
    assert_rows_equal(
        compute_source_targets(
            table(sizes.items(), "source string, size long"), MIX
        ).select("source", "target"),
        expected.items(),
    )


def test_caps_rates_at_max_repeats_when_budget_is_unreachable(table):
    source_sizes = table(
        [("a", 10), (None, 20), ("unwanted", 500)], "source string, size long"
    )
    config = MixConfig(named_weights({"a": 1, None: 3}), max_repeats=2)
    assert_rows_equal(
        compute_source_targets(source_sizes, config).select("source", "rate"),
        [("a", 2.0), (None, 2.0), ("unwanted", 0.0)],
    )


def test_mix_matches_weights_regardless_of_partitioning(spark, either_join):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "IF(id % 5 = 0, 'rare', 'common') AS source",
        "'two words' AS text",
    )
    config = MixConfig(named_weights({"rare": 1, "common": 1}))
    copies = Counter(row.doc_id for row in mix_sources(docs, config).collect())
    rare, common = (
        [copies[doc_id] for doc_id in range(30_000) if (doc_id % 5 == 0) == is_rare]
        for is_rare in (True, False)
    )
    assert set(rare) == {2, 3} and set(common) == {0, 1}
    assert sum(rare) == pytest.approx(15_000, rel=0.02) and sum(
        common
    ) == pytest.approx(15_000, rel=0.02)
    assert copies == Counter(
        {
            row.doc_id: row.copies
            for row in plan_mix(docs.repartition(7), config).collect()
        }
    )


def test_plan_mix_handles_edge_case_rows(table):
    rows = [
        (1, "a", None),
        (2, "a", " \t"),
        (None, None, "a\x0bb\xa0c"),
        *[(4, "b", "w " * 200_000)] * 2,
    ]
    planned = plan_mix(table(rows, SCHEMA), MIX).select(
        "doc_id", "size", "source_size", "target", "copies"
    )
    assert_rows_equal(
        planned,
        [
            (1, 0, 0, 0.0, 0),
            (2, 0, 0, 0.0, 0),
            (None, 2, 2, 6.0, 3),
            *[(4, 200_000, 400_000, 399_996.0, 1)] * 2,
        ],
    )


def test_handles_empty_input_and_column_name_collisions(
    table, cluttered, assert_clutter_kept
):
    docs = cluttered(table([(1, "a", "x", 9)], SCHEMA + ", size int"))
    assert_rows_equal(mix_sources(docs, MIX), docs)
    planned = plan_mix(docs, MIX, size=F.col("size"))
    assert_clutter_kept(planned)
    assert (
        planned.first().source_size == 9
        and mix_sources(docs.limit(0), MIX).count() == 0
    )


def test_report_totals_are_within_tolerance_of_targets(spark, medium, documents):
    sizes, by_source = Counter(), defaultdict(list)
    for doc in documents.collect():
        sizes[doc.source] += len(doc.text.encode().split())
    for row in queries.source_mix(spark, str(medium)).collect():
        by_source[row.source].append(row)
    for source, target in compute_reference_targets(sizes).items():
        rows, fraction = by_source[source], target / sizes[source] % 1
        assert all(
            row.source_size == sizes[source]
            and math.isclose(row.target, target)
            and row.taken <= 3 * row.size
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 4 * math.sqrt(
            fraction * (1 - fraction) * sum(row.size**2 for row in rows)
        )
