from collections import Counter

import pytest

import corpus_pipeline
from rowmend.llm.simhash import near_duplicate_groups
from rowmend.scaling.scratch import stage
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def results(spark, medium, documents):
    dfs = [documents]
    for _, apply_stage in corpus_pipeline.STAGES:
        dfs.append(stage(apply_stage(spark, dfs[-1], str(medium))))
    return dfs


def test_each_stage_produces_expected_output(spark, medium, results):
    assert all(df.schema == results[0].schema for df in results[:-1])
    raw, filtered, cleaned, deduplicated, mixed, encoded = (
        df.collect() for df in results
    )

    labels = {
        row.doc_id: row.quality
        for row in spark.read.parquet(str(medium / "labels.parquet")).collect()
    }
    before, after = (
        Counter(labels.get(doc.doc_id) for doc in docs) for docs in (raw, filtered)
    )
    assert (
        set(filtered) < set(raw)
        and after[1] >= 0.98 * before[1]
        and after[0] <= 0.1 * before[0]
    )

    assert len(cleaned) == len(filtered) and all(
        doc.n_chars == len(doc.text) for doc in cleaned
    )
    assert sum(doc.n_chars for doc in cleaned) < sum(doc.n_chars for doc in filtered)

    assert_rows_equal(
        results[3].select("doc_id"),
        near_duplicate_groups(results[2]).select("component_id").distinct(),
    )
    assert set(mixed) < set(deduplicated) < set(cleaned) and set(
        Counter(mixed).values()
    ) == {1, 2, 3}

    assert_rows_equal(
        results[5].select("doc_id", "decoded_sha256"),
        results[4].selectExpr("doc_id", "sha2(text, 256)"),
    )
    assert all(len(row.token_ids) == 4 * row.n_tokens for row in encoded)


def test_full_run_matches_stage_by_stage_output(spark, medium, results):
    assert_rows_equal(corpus_pipeline.run(spark, str(medium)), results[-1])


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small, table, cluttered, assert_clutter_kept, name, apply_stage
):
    sample = spark.read.parquet(str(small / "documents.parquet"))
    edge_cases = table(
        [
            (None,) * 5,
            (-1, "", None, None, 0),
            (-2, "many words. " * 200_000, "en", None, None),
        ]
        * 2,
        sample.schema,
    )
    docs = cluttered(
        sample.union(sample)
        .union(edge_cases)
        .selectExpr("*", "0 AS score", "0 AS n_removed", "0 AS size", "0 AS decoded")
    )
    result = apply_stage(spark, docs, str(small))
    if name == "bpe_encoding":
        assert len(result.collect()) == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert_clutter_kept(result)
    assert apply_stage(spark, docs.limit(0), str(small)).collect() == []
