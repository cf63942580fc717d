import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowmend.llm import quality, queries
from rowmend.llm.additive_model import BoostingParams, fit_additive_model
from rowmend.llm.quality import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from rowmend.llm.text_features import FEATURES, text_features
from tests.support.compare import assert_rows_equal, physical_plan


@pytest.fixture(scope="module")
def labels(spark, medium):
    return spark.read.parquet(str(medium / "labels.parquet"))


@pytest.fixture(scope="module")
def model(documents, labels):
    return train_quality_model(documents, labels)


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(9).normal(size=(4_000, 5))
    targets = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    baseline, pairwise = (
        fit_additive_model(
            features[:3_000], targets[:3_000], BoostingParams(pairs=pairs)
        )
        for pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.probability(features[3_000:]) > 0.5) == targets[3_000:])
        for model in (baseline, pairwise)
    ]
    assert (
        pairwise.terms[-1].features == (1, 3)
        and accuracies[0] < 0.6
        and accuracies[1] > 0.95
    )


def test_single_feature_term_learns_interval():
    features = np.random.default_rng(10).uniform(-2, 2, (2_000, 2))
    model = fit_additive_model(
        features, (np.abs(features[:, 0]) < 1).astype(float), BoostingParams(pairs=0)
    )
    assert list(
        model.probability(np.array([[-9, 0], [-1.5, 0], [0, 0], [1.5, 0]])).round()
    ) == [0, 0, 1, 0]


def test_text_features_match_expected_values():
    null_features, empty_features, features = text_features(
        pa.array([None, "", "Go go on.\nGo go on.\n"])
    )
    assert not null_features.any() and not empty_features.any()
    expected = {
        "upper_case_share": 0.1,
        "distinct_word_share": 2 / 6,
        "doubled_word_share": 2 / 6,
        "repeated_phrase_share": 1 / 6,
    }
    expected |= {
        "words_per_line": 3,
        "repeated_line_share": 0.5,
        "finished_line_share": 1,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_predicts_held_out_labels_without_leakage(
    spark, medium, documents, labels, tmp_path
):
    report = queries.quality_scores(spark, str(medium))
    assert "Exchange" not in physical_plan(report)
    rows = report.collect()
    true_labels = {row.doc_id: row.quality for row in labels.collect()}
    assert len(rows) == documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and true_labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )

    flipped = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), rows)


def test_filters_out_long_text_with_trailing_spam(table, documents, labels, model):
    clean_text = "\n".join(
        row.text
        for row in documents.join(labels.filter("quality = 1"), "doc_id")
        .orderBy("doc_id")
        .take(30)
    )
    # The spam text is synthetic test data.
    docs = table(
        [(1, clean_text), (2, clean_text + "\nBUY!!! NOW$$$ " * 100_000)],
        "doc_id long, text string",
    )
    assert_rows_equal(filter_by_quality_score(docs, model).select("doc_id"), [(1,)])


def test_scores_edge_case_rows(table, model, cluttered, assert_clutter_kept):
    scored = score_quality(
        cluttered(
            table(
                [(None, "x"), ("", "x"), (" \n", "x"), ("é", "x")],
                "text string, score string",
            )
        ),
        model,
    )
    assert_clutter_kept(scored)
    scores = [row.score for row in scored.collect()]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_training_uses_bounded_sample_of_valid_labels(table, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda features, targets, _: sorted(targets)
    )
    docs = table(
        [*[(1, "a")] * 50, (2, None), (3, "c"), (4, "d"), (None, "e")],
        "doc_id long, text string",
    )
    train_labels = table(
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, None),
            (4, 7),
            (None, 1),
            *[(n, 0) for n in range(10, 99)],
        ],
        "doc_id long, quality int",
    )
    assert train_quality_model(docs, train_labels) == [0, 1, 1]
    assert len(train_quality_model(docs, train_labels, max_training_rows=2)) == 2


def test_scores_default_to_one_half_without_training_data(documents, labels):
    for train_docs, train_labels in (
        (documents, labels.limit(0)),
        (documents.limit(0), labels),
    ):
        assert {
            row.score
            for row in score_quality(
                documents.limit(3), train_quality_model(train_docs, train_labels)
            ).collect()
        } == {0.5}
