"""Document quality scoring with a model trained on a small labelled sample.

The model uses only features of the text. It consists of a few kilobytes of lookup tables serialized with each task,
so scoring a corpus takes a single pass with no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import column
from rowmend.llm.additive_model import AdditiveModel, BoostingParams, fit_additive_model
from rowmend.llm.text_features import FEATURES, text_features
from rowmend.scaling.lookup import Lookup

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3


def _extract_features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        feature_matrix = text_features(texts)
        return pa.ListArray.from_arrays(
            np.arange(0, feature_matrix.size + 1, len(FEATURES), np.int32),
            feature_matrix.ravel(),
        )

    return features(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model to predict ``label`` (1 for good, 0 for bad) on at most ``max_training_rows`` labelled documents.

    Documents are sampled by id hash before any text is read. The row limit also caps how much data is broadcast and
    collected. Labels that are null, are neither 0 nor 1, or match no document are ignored. Duplicate rows count once,
    and a document with conflicting labels counts once per label. With no labels, the model scores everything 0.5.
    """
    texts_df = docs.select(column(doc_id), column(text)).toDF("doc_id", "text")
    valid_labels_df = (
        labels.select(column(doc_id), column(label).cast("double"))
        .toDF("doc_id", "label")
        .filter("label IN (0, 1)")
    )
    matched_df = (
        Lookup(valid_labels_df.distinct(), ["doc_id"])
        .attach(texts_df.select("doc_id"))
        .dropna()
        .distinct()
    )
    sample_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(
        max_training_rows
    )
    labelled_df = texts_df.join(F.broadcast(sample_df), "doc_id")
    features_df = labelled_df.select(
        "doc_id", "label", _extract_features(F.col("text")).alias("values")
    )
    # An id can have multiple texts, so reapply the limit after the join.
    training_data = (
        features_df.distinct()
        .orderBy(F.xxhash64("doc_id", "label", "values"))
        .limit(max_training_rows)
        .toArrow()
    )
    feature_matrix = (
        pc.list_flatten(training_data["values"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, training_data["label"].to_numpy(), boosting_params
    )


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the predicted probability that the full text is good quality. Null text is scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(text_features(texts)))

    return score(text)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add a column with each row's :func:`quality_score`.

    Identical texts get the same score, and empty input gives empty output. Other columns are preserved, including
    nulls; an existing ``output`` column is overwritten.
    """
    return docs.withColumn(output, quality_score(column(text), model))


def filter_by_quality_score(
    docs: DataFrame,
    model: AdditiveModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows whose :func:`quality_score` is at least ``min_score``, unchanged."""
    return docs.filter(quality_score(column(text), model) >= min_score)
