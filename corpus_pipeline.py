"""Five-stage pipeline that converts raw documents to training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names. Every stage returns an empty DataFrame for empty input.

Running ``python corpus_pipeline.py TABLES OUTPUT`` publishes the result as the ``tokens`` table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.llm.line_dedup import remove_boilerplate
from rowmend.llm.mixing import mix_sources
from rowmend.llm.passthrough import Passthrough
from rowmend.llm.quality import filter_by_quality_score
from rowmend.llm.queries import (
    TRAINING_MIX,
    load_repartitioned_documents,
    fit_quality_model,
    tokenize_documents,
)
from rowmend.llm.simhash import drop_near_duplicates
from rowmend.scaling.scratch import stage
from rowmend.session import get_session
from rowmend.sources.bundle import Bundle


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table. Null text is scored as empty."""
    return filter_by_quality_score(docs, fit_quality_model(docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars`` for modified documents. No rows are dropped.

    Fully mirrored documents are left intact for the next stage to deduplicate.
    """
    passthrough = Passthrough(
        docs, text=F.col("text"), source=F.col("source"), n_chars=F.col("n_chars")
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return passthrough.restore(
        remove_boilerplate(passthrough.rows, keep_mirrors=True),
        {"text": "text", "n_chars": n_chars},
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their id."""
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed BPE token ids, with digests of the ids and the decoded text. Null text has no ids."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_repartitioned_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Take raw documents to training tokens."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to publish the tokens")
    args, spark = parser.parse_args(), get_session()
    print(
        *Bundle(spark, args.output)
        .save({"tokens": run(spark, args.tables)})
        .paths("tokens")
    )


if __name__ == "__main__":
    main()
