"""Predefined queries that run the corpus operators on a directory of tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url)
and ``embeddings`` (vec_id, embedding). Large results, such as token ids, are reported as digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.llm.additive_model import AdditiveModel
from rowmend.llm.approximate_search import build_graph_index, nearest_by_cosine
from rowmend.llm.bpe import encode_texts
from rowmend.llm.byte_tokenizer import ByteTokenizer
from rowmend.llm.exact_search import build_approximation_file, top_inner_products
from rowmend.llm.line_dedup import remove_boilerplate
from rowmend.llm.mixing import MixConfig, cyclic_weights, plan_mix
from rowmend.llm.quality import MIN_SCORE, score_quality, train_quality_model
from rowmend.llm.secret_scan import KNOWN_SECRET_PATTERNS, RANDOM_KIND, find_secrets
from rowmend.llm.sharding import shuffle_into_shards
from rowmend.llm.simhash import near_duplicate_groups
from rowmend.llm.url_filter import UNWANTED, classify_urls, create_rule_table
from rowmend.scaling.parallel import repartition_if_small
from rowmend.scaling.scratch import stage
from rowmend.sources.tables import read_table

SITE_RULES = (
    ("allow", "site", "org/"),
    ("block", "site", "example.org/es/"),
    ("block", "site", "example.org/en/1"),
    ("allow", "site", "com/fr/"),
    ("block", "site", "com/de/"),
)
NUM_SHARDS = 40
TRAINING_MIX = MixConfig(cyclic_weights([5, 2, 1]), budget=1.0, max_repeats=3)
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50
NUM_FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"


def load_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents for compute-heavy work, repartitioning and staging them if they have too few splits."""
    docs = read_table(spark, data_dir, "documents")
    return (
        docs
        if (repartitioned_df := repartition_if_small(docs)) is docs
        else stage(repartitioned_df)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out from quality model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def fit_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality model on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with ``n_tokens``, digests of its token ids and decoded text, and packed ``token_ids``.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = ByteTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return encode_texts(docs, tokenizer, packed=True, decoded="decoded").selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[count_secrets(pattern.kind) for pattern in KNOWN_SECRET_PATTERNS],
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the URL blocklist patterns."""
    classified_df = classify_urls(
        read_table(spark, sf_dir, "pages"),
        create_rule_table(spark, [*SITE_RULES, *UNWANTED]),
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    return remove_boilerplate(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine in the graph index, for every id divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_by_cosine(
        build_graph_index(embeddings), _select_query_vectors(embeddings), NUM_NEIGHBOURS
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle documents uniformly into 40 shards of equal row count, returning their shard, slot, size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a 5:2:1 source mix with at most three repeats."""
    plan_df = plan_mix(read_table(spark, sf_dir, "documents"), TRAINING_MIX)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five inner products of embeddings quantized in steps of 1/256, for every id divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return top_inner_products(
        build_approximation_file(embeddings),
        _select_query_vectors(embeddings),
        NUM_NEIGHBOURS,
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(load_repartitioned_documents(spark, sf_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class, and whether its label was held out from training."""
    docs = load_repartitioned_documents(spark, sf_dir)
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    scored_df = score_quality(docs, fit_quality_model(docs, sf_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_documents(load_repartitioned_documents(spark, sf_dir)).drop(
        "token_ids"
    )
