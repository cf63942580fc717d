"""Upsample and downsample the sources of a corpus so that each reaches its target share of tokens.

Only one row per source per task is shuffled. Sources are never collected to the driver, so their number is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import column
from rowmend.llm.expressions import uniform, word_count
from rowmend.llm.passthrough import Passthrough
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.ordering import add_row_numbers
from rowmend.scaling.scratch import stage

# Takes a DataFrame with one row per ``source`` and its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = add_row_numbers(
            sources_df.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "rank",
        )
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``budget`` times the corpus's token count across sources by weight.

    Each source is capped at ``max_repeats`` times its own size, and the excess is redistributed to the others by
    weight. If all are capped, the mix falls short of its budget. Sources without a positive weight get no tokens.
    """

    weighting: Weighting
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "the budget can't be negative, and a document must be allowed once"
            )


def _tokens_per_weight(sources_df: DataFrame, config: MixConfig) -> float:
    """Compute tokens per unit of weight by water-filling: raise the level until no further source reaches its cap."""
    cap = F.col("source_size") * config.max_repeats
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                new_level := (total_tokens * config.budget - capped_tokens)
                / uncapped_weight
            )
            <= level
        ):
            return level
        level = new_level


def compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Given rows of ``source`` and ``size``, return each source's ``source_size``, ``target`` and sampling ``rate``."""
    weighted_df = config.weighting(
        stage(sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    sources_df = weighted_df.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    target = F.least(
        F.col("weight") * _tokens_per_weight(sources_df, config),
        F.col("source_size") * float(config.max_repeats),
    )
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources_df.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_copy_counts(
    docs: DataFrame,
    config: MixConfig,
    doc_id: str,
    text: str,
    source: str,
    size: Column | None,
):
    n_tokens = (
        word_count(column(text))
        if size is None
        else F.greatest(size, F.lit(0)).cast("long")
    )
    draw = uniform(config.seed, column(doc_id), column(source), column(text))
    passthrough = Passthrough(docs, source=column(source), size=n_tokens, draw=draw)
    joined_df = Lookup(
        compute_source_targets(passthrough.rows, config), ["source"]
    ).attach(passthrough.rows)
    return passthrough, joined_df.withColumn(
        "copies", F.expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Add each document's ``size`` and ``copies`` in the mix, and its source's ``source_size`` and ``target``.

    A source's sampling rate is its target divided by its size. Each document gets ``floor(rate)`` copies, plus one
    with probability equal to the fractional part. The random draw is a hash of the seed, id, source and text, so it is
    deterministic across reruns and retries. ``size`` is a document's token count and defaults to its word count.

    Null and empty texts have size 0, and a source of size 0 gets no copies. Rows with a null source form a single
    source. Duplicate rows are each counted and get the same draw. Empty input gives empty output. Other columns pass
    through, including nulls; any that share a name with an output column are overwritten.
    """
    passthrough, plan_df = _with_copy_counts(docs, config, doc_id, text, source, size)
    return passthrough.restore(
        plan_df, {name: name for name in ("size", "source_size", "target", "copies")}
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return the resampled corpus, with each row unchanged and repeated per its ``copies`` from :func:`plan_mix`."""
    passthrough, plan_df = _with_copy_counts(docs, config, doc_id, text, source, size)
    return passthrough.restore(
        plan_df.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        )
    )
