"""Remove boilerplate, defined as lines that appear on many distinct sites.

Lines are counted by 64-bit hash, so their text is never shuffled. Each task pre-aggregates a line's sites into a
HyperLogLog sketch, so even a line that appears in every document produces only one small row per task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import column
from rowmend.llm.expressions import let
from rowmend.llm.passthrough import Passthrough
from rowmend.scaling.lookup import Lookup, semi_join
from rowmend.scaling.scratch import checkpoint, checkpoint_with_metrics, stage

MIN_SITES = 5
SKETCH_BITS = 10
# Estimates more than this many standard errors from the threshold are accepted without an exact count.
TRUSTED_ERRORS = 6
# Up to this many boilerplate hashes are inlined as a literal IN list. Larger sets use a join.
MAX_INLINE_HASHES = 50_000


def _hash_sql(line_expr: str) -> str:
    """Return SQL that hashes a line after trimming whitespace, or evaluates to null for a blank line."""
    trimmed = rf"btrim({line_expr}, ' \t\r\u000B\u000C')"
    return f"IF({trimmed} = '', NULL, xxhash64({trimmed}))"


def _line_occurrences(docs: DataFrame, text: str, site: str) -> DataFrame:
    """Return one narrow row per non-blank line, with its ``text_key``, ``site``, ``position`` and ``line_hash``."""
    lines_df = docs.select(
        _text_key(column(text)), F.xxhash64(column(site)), F.split(column(text), "\n")
    )
    hashes = F.posexplode(
        F.expr(f"transform(lines, line -> {_hash_sql('line')})")
    ).alias("position", "line_hash")
    return (
        lines_df.toDF("text_key", "site", "lines")
        .select("text_key", "site", hashes)
        .filter("line_hash IS NOT NULL")
    )


def _text_key(text: Column) -> Column:
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def find_boilerplate_lines(
    sightings: DataFrame, min_sites: int = MIN_SITES, lg_config_k: int = SKETCH_BITS
) -> DataFrame:
    """Given rows of ``line_hash`` and ``site``, return the lines that appear on at least ``min_sites`` distinct sites.

    ``sites`` holds the distinct site count, and ``is_exact`` is false when that count is a HyperLogLog estimate.
    """
    margin = max(1.0, min_sites * TRUSTED_ERRORS * 1.04 / math.sqrt(2**lg_config_k))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", lg_config_k)).alias(
        "sites"
    )
    candidates_df = checkpoint(
        sightings.groupBy("line_hash")
        .agg(estimate)
        .filter(F.col("sites") >= min_sites - margin)
    )
    is_certain = F.col("sites") > min_sites + margin
    borderline_df = semi_join(
        sightings.select("line_hash", "site"),
        candidates_df.filter(~is_certain),
        ["line_hash"],
    )
    exact_counts_df = borderline_df.groupBy("line_hash").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed_df = exact_counts_df.filter(F.col("sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return (
        candidates_df.filter(is_certain)
        .withColumn("is_exact", F.lit(False))
        .unionByName(confirmed_df)
    )


def _with_dropped_positions(
    rows: DataFrame, sightings: DataFrame, boilerplate_df: DataFrame
) -> DataFrame:
    """Split each ``text`` into ``lines`` and add the positions of its boilerplate lines as ``dropped``."""
    boilerplate_df, metrics = checkpoint_with_metrics(
        boilerplate_df.select("line_hash"), lines=F.count("*")
    )
    lines = F.split("text", "\n")
    if metrics["lines"] <= MAX_INLINE_HASHES:
        in_list = (
            ", ".join(f"{row.line_hash}L" for row in boilerplate_df.collect()) or "NULL"
        )
        positions = F.expr(
            f"transform(lines, (line, at) -> IF({_hash_sql('line')} IN ({in_list}), at, NULL))"
        )
        return rows.withColumn("lines", lines).withColumn(
            "dropped", F.array_compact(positions)
        )
    matched_df = semi_join(sightings.drop("site"), boilerplate_df, ["line_hash"])
    lookup = Lookup(
        matched_df.groupBy("text_key").agg(F.collect_set("position").alias("dropped")),
        ["text_key"],
    )
    return lookup.attach(
        rows.withColumn("text_key", _text_key(F.col("text")))
    ).withColumn("lines", lines)


def remove_boilerplate(
    docs: DataFrame,
    text: str = "text",
    site: str = "source",
    min_sites: int = MIN_SITES,
    lg_config_k: int = SKETCH_BITS,
    keep_mirrors: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites, and add ``n_lines`` and ``n_removed``.

    Texts are split on line feeds, and lines are compared after trimming whitespace. Blank lines are always kept, and
    the remaining lines keep their order and exact bytes. Repeats within a site, including duplicate rows, count
    once, and all rows with a null site count as a single site.

    A text that consists entirely of boilerplate is treated as a mirrored document. It is emptied unless
    ``keep_mirrors`` is set, which leaves it unchanged so that a later deduplication step can keep one copy.

    Each input row produces one output row. Null texts stay null and have zero lines, and empty input gives empty
    output. Other columns pass through, including nulls; any that share a name with an output column are overwritten.
    """
    if min_sites < 2:
        raise ValueError("boilerplate must stand on at least two sites")
    lines_df = stage(_line_occurrences(docs, text, site))
    passthrough = Passthrough(docs, text=column(text))
    flagged_df = _with_dropped_positions(
        passthrough.rows,
        lines_df,
        find_boilerplate_lines(lines_df, min_sites, lg_config_k),
    )
    if keep_mirrors:
        is_mirror = F.size("dropped") == F.regexp_count("text", F.lit(r"\S[^\n]*"))
        flagged_df = flagged_df.withColumn(
            "dropped", F.when((F.size("dropped") > 0) & ~is_mirror, F.col("dropped"))
        )
    retained_positions = F.expr("array_except(sequence(0, size(lines) - 1), dropped)")
    retained_lines = let(
        F.col("lines"),
        lambda lines: F.transform(retained_positions, lambda i: lines[i]),
    )
    n_removed = F.coalesce(F.array_size("dropped"), F.lit(0))
    outputs = {
        text: F.when(n_removed > 0, F.array_join(retained_lines, "\n")).otherwise(
            F.col("text")
        ),
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
        "n_removed": n_removed,
    }
    return passthrough.restore(flagged_df, outputs)
