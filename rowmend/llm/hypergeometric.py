"""Drawing the communication matrix of a uniform shuffle, with built-in functions only.

The matrix tells how many rows each partition sends to each shard (Gustedt, "Efficient sampling of random
permutations", 2008). It is drawn by halving: a range of partitions knows what it owes to every shard, and
hypergeometric draws divide that between its two halves. No task ever holds more than a few rows of the matrix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmend.llm.expressions import let, make_struct, uniform
from rowmend.scaling.parallel import get_task_count

# Outcomes further from the mean than so many standard deviations, plus as many again in rows, are less likely
# than the smallest step of the uniform numbers that choose among them.
_SEARCH_RADIUS = 16
SPLIT_LEVELS_PER_STAGE = 6


def hypergeometric(
    marked: Column, population: Column, draws: Column, key: Column
) -> Column:
    """How many ``marked`` items are among so many ``draws`` without replacement. The ``key`` fixes the outcome.

    One walk over the outcomes keeps the one with the highest log weight plus Gumbel noise, which picks each in
    proportion to its weight and needs no factorials.
    """
    share = marked / F.greatest(population, F.lit(1))
    mean = draws * share
    reach = _SEARCH_RADIUS * (F.sqrt(draws * share * (1 - share)) + 1)
    spare = population - marked - draws
    lowest = F.greatest(F.lit(0), -spare, F.floor(mean - reach))
    highest = F.least(marked, draws, F.ceil(mean + reach))

    def step(state: Column, outcome: Column) -> Column:
        to_next = F.log(
            (marked - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (spare + outcome + 1)
        )
        return let(
            state["log_weight"] - F.log(-F.log(uniform(key, outcome))),
            lambda noisy: make_struct(
                log_weight=state["log_weight"] + to_next,
                best=F.greatest(noisy, state["best"]),
                chosen=F.when(noisy > state["best"], outcome).otherwise(
                    state["chosen"]
                ),
            ),
        )

    start = make_struct(log_weight=0.0, best=float("-inf"), chosen=lowest)
    return F.aggregate(
        F.sequence(lowest, highest), start, step, lambda state: state["chosen"]
    )


def _sample_cumulative_counts(
    owed: Column, rows: Column, levels: int, key: Column
) -> Column:
    """What a random choice of so many ``rows`` takes of the running totals ``owed``, as running totals again.

    Both have ``2 ** levels + 1`` entries. The two ends are known, and each level draws the midpoints.
    """

    def refine(known: Column, _: Column) -> Column:
        width = (F.lit(1 << levels) / (F.size(known) - 1)).cast("int")

        def with_midpoint(end: Column, at: Column) -> Column:
            first = (at - 1) * width
            middle = at * width - F.shiftright(width, 1)
            urn = make_struct(
                marked=owed[middle] - owed[first],
                population=owed[at * width] - owed[first],
                draws=end - known[at - 1],
                key=F.xxhash64(key, middle),
            )
            drawn = let(
                urn,
                lambda of: hypergeometric(
                    of["marked"], of["population"], of["draws"], of["key"]
                ),
            )
            return F.when(at == 0, F.array(end)).otherwise(
                F.array(known[at - 1] + drawn, end)
            )

        return F.flatten(F.transform(known, with_midpoint))

    return F.aggregate(
        F.array_repeat(F.lit(0), levels), F.array(F.lit(0).cast("long"), rows), refine
    )


def _bisect_group(levels: int, seed: int) -> Column:
    """A row of ``members`` and what they have ``owed`` as two such rows, or as itself if it has one member."""
    members, owed = F.col("members"), F.col("owed")
    half = F.shiftright(F.size(members), 1)
    left = F.slice(members, 1, half)
    right = F.slice(members, half + 1, F.size(members))
    left_rows = F.aggregate(
        left["rows"], F.lit(0).cast("long"), lambda total, rows: total + rows
    )
    key = F.xxhash64(F.lit(seed), members[0]["partition"], F.size(members))
    divided = let(
        _sample_cumulative_counts(owed, left_rows, levels, key),
        lambda share: F.array(
            make_struct(members=left, owed=share),
            make_struct(
                members=right,
                owed=F.zip_with(owed, share, lambda whole, part: whole - part),
            ),
        ),
    )
    return F.when(F.size(members) > 1, divided).otherwise(
        F.array(make_struct(members=members, owed=owed))
    )


def communication_matrix(
    sizes: DataFrame, partitions: int, shards: int, seed: int
) -> DataFrame:
    """For each ``partition`` of a table of their ``rows``, the running total that it has ``owed`` to the shards.

    Entry s of ``owed`` is the number of rows for the shards before s. The array is padded to a power of two plus
    one. Shards differ by at most one row, the larger ones first. ``partitions`` is at least the number of rows of
    ``sizes``.
    """
    levels = (shards - 1).bit_length()
    members = F.sort_array(F.collect_list(F.struct("partition", "rows"))).alias(
        "members"
    )
    before = f"least(s, {shards}) * (total DIV {shards}) + least(s, total % {shards})"
    owed = F.expr(f"transform(sequence(0, {1 << levels}), s -> {before})").alias("owed")
    ranges = (
        sizes.agg(members, F.sum("rows").alias("total"))
        .filter("total > 0")
        .select("members", owed)
    )
    halves = F.inline(_bisect_group(levels, seed))
    for halving in range(max(partitions - 1, 0).bit_length()):
        if halving and halving % SPLIT_LEVELS_PER_STAGE == 0:
            ranges = ranges.repartition(
                min(1 << halving, get_task_count(sizes.sparkSession))
            )
        ranges = ranges.select(halves)
    return ranges.select(F.col("members")[0]["partition"].alias("partition"), "owed")
