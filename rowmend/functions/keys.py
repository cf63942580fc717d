"""Row comparison keys and deterministic random values that are independent of partitioning."""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
)

from rowmend.functions.columns import quoted

LONG_TEXT_BYTES = 256
PERMUTATION_ROUNDS = 20

_TIMESTAMP_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def compact_key(field: StructField) -> Column:
    """Return a compact key for equality comparisons on a column. Nulls are preserved.

    Long strings are replaced by the SHA-256 digest of the full value to avoid shuffling large
    free-text fields. Digests are prefixed with a byte that is invalid in UTF-8, so they cannot
    collide with short strings. Maps, which Spark cannot compare, become sorted entry arrays.
    """
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        digest = f"concat(X'FF', unhex(sha2({name}, 256)))"
        return F.expr(
            f"if(octet_length({name}) < {LONG_TEXT_BYTES}, binary({name}), {digest})"
        )
    if isinstance(field.dataType, BinaryType):
        return F.sha2(name, 256)
    if isinstance(field.dataType, MapType):
        return F.sort_array(F.map_entries(name))
    return F.expr(name)


def row_key(df: DataFrame, names: Sequence[str]) -> Column:
    """Return a non-null composite key for null-safe comparison of rows on the given columns."""
    return F.struct(
        *[compact_key(df.schema[name]).alias(f"c{i}") for i, name in enumerate(names)]
    )


def fingerprint(df: DataFrame, names: Sequence[str]) -> Column:
    """Return a 32-byte row hash: a fixed-size alternative to :func:`row_key` for matching rows across runs."""
    fields = [df.schema[name] for name in names]
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    exprs = [
        f"{quoted(f.name)}{' + 0' if isinstance(f.dataType, FloatType | DoubleType) else ''}"
        for f in fields
    ]
    row = F.struct(*[F.expr(f"{expr} AS c{i}") for i, expr in enumerate(exprs)])
    return F.unhex(F.sha2(F.to_json(row, _TIMESTAMP_FORMAT_OPTIONS), 256))


def seeded_hash(seed: int, salt: str, *key: Column | str) -> Column:
    """Hash the seed and row key to a uniformly distributed bigint. Different salts give independent values.

    Unlike ``rand(seed)``, the result does not change when the table is repartitioned.
    """
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key)


def permute_index(index: Column, size: int, seed: int) -> Column:
    """Apply a seeded permutation of 0 to ``size - 1``, computed independently for each row.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up indices
    around a random pivot, and a hash decides whether each pair is swapped.
    """
    rng = random.Random(seed)
    pivots = F.expr(
        f"array({', '.join(f'{rng.randrange(size)}L' for _ in range(PERMUTATION_ROUNDS))})"
    )

    def swap_or_not(position: Column, pivot: Column) -> Column:
        partner = F.pmod(pivot - position, F.lit(size))
        return F.when(
            F.xxhash64(pivot, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(pivots, index.cast("long"), swap_or_not)


def bernoulli_flag(
    probability: float | Column, seed: int, salt: str, *key: Column | str
) -> Column:
    """Flag each key with the given probability, selecting the same keys on every run."""
    scale = 1 << 52
    return F.pmod(seeded_hash(seed, salt, *key), F.lit(scale)) < probability * scale
