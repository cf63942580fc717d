"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(**fields: object) -> Column:
    """Build a struct from named expressions or literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under ``combine``.

    The stride doubles on each pass (Hillis-Steele), which takes O(n log n) where appending to an array takes O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def uniform(*keys: object) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*map(F.lit, keys)), 12) + 0.5) / float(
        1 << 52
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")
