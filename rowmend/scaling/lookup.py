"""Lookup joins for large tables whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from rowmend.functions.columns import column, quoted
from rowmend.scaling.parallel import get_task_count
from rowmend.scaling.scratch import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 16 << 20

# A key gets one salt per ROWS_PER_SALT rows. Streams can't be sampled, so their keys all get STREAM_SALTS.
ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 100_000
STREAM_SALTS = 16

# Maximum Bloom filter size in 64-bit words. At full capacity, the false positive rate is about one in six.
SIEVE_WORDS = 1 << 19
MAX_KEYS_PER_WORD = 16


def _estimate_size_sql(value: str, kind: DataType, depth: int = 0) -> str:
    """Return a SQL expression that estimates a value's size within a row, in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"(16L + coalesce(octet_length({value}), 0))"
    if isinstance(kind, StructType):
        field_sizes = [
            _estimate_size_sql(f"{value}.{quoted(field.name)}", field.dataType, depth)
            for field in kind
        ]
        return f"({' + '.join(['16L', *field_sizes])})"
    if isinstance(kind, ArrayType):
        element_size = _estimate_size_sql(f"item{depth}", kind.elementType, depth + 1)
        return f"coalesce(aggregate({value}, 24L, (sum{depth}, item{depth}) -> sum{depth} + {element_size}), 8L)"
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_size_sql(f"map_entries({value})", ArrayType(entry_type), depth)
    return "8L"


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left join on same-named key columns, using null-safe equality."""
    aliases = {key: f"_right_key{i}" for i, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets."""
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return F.pmod(F.shiftright(key_hash, 18), F.lit(SIEVE_WORDS)), first.bitwiseOR(
        second
    ).bitwiseOR(third)


def _deterministic_salt_source(rows: DataFrame) -> Column:
    """Return a value that varies across a key's rows and, unlike a random number, is stable across task retries.

    The partition id separates identical rows. Integer columns, such as ids, separate rows within a partition.
    """
    integer_cols = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, IntegralType)
    ]
    return F.hash(F.lit(0), *integer_cols).cast("long") + F.spark_partition_id()


class Lookup:
    """A checkpointed lookup table with size metrics, for left-joining to other DataFrames.

    Uses a broadcast join if the table's estimated size is at most ``BROADCAST_BYTES``.
    Otherwise uses a salted shuffle join that spreads each hot key across many tasks.
    Null keys match each other.

    Hot keys are detected by sampling the input rows, unless ``rows_per_key`` names a column of the
    table that holds the row counts. Any ``aggregates`` are evaluated while the table is checkpointed
    and are available in ``measured``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        rows_per_key: str | None = None,
        **aggregates: Column,
    ):
        self.keys = list(keys)
        self._rows_per_key = rows_per_key
        row_bytes = " + ".join(
            _estimate_size_sql(quoted(field.name), field.dataType)
            for field in table.schema
        )
        total_bytes = F.expr(f"coalesce(sum(16L + {row_bytes}), 0)")
        self.table, self.measured = checkpoint_with_metrics(
            table, bytes=total_bytes, entries=F.count("*"), **aggregates
        )

    @property
    def is_small(self) -> bool:
        return self.measured["bytes"] <= BROADCAST_BYTES

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left join the table's non-key columns to ``rows``, with nulls for unmatched keys."""
        return (
            _null_safe_left_join(rows, F.broadcast(self.table), self.keys)
            if self.is_small
            else self._salted_join(rows)
        )

    def sieve(self, rows: DataFrame) -> DataFrame:
        """Filter out most unmatched ``rows`` without shuffling them. Matching rows are never dropped.

        The result is exact for a small table. If there are too many keys for a Bloom filter, all rows are kept.
        """
        if self.is_small:
            return _null_safe_left_join(
                rows,
                F.broadcast(self.table.select(*map(quoted, self.keys))),
                self.keys,
                "left_semi",
            )
        return self._through_sieve(rows, "left_semi") if self._fits_a_sieve else rows

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for the rows :meth:`sieve` would keep."""
        if self.is_small:
            keys_df = (
                self.table.select(*map(quoted, self.keys))
                .distinct()
                .withColumn(flag_col, F.lit(True))
            )
            return _null_safe_left_join(
                rows, F.broadcast(keys_df), self.keys
            ).withColumn(flag_col, F.isnotnull(quoted(flag_col)))
        if not self._fits_a_sieve:
            return rows.withColumn(flag_col, F.lit(True))
        return (
            self._through_sieve(rows, "left")
            .withColumn(flag_col, F.isnotnull("_word"))
            .drop("_word", "_bits")
        )

    @property
    def _fits_a_sieve(self) -> bool:
        return self.measured["entries"] <= SIEVE_WORDS * MAX_KEYS_PER_WORD

    def _through_sieve(self, rows: DataFrame, how: str) -> DataFrame:
        word, mask = _bloom_word_and_mask(self._key_hash)
        bloom_filter = checkpoint(
            self.table.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        might_contain = (word == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(bloom_filter), might_contain, how)

    @property
    def _key_hash(self) -> Column:
        """Hash of the join keys, cast to the table's types because equal values of different types hash differently."""

        def cast_to_table_type(key: str) -> Column:
            data_type = self.table.schema[key].dataType
            return (
                column(key).try_cast(data_type)
                if isinstance(data_type, AtomicType)
                else column(key)
            )

        return F.xxhash64(*map(cast_to_table_type, self.keys))

    def _salted_join(self, rows: DataFrame) -> DataFrame:
        if rows.isStreaming:
            left, right = (
                side.withColumn("_salts", F.lit(STREAM_SALTS))
                for side in (rows, self.table)
            )
        else:
            hot_keys = F.broadcast(self._heavy_keys(rows))
            hot_key_hash = F.col("_key_hash")
            left, right = (
                side.join(hot_keys, self._key_hash == hot_key_hash, "left")
                .drop("_key_hash")
                .fillna({"_salts": 1})
                for side in (rows, self.table)
            )
        left = left.withColumn(
            "_salt",
            F.pmod(_deterministic_salt_source(rows), F.col("_salts")).cast("int"),
        ).drop("_salts")
        right = right.withColumn(
            "_salt", F.expr("explode(sequence(0, _salts - 1))")
        ).drop("_salts")
        return _null_safe_left_join(
            left, right.hint("merge"), [*self.keys, "_salt"]
        ).drop("_salt")

    def _heavy_keys(self, rows: DataFrame) -> DataFrame:
        """Return the hash and the number of salts for each hot key.

        Keys outside the top ``MAX_SALTED_KEYS`` hold too small a fraction of the rows to cause skew.
        """
        if self._rows_per_key:
            key_counts = self.table.groupBy(self._key_hash).agg(
                F.max(quoted(self._rows_per_key))
            )
        else:
            sample_rate = min(1.0, 100 / ROWS_PER_SALT)
            key_counts = (
                rows.sample(sample_rate, seed=0)
                .groupBy(self._key_hash)
                .agg(F.count("*") / sample_rate)
            )
        hot_keys = key_counts.toDF("_key_hash", "weight").filter(
            f"weight > {ROWS_PER_SALT}"
        )
        salt_count_sql = f"int(least(ceil(weight / {ROWS_PER_SALT}), {4 * get_task_count(rows.sparkSession)})) AS _salts"
        return checkpoint(
            hot_keys.orderBy(F.desc("weight"))
            .limit(MAX_SALTED_KEYS)
            .selectExpr("_key_hash", salt_count_sql)
        )


class ScalarAggregates:
    """The values of a single-row aggregate, computed once. Acts like a :class:`Lookup` with no join key."""

    is_small = True

    def __init__(self, agg_df: DataFrame):
        if all(
            isinstance(field.dataType, NumericType | StringType | BooleanType)
            for field in agg_df.schema
        ):
            (row,) = agg_df.collect()
            self._values = {
                field.name: F.lit(row[field.name]).cast(field.dataType)
                for field in agg_df.schema
            }
            literal_cols = [value.alias(name) for name, value in self._values.items()]
            self.table = agg_df.sparkSession.range(1, numPartitions=1).select(
                *literal_cols
            )
        else:
            # Temporal and nested values don't round-trip through Python literals.
            self.table = checkpoint(agg_df)
            self._values = {
                name: self.table.select(quoted(name)).scalar()
                for name in agg_df.columns
            }

    def attach(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(self._values)


def _build_membership_lookup(keys_df: DataFrame, keys: Sequence[str]) -> Lookup:
    return Lookup(
        keys_df.select(*map(quoted, keys), F.lit(True).alias("_listed")), keys
    )


def semi_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which must not contain duplicate keys."""
    lookup = _build_membership_lookup(keys_df, keys)
    return (
        lookup.attach(rows if lookup.is_small else lookup.sieve(rows))
        .filter("_listed")
        .drop("_listed")
    )


def anti_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``."""
    return (
        _build_membership_lookup(keys_df, keys)
        .attach(rows)
        .filter("_listed IS NULL")
        .drop("_listed")
    )
