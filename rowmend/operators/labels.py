"""Consistency metrics and canonicalisation for categorical labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmend.functions.columns import (
    column,
    add_placeholder_cells,
    local_table,
    quoted,
    unpivot_text,
    text_columns,
)
from rowmend.functions.numbers import round_tenth_python, default_to_full_score, total
from rowmend.functions.text import fold_case, normalise, spelling
from rowmend.scaling.lookup import Lookup
from rowmend.scaling.ordering import add_row_numbers


def consistency_score(
    normalised_count: Column | str, raw_count: Column | str
) -> Column:
    """Return the distinct normalised label count as a percentage of the distinct raw label count."""
    return default_to_full_score(
        round_tenth_python(F.try_divide(normalised_count, raw_count) * 100)
    )


def consistency_by_column(df: DataFrame) -> DataFrame:
    """For each string column, count the distinct values that differ only in case or surrounding whitespace.

    Only values that share a case-folded form with another value are normalised. The rest, which
    include nearly all free text, cannot be merged and each count as a distinct label.
    """
    columns = text_columns(df)
    distinct_df = unpivot_text(df, columns).filter("value IS NOT NULL").distinct()
    casefold_window = Window.partitionBy(F.xxhash64("column_name", fold_case("value")))
    grouped_df = (
        distinct_df.withColumn("may_merge", F.count("*").over(casefold_window) > 1)
        .groupBy(
            "column_name",
            "may_merge",
            F.when(F.col("may_merge"), normalise("value")).otherwise(""),
        )
        .agg(F.count("*").alias("spellings"))
        .selectExpr("column_name", "spellings", "if(may_merge, 1, spellings) AS labels")
    )
    counts_df = (
        add_placeholder_cells(grouped_df, columns)
        .groupBy("column_name")
        .agg(
            total("spellings").alias("distinct_raw"),
            total("labels").alias("distinct_normalised"),
        )
    )
    return counts_df.withColumns(
        {
            "inconsistent": F.expr("distinct_raw - distinct_normalised"),
            "consistency_pct": consistency_score("distinct_normalised", "distinct_raw"),
        }
    )


def consistency_map(df: DataFrame, label: str) -> DataFrame:
    """Map each distinct ``raw`` value to its ``normalised`` form, numbered so that variants sort together."""
    mapping_df = (
        df.select(column(label).alias("raw"))
        .dropna()
        .distinct()
        .withColumn("normalised", normalise("raw"))
    )
    return add_row_numbers(mapping_df, ["normalised", "raw"], "sort_position").drop(
        "group_total"
    )


class Vocabulary:
    """A controlled vocabulary: a lookup table that maps each ``spelling`` to its ``canonical`` label.

    Spellings must be trimmed, lowercase and unique.
    """

    def __init__(self, entries: DataFrame):
        self._lookup = Lookup(
            entries.selectExpr("spelling AS _spelling", "canonical AS _canonical"),
            ["_spelling"],
        )

    @classmethod
    def of(cls, spark: SparkSession, entries: Mapping[str, str]) -> "Vocabulary":
        return cls(
            local_table(spark, entries.items(), "spelling string, canonical string")
        )

    @property
    def entries(self) -> DataFrame:
        return self._lookup.table.toDF("spelling", "canonical")

    def canonicalize(
        self, df: DataFrame, label: str, listed_as: str | None = None
    ) -> DataFrame:
        """Replace each label with its canonical form, or normalise it if it is not in the vocabulary.

        The lookup is not recursive. ``listed_as`` names a new boolean column that indicates
        whether the label matched an entry. Supports streaming DataFrames.
        """
        joined_df = self._lookup.attach(
            df.withColumn("_spelling", spelling(quoted(label)))
        )
        match_flag = {listed_as: F.isnotnull("_canonical")} if listed_as else {}
        canonical_df = joined_df.withColumns(
            {label: F.coalesce("_canonical", normalise(quoted(label)))} | match_flag
        )
        return canonical_df.drop("_spelling", "_canonical")
