"""Helpers for selecting columns by type and reshaping between wide and long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

Row = Mapping[str, object]


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.expr(quoted(name))


def _columns_of_type(df: DataFrame, *data_types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level integer, floating-point and decimal columns, in schema order."""
    return _columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns, in schema order."""
    return _columns_of_type(df, StringType)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with ``ValueError`` if any required column is missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"the table lacks the required columns: {', '.join(missing)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as larger than any other value; this library treats it as missing."""
    float_columns = _columns_of_type(df, FloatType, DoubleType)
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )


def normalize_negative_zeros(df: DataFrame) -> DataFrame:
    """Replace -0.0 with 0.0, as Spark does for grouping keys."""
    float_columns = _columns_of_type(df, FloatType, DoubleType)
    return df.withColumns(
        {
            name: column(name) + F.lit(0).cast(df.schema[name].dataType)
            for name in float_columns
        }
    )


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return F.expr(number_sql(name))


def cast_to_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to double so that integer columns can hold imputed values such as 2.5."""
    return df.withColumns({name: number(name) for name in columns})


def _to_struct_array(rows: Iterable[Row]) -> Column:
    def to_aliased_column(value: object, name: str) -> Column:
        return (value if isinstance(value, Column) else F.lit(value)).alias(name)

    return F.array(
        *[
            F.struct(*[to_aliased_column(value, name) for name, value in row.items()])
            for row in rows
        ]
    )


def stack(df: DataFrame, rows: Iterable[Row], keep: Sequence[str] = ()) -> DataFrame:
    """Explode each row into several. Each mapping defines the expressions or literals of one output row."""
    return df.select(*map(quoted, keep), F.inline(_to_struct_array(rows)))


def aggregate_into_rows(df: DataFrame, rows: Iterable[Row]) -> DataFrame:
    """Aggregate into several rows in a single pass. Each mapping defines one row's aggregates or literals."""
    return df.agg(_to_struct_array(rows).alias("rows")).select(F.inline("rows"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str], value_type: str
) -> DataFrame:
    id_columns = [quoted(name) for name in keep]
    if not columns:
        return df.select(
            *id_columns,
            F.lit("").alias("column_name"),
            F.lit(None).cast(value_type).alias("value"),
        ).limit(0)
    to_column = number if value_type == "double" else column
    return df.unpivot(
        id_columns,
        [to_column(name).alias(name) for name in columns],
        "column_name",
        "value",
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to one row per cell: ``keep``, ``column_name`` and a double ``value``."""
    return _cells(df, columns, keep, "double")


def unpivot_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns to one row per cell: ``keep``, ``column_name`` and ``value``."""
    return _cells(df, columns, keep, "string")


def add_placeholder_cells(cells_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add one null cell per column so that a report on an empty table still lists its columns."""
    placeholders_df = local_table(
        cells_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return cells_df.unionByName(placeholders_df, allowMissingColumns=True)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for join planning."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
