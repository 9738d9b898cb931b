"""Column kinds and missing-value handling.

A column's kind follows from its Spark type alone:

* ``numeric``: integral, floating and decimal types
* ``categorical``: string types
* ``datetime``: date and timestamp types
* ``boolean``: boolean
* ``other``: arrays, maps, structs, binary, intervals

Missing means null, or NaN in a floating column.  Statistics over numbers use the
*finite* values only, so infinities are present (not missing) but left out of
means, quantiles and correlations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("numeric", "categorical", "datetime", "boolean", "other")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)
_TEXT = (T.StringType, T.CharType, T.VarcharType)
_DATETIME = (T.DateType, T.TimestampType, T.TimestampNTZType)


def kind_of(data_type: T.DataType) -> str:
    """Kind of a Spark data type."""
    if isinstance(data_type, _NUMERIC):
        return "numeric"
    if isinstance(data_type, _TEXT):
        return "categorical"
    if isinstance(data_type, _DATETIME):
        return "datetime"
    if isinstance(data_type, T.BooleanType):
        return "boolean"
    return "other"


def q(name: str) -> Column:
    """Column reference that tolerates dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, _FLOATING)


def columns_of_kind(df: DataFrame, kind: str, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of the columns of one kind, in schema order."""
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == kind and f.name not in exclude]


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the cell is null, or NaN in a floating column."""
    c = q(name)
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def finite(df: DataFrame, name: str) -> Column:
    """The value as a double, or null when it is missing or infinite."""
    c = q(name)
    dt = df.schema[name].dataType
    if is_floating(dt):
        x = c.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
    return c.cast("double")


def drop_nan(df: DataFrame, name: str) -> Column:
    """The value unchanged, with NaN turned into null; other values kept."""
    c = q(name)
    if is_floating(df.schema[name].dataType):
        return F.when(~F.isnan(c), c)
    return c


def numeric_long(df: DataFrame, cols: list[str], ids: list[str] | None = None) -> DataFrame:
    """Unpivot numeric columns to ``(ids..., column_name, x)`` with finite ``x`` only.

    One aggregate over this long table serves every column at once, so the number
    of Spark jobs does not grow with the width of the table, and partial aggregation
    keeps the shuffle to a few rows per column and task.
    """
    ids = list(ids or [])
    if not cols:
        schema = ", ".join([f"`{i}` {df.schema[i].dataType.simpleString()}" for i in ids] + ["column_name string", "x double"])
        return df.sparkSession.createDataFrame([], schema)
    wide = df.select(*[q(i) for i in ids], *[finite(df, c).alias(c) for c in cols])
    return (
        wide.unpivot([q(i) for i in ids], [q(c) for c in cols], "column_name", "x")
        .where(F.col("x").isNotNull())
    )


def ordinals(df: DataFrame, cols: list[str]) -> DataFrame:
    """Small table ``(column_name, ordinal)`` with the 1-based schema position."""
    pos = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
    rows = [(c, pos[c]) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, ordinal int")
