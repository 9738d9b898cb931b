"""Text column operators: summaries, top values and bar-chart data.

Every operator starts from one value-count table ``(column_name, value, n)`` built
by a single grouped aggregate over the unpivoted columns.  Partial aggregation folds
repeated values map-side, so a value holding a third of the rows costs one row per
task in the shuffle.  Top-k cuts use ``row_number() <= k``, which Spark plans as a
``WindowGroupLimit`` before the shuffle, so no column's values meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import q
from tablelens.functions.labels import cardinality_class


def _order(cols: list[str]):
    return F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))


def value_count_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, n)`` for every value of every listed column, nulls included."""
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n long")
    wide = df.select(*[q(c).cast("string").alias(c) for c in cols])
    long = wide.unpivot([], [q(c) for c in cols], "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def categorical_summary(df: DataFrame, cols: list[str], counts: DataFrame | None = None) -> DataFrame:
    """Present, missing and distinct counts, the top value (ties to the smaller value) and its share.

    Here and below, ``counts`` may pass a ``value_count_table`` of the same columns computed once before.
    """
    vc = counts if counts is not None else value_count_table(df, cols)
    present = F.col("value").isNotNull()
    agg = vc.groupBy("column_name").agg(
        F.sum(F.when(present, F.col("n")).otherwise(0)).alias("non_null"),
        F.sum(F.when(~present, F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))).alias("_top"),
    )
    top_count = F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long")
    return agg.orderBy(_order(cols)).select(
        "column_name",
        F.col("non_null").cast("long").alias("non_null"),
        F.col("missing").cast("long").alias("missing"),
        F.col("distinct").cast("long").alias("distinct"),
        F.coalesce(F.col("_top.v"), F.lit("N/A")).alias("top"),
        top_count.alias("top_count"),
        F.when(F.col("non_null") > 0, top_count * 100.0 / F.col("non_null")).otherwise(F.lit(0.0)).alias("top_pct"),
        cardinality_class(F.col("distinct")).alias("cardinality"),
    )


def value_counts(df: DataFrame, cols: list[str], k: int = 25, share_of_kept: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Top-``k`` present values per column by count (ties by value), with their share.

    The share is of all present rows of the column, or with ``share_of_kept`` of the
    total count of the kept values (the older report's definition).
    """
    vc = (counts if counts is not None else value_count_table(df, cols)).where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    top = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    if share_of_kept:
        totals = top.groupBy("column_name").agg(F.sum("n").alias("_total"))
    else:
        totals = vc.groupBy("column_name").agg(F.sum("n").alias("_total"))
    return top.join(F.broadcast(totals), "column_name").orderBy(_order(cols), "rank").select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("n").cast("long").alias("n"),
        (F.col("n") * 100.0 / F.col("_total")).alias("pct"),
    )


def category_bars(df: DataFrame, cols: list[str], k: int = 15, max_distinct: int = 25, label_chars: int = 25,
                  counts: DataFrame | None = None) -> DataFrame:
    """Top-``k`` values of the columns with 1 to ``max_distinct`` distinct values, with short labels."""
    eligible = (
        (counts if counts is not None else value_count_table(df, cols)).where(F.col("value").isNotNull())
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("_d"))
        .where((F.col("_d") >= 1) & (F.col("_d") <= max_distinct)).select("column_name")
    )
    top = value_counts(df, cols, k, counts=counts)
    return top.join(F.broadcast(eligible), "column_name", "left_semi").orderBy(_order(cols), "rank").select(
        "column_name", "rank", "value", F.substring("value", 1, label_chars).alias("label"), "n"
    )
