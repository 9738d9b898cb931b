"""Drift: how far each column's distribution moved from one month to the next.

Text columns are compared by total variation (half the summed difference of the shares),
numbers by the Kolmogorov-Smirnov distance (the largest gap between the two cumulative
shares).  Both are exact.  Every value is counted for its own month and, as the earlier
side, for the month after it, so one grouped count lines both months up without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, is_missing, q
from tablelens.functions.ordering import ordered_positions
from tablelens.session import materialize


def monthly_drift(df: DataFrame, ts: str, text: list[str], numbers: list[str]) -> DataFrame:
    """``(month, column_name, n_values, missing_pct, distance)`` per month with rows and column.

    ``distance`` lies between 0 (same distribution) and 1 (nothing in common); it is null
    for the first month and where either month has no values.  Rows without a time have
    no month and are left out.
    """
    dated = df.where(q(ts).isNotNull()).withColumn("_month", F.trunc(q(ts), "month"))
    values = {c: q(c) for c in text} | {c: finite(df, c) for c in numbers}
    counts = [F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n_values"),
                       F.count_if(is_missing(df, c)).alias("missing")) for c, v in values.items()]
    by_month = Window.partitionBy("column_name").orderBy("month")
    months = materialize(
        dated.groupBy(F.col("_month").alias("month")).agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("_c"))
        .select("month", "rows", F.inline("_c"))
        .withColumns({"n_before": F.lag("n_values").over(by_month), "next_month": F.lead("month").over(by_month)})
    )
    following = months.select(F.col("month").alias("_month"), F.col("next_month").alias("_next")).distinct()
    rows = dated.join(F.broadcast(following), "_month")
    distances = _text_distance(_both_months(rows, {c: values[c] for c in text}), months).unionByName(
        _number_distance(_both_months(rows, {c: values[c] for c in numbers}), months)
    )
    return months.join(distances, ["month", "column_name"], "left").select(
        "month", "column_name", "n_values", (F.col("missing") * 100.0 / F.col("rows")).alias("missing_pct"),
        F.when((F.col("n_values") > 0) & (F.col("n_before") > 0), F.col("distance")).alias("distance"),
    )


def _both_months(rows: DataFrame, values: dict) -> DataFrame:
    """How often each value occurs in a month (``now``) and in the one before (``before``)."""
    long = rows.select("_month", "_next", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in values.items()
    ]))).where(F.col("value").isNotNull())
    sides = F.array(F.struct(F.col("_month").alias("month"), F.lit(1).alias("now"), F.lit(0).alias("before")),
                    F.struct(F.col("_next").alias("month"), F.lit(0).alias("now"), F.lit(1).alias("before")))
    return long.select("column_name", "value", F.inline(sides)).where(F.col("month").isNotNull()).groupBy(
        "month", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def _gap(months: DataFrame, counts: DataFrame):
    joined = counts.join(F.broadcast(months.select("month", "column_name", "n_values", "n_before")), ["month", "column_name"])
    return joined.withColumn("_gap", F.abs(F.try_divide("now", "n_values") - F.try_divide("before", "n_before"))).groupBy(
        "month", "column_name")


def _text_distance(counts: DataFrame, months: DataFrame) -> DataFrame:
    return _gap(months, counts).agg((F.sum("_gap") / 2).alias("distance"))


def _number_distance(counts: DataFrame, months: DataFrame) -> DataFrame:
    # written once: the running sums read these counts three times
    running = ordered_positions(
        materialize(counts), [F.col("value")], F.col("value"), ["month", "column_name"],
        {"_now": F.col("now"), "_before": F.col("before")}, few_groups=False,
    )
    return _gap(months, running.select("month", "column_name", F.col("_now").alias("now"), F.col("_before").alias("before"))).agg(
        F.max("_gap").alias("distance"))
