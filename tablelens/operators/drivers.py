"""What sets two groups of rows apart: every column's values compared between them.

Text columns are compared by total variation, numbers by the Kolmogorov-Smirnov distance,
as in ``tablelens.operators.drift``; both lie between 0 and 1 and are exact.  Each distinct value
is counted for both groups first, so a value that many rows share is one row from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, q
from tablelens.functions.ordering import ordered_positions
from tablelens.session import materialize


def group_differences(df: DataFrame, flag: str, text: list[str], numbers: list[str]) -> DataFrame:
    """``(column_name, n_1, n_0, distance, rank)``: how far rows with ``flag`` 1 and 0 differ in each column.

    ``n_1`` and ``n_0`` count the present (for numbers, finite) values; without any in a group the
    distance is null and ranks last.  Ties rank in the order of the columns; other flags are left out.
    """
    rows = df.where(q(flag).isin(0, 1)).withColumn("_one", q(flag).cast("long"))
    values = {c: q(c) for c in text} | {c: finite(df, c) for c in numbers}
    one = F.col("_one") == 1
    counts = [F.struct(F.lit(i).alias("place"), F.lit(c).alias("column_name"), F.count_if(one & v.isNotNull()).alias("n_1"), F.count_if(~one & v.isNotNull()).alias("n_0"))
              for i, (c, v) in enumerate(values.items())]
    totals = materialize(rows.agg(F.array(*counts).alias("c")).select(F.inline("c")))  # one row a column

    def by_value(cols: list[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), values[c].alias("value")) for c in cols])
        return rows.select("_one", F.inline(entries)).where("value IS NOT NULL").groupBy("column_name", "value").agg(
            F.sum("_one").alias("in_1"), F.sum(1 - F.col("_one")).alias("in_0"))

    gap = F.abs(F.try_divide("in_1", "n_1") - F.try_divide("in_0", "n_0"))
    distances = []
    if text:
        distances.append(by_value(text).join(F.broadcast(totals), "column_name").groupBy("column_name").agg((F.sum(gap) / 2).alias("distance")))
    if numbers:
        sums = {"_up_1": F.col("in_1"), "_up_0": F.col("in_0")}
        running = ordered_positions(materialize(by_value(numbers)), [F.col("value")], F.col("value"), ["column_name"], sums)
        running = running.select("column_name", F.col("_up_1").alias("in_1"), F.col("_up_0").alias("in_0"))
        distances.append(running.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.max(gap).alias("distance")))
    found = totals
    if distances:
        found = totals.join(distances[0].unionByName(distances[-1]) if len(distances) > 1 else distances[0], "column_name", "left")
    order = Window.orderBy(F.round("distance", 6).desc_nulls_last(), "place")
    return found.select("column_name", "n_1", "n_0", "distance", F.row_number().over(order).alias("rank"))
