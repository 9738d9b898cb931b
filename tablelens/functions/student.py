"""How likely a correlation is to arise by chance, as Spark expressions.

The two-sided p-value of Pearson's r over n points is that of Student's t with n - 2
degrees of freedom.  Up to ``SERIES`` degrees it comes from the finite series for whole degrees
of freedom (Abramowitz and Stegun 26.7.3 and 26.7.4), beyond from Hill's expansion to a
normal deviate (1970, CACM algorithm 395); both are right to more than 8 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.normal import upper_tail_sql

SERIES = 200


def with_p_value(df: DataFrame, r: str, n: str, out: str) -> DataFrame:
    """``df`` with column ``out``, the p-value of the correlation in column ``r`` over ``n`` points.

    It is 0 for a perfect line, 1 for two points or fewer, and null where r is null.
    """
    staged = df.withColumns({"_df": F.col(n).cast("long") - 2, "_s": F.least(F.abs(F.col(r)), F.lit(1.0))})
    odd, terms, rest = F.col("_df") % 2, F.floor(F.col("_df") / 2), 1 - F.col("_s") * F.col("_s")

    def add(state, k):
        return F.struct((state["sum"] + state["term"]).alias("sum"), (state["term"] * rest * (2 * k - 1 + odd) / (2 * k + odd)).alias("term"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term"))
    few = F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(F.lit(1).cast("long"), terms)), start, add, lambda state: state["sum"])
    even_share = F.col("_s") * few
    odd_share = (F.asin("_s") + F.when(terms > 0, F.col("_s") * F.sqrt(rest) * few).otherwise(0.0)) * (2 / 3.141592653589793)
    a = F.col("_df") - 0.5
    staged = staged.withColumns({"_y": F.when((F.col("_df") > SERIES) & (F.col("_s") < 1), -a * F.log1p(-F.col("_s") * F.col("_s"))), "_b": 48 * a * a})
    deviate = "((((((-0.4 * _y - 3.3) * _y - 24.0) * _y - 85.5) / (0.8 * _y * _y + 100.0 + _b) + _y + 3.0) / _b + 1.0) * sqrt(_y))"
    staged = staged.withColumn("_z", F.expr(deviate))
    p = (
        F.when(F.col("_df") <= 0, 1.0)
        .when(F.col("_s") == 1, 0.0)
        .when(F.col("_df") > SERIES, 2 * F.expr(upper_tail_sql("_z")))
        .when(odd == 1, 1 - odd_share)
        .otherwise(1 - even_share)
    )
    return staged.withColumn(out, F.when(F.col(r).isNotNull(), F.greatest(F.lit(0.0), p))).drop("_df", "_s", "_y", "_b", "_z")
