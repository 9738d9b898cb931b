"""Profiles that add up: one stored summary per day and column, from which any span of days is profiled.

A summary holds exact counts, extremes and sums beside two mergeable sketches: HyperLogLog
for distinct values and KLL for quantiles.  Merging days' sketches gives the sketch
of the span, with the same relative error, whatever the order.  A day that changes is summarised again
by itself; no other day is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, is_missing, q

#: 2**12 registers: distinct counts have a standard error of 1.6 %.
DISTINCT_BITS = 12
#: Ranks of quantiles are off by about 0.5 % of the values at most.
RANK_SIZE = 600


def summarise_days(df: DataFrame, ts: str, measures: list[str]) -> DataFrame:
    """One row per day of ``ts`` and column of ``df``; only ``measures`` have extremes, sums and quantile sketches.

    Rows without a time belong to no day and are left out.
    """
    def summary(c: str):
        # hashes stand for the values, so that all types and the empty text count alike
        distinct = F.hll_sketch_agg(F.when(~is_missing(df, c), F.xxhash64(q(c))), DISTINCT_BITS)
        x = finite(df, c) if c in measures else None
        numbers = [F.count(x), F.min(x), F.max(x), F.sum(x), F.kll_sketch_agg_double(x, RANK_SIZE)] if x is not None else [F.lit(None)] * 5
        types = {"n": "long", "min": "double", "max": "double", "sum": "double", "ranks": "binary"}
        return F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(is_missing(df, c)).alias("missing"), distinct.alias("distinct"),
                        *[number.cast(t).alias(name) for number, (name, t) in zip(numbers, types.items())])

    dated = df.where(q(ts).isNotNull())
    return dated.groupBy(F.to_date(q(ts)).alias("day")).agg(F.array(*[summary(c) for c in df.columns]).alias("s")).select("day", F.inline("s"))


def store_days(summaries: DataFrame, folder: str, only_these: bool = False) -> None:
    """Write each day's summaries to its own partition of ``folder``, in place of that day's earlier ones.

    Other days stay as they are, unless ``only_these`` are to remain.
    """
    mode = "static" if only_these else "dynamic"
    summaries.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("day").parquet(folder)


def profile_spans(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """For every stored day and column, a profile of the ``days`` calendar days that end on it.

    Reads only the summaries in ``folder``.  A column's days meet in one task, which the length of
    the calendar bounds.
    """
    stored = spark.read.parquet(folder).repartition("column_name")
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("end")
    spans = stored.select("*", ends).groupBy("column_name", "end").agg(
        F.max("day").alias("day"), F.sum("n_rows").alias("n_rows"), F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("approx_distinct"),
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"), F.sum("sum").alias("sum"), F.kll_merge_agg_double("ranks").alias("ranks"),
    ).where(F.col("day") == F.col("end"))  # spans that end on a day without rows are left out
    quantile = lambda share: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(share)))
    return spans.select(
        "day", "column_name", "n_rows", "missing", F.col("approx_distinct").cast("long").alias("approx_distinct"),
        "min", quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"), "max", F.try_divide("sum", "n").alias("mean"),
    )
