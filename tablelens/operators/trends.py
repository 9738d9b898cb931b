"""Trends over calendar time: lines through each group's weeks, and series at several grains.

Both first sum the rows into calendar buckets, map-side, so everything after that works on
a few rows per bucket, however many rows a busy group or hour has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, q
from tablelens.functions.student import with_p_value

#: Grains of a trend page and how many buckets their rolling means cover: 36 hours, 7 days, 4 weeks, 3 months.
GRAINS = {"hour": 36, "day": 7, "week": 4, "month": 3}


def week_number(day: Column) -> Column:
    """Weeks since the one of 1970-01-01; they start on Monday."""
    return F.floor((F.unix_date(day) + 3) / 7)


def group_trends(df: DataFrame, key: str, ts: str, value: str, places: int = 2, level: float = 0.05) -> DataFrame:
    """The least-squares line through each group's weekly totals of ``value``, with its significance.

    A series runs from the group's first to its last week with a value; weeks without one count
    as 0, but get no rows: their share of every sum follows from their number.  Rows without
    a key, a time or a finite value are left out.  Totals are rounded to ``places``.
    ``direction`` is ``rising`` or ``falling`` where the p-value is below ``level``, else ``flat``.
    """
    rows = df.select(q(key).alias(key), week_number(F.to_date(q(ts))).alias("x"), finite(df, value).alias("v")).dropna()
    weekly = rows.groupBy(key, "x").agg(F.round(F.sum("v"), places).alias("y"))
    own = Window.partitionBy(key)
    n, middle = F.max("x").over(own) - F.min("x").over(own) + 1, (F.max("x").over(own) + F.min("x").over(own)) / 2
    placed = weekly.withColumns({"n_weeks": n, "_middle": middle, "_total": F.sum("y").over(own)}).withColumn("_mean", F.col("_total") / F.col("n_weeks"))
    sums = placed.groupBy(key, "n_weeks").agg(
        F.sum((F.col("x") - F.col("_middle")) * F.col("y")).alias("_xy"),
        F.sum(F.pow(F.col("y") - F.col("_mean"), F.lit(2))).alias("_yy"),
        F.max("_mean").alias("_mean"), F.count(F.lit(1)).alias("_filled"), F.min("y").alias("_low"), F.max("y").alias("_high"),
    )
    n = F.col("n_weeks").cast("double")
    xx = n * (n * n - 1) / 12
    yy = F.col("_yy") + (n - F.col("_filled")) * F.col("_mean") * F.col("_mean")
    constant = (F.col("_low") == F.col("_high")) & ((F.col("_filled") == n) | (F.col("_low") == 0))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("_xy", F.sqrt(xx * yy))))
    fitted = sums.select(
        key, F.col("n_weeks").cast("long").alias("n_weeks"),
        F.when(n > 1, F.when(constant, 0.0).otherwise(F.try_divide("_xy", xx))).alias("slope"),
        F.when(n <= 2, 0.0).when(~constant, r).alias("r"),
    )
    tested = with_p_value(fitted, "r", "n_weeks", "p_value").withColumn("p_value", F.round("p_value", 5))
    way = F.when((F.col("p_value") < level) & (F.col("slope") > 0), "rising").when((F.col("p_value") < level) & (F.col("slope") < 0), "falling")
    return tested.withColumn("direction", F.coalesce(way, F.lit("flat")))


def bucket_series(df: DataFrame, ts: str, measures: list[str], grains: dict[str, int] = GRAINS) -> DataFrame:
    """Count, total and mean of every measure in every calendar bucket with values, at each grain.

    ``rolling_mean`` is the mean of all single values in the bucket and those before it that its
    grain's window covers, empty ones included; it is null where the window begins before the
    measure's first bucket.  The rows are read once, into hours; coarser buckets add those up.
    """
    values = [F.struct(F.lit(m).alias("measure"), F.count(finite(df, m)).alias("n"), F.sum(finite(df, m)).alias("total")) for m in measures]
    hours = df.where(q(ts).isNotNull()).groupBy(F.to_date(q(ts)).alias("day"), F.hour(q(ts)).alias("hour")).agg(F.array(*values).alias("m"))
    hours = hours.select("day", "hour", F.inline("m")).where("n > 0")
    day, number = F.col("day"), F.unix_date("day").cast("long")
    # a bucket's number, in which neighbours differ by one, and its first moment
    buckets = {
        "hour": (number * 24 + F.col("hour"), day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))),
        "day": (number, day.cast("timestamp_ntz")),
        "week": (week_number(day), F.date_sub(day, F.pmod(F.unix_date(day) + 3, F.lit(7))).cast("timestamp_ntz")),
        "month": (F.year(day).cast("long") * 12 + F.month(day), F.trunc(day, "month").cast("timestamp_ntz")),
    }
    places = F.array(*[F.struct(F.lit(g).alias("grain"), buckets[g][0].cast("long").alias("number"), buckets[g][1].alias("bucket_start")) for g in grains])
    series = hours.select("measure", "n", "total", F.inline(places)).groupBy("measure", "grain", "number", "bucket_start").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    line = Window.partitionBy("measure", "grain").orderBy("number")
    rolling = F.lit(None).cast("double")
    for grain, width in grains.items():
        frame = line.rangeBetween(1 - width, 0)
        whole = F.col("number") - (width - 1) >= F.min("number").over(Window.partitionBy("measure", "grain"))
        rolling = F.when((F.col("grain") == grain) & whole, F.sum("total").over(frame) / F.sum("n").over(frame)).otherwise(rolling)
    return series.select("measure", "grain", "bucket_start", "n", F.round("total", 6).alias("total"),
                         F.round(F.col("total") / F.col("n"), 6).alias("mean"), F.round(rolling, 6).alias("rolling_mean"))
