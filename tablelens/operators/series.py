"""Ordered-series operators: row positions, rolling means, daily series and KPIs.

A trailing mean over ``w`` rows is a difference of running sums,
``(P[i] - P[i-w]) / w``, so it costs one distributed running sum (see
``tablelens.functions.ordering``) and one grouping by position, where each row meets the
sum from ``w`` rows before, instead of an ``O(n*w)`` sliding frame in a single task.  Values are centred on their mean
before summing so that large sums do not cancel digits away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, kind_of, q
from tablelens.functions.ordering import epoch_micros, ordered_positions, with_text_rank
from tablelens.session import materialize


def row_index(df: DataFrame, order_by: list[str], keep: list[str] | None = None) -> DataFrame:
    """Every row with a gap-free 0-based ``row_index`` in ``order_by`` order, which may begin with a text column."""
    rows, lead = df.select(*[q(c) for c in dict.fromkeys([*(keep or df.columns), *order_by])]), None
    if kind_of(df.schema[order_by[0]].dataType) == "categorical":
        rows = with_text_rank(rows, q(order_by[0]), "_text_rank")
        lead = F.coalesce(F.col("_text_rank").cast("double"), F.lit(-1e300))
    out = ordered_positions(rows, [q(c) for c in order_by], _lead_of(df, order_by[0]) if lead is None else lead, tie_key=_tie_of(df, order_by))
    return out.withColumnRenamed("position", "row_index").select("row_index", *(keep or df.columns))


def _tie_of(df: DataFrame, order_by: list[str]) -> Column | None:
    """The second sort column as a number, if it has one."""
    if len(order_by) > 1 and kind_of(df.schema[order_by[1]].dataType) in ("numeric", "datetime"):
        return _lead_of(df, order_by[1])
    return None


def _lead_of(df: DataFrame, name: str) -> Column:
    """The leading sort column as a number that keeps its order; nulls come first, as in a sort."""
    from pyspark.sql import types as T

    dt = df.schema[name].dataType
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        number = epoch_micros(q(name)) if not isinstance(dt, T.DateType) else F.unix_date(q(name))
    else:
        number = q(name)
    return F.coalesce(number.cast("double"), F.lit(-1e300))


def rolling_trend(df: DataFrame, cols: list[str], order_by: list[str], keep: list[str], divisor: int,
                  window: int | None = None) -> DataFrame:
    """Per column: rows with a finite value, renumbered 0..n-1 in ``order_by`` order, with a
    trailing mean over ``w = max(1, n // divisor)`` rows (or ``window``); null for i < w-1."""
    # all columns share one order, so whole rows are sorted once, with a running count and sum for each column
    ids = list(dict.fromkeys(keep + order_by))
    values = df.select(*[q(k) for k in ids], *[finite(df, c).alias(f"_x{i}") for i, c in enumerate(cols)])
    found = values.agg(*[f(f"_x{i}") for i in range(len(cols)) for f in (F.count, F.avg)]).first()
    sizes, means = found[::2], [m or 0.0 for m in found[1::2]]
    widths = [window or max(1, n // divisor) for n in sizes]
    sums = {}
    for i, mean in enumerate(means):
        x = F.col(f"_x{i}")
        sums |= {f"_n{i}": x.isNotNull().cast("long"), f"_p{i}": F.coalesce(x - F.lit(mean), F.lit(0.0))}
    pos = ordered_positions(values, [q(k) for k in order_by], _lead_of(df, order_by[0]), sums=sums, tie_key=_tie_of(df, order_by))
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(sizes[i]).cast("long").alias("_n"), F.lit(widths[i]).cast("long").alias("_w"),
                        (F.col(f"_n{i}") - 1).alias("position"), F.col(f"_x{i}").alias("value"), F.col(f"_p{i}").alias("_P"))
               for i, c in enumerate(cols)]
    long = pos.drop("position").select(*[q(k) for k in keep], F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    stats = df.sparkSession.createDataFrame(list(zip(cols, means, widths)), "column_name string, _mean double, _w long")
    return _means_of_sums(long, stats, ["column_name"], keep)


def trailing_means(long: DataFrame, keys: list[str], order: list[Column], lead: Column, keep: list[str], w: Column,
                   tie_key: Column | None = None, few_groups: bool = True) -> DataFrame:
    """``(keys..., position, keep..., value, rolling_mean)``: each group's values in ``order`` with
    the mean of the last ``w`` of them, where ``w`` may use the group's size ``_n``."""
    small = F.broadcast if few_groups else lambda df: df
    stats = materialize(
        long.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean")).withColumn("_w", w.cast("long"))
    )
    centred = long.join(small(stats), keys).withColumn("_c", F.col("value") - F.col("_mean"))
    pos = ordered_positions(centred, order, lead, groups=keys, sums={"_P": F.col("_c")}, tie_key=tie_key, few_groups=few_groups)
    return _means_of_sums(pos, stats, keys, keep, few_groups)


def _means_of_sums(pos: DataFrame, stats: DataFrame, keys: list[str], keep: list[str], few_groups: bool = True) -> DataFrame:
    """Trailing means over ``_w`` rows from each row's ``position`` and running sum ``_P`` of distances from ``_mean``."""
    small = F.broadcast if few_groups else lambda df: df
    # each row goes to its own position and, with its running sum alone, to the one w rows later
    own = [*keep, "value", "_P"]
    here = F.struct(F.col("position"), *[q(c) for c in own], F.lit(None).cast("double").alias("_P_prev"))
    later = F.struct((F.col("position") + F.col("_w")).alias("position"),
                     *[F.lit(None).cast(pos.schema[c].dataType).alias(c) for c in own], F.col("_P").alias("_P_prev"))
    met = pos.select(*keys, "_n", F.inline(F.array(here, later))).where(F.col("position") < F.col("_n")).groupBy(
        *keys, "position").agg(*[F.max(q(c)).alias(c) for c in [*own, "_P_prev"]])
    out = met.join(small(stats), keys)
    mean = F.col("_mean") + (F.col("_P") - F.coalesce(F.col("_P_prev"), F.lit(0.0))) / F.col("_w")
    return out.withColumn("rolling_mean", F.when(F.col("position") >= F.col("_w") - 1, mean)).select(
        *keys, "position", *[q(c) for c in keep], "value", "rolling_mean"
    )


def time_trend(df: DataFrame, cols: list[str], order_by: list[str], keep: list[str], divisor: int = 30) -> DataFrame:
    """Time series per column with a trailing mean one ``divisor``-th of the series long."""
    return rolling_trend(df, cols, order_by, keep, divisor)


def index_trend(df: DataFrame, cols: list[str], order_by: list[str], keep: list[str], divisor: int = 20) -> DataFrame:
    """Row-position series per column (renumbered after dropping missing values) with a trailing mean."""
    return rolling_trend(df, cols, order_by, keep, divisor)


def trend_series(df: DataFrame, ts: str, value: str, window: int = 7) -> DataFrame:
    """Daily rows, gaps included: count, total of ``value`` and a ``window``-day trailing mean.

    The day count is bounded by the time span, not the row count, so the final window
    over days is small.
    """
    daily = df.groupBy(F.to_date(q(ts)).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(finite(df, value)), F.lit(0.0)).alias("total")
    )
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 day"))).alias("day"))
    filled = days.join(daily, "day", "left").select(
        "day", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("total", F.lit(0.0)).alias("total")
    )
    w = Window.orderBy("day")
    rm = F.avg("total").over(w.rowsBetween(-(window - 1), 0))
    return filled.withColumn("_i", F.row_number().over(w)).withColumn(
        "rolling_mean", F.when(F.col("_i") >= window, rm)
    ).orderBy("day").select("day", "n", "total", "rolling_mean")


def trend_kpis(df: DataFrame, ts: str, value: str, tie_break: list[str]) -> DataFrame:
    """First, last, change, % change, extremes, mean and least-squares slope per day."""
    x = finite(df, value)
    rows = df.where(q(value).isNotNull()).select(q(ts).alias("_ts"), *[q(c).alias(c) for c in tie_break], F.col(value).alias("_v"))
    key = F.struct(F.col("_ts"), *[F.col(c) for c in tie_break])
    days = epoch_micros(F.col("_ts")).cast("double") / F.lit(86_400_000_000.0)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("_v", key).alias("first"),
        F.max_by("_v", key).alias("last"),
        F.min("_v").alias("min"), F.max("_v").alias("max"), F.avg("_v").alias("mean"),
        F.regr_slope("_v", days).alias("slope"),
    )
    change = F.col("last") - F.col("first")
    return agg.select(
        F.col("n").cast("long").alias("n"), "first", "last", change.alias("change"),
        F.when(F.col("first") != 0, change * 100.0 / F.abs("first")).alias("pct_change"),
        "min", "max", "mean", "slope",
    )
