"""Numeric column operators: moments, quartiles, IQR fences, box plots, histograms, KDE.

All of them run on the long table ``(column_name, x)`` of finite values, so one
aggregate serves every column and per-column results come out as rows.  Small
per-column tables (fences, edges, grids) are broadcast: their size is bounded by the
width of the schema, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import numeric_long
from tablelens.functions.labels import skew_label
from tablelens.functions.numeric import bin_edges, bin_index, corrected_kurtosis, corrected_skew
from tablelens.functions.quantiles import approx_quantiles, exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def _order(cols: list[str]):
    """Sort key that puts result rows in the given column order."""
    return F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))


def quartile_table(long: DataFrame, keys: list[str] | None = None, few_groups: bool = True) -> DataFrame:
    """Per group: n, mean, std, min, max, skew/kurtosis inputs and exact q1, median, q3."""
    keys = keys or ["column_name"]
    x = F.col("x")
    extra = [
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ]
    q = exact_quantiles(long, keys, QUARTILES, few_groups=few_groups, extra=extra,
                        extra_names=["mean", "std", "min", "max"])
    return q.select(
        *keys, "n", "mean", "std", "min",
        F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3"), "max",
    )


def numeric_stats(df: DataFrame, cols: list[str], stats: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column with values.

    ``stats`` may pass a ``quartile_table`` of the same columns computed once before.
    """
    t = stats if stats is not None else quartile_table(numeric_long(df, cols))
    return t.orderBy(_order(cols)).select(
        "column_name", F.col("n").cast("long").alias("count"), "mean", "std", "min", "q1", "median", "q3", "max"
    )


def shape_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis with a skew label (one aggregate)."""
    long = numeric_long(df, cols)
    x = F.col("x")
    agg = long.groupBy("column_name").agg(
        F.count(x).alias("n"), F.skewness(x).alias("g1"), F.kurtosis(x).alias("g2"), (F.min(x) == F.max(x)).alias("_const")
    )
    skew = corrected_skew(F.col("n"), F.col("g1"), F.col("_const"))
    kurt = corrected_kurtosis(F.col("n"), F.col("g2"), F.col("_const"))
    return agg.orderBy(_order(cols)).select(
        "column_name", F.col("n").cast("long").alias("n"), skew.alias("skew"), kurt.alias("kurtosis")
    ).withColumn("skew_label", skew_label(F.col("skew")))


def fences(t: DataFrame, k: float = 1.5) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return t.withColumn("iqr", iqr).withColumn("lower_fence", F.col("q1") - F.lit(k) * iqr).withColumn(
        "upper_fence", F.col("q3") + F.lit(k) * iqr
    )


def iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5, stats: DataFrame | None = None) -> DataFrame:
    """IQR fences and the count of values strictly outside them, per column."""
    long = numeric_long(df, cols)
    f = fences(stats if stats is not None else quartile_table(long), k)
    counted = long.join(F.broadcast(f.select("column_name", "lower_fence", "upper_fence")), "column_name").groupBy(
        "column_name"
    ).agg(F.count_if((F.col("x") < F.col("lower_fence")) | (F.col("x") > F.col("upper_fence"))).alias("outliers"))
    return f.join(counted, "column_name").orderBy(_order(cols)).select(
        "column_name", F.col("n").cast("long").alias("count"), "q1", "q3", "iqr", "lower_fence", "upper_fence",
        F.col("outliers").cast("long").alias("outliers"), (F.col("outliers") * 100.0 / F.col("n")).alias("outlier_pct"),
    )


def whiskers(long: DataFrame, t: DataFrame, k: float = 1.5, keys: list[str] | None = None, few_groups: bool = True) -> DataFrame:
    """Box whiskers: the most extreme observed values within the fences, never inside the box."""
    keys = keys or ["column_name"]
    f = fences(t, k).select(*keys, "q1", "median", "q3", "lower_fence", "upper_fence")
    j = long.join(F.broadcast(f) if few_groups else f, keys)
    x = F.col("x")
    w = j.groupBy(*keys).agg(
        F.min(F.when(x >= F.col("lower_fence"), x)).alias("_lo_in"),
        F.max(F.when(x <= F.col("upper_fence"), x)).alias("_hi_in"),
    )
    return f.join(w, keys).select(
        *keys, "q1", "median", "q3",
        F.least(F.col("q1"), F.col("_lo_in")).alias("lower_whisker"),
        F.greatest(F.col("q3"), F.col("_hi_in")).alias("upper_whisker"),
    )


def box_stats(df: DataFrame, cols: list[str], k: float = 1.5, stats: DataFrame | None = None) -> DataFrame:
    """Quartiles, whiskers and the number of points beyond the whiskers, per column."""
    long = numeric_long(df, cols)
    wk = whiskers(long, stats if stats is not None else quartile_table(long), k)
    x = F.col("x")
    fl = long.join(F.broadcast(wk.select("column_name", "lower_whisker", "upper_whisker")), "column_name").groupBy(
        "column_name"
    ).agg(F.count_if((x < F.col("lower_whisker")) | (x > F.col("upper_whisker"))).alias("n_fliers"))
    return wk.join(fl, "column_name").orderBy(_order(cols)).select(
        "column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("n_fliers").cast("long").alias("n_fliers")
    )


def outlier_rows(df: DataFrame, cols: list[str], key: list[str], k: float = 1.5) -> DataFrame:
    """Every value beyond its column's whiskers, with the row key and the side.

    The result can be as large as the input, so it stays a distributed DataFrame.
    """
    long = numeric_long(df, cols, ids=key)
    wk = whiskers(long.select("column_name", "x"), quartile_table(long.select("column_name", "x")), k)
    j = long.join(F.broadcast(wk.select("column_name", "lower_whisker", "upper_whisker")), "column_name")
    side = F.when(F.col("x") < F.col("lower_whisker"), "low").when(F.col("x") > F.col("upper_whisker"), "high")
    return j.withColumn("side", side).where(F.col("side").isNotNull()).select(*key, "column_name", F.col("x").alias("value"), "side")


def histogram(df: DataFrame, cols: list[str], bins: int = 30, stats: DataFrame | None = None) -> DataFrame:
    """Equal-width bins per column with every bin present, plus the column's mean and median."""
    long = numeric_long(df, cols)
    t = stats if stats is not None else quartile_table(long)
    lo, hi = bin_edges(F.col("min"), F.col("max"))
    edges = t.select("column_name", "mean", "median", lo.alias("_lo"), hi.alias("_hi"))
    x = F.col("x")
    counts = (
        long.join(F.broadcast(edges.select("column_name", "_lo", "_hi")), "column_name")
        .withColumn("bin", bin_index(x, F.col("_lo"), F.col("_hi"), bins))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    grid = edges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .orderBy(_order(cols), "bin")
        .select(
            "column_name",
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + F.col("bin").cast("double") * step).alias("lo"),
            (F.col("_lo") + (F.col("bin") + 1).cast("double") * step).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            "mean",
            "median",
        )
    )


# Terms of the expansion around a cell's centre, and cells read on either side of a grid point.
TERMS, NEAR_CELLS = 18, 9


def kde_grid(long: DataFrame, keys: list[str], points: int, min_n: int = 5, few_groups: bool = True) -> DataFrame:
    """Gaussian KDE (Scott's bandwidth) of each group on ``points`` evenly spaced points.

    A fast Gauss transform: values are summed into moments of cells one bandwidth wide, and a
    grid point reads the cells within nine bandwidths.  With t a value's distance from its cell's
    centre and u the grid point's, the kernel is ``exp(-u*u/2) * sum(He_k(u) * t**k / k!)``, where
    He_k are Hermite polynomials; ``TERMS`` terms leave an error below 1e-11 of a kernel.  So the
    work for a value doesn't depend on the number of grid points.

    Groups with fewer than ``min_n`` values or no spread are skipped.
    """
    x = F.col("x")
    small = F.broadcast if few_groups else lambda df: df
    stats = long.groupBy(*keys).agg(
        F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("min"), F.max(x).alias("max")
    ).where((F.col("n") >= min_n) & (F.col("min") < F.col("max")) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))

    placed = long.join(small(stats.select(*keys, "min", "h")), keys).withColumn("_z", (x - F.col("min")) / F.col("h"))
    placed = placed.withColumn("_cell", F.floor("_z")).withColumn("_t", F.col("_z") - F.col("_cell") - 0.5)
    powers = [F.sum(F.pow("_t", F.lit(k)) / math.factorial(k)) for k in range(TERMS)]
    cells = placed.groupBy(*keys, "_cell").agg(F.array(*powers).alias("_moments"))

    gx = F.col("min") + F.col("point").cast("double") * (F.col("max") - F.col("min")) / F.lit(float(points - 1))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn("gx", gx)
    grid = grid.withColumn("_v", (F.col("gx") - F.col("min")) / F.col("h")).withColumn("_at", F.floor("_v"))
    # grid points in one cell read the same cells, which are gathered once for all of them; with many groups
    # these tables grow far beyond what the planner expects of an explode, so they are never broadcast
    wide = (lambda df: df) if few_groups else lambda df: df.hint("merge")
    near = grid.select(*keys, "_at").distinct().withColumn("_cell", F.explode(F.sequence(F.col("_at") - NEAR_CELLS, F.col("_at") + NEAR_CELLS)))
    read = near.join(wide(cells), [*keys, "_cell"]).groupBy(*keys, "_at").agg(F.sort_array(F.collect_list(F.struct("_cell", "_moments"))).alias("_near"))
    # He_(k+1)(u) = u He_k(u) - k He_(k-1)(u)
    kernels = F.expr(
        "aggregate(transform(_near, c -> struct(_v - c._cell - 0.5D AS u, c._moments AS moments)), 0D, (sum, c) -> sum + exp(-c.u * c.u / 2) *"
        " aggregate(c.moments, struct(0D AS before, 1D AS he, 0D AS k, 0D AS total),"
        " (a, m) -> struct(a.he AS before, c.u * a.he - a.k * a.before AS he, a.k + 1D AS k, a.total + m * a.he AS total), a -> a.total))")
    # a grid point far from all values has no cell near it
    return grid.join(wide(read), [*keys, "_at"], "left").select(
        *keys, "point", F.col("gx").alias("x"),
        (F.greatest(F.coalesce(kernels, F.lit(0.0)), F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def violin_density(df: DataFrame, cols: list[str], points: int = 100, stats: DataFrame | None = None) -> DataFrame:
    """Kernel density on ``points`` grid points per column, with mean, median and extremes."""
    long = numeric_long(df, cols)
    t = (stats if stats is not None else quartile_table(long)).select("column_name", "mean", "median", "min", "max")
    d = kde_grid(long, ["column_name"], points)
    return d.join(F.broadcast(t), "column_name").orderBy(_order(cols), "point").select(
        "column_name", F.col("point").cast("int").alias("point"), "x", "density", "mean", "median", "min", "max"
    )


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles with rank error about ``n/accuracy``; n, min and max are exact."""
    long = numeric_long(df, cols)
    a = approx_quantiles(long, ["column_name"], QUARTILES, accuracy=accuracy)
    mm = long.groupBy("column_name").agg(F.min("x").alias("min"), F.max("x").alias("max"))
    return a.join(mm, "column_name").orderBy(_order(cols)).select(
        "column_name", F.col("n").cast("long").alias("n"), "min",
        F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3"), "max",
    )


def skew_outlier_columns(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Screening row per column: n, mean, skew and its label, IQR outliers, and a flag."""
    s = shape_stats(df, cols).select("column_name", "skew", "skew_label")
    o = iqr_outliers(df, cols, k).select("column_name", "count", "outliers")
    m = numeric_long(df, cols).groupBy("column_name").agg(F.avg("x").alias("mean"))
    flagged = (F.abs(F.round(F.col("skew"), 4)) > 1) | (F.col("outliers") > 0)
    return o.join(s, "column_name").join(m, "column_name").orderBy(_order(cols)).select(
        "column_name", F.col("count").alias("n"), "mean", "skew",
        F.when(F.col("skew").isNull(), "Symmetric").otherwise(F.col("skew_label")).alias("skew_label"), "outliers",
        F.coalesce(flagged, F.col("outliers") > 0).alias("flagged"),
    )
