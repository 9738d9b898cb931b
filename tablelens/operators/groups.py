"""Grouped and two-way operators: bar-chart means and counts, crosstabs, Sankey flows, facets.

Null group keys are dropped first.  Grouped aggregates are partial-aggregated
map-side, so a hot key costs one row per task in the shuffle.  Top-k cuts over groups
are ``orderBy(...).limit(k)``, which Spark runs as a distributed top-k
(``TakeOrderedAndProject``); ranks are numbered afterwards on the ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, q
from tablelens.functions.numeric import bin_edges, bin_index


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_means(df: DataFrame, by: str, value: str, k: int = 15, mean_name: str | None = None) -> DataFrame:
    """Mean of ``value`` (finite values) per non-null ``by``, the ``k`` highest means."""
    x = finite(df, value)
    rows = df.select(q(by).alias(by), x.alias("_x")).where(F.col(by).isNotNull() & F.col("_x").isNotNull())
    name = mean_name or f"mean_{value}"
    agg = rows.groupBy(by).agg(F.avg("_x").alias(name), F.count(F.lit(1)).alias("n"))
    top = _ranked_top(agg, [F.desc(name), F.asc(by)], k)
    return top.select("rank", by, name, F.col("n").cast("long").alias("n"))


def group_counts(df: DataFrame, by: str, k: int = 15) -> DataFrame:
    """Rows per non-null ``by`` value, the ``k`` largest, with each one's share of those rows."""
    rows = df.where(q(by).isNotNull())
    agg = rows.groupBy(q(by).alias(by)).agg(F.count(F.lit(1)).alias("n"))
    total = rows.select(F.count(F.lit(1))).scalar()
    top = _ranked_top(agg, [F.desc("n"), F.asc(by)], k)
    return top.select("rank", by, F.col("n").cast("long").alias("n"), (F.col("n") * 100.0 / total).alias("pct"))


def stacked_means(df: DataFrame, by: str, measures: list[str], k: int = 12) -> DataFrame:
    """Means of several measures per ``by`` (first ``k`` keys ascending), each bar stacked on the last."""
    rows = df.where(q(by).isNotNull())
    agg = rows.groupBy(q(by).alias(by)).agg(*[F.avg(finite(df, m)).alias(f"_m{i}") for i, m in enumerate(measures)])
    top = agg.orderBy(by).limit(k)
    entries = []
    for i, m in enumerate(measures):
        base = sum((F.coalesce(F.col(f"_m{j}"), F.lit(0.0)) for j in range(i)), F.lit(0.0))
        entries.append(F.struct(F.lit(i).alias("_i"), F.lit(m).alias("measure"), F.col(f"_m{i}").alias("mean"), base.alias("base")))
    long = top.select(by, F.inline(F.array(*entries)))
    return long.orderBy(by, "_i").select(by, "measure", "mean", "base", (F.col("base") + F.col("mean")).alias("top"))


def crosstab_top(df: DataFrame, a: str, b: str, n: int = 8) -> DataFrame:
    """Counts of (a, b) for the top ``n`` values of each side by uncut totals, zero cells included.

    The kept values of each side are at most ``n``, so their grid is built by exploding
    two bounded arrays rather than joining the data with itself.
    """
    rows = df.where(q(a).isNotNull() & q(b).isNotNull()).select(q(a).alias(a), q(b).alias(b))
    cells = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    ta = cells.groupBy(a).agg(F.sum("n").alias("_t"))
    tb = cells.groupBy(b).agg(F.sum("n").alias("_t"))
    top_a = _ranked_top(ta, [F.desc("_t"), F.asc(a)], n).select(F.struct(F.col(a).alias("v"), F.col("rank").alias("r")).alias("s"))
    top_b = _ranked_top(tb, [F.desc("_t"), F.asc(b)], n).select(F.struct(F.col(b).alias("v"), F.col("rank").alias("r")).alias("s"))
    lb = top_b.agg(F.collect_list("s")).scalar()
    grid = (
        top_a.select(F.col("s").alias("sa"), F.explode(lb).alias("sb"))
        .select(F.col("sa.v").alias(a), F.col("sb.v").alias(b), F.col("sa.r").alias(f"{a}_rank"), F.col("sb.r").alias(f"{b}_rank"))
    )
    out = grid.join(cells, [a, b], "left")
    return out.orderBy(f"{a}_rank", f"{b}_rank").select(
        a, b, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.col(f"{a}_rank").cast("int").alias(f"{a}_rank"),
        F.col(f"{b}_rank").cast("int").alias(f"{b}_rank"),
    )


def sankey_nodes(df: DataFrame, src: str, tgt: str, n: int = 8, scale: float = 0.88, gap: float = 0.012) -> DataFrame:
    """Node totals after the cut and their stacked positions, sources and targets separately."""
    ct = crosstab_top(df, src, tgt, n)
    return _nodes(ct, src, tgt, scale, gap)


def _nodes(ct: DataFrame, src: str, tgt: str, scale: float, gap: float) -> DataFrame:
    s = ct.groupBy(F.lit("source").alias("side"), F.col(src).alias("label"), F.col(f"{src}_rank").alias("rank")).agg(F.sum("n").alias("total"))
    t = ct.groupBy(F.lit("target").alias("side"), F.col(tgt).alias("label"), F.col(f"{tgt}_rank").alias("rank")).agg(F.sum("n").alias("total"))
    nodes = s.unionByName(t)
    grand = F.greatest(F.lit(1), F.sum("total").over(Window.partitionBy("side")))
    height = F.lit(scale) * F.col("total") / F.col("_grand")
    w = Window.partitionBy("side").orderBy("rank")
    above = F.coalesce(F.sum("height").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (
        nodes.withColumn("_grand", grand)
        .withColumn("height", height)
        .withColumn("y_top", F.lit(1.0) - above - F.lit(gap) * (F.col("rank") - 1))
        .withColumn("y_bottom", F.col("y_top") - F.col("height"))
        .orderBy("side", "rank")
        .select("side", "label", F.col("rank").cast("int").alias("rank"), F.col("total").cast("long").alias("total"),
                "height", "y_bottom", "y_top")
    )


def sankey_links(df: DataFrame, src: str, tgt: str, n: int = 8, scale: float = 0.88, gap: float = 0.012) -> DataFrame:
    """One band per non-empty cell: width, and where it leaves its source and enters its target."""
    ct = crosstab_top(df, src, tgt, n)
    nodes = _nodes(ct, src, tgt, scale, gap)
    grand = ct.select(F.greatest(F.lit(1), F.sum("n"))).scalar()
    sn = nodes.where(F.col("side") == "source").select(F.col("label").alias(src), F.col("y_bottom").alias("_sy"))
    tn = nodes.where(F.col("side") == "target").select(F.col("label").alias(tgt), F.col("y_bottom").alias("_ty"))
    cells = ct.where(F.col("n") > 0).withColumn("width", F.lit(scale) * F.col("n") / grand)
    ws = Window.partitionBy(src).orderBy(f"{tgt}_rank").rowsBetween(Window.unboundedPreceding, -1)
    wt = Window.partitionBy(tgt).orderBy(f"{src}_rank").rowsBetween(Window.unboundedPreceding, -1)
    return (
        cells.join(sn, src).join(tn, tgt)
        .withColumn("source_y0", F.col("_sy") + F.coalesce(F.sum("width").over(ws), F.lit(0.0)))
        .withColumn("target_y0", F.col("_ty") + F.coalesce(F.sum("width").over(wt), F.lit(0.0)))
        .orderBy(f"{src}_rank", f"{tgt}_rank")
        .select(src, tgt, "n", "width", "source_y0", "target_y0")
    )


def facet_histogram(df: DataFrame, value: str, by: str, bins: int = 20, max_levels: int = 12) -> DataFrame:
    """Histogram of ``value`` per level of ``by`` on edges shared by all levels.

    Edges come from every present value, rows with a null level included.  More than
    ``max_levels`` levels give no rows.  Empty level-bins are zero-filled.
    """
    x = finite(df, value)
    rows = df.select(q(by).alias(by), x.alias("_x")).where(F.col("_x").isNotNull())
    lo, hi = bin_edges(F.col("_min"), F.col("_max"))
    edges = rows.agg(F.min("_x").alias("_min"), F.max("_x").alias("_max")).select(
        F.struct(lo.alias("lo"), hi.alias("hi")).alias("e")
    ).scalar()
    overall_mean = rows.select(F.avg("_x")).scalar()
    levels = df.where(q(by).isNotNull()).select(q(by).alias(by)).distinct()
    n_levels = levels.select(F.count(F.lit(1))).scalar()
    levels = levels.where(n_levels <= max_levels)
    counted = (
        rows.where(F.col(by).isNotNull())
        .withColumn("bin", bin_index(F.col("_x"), edges["lo"], edges["hi"], bins))
        .groupBy(by, "bin").agg(F.count(F.lit(1)).alias("n"))
    )
    level_stats = rows.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("level_n"), F.avg("_x").alias("_lm"))
    grid = levels.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))).withColumn(
        "_lo", edges["lo"]).withColumn("_hi", edges["hi"])
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (
        grid.join(counted, [by, "bin"], "left")
        .join(level_stats, by, "left")
        .orderBy(by, "bin")
        .select(
            by, F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + F.col("bin").cast("double") * step).alias("lo"),
            (F.col("_lo") + (F.col("bin") + 1).cast("double") * step).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.coalesce(F.col("level_n"), F.lit(0)).cast("long").alias("level_n"),
            F.when(F.coalesce(F.col("level_n"), F.lit(0)) > 0, F.col("_lm")).otherwise(overall_mean).alias("level_mean"),
        )
    )
