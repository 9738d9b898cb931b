"""Exact and approximate quantiles over a long table ``(keys..., x)``.

``percentile`` keeps every distinct value of a group in one task's memory, which
does not hold when one column of a 100 TB table is a single group.  The exact route
here stays distributed and bounded:

1. one pass computes a Greenwald-Khanna sketch per group (``percentile_approx``),
   together with any other per-group aggregates the caller wants, and from it a
   narrow value bracket around every wanted rank;
2. a second pass tags each value with the brackets it falls in, or as lying below a
   bracket, and counts rows per ``(group, quantile, value)``; all values below a
   bracket collapse into one count, and repeated values into one row, map-side;
3. a window over those counted rows per ``(group, quantile)`` (a bracket's distinct
   values, a tiny share of the data) gives cumulative ranks, which pin the exact
   order statistics.

The result is the linear interpolation at 0-based position ``(n-1)*q`` of the sorted
values, the definition of pandas, NumPy and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the sketch (Spark's ``accuracy`` is its inverse).
SKETCH_ACCURACY = 100_000
# Bracket half-widths, as shares of n: 2^j / accuracy for j = 0..16.  The narrowest
# one that is provably wide enough for the group's n is used.
_LEVELS = 17


def _qname(i: int) -> str:
    return f"_q{i}"


def exact_quantiles(long: DataFrame, keys: list[str], probs: list[float], value: str = "x",
                    few_groups: bool = True, extra: list[Column] | None = None,
                    extra_names: list[str] | None = None) -> DataFrame:
    """Per group of ``keys``: ``n``, one column ``_q{i}`` per probability (exact), and the
    ``extra`` aggregates (named ``extra_names``), which ride along in the first pass.

    ``long`` must hold only non-null values in ``value``.  ``few_groups`` says that the
    number of groups is bounded by the schema (one per column), so the per-group
    brackets are broadcast; otherwise the join is left to the planner.
    """
    x = F.col(value)
    acc = SKETCH_ACCURACY
    ladder = []
    for p in probs:
        for j in range(_LEVELS):
            m = 2.0 ** j / acc
            ladder += [max(0.0, p - m), min(1.0, p + m)]
    sketch = long.groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.min(x).alias("_min"),
        F.max(x).alias("_max"),
        F.percentile_approx(x, F.lit(np.array(ladder, dtype=np.float64)), acc).alias("_b"),
        *(extra or []),
    )
    # A sketch value at share p+-m has a true rank within n/accuracy of (p+-m)*n, so a
    # half-width m >= 2/accuracy + 4/n surely holds ranks floor((n-1)p) and the next:
    # level j = ceil(log2(2 + 4*accuracy/n)).  Brackets reaching 0 or 1 use the extremes.
    level = F.least(F.lit(_LEVELS - 1), F.ceil(F.log2(F.lit(2.0) + F.lit(4.0 * acc) / F.col("n"))).cast("int"))
    half = F.pow(F.lit(2.0), level.cast("double")) / F.lit(float(acc))
    bounds = []
    for i, p in enumerate(probs):
        at = (F.lit(i * _LEVELS) + level) * 2 + 1
        lo = F.when(F.lit(p) - half <= 0, F.col("_min")).otherwise(F.element_at("_b", at))
        hi = F.when(F.lit(p) + half >= 1, F.col("_max")).otherwise(F.element_at("_b", at + 1))
        pos = (F.col("n") - 1).cast("double") * F.lit(p)
        bounds.append(F.struct(F.lit(i).alias("qi"), lo.alias("lo"), hi.alias("hi"), pos.alias("pos")))
    brackets = sketch.select(*keys, F.array(*bounds).alias("_br"))
    brackets = F.broadcast(brackets) if few_groups else brackets

    # spelled out bracket by bracket: Spark compiles this, but interprets a function over the array for every value
    of = [F.col("_br")[i] for i in range(len(probs))]
    tags = F.array(*[F.struct(b["qi"].alias("qi"), b["pos"].alias("pos"), F.when(x >= b["lo"], x).alias("xc"), (x <= b["hi"]).alias("_keep"))
                     for b in of])
    counted = long.join(brackets, keys).select(*keys, F.inline(tags)).where("_keep").groupBy(*keys, "qi", "pos", "xc").agg(
        F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys, "qi").orderBy(F.asc_nulls_first("xc"))
    k = F.floor("pos")
    cum = F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("_cum", cum).withColumn("_prev", F.col("_cum") - F.col("_c")).withColumn("_k", k)

    def holds(r: Column) -> Column:
        """The counted row holds 0-based rank ``r``."""
        return (F.col("_prev") <= r) & (r < F.col("_cum"))

    hits = ranked.where(F.col("xc").isNotNull() & (holds(F.col("_k")) | holds(F.col("_k") + 1)))
    picked = hits.groupBy(*keys, "qi").agg(
        F.max(F.when(holds(F.col("_k")), F.col("xc"))).alias("_v0"),
        F.max(F.when(holds(F.col("_k") + 1), F.col("xc"))).alias("_v1"),
        F.first(F.col("pos") - F.col("_k")).alias("_frac"),
    )
    v0, frac = F.col("_v0"), F.col("_frac")
    v1 = F.coalesce(F.col("_v1"), v0)
    interp = F.when(frac == 0, v0).otherwise(v0 + (v1 - v0) * frac)
    wide = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("qi") == i, interp)).alias(_qname(i)) for i in range(len(probs))]
    )
    return sketch.select(*keys, "n", *(extra_names or [])).join(wide, keys, "left")


def approx_quantiles(long: DataFrame, keys: list[str], probs: list[float], value: str = "x", accuracy: int = 10_000) -> DataFrame:
    """Per group: ``n`` and sketch quantiles ``_q{i}`` with rank error about ``n/accuracy``."""
    x = F.col(value)
    out = long.groupBy(*keys).agg(F.count(x).alias("n"), F.percentile_approx(x, probs, accuracy).alias("_a"))
    return out.select(*keys, "n", *[F.col("_a")[i].alias(_qname(i)) for i in range(len(probs))])
