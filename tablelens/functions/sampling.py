"""Repeatable, layout-independent samples: the first ``k`` rows per group in MD5 order.

Rows are ordered by the lowercase hex MD5 of ``seed:key`` and then by tie-break
columns.  Sorting a whole group to find its first ``k`` rows would put that group in
one task, so the work is cut down first:

1. one aggregate counts, per group, the rows by the number of leading zero bits of
   their MD5 (at most 61 small rows per group);
2. the deepest level that still keeps ``k`` rows is chosen per group; a row with
   fewer leading zeros has a larger MD5 than every kept row, so it cannot be among
   the first ``k`` and dropping it is exact;
3. identical rows are collapsed with a count before the window sort, so a key that
   is copied millions of times costs one row, and the copies are re-emitted only up
   to ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def leading_zero_bits(md5_hex: Column) -> Column:
    """Leading zero bits of an MD5 given as lowercase hex, capped at 60."""
    zeros = F.length(F.regexp_extract(md5_hex, "^0*", 0))
    digit = F.conv(F.substring(md5_hex, zeros + 1, 1), 16, 10).cast("double")
    bits = zeros * 4 + F.lit(3) - F.floor(F.log2(digit)).cast("int")
    return F.least(F.lit(60), bits.cast("int"))


def first_k(df: DataFrame, groups: list[str], order_hash: Column, tie_break: list[Column], k: int,
            few_groups: bool = True) -> DataFrame:
    """The first ``k`` rows of every group of ``df`` ordered by ``order_hash`` then ``tie_break``.

    Returns the columns of ``df`` plus ``_rank`` (1-based within the group) and
    ``_group_n``, the number of rows kept for the group.
    """
    cols = df.columns
    base = df.withColumn("_md5", order_hash).withColumn("_lz", leading_zero_bits(F.col("_md5")))
    # rows with at least j leading zero bits hash below 2^(128-j); the deepest level
    # that still keeps k rows bounds the first k exactly
    per_level = base.groupBy(*groups, "_lz").agg(F.count(F.lit(1)).alias("_c"))
    deeper = Window.partitionBy(*groups).orderBy(F.desc("_lz")).rowsBetween(Window.unboundedPreceding, 0)
    levels = per_level.withColumn("_cum", F.sum("_c").over(deeper)).groupBy(*groups).agg(
        F.coalesce(F.max(F.when(F.col("_cum") >= k, F.col("_lz"))), F.lit(0)).alias("_lvl"),
        F.least(F.lit(k), F.sum("_c")).alias("_group_n"),
    )
    if not groups:
        # one group: its level and size are two scalars (at most 61 counted rows behind them)
        lvl = levels.select(F.coalesce(F.max("_lvl"), F.lit(0))).scalar()
        kept = base.where(F.col("_lz") >= lvl).withColumn("_group_n", levels.select(F.coalesce(F.max("_group_n"), F.lit(0))).scalar())
    else:
        kept = base.join(F.broadcast(levels) if few_groups else levels, groups).where(F.col("_lz") >= F.col("_lvl"))
    collapsed = kept.groupBy(*groups, "_group_n", "_md5", *[c for c in cols if c not in groups]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    order = [F.col("_md5")] + tie_break
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = (
        collapsed.withColumn("_before", F.coalesce(F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .where(F.col("_before") < k)
        .withColumn("_emit", F.least(F.col("_copies"), F.lit(k) - F.col("_before")))
        .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_emit").cast("long"))))
        .withColumn("_rank", (F.col("_before") + F.col("_i")).cast("long"))
    )
    return ranked.select(*cols, "_rank", "_group_n")
