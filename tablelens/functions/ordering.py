"""Gap-free positions and running sums over a total order, without a single-task window.

An unpartitioned window sorts the whole input in one task.  Here rows are put in
order-preserving buckets that follow the data's distribution (quantile knots of the
leading sort key from a sketch, each knot interval split evenly); each bucket's row
count and sums become offsets through a running total over the buckets (a few
thousand small rows), and a window per bucket numbers and sums the rows inside it.
No task sorts more than one bucket.  A leading value that holds several knots is split
once more, by quantiles of the next sort key.  The knots are checkpointed, so every use of
the buckets agrees, also when a lost executor's work is repeated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import materialize

KNOTS = 128
SUB_BUCKETS = 64
# Texts that splitters are drawn from, how many splitters, and the characters kept of each.
TEXTS, SPLITTERS, TEXT_CHARS = 20_000, 1023, 1000


def with_count_at_most(df: DataFrame, values: str, x: Column, n: int, out: str) -> DataFrame:
    """Add ``out`` = how many of the sorted array column ``values`` (length ``n``) are
    ``<= x``: a binary search, one small projection per halving step."""
    width = 1
    while width * 2 <= n:
        width *= 2
    df = df.withColumn(out, F.lit(0))
    while width >= 1:
        nxt = F.col(out) + width
        df = df.withColumn(out, F.when((nxt <= n) & (F.element_at(values, nxt) <= x), nxt).otherwise(F.col(out)))
        width //= 2
    return df


def with_text_rank(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``, a number that never decreases along the order of ``text``; null for null.

    It tells how many splitters are not above a text.  They are drawn evenly from the sorted texts of
    a sample of about ``TEXTS`` rows, so that texts that begin alike are told apart where
    there are many of them.  The splitters are checkpointed, so every use of them agrees.
    """
    present = df.select(F.substring(text, 1, TEXT_CHARS).alias("t")).where(F.col("t").isNotNull())
    drawn = present.sample(min(1.0, TEXTS / max(1, present.count())), seed=5)
    listed = drawn.agg(F.sort_array(F.collect_list("t")).alias("t"))
    every = F.transform(F.sequence(F.lit(1), F.lit(SPLITTERS)), lambda i: F.get("t", F.floor(i * F.size("t") / (SPLITTERS + 1)).cast("int")))
    splitters = materialize(listed.select(every.alias("_splitters"), F.lit(0).alias("_g")))
    keyed = df.withColumns({"_text": text, "_g": F.lit(0)}).join(F.broadcast(splitters), "_g")
    # a binary search: halving steps from (SPLITTERS + 1) / 2 down to 1
    steps = F.lit([(SPLITTERS + 1) >> i for i in range(1, SPLITTERS.bit_length() + 1)])
    found = F.aggregate(steps, F.lit(0), lambda k, step: F.when(F.element_at("_splitters", k + step) <= F.col("_text"), k + step).otherwise(k))
    return keyed.withColumn(out, F.when(F.col("_text").isNotNull(), found)).drop("_g", "_text", "_splitters")


def ordered_positions(
    df: DataFrame,
    order: list[Column],
    lead_key: Column,
    groups: list[str] | None = None,
    sums: dict[str, Column] | None = None,
    tie_key: Column | None = None,
    few_groups: bool = True,
) -> DataFrame:
    """Add ``position`` (0-based, gap-free within each group) in ``order``, plus for each
    entry of ``sums`` an inclusive running sum named after it.

    ``lead_key`` is a numeric expression that never decreases along ``order`` (usually
    the first sort column as a number).  Buckets follow its distribution: a sketch
    gives ``KNOTS`` quantile knots per group, and each knot interval is split evenly
    into ``SUB_BUCKETS``, so a bucket holds about 1/8192 of its group.  ``tie_key`` is the
    same for the second sort column; with it, rows that share a frequent leading value are
    spread over ``SUB_BUCKETS`` too.  With ``few_groups`` (one per column, say) the knots, one
    small row per group, and the bucket offsets are broadcast.
    """
    groups = list(groups or [])
    sums = dict(sums or {})
    g = groups or ["_g"]
    base = df.withColumn("_lead", lead_key.cast("double"))
    if not groups:
        base = base.withColumn("_g", F.lit(0))
    for name, expr in sums.items():
        base = base.withColumn(f"_v_{name}", expr)
    if tie_key is not None:
        base = base.withColumn("_tie", tie_key.cast("double"))
    knots = materialize(base.groupBy(*g).agg(
        F.percentile_approx("_lead", _shares(KNOTS), 10_000).alias("_q"), F.min("_lead").alias("_lo"), F.max("_lead").alias("_hi")
    ))
    k = F.col("_k")
    edges = F.concat(F.array(F.col("_lo")), F.col("_q"), F.array(F.col("_hi")))
    left, right = F.element_at(edges, k + 1), F.element_at(edges, k + 2)
    sub = F.when(right > left, F.floor((F.col("_lead") - left) / (right - left) * SUB_BUCKETS)).otherwise(F.lit(0))
    sub = F.least(F.lit(SUB_BUCKETS - 1), F.greatest(F.lit(0), sub.cast("int")))
    # the knots are dropped right after use, so they never travel with the rows
    joined = with_count_at_most(base.join(F.broadcast(knots) if few_groups else knots, g), "_q", F.col("_lead"), KNOTS - 1, "_k")
    tagged = joined.withColumn("_bucket", (k * SUB_BUCKETS + sub) * (SUB_BUCKETS + 1)).drop("_q", "_lo", "_hi", "_k")
    if tie_key is not None:
        tagged = _split_ties(tagged, base, knots, g)
    per_bucket = tagged.groupBy(*g, "_bucket").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(f"_v_{name}").alias(f"_bs_{name}") for name in sums]
    )
    earlier = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *g, "_bucket",
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_bs_{name}").over(earlier), F.lit(0)).alias(f"_soff_{name}") for name in sums],
    )
    w = Window.partitionBy(*g, "_bucket").orderBy(*order)
    out = tagged.join(F.broadcast(offsets) if few_groups else offsets, [*g, "_bucket"]).withColumn(
        "position", (F.col("_off") + F.row_number().over(w) - 1).cast("long")
    )
    for name in sums:
        out = out.withColumn(name, F.col(f"_soff_{name}") + F.sum(f"_v_{name}").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    drop = ["_lead", "_tie", "_bucket", "_off", *[f"_v_{n}" for n in sums], *[f"_soff_{n}" for n in sums]]
    if not groups:
        drop.append("_g")
    return out.drop(*drop)


def _shares(n: int) -> Column:
    return F.lit(np.arange(1, n, dtype=np.float64) / n)


def _split_ties(tagged: DataFrame, base: DataFrame, knots: DataFrame, g: list[str]) -> DataFrame:
    """Spread the rows of every leading value that fills two knots or more (at most
    ``KNOTS / 2`` values per group) over buckets of their own, by quantiles of ``_tie``."""
    frequent = materialize(
        knots.select(*g, F.explode("_q").alias("_lead")).groupBy(*g, "_lead").agg(F.count(F.lit(1)).alias("_c"))
        # from 2**53 on, different long values can share a double; -1e300 stands for null
        .where((F.col("_c") > 1) & ((F.abs("_lead") < 2.0**53) | (F.col("_lead") == -1e300))).select(*g, "_lead")
    )
    if frequent.isEmpty():
        return tagged.drop("_tie")
    ties = materialize(base.join(F.broadcast(frequent), [*g, "_lead"]).groupBy(*g, "_lead").agg(
        F.percentile_approx("_tie", _shares(SUB_BUCKETS), 10_000).alias("_t")))
    split = with_count_at_most(tagged.join(F.broadcast(ties), [*g, "_lead"], "left"), "_t", F.col("_tie"), SUB_BUCKETS - 1, "_s")
    # such a value is the least of its bucket: what follows it there comes after all its parts
    part = F.when(F.col("_t").isNull(), F.lit(SUB_BUCKETS)).otherwise(F.col("_s"))
    return split.withColumn("_bucket", F.col("_bucket") + part).drop("_t", "_s", "_tie")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp, as a long.

    A timestamp without zone is read as it stands, whatever the session's time zone.
    """
    seconds = F.datediff(ts, F.lit("1970-01-01")).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    wall = seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.when(F.typeof(ts) == "timestamp_ntz", wall).otherwise(F.unix_micros(ts.cast("timestamp")))
