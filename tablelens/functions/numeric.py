"""Numeric helpers: histogram bins, repeatable sample keys, bias-corrected moments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin of ``x`` on ``[lo, hi]``: ``lo + i*step <= x < lo + (i+1)*step``.

    The last bin also takes its upper edge.  The first guess from the scaled value is
    corrected against the computed edges, so a value sitting on an edge lands where
    comparing it with ``lo + i*step`` says it should.
    """
    step = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.floor((x - lo) / (hi - lo) * F.lit(float(bins))).cast("int"), F.lit(bins - 1))
    guess = F.greatest(guess, F.lit(0))
    down = F.when(x < lo + guess.cast("double") * step, guess - 1).otherwise(guess)
    up = F.when((x >= lo + (down + 1).cast("double") * step) & (down < bins - 1), down + 1).otherwise(down)
    return up


def bin_edges(min_x: Column, max_x: Column) -> tuple[Column, Column]:
    """Histogram range: the data range, or ``x - 0.5`` to ``x + 0.5`` for a constant column."""
    lo = F.when(min_x == max_x, min_x - F.lit(0.5)).otherwise(min_x)
    hi = F.when(min_x == max_x, max_x + F.lit(0.5)).otherwise(max_x)
    return lo, hi


def sample_key(seed: int, *keys: Column) -> Column:
    """Repeatable sampling order: lowercase hex MD5 of ``seed:key``.

    The order depends only on the row's key, never on partitioning, so the same rows
    are drawn on every run and cluster layout.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.md5(text)


def corrected_skew(n: Column, g1: Column, m2_zero: Column) -> Column:
    """Sample skewness ``G1 = g1*sqrt(n(n-1))/(n-2)``; null below 3 values, 0 if constant."""
    nd = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(m2_zero, F.lit(0.0))
        .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    )


def corrected_kurtosis(n: Column, g2: Column, m2_zero: Column) -> Column:
    """Sample excess kurtosis ``((n+1)g2 + 6)(n-1)/((n-2)(n-3))``; null below 4 values, 0 if constant."""
    nd = n.cast("double")
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(m2_zero, F.lit(0.0))
        .otherwise(((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))
    )
