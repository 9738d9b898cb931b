"""Label ladders used by the report: severity, skew, cardinality, correlation and status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def missing_severity(pct: Column) -> Column:
    """Missing-percentage severity: 0 `None`, below 5 `Low`, below 20 `Moderate`, else `High`."""
    return (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct == 0, "None")
        .when(pct < 5, "Low")
        .when(pct < 20, "Moderate")
        .otherwise("High")
    )


def skew_label(skew: Column) -> Column:
    """Skew label from the skew rounded to 4 places; `N/A` when there is no skew."""
    r = F.round(skew, 4)
    return (
        F.when(skew.isNull(), "N/A")
        .when(r > 1, "Right-skewed")
        .when(r < -1, "Left-skewed")
        .otherwise("Symmetric")
    )


def cardinality_class(distinct: Column) -> Column:
    """Distinct count up to 10 `Low`, up to 50 `Medium`, else `High`."""
    return F.when(distinct <= 10, "Low").when(distinct <= 50, "Medium").otherwise("High")


def correlation_sign(r: Column) -> Column:
    return F.when(r > 0, "Positive").otherwise("Negative")


def correlation_strength(abs_r: Column) -> Column:
    return F.when(abs_r >= 0.9, "Very high").otherwise("High")


def missing_status(pct: Column) -> Column:
    """Overall missing status: above 10% red, above 0 amber, else green."""
    return F.when(pct > 10, "red").when(pct > 0, "amber").otherwise("green")


def duplicate_status(n: Column) -> Column:
    return F.when(n > 0, "red").otherwise("green")


def readable_bytes(n: Column) -> Column:
    """Bytes in 1024 steps up to TB with one decimal, e.g. `512.0 B`, `3.4 MB`."""
    x = n.cast("double")
    units = ["B", "KB", "MB", "GB", "TB"]
    expr = None
    for i, unit in enumerate(units):
        scaled = x / F.pow(F.lit(1024.0), F.lit(float(i)))
        text = F.concat(F.format_string("%.1f", scaled), F.lit(" " + unit))
        cond = scaled < 1024 if i < len(units) - 1 else F.lit(True)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return F.when(n.isNull(), F.lit(None).cast("string")).otherwise(expr)
