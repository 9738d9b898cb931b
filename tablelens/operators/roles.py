"""Column roles: which columns each report chart uses.

Numeric, text and timestamp columns are taken in schema order; text columns are
further chosen by their distinct count ``d``, from one aggregate of exact distinct
counts.  The rules are column expressions over that one-row aggregate, so the picks
are computed on the cluster and only the small role table is ever collected.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import columns_of_kind, q

ROLE_SCHEMA = "chart string, role string, position int, column_name string"


def column_roles(df: DataFrame, exclude: tuple[str, ...] = (), counts: DataFrame | None = None) -> DataFrame:
    """Rows ``(chart, role, position, column_name)``; picks that are unavailable give no row.

    ``counts`` may pass the ``value_count_table`` of the text columns computed once before.
    """
    num = columns_of_kind(df, "numeric", exclude)
    cat = columns_of_kind(df, "categorical", exclude)
    dt = [f.name for f in df.schema.fields
          if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) and f.name not in exclude]
    fixed = []
    for p, (a, b) in enumerate(list(combinations(num[:6], 2))[:6], start=1):
        fixed += [("scatter", "x", p, a), ("scatter", "y", p, b)]
    if dt:
        fixed.append(("line", "time", 1, dt[0]))
        fixed += [("line", "y", i + 1, c) for i, c in enumerate(num[:5])]
    if len(num) >= 1:
        fixed += [("bar", "value", i + 1, c) for i, c in enumerate(num[:2])]
    if len(num) >= 3:
        fixed += [("bubble", r, 1, c) for r, c in zip(("x", "y", "size"), num[:3])]
    if num:
        fixed.append(("facet_wrap", "value", 1, num[0]))
    if len(num) >= 2:
        fixed += [("facet_grid", "x", 1, num[0]), ("facet_grid", "y", 1, num[1])]
    fixed += [("scatter_matrix", "column", i + 1, c) for i, c in enumerate(num[:6])]
    spark = df.sparkSession
    fixed_df = spark.createDataFrame(fixed, ROLE_SCHEMA)
    if not cat:
        return fixed_df
    if counts is None:
        d = df.agg(*[F.count_distinct(q(c)).alias(f"_d{i}") for i, c in enumerate(cat)])
    else:
        d = counts.agg(*[F.count(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_d{i}") for i, c in enumerate(cat)])
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("name"), F.col(f"_d{i}").alias("d")) for i, c in enumerate(cat)])

    def first(lo: int, hi: int, nth: int = 1):
        hits = F.filter(entries, lambda e: (e["d"] >= lo) & (e["d"] <= hi))
        return F.when(F.size(hits) >= nth, F.element_at(hits, nth)["name"])

    least = F.array_min(F.transform(entries, lambda e: F.struct(e["d"].alias("d"), e["i"].alias("i"), e["name"].alias("name"))))
    picks = [
        ("scatter", "color", 1, first(1, 8)),
        ("bar", "by", 1, F.when(least["d"] <= 20, least["name"])),
        ("bubble", "color", 1, first(2, 8)),
        ("sankey", "source", 1, F.when(first(2, 16, 2).isNotNull(), first(2, 16, 1))),
        ("sankey", "target", 1, first(2, 16, 2)),
        ("facet_wrap", "by", 1, first(2, 12)),
        ("facet_grid", "row", 1, first(2, 4, 1)),
        ("facet_grid", "col", 1, first(2, 4, 2)),
    ]
    dyn = d.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("chart"), F.lit(r).alias("role"), F.lit(p).alias("position"), e.alias("column_name"))
        for c, r, p, e in picks
    ]))).where(F.col("column_name").isNotNull())
    if not num:
        dyn = dyn.where(~F.col("chart").isin("bar", "facet_wrap", "facet_grid", "scatter", "bubble"))
    else:
        if len(num) < 2:
            dyn = dyn.where(~F.col("chart").isin("scatter", "facet_grid"))
        if len(num) < 3:
            dyn = dyn.where(F.col("chart") != "bubble")
    return fixed_df.unionByName(dyn.select("chart", "role", "position", "column_name"))


def picks(roles: DataFrame) -> dict[tuple[str, str], list[str]]:
    """Collect the (small) role table into ``{(chart, role): [column, ...]}`` in position order."""
    out: dict[tuple[str, str], list[str]] = {}
    for r in roles.orderBy("chart", "role", "position").collect():
        out.setdefault((r["chart"], r["role"]), []).append(r["column_name"])
    return out
