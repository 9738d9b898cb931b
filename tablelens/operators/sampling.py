"""Preview and repeatable samples for the point charts.

Samples follow one rule: rows ordered by the MD5 of ``seed:key`` (then tie-break
columns), first ``k`` kept.  The same rows come out on every run, cluster size and
partitioning; see ``tablelens.functions.sampling`` for how the cut stays distributed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, q
from tablelens.functions.numeric import sample_key
from tablelens.functions.sampling import first_k


def preview(df: DataFrame, order_by: list[str], n: int = 8) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with a 0-based ``row_index``; values unchanged."""
    order = [q(c) for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("row_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")).select(
        "row_index", *[q(c) for c in df.columns]
    )


def sample_rows(df: DataFrame, key: list[str], n: int, seed: int = 42, tie_break: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the first in MD5-of-key order; all columns unchanged."""
    tb = [q(c) for c in (tie_break or [])]
    out = first_k(df, [], sample_key(seed, *[q(c) for c in key]), tb, n)
    return out.select(*[q(c) for c in df.columns])


def _ties(df: DataFrame, key: str, tie_break: list[str] | None) -> list[str]:
    return list(tie_break) if tie_break else [key]


def drawable_rows(df: DataFrame, key: str, samples: list[tuple[list[str], list[str], int]], cells: list[str] | None = None,
                  cell_sample: tuple[list[str], int] | None = None, seed: int = 42) -> DataFrame:
    """The rows of ``df`` that any of several samples can hold: a small table that yields the same samples.

    A sample ``(numbers, texts, k)`` is the first ``k`` rows in MD5-of-key order that are complete in
    those columns; ``cell_sample = (numbers, k)`` holds ``k`` such rows for every combination of the few
    values of the columns ``cells``.  One pass counts rows by the leading zeros of their MD5; the second
    keeps, per sample, the rows with as many zeros as at least ``k`` rows have.
    """
    cells = list(cells or [])

    def complete(numbers: list[str], texts: list[str]) -> Column:
        return reduce(Column.__and__, [finite(df, c).isNotNull() for c in numbers] + [q(c).isNotNull() for c in texts], F.lit(True))

    wanted = [(complete(numbers, texts), k) for numbers, texts, k in samples]
    if cell_sample:
        wanted.append((complete(cell_sample[0], cells), cell_sample[1]))
    md5 = sample_key(seed, q(key))
    zeros = (F.lit(32) - F.length(F.ltrim(md5, F.lit("0")))).alias("_zeros")
    wanted.append((F.lit(True), max(k for _, k in wanted)))
    flags = [c.alias(f"_s{i}") for i, (c, _) in enumerate(wanted)]
    counts = df.select(zeros, *[q(c).alias(f"_c{i}") for i, c in enumerate(cells)], *flags).groupBy(
        "_zeros", *[f"_c{i}" for i in range(len(cells))]).agg(*[F.count_if(f"_s{i}") for i in range(len(wanted))]).collect()

    def limit(rows: list, i: int) -> str:
        """A text above the MD5s of the first ``k`` rows of sample ``i`` and below most others."""
        for z in range(32, 0, -1):
            if sum(r[1 + len(cells) + i] for r in rows if r[0] >= z) >= wanted[i][1]:
                return "0" * (z - 1) + "1"
        return "g"

    # most samples lie within what the largest needs of complete rows; only rarer ones are looked for by their columns,
    # which keeps the condition short enough to be compiled
    common = limit(counts, len(wanted) - 1)
    rare = [F.when(wanted[i][0], F.lit(at)) for i in range(len(samples)) if (at := limit(counts, i)) > common]
    if cell_sample:
        by_cell: dict[tuple, list] = {}
        for r in counts:
            by_cell.setdefault(tuple(r[1 : 1 + len(cells)]), []).append(r)
        found = [(cell, limit(rows, len(samples))) for cell, rows in by_cell.items() if None not in cell]
        here = [F.when(reduce(Column.__and__, [q(c) == F.lit(v) for c, v in zip(cells, cell)]), F.lit(at)) for cell, at in found if at > common]
        if here:
            rare.append(F.when(wanted[len(samples)][0], F.coalesce(*here)))
    return df.where(md5 < (F.greatest(F.lit(common), *rare) if rare else F.lit(common)))


def facet_sample(df: DataFrame, x: str, y: str, row: str, col: str | None, key: str, n: int = 300, seed: int = 42,
                 tie_break: list[str] | None = None) -> DataFrame:
    """At most ``n`` complete ``(x, y)`` points per ``(row, col)`` cell; without ``col`` the
    cells are the levels of ``row`` and ``col`` is the single level `All`."""
    ties = _ties(df, key, tie_break)
    col_expr = q(col) if col else F.lit("All")
    col_name = col or "col"
    extra = [q(t).alias(t) for t in ties if t != key]
    rows = df.select(q(row).alias(row), col_expr.alias(col_name), q(key).alias(key), *extra, finite(df, x).alias("x"),
                     finite(df, y).alias("y")).where(
        F.col(row).isNotNull() & F.col(col_name).isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    out = first_k(rows, [row, col_name], sample_key(seed, F.col(key)), [F.col(t) for t in ties], n, few_groups=False)
    return out.select(row, col_name, key, "x", "y")


def scatter_pairs(cols: list[str], max_cols: int = 6, max_pairs: int = 6) -> list[tuple[str, str]]:
    """The first ``max_pairs`` pairs (i < j, in order) of the first ``max_cols`` columns."""
    return list(combinations(cols[:max_cols], 2))[:max_pairs]


def scatter_points(df: DataFrame, pairs: list[tuple[str, str]], key: str, color: str | None = None, n: int = 1000,
                   seed: int = 42, tie_break: list[str] | None = None) -> DataFrame:
    """Per pair, at most ``n`` rows complete in x, y (and colour), sampled by key."""
    color_col = q(color) if color else F.lit(None).cast("string")
    entries = [
        F.struct(F.lit(i + 1).alias("pair_no"), F.lit(a).alias("x_column"), F.lit(b).alias("y_column"),
                 finite(df, a).alias("x"), finite(df, b).alias("y"))
        for i, (a, b) in enumerate(pairs)
    ]
    if not entries:
        return df.sparkSession.createDataFrame(
            [], f"pair_no int, x_column string, y_column string, {key} {df.schema[key].dataType.simpleString()}, x double, y double, color string")
    ties = _ties(df, key, tie_break)
    extra = [q(t).alias(t) for t in ties if t != key]
    long = df.select(q(key).alias(key), *extra, color_col.alias("color"), F.inline(F.array(*entries))).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("color").isNotNull() if color else F.lit(True))
    )
    out = first_k(long, ["pair_no"], sample_key(seed, F.col(key)), [F.col(t) for t in ties], n)
    return out.select("pair_no", "x_column", "y_column", key, "x", "y", "color")


def bubble_points(df: DataFrame, x: str, y: str, size: str, key: str, color: str | None = None, n: int = 500,
                  seed: int = 42, lo: float = 20.0, span: float = 600.0, tie_break: list[str] | None = None) -> DataFrame:
    """``n`` complete rows with a marker size scaled by the sample's own range of ``size``."""
    cond = F.lit(True)
    cols = {"x": finite(df, x), "y": finite(df, y), "size_value": finite(df, size)}
    for c in cols.values():
        cond = cond & c.isNotNull()
    color_col = q(color) if color else F.lit(None).cast("string")
    if color:
        cond = cond & color_col.isNotNull()
    ties = _ties(df, key, tie_break)
    extra = [q(t).alias(t) for t in ties if t != key]
    rows = df.select(q(key).alias(key), *extra, *[v.alias(k) for k, v in cols.items()], color_col.alias("color")).where(cond)
    s = first_k(rows, [], sample_key(seed, F.col(key)), [F.col(t) for t in ties], n)
    # the sample's own range: a window over at most n rows
    w = Window.partitionBy()
    mn, mx = F.min("size_value").over(w), F.max("size_value").over(w)
    scaled = F.greatest(F.lit(lo), F.lit(lo) + F.lit(span) * (F.col("size_value") - mn) / (mx - mn + F.lit(1e-9)))
    return s.select(key, "x", "y", "size_value", scaled.alias("size"), "color")


def scatter_matrix(df: DataFrame, cols: list[str], key: str, n: int = 1500, seed: int = 42,
                   tie_break: list[str] | None = None) -> DataFrame:
    """One sample of ``n`` rows complete in every listed column, shared by all pairs."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(df, c).isNotNull()
    ties = _ties(df, key, tie_break)
    extra = [q(t).alias(t) for t in ties if t != key]
    rows = df.select(q(key).alias(key), *extra, *[finite(df, c).alias(c) for c in cols]).where(cond)
    s = first_k(rows, [], sample_key(seed, F.col(key)), [F.col(t) for t in ties], n)
    return s.select(key, *cols)


def scatter_matrix_diagonal(sample: DataFrame, cols: list[str], points: int = 1000) -> DataFrame:
    """Kernel density of each column over the shared sample, for the matrix diagonal."""
    from tablelens.functions.columns import numeric_long
    from tablelens.operators.numeric import kde_grid

    return kde_grid(numeric_long(sample, cols), ["column_name"], points).select(
        "column_name", F.col("point").cast("int").alias("point"), "x", "density"
    )
