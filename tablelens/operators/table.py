"""Whole-table operators: kinds, overview, duplicates, sizes, column table and missing data."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import KINDS, drop_nan, finite, is_missing, kind_of, q
from tablelens.functions.labels import duplicate_status, missing_status, readable_bytes
from tablelens.operators.series import row_index


def type_distribution(df: DataFrame) -> DataFrame:
    """Columns per kind and each kind's share of all columns; kinds with no column are left out.

    Depends on the schema only, so no data is scanned.
    """
    kinds = [kind_of(f.dataType) for f in df.schema.fields]
    total = len(kinds)
    rows = [(k, kinds.count(k), 100.0 * kinds.count(k) / total) for k in KINDS if kinds.count(k)]
    return df.sparkSession.createDataFrame(rows, "kind string, n_columns int, pct double")


def _distinct_key(df: DataFrame, name: str):
    """Value used to compare cells for distinctness; maps compare by their sorted entries."""
    dt = df.schema[name].dataType
    if isinstance(dt, T.MapType):
        return F.array_sort(F.map_entries(q(name)))
    return drop_nan(df, name)


def row_digest(keys: list[Column]) -> Column:
    """64 bits that equal rows share.  Nulls count by their place, which the hash alone skips."""
    return F.xxhash64(*keys, *[k.isNull() for k in keys])


def distinct_rows(rows: DataFrame, digest: Callable[[list[Column]], Column] = row_digest) -> DataFrame:
    """One row: ``n_rows`` and ``n_distinct`` of ``rows``.

    First only digests are shuffled and counted.  A digest that occurs once is a distinct
    row; rows whose digest repeats are then compared in full, so the count is exact whatever
    the digests do.  Copies collapse before the shuffle, so a hot group of them never
    reaches one task whole.
    """
    tagged = rows.withColumn("_digest", digest([q(c) for c in rows.columns]))
    counts = tagged.groupBy("_digest").agg(F.count(F.lit(1)).alias("_c"))
    again = tagged.join(counts.where(F.col("_c") > 1), "_digest", "left_semi").drop("_digest")
    compared = again.groupBy(*[q(c) for c in again.columns]).agg(F.count(F.lit(1)).alias("_c")).select(F.count(F.lit(1))).scalar()
    return counts.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"), F.count_if(F.col("_c") == 1).alias("_once")).select(
        "n_rows", (F.col("_once") + compared).alias("n_distinct"))


def duplicate_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows that repeat another row on every column (or on ``subset``): rows minus distinct rows.

    Null equals null and NaN equals NaN, as in Spark's grouping.
    """
    chosen = [f for f in df.schema.fields if not subset or f.name in subset]
    keys = [_distinct_key(df, f.name) if isinstance(f.dataType, T.MapType) else q(f.name) for f in chosen]
    return distinct_rows(df.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)])).select(
        "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("duplicate_rows"))


def overview(df: DataFrame, boolean_kind: bool = True, counts: DataFrame | None = None) -> DataFrame:
    """One-row overview: size, columns per kind, duplicate rows, missing cells and status flags.

    Here and below, ``counts`` may pass the table's ``column_counts`` computed once before.
    """
    kinds = [kind_of(f.dataType) for f in df.schema.fields]
    n_cols = len(kinds)
    keys = [_distinct_key(df, c).alias(f"_k{i}") for i, c in enumerate(df.columns)]  # here NaN is missing, and equal to null
    counts = counts if counts is not None else column_counts(df)
    missing = counts.select(sum((F.col(f"_m{i}") for i in range(n_cols)), F.lit(0).cast("long"))).scalar()
    agg = distinct_rows(df.select(*keys)).withColumn("missing_cells", missing.cast("long"))
    cells = F.col("n_rows") * F.lit(n_cols)
    pct = F.when(cells == 0, F.lit(0.0)).otherwise(F.col("missing_cells") * 100.0 / cells)
    return agg.select(
        "n_rows",
        F.lit(n_cols).alias("n_columns"),
        F.lit(kinds.count("numeric")).alias("n_numeric"),
        F.lit(kinds.count("categorical")).alias("n_categorical"),
        F.lit(kinds.count("datetime")).alias("n_datetime"),
        F.lit(kinds.count("boolean") if boolean_kind else 0).alias("n_boolean"),
        (F.col("n_rows") - F.col("n_distinct")).alias("duplicate_rows"),
        "missing_cells",
        pct.alias("missing_pct"),
    ).select("*", missing_status(F.col("missing_pct")).alias("missing_status"),
             duplicate_status(F.col("duplicate_rows")).alias("duplicate_status"))


_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
}


def _logical_bytes(df: DataFrame, name: str):
    dt = df.schema[name].dataType
    c = q(name)
    for t, width in _FIXED_WIDTH.items():
        if isinstance(dt, t):
            return F.count(c) * F.lit(width)
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType, T.BinaryType)):
        return F.coalesce(F.sum(F.octet_length(c)), F.lit(0))
    if isinstance(dt, T.DecimalType):
        return F.count(c) * F.lit(8 if dt.precision <= 18 else 16)
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(c)))), F.lit(0))


def size_estimate(df: DataFrame) -> DataFrame:
    """Logical bytes per column and in total, with each column's share and a readable size.

    Fixed-width types count their width per present value and text its UTF-8 length;
    the figure is what the data holds, independent of the file format.
    """
    agg = df.agg(*[_logical_bytes(df, c).cast("long").alias(f"_b{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").alias("logical_bytes")) for i, c in enumerate(df.columns)]
    total = sum((F.col(f"_b{i}") for i in range(len(df.columns))), F.lit(0).cast("long"))
    entries.append(F.struct(F.lit(None).cast("string").alias("column_name"), total.alias("logical_bytes")))
    rows = agg.select(F.inline(F.array(*entries)))
    w_total = F.max(F.when(F.col("column_name").isNull(), F.col("logical_bytes"))).over(Window.partitionBy())
    return rows.select(
        "column_name",
        "logical_bytes",
        F.try_divide(F.col("logical_bytes") * 100.0, w_total).alias("pct"),
        readable_bytes(F.col("logical_bytes")).alias("readable"),
    )


def column_counts(df: DataFrame, approx_distinct: bool = False):
    """Per column: present, missing and (optionally) approximate distinct counts, as one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(~is_missing(df, c)).alias(f"_p{i}"))
        aggs.append(F.count_if(is_missing(df, c)).alias(f"_m{i}"))
        if approx_distinct:
            aggs.append(F.approx_count_distinct(_distinct_key(df, c), 0.02).alias(f"_d{i}"))
    return df.agg(*aggs)


def distinct_values(df: DataFrame) -> DataFrame:
    """``(ordinal, distinct)``: exact count of distinct present values per column that has any.

    Columns of one type share one narrow table ``(ordinal, value)``, so a task groups single
    values, not rows as wide as the table, and each column is read once.
    """
    keys = df.select(*[_distinct_key(df, c).alias(f"_k{i}") for i, c in enumerate(df.columns)])
    by_type: dict[str, list[int]] = {}
    for i, f in enumerate(keys.schema.fields):
        by_type.setdefault(f.dataType.simpleString(), []).append(i)

    def counted(places: list[int]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.col(f"_k{i}").alias("_value")) for i in places])
        values = keys.select(F.inline(cells)).where(F.col("_value").isNotNull()).groupBy("ordinal", "_value").agg(F.count(F.lit(1)))
        return values.groupBy("ordinal").agg(F.count(F.lit(1)).alias("distinct"))

    return reduce(DataFrame.union, [counted(places) for places in by_type.values()])


def _per_column(df: DataFrame, agg: DataFrame, with_distinct: bool) -> DataFrame:
    entries = []
    for i, f in enumerate(df.schema.fields):
        fields = [
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_p{i}").cast("long").alias("non_null"),
            F.col(f"_m{i}").cast("long").alias("missing"),
            F.col("_rows").cast("long").alias("rows"),
        ]
        if with_distinct:
            fields.append(F.col(f"_d{i}").cast("long").alias("distinct"))
        entries.append(F.struct(*fields))
    return agg.select(F.inline(F.array(*entries)))


def column_summary(df: DataFrame, approx_distinct: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Column table: type, present, missing, missing %, distinct count and missing rank.

    Missing is null or NaN.  Distinct counts are exact by default (see ``distinct_values``);
    ``approx_distinct`` swaps in HyperLogLog++ at 2% relative error,
    which needs no shuffle of values at all.
    """
    rows = _per_column(df, counts if counts is not None else column_counts(df, approx_distinct), approx_distinct)
    if not approx_distinct:
        rows = rows.join(F.broadcast(distinct_values(df)), "ordinal", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)))
    pct = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("missing") * 100.0 / F.col("rows"))
    rank = F.row_number().over(Window.orderBy(F.desc("missing_pct"), "ordinal"))
    name = "approx_distinct" if approx_distinct else "distinct"
    return (
        rows.withColumn("missing_pct", pct)
        .withColumn("rank", rank)
        .select("column_name", "ordinal", "data_type", "non_null", "missing", "missing_pct",
                F.col("distinct").alias(name), "rank")
    )


def missing_ranking(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Columns with missing values, by missing % (rounded to 2) descending, then schema order."""
    rows = _per_column(df, counts if counts is not None else column_counts(df), False).where(F.col("missing") > 0)
    pct = F.round(F.col("missing") * 100.0 / F.col("rows"), 2)
    sev = F.when(F.col("missing_pct") < 5, "Low").when(F.col("missing_pct") < 20, "Moderate").otherwise("High")
    return (
        rows.withColumn("missing_pct", pct)
        .withColumn("severity", sev)
        .withColumn("over_20", F.col("missing_pct") > 20)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("missing_pct"), "ordinal")))
        .select("column_name", "missing", "missing_pct", "severity", "over_20", "rank")
    )


def missing_matrix(df: DataFrame, order_by: list[str], max_rows: int = 200, max_cols: int = 30, counts: DataFrame | None = None) -> DataFrame:
    """0/1 missing flags of the first ``max_rows`` rows (in ``order_by`` order) for the first
    ``max_cols`` columns, in schema order, that have a missing cell anywhere in the table.

    The row cut is a distributed top-k; the column choice is a one-row aggregate joined
    back, so nothing is collected.
    """
    gaps = _per_column(df, counts if counts is not None else column_counts(df), False).where(F.col("missing") > 0)
    chosen = (
        gaps.withColumn("_r", F.row_number().over(Window.orderBy("ordinal")))
        .where(F.col("_r") <= max_cols)
        .select("column_name")
    )
    flags = [is_missing(df, c).cast("int").alias(f"_f{i}") for i, c in enumerate(df.columns)]
    top = df.orderBy(*[q(c) for c in order_by]).limit(max_rows).select(*[q(c) for c in order_by], *flags)
    indexed = top.withColumn("row_index", (F.row_number().over(Window.orderBy(*[q(c) for c in order_by])) - 1).cast("int"))
    long = indexed.select(
        "row_index",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("is_missing")) for i, c in enumerate(df.columns)])),
    )
    return long.join(F.broadcast(chosen), "column_name", "left_semi").select("row_index", "column_name", "is_missing")


def missing_flags(df: DataFrame, order_by: list[str]) -> DataFrame:
    """0/1 missing flags of every row, numbered from 0 in ``order_by`` order, for each column
    that has a missing cell anywhere in the table.

    While rows are put in order, their flags travel as one short text, a character per column.
    """
    gaps = _per_column(df, column_counts(df), False).where(F.col("missing") > 0).select("column_name")
    packed = F.concat(*[F.when(is_missing(df, c), "1").otherwise("0") for c in df.columns])
    rows = row_index(df.select(*[q(c) for c in order_by], packed.alias("_flags")), order_by)
    flags = F.array(*[F.struct(F.lit(c).alias("column_name"), F.substring("_flags", i + 1, 1).cast("int").alias("is_missing"))
                      for i, c in enumerate(df.columns)])
    return rows.select("row_index", F.inline(flags)).join(F.broadcast(gaps), "column_name", "left_semi").select(
        "row_index", "column_name", "is_missing")


def complete_cases(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows complete in ``cols`` (null, or NaN in a floating column, is missing; infinity is present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(df, c)
    out = df.where(cond)
    return out.select(*[q(c) for c in (keep or df.columns)])


# An optional sign, digits with an optional decimal point and fraction and an
# optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def parse_number(c):
    """The number written in a text cell once surrounding white space is removed, else null."""
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def coerce_numeric(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """Parse a text column into numbers: ``charges`` with failures as null, ``charges_or_zero`` with 0."""
    parsed = parse_number(q(col))
    return df.select(*[q(c) for c in (keep or [])], q(col), parsed.alias("charges"),
                     F.coalesce(parsed, F.lit(0.0)).alias("charges_or_zero"))


def minmax_scale(df: DataFrame, col: str, keep: list[str] | None = None, lo: float = 20.0, span: float = 600.0) -> DataFrame:
    """Marker size ``max(lo, lo + span*(x-min)/(max-min+1e-9))`` from the finite range of ``col``.

    The range is a scalar subquery, evaluated once and shipped to every task as a value.
    """
    x = finite(df, col)
    mn = df.select(F.min(x)).scalar()
    mx = df.select(F.max(x)).scalar()
    value = drop_nan(df, col).cast("double")
    size = F.greatest(F.lit(lo), F.lit(lo) + F.lit(span) * (value - mn) / (mx - mn + F.lit(1e-9)))
    missing = is_missing(df, col)
    return df.select(*[q(c) for c in (keep or [])], q(col), F.when(~missing, size).alias("size"))
