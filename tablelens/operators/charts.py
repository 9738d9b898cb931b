"""Chart-builder data: shares, Pareto, waterfall, heatmap, labelled extremes, quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, kind_of, q
from tablelens.functions.labels import missing_severity
from tablelens.functions.ordering import ordered_positions
from tablelens.session import materialize


def category_shares(df: DataFrame, by: str, value: str | None = None) -> DataFrame:
    """Per non-null category: its row count (or total of ``value``) and share of the whole."""
    rows = df.where(q(by).isNotNull())
    measure = F.count(F.lit(1)) if value is None else F.coalesce(F.sum(finite(df, value)), F.lit(0.0))
    agg = rows.groupBy(q(by).alias(by)).agg(measure.alias("n"))
    total = agg.select(F.sum("n")).scalar()
    return agg.orderBy(F.desc("n"), by).select(by, "n", (F.col("n") * 100.0 / total).alias("pct"))


def pareto(df: DataFrame, by: str, value: str | None = None) -> DataFrame:
    """Totals per group descending (ties by key), with cumulative total and cumulative %.

    The number of groups grows with the data, so the running total uses the bucketed
    distributed prefix sum rather than one global window.
    """
    rows = df.where(q(by).isNotNull())
    if value is None:
        agg = rows.groupBy(q(by).alias(by)).agg(F.count(F.lit(1)).alias("total"))
    else:
        agg = rows.groupBy(q(by).alias(by)).agg(F.coalesce(F.sum(q(value)), F.lit(0)).alias("total"))
    agg = materialize(agg)
    grand = agg.select(F.sum("total")).scalar()
    numeric_key = kind_of(agg.schema[by].dataType) == "numeric"
    ranked = ordered_positions(agg, [F.desc("total"), F.asc(by)], -F.col("total").cast("double"),
                               sums={"_cum": F.col("total")}, tie_key=F.col(by) if numeric_key else None)
    return ranked.select(
        (F.col("position") + 1).cast("long").alias("rank"), by, "total",
        F.col("_cum").cast(agg.schema["total"].dataType).alias("cum_total"),
        F.when(grand != 0, F.col("_cum") * 100.0 / grand).alias("cum_pct"),
    )


def waterfall(df: DataFrame, by: str, value: str) -> DataFrame:
    """Signed total per step (steps in key order), its start and end, then a closing total.

    Steps are the distinct values of a coded column, so their window is small.
    """
    rows = df.where(q(value).isNotNull())
    steps = rows.groupBy(q(by).alias("step")).agg(F.sum(q(value)).alias("total"))
    w = Window.orderBy("step")
    start = F.coalesce(F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    body = steps.select(
        F.row_number().over(w).cast("int").alias("step_no"), F.col("step").cast("string").alias("step"), "total",
        start.alias("start"),
    ).withColumn("end", F.col("start") + F.col("total")).withColumn(
        "direction", F.when(F.col("total") >= 0, "up").otherwise("down")
    )
    grand = rows.select(F.coalesce(F.sum(q(value)), F.lit(0.0))).scalar()
    closing = steps.agg(F.count(F.lit(1)).alias("_k")).select(
        (F.col("_k") + 1).cast("int").alias("step_no"), F.lit("Total").alias("step"), grand.alias("total"),
        F.lit(0.0).alias("start"), grand.alias("end"), F.lit("total").alias("direction"),
    )
    return body.unionByName(closing).orderBy("step_no")


def heatmap(df: DataFrame, a: str, b: str, value: str | None = None, n_name: str = "n", mean_name: str | None = None) -> DataFrame:
    """Row count (and mean of ``value`` over finite values) for every (a, b) cell that occurs."""
    rows = df.where(q(a).isNotNull() & q(b).isNotNull())
    aggs = [F.count(F.lit(1)).alias(n_name)]
    if value is not None:
        aggs.append(F.avg(finite(df, value)).alias(mean_name or f"mean_{value}"))
    return rows.groupBy(q(a).alias(a), q(b).alias(b)).agg(*aggs).orderBy(a, b)


def labeled_points(df: DataFrame, ts: str, value: str, label: str, tie_break: list[str], k: int = 5,
                   keep: list[str] | None = None) -> DataFrame:
    """The ``k`` highest and ``k`` lowest values with label text ``<label>: <value to 2 places>``."""
    rows = df.where(q(value).isNotNull())
    keep = keep or []
    tb = [F.asc(q(c)) for c in tie_break]

    def side(kind: str, order):
        top = rows.orderBy(order, *tb).limit(k)
        return top.select(
            F.lit(kind).alias("kind"),
            F.row_number().over(Window.orderBy(order, *tb)).cast("int").alias("rank"),
            *[q(c) for c in keep], q(ts).alias(ts), q(value).alias(value),
            F.concat(q(label).cast("string"), F.lit(": "), F.format_string("%.2f", q(value))).alias("label"),
        )

    return side("high", F.desc(q(value))).unionByName(side("low", F.asc(q(value))))


def quality_report(column_summary: DataFrame, outliers: DataFrame) -> DataFrame:
    """Per column: completeness %, distinct %, missing severity and IQR outliers (numeric only)."""
    rows = F.col("non_null") + F.col("missing")
    s = column_summary.select(
        "column_name", "ordinal",
        F.when(rows > 0, F.col("non_null") * 100.0 / rows).alias("completeness_pct"),
        F.when(rows > 0, F.col("distinct") * 100.0 / rows).alias("distinct_pct"),
        missing_severity(F.round(F.col("missing_pct"), 2)).alias("severity"),
    )
    o = outliers.select("column_name", "outliers", "outlier_pct")
    return s.join(F.broadcast(o), "column_name", "left").orderBy("ordinal").select(
        "column_name", "ordinal", "completeness_pct", "distinct_pct", "severity", "outliers", "outlier_pct"
    )
