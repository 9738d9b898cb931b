"""Report jobs: every profile section of a dataset, written as its own table.

A report is a mapping of section name to a lazy DataFrame built from the operators.
Chart sections use the columns that ``column_roles`` picks (a small table collected
once), so the report adapts to any dataset.  Each section is written to
``<output>/<section>`` in Parquet with mode ``overwrite``; the queries are
deterministic, so a rerun after a stop rewrites the same tables, and the manifest
returned (section, row count) is read back from what was written.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import columns_of_kind, numeric_long
from tablelens.operators import categorical as C
from tablelens.operators import correlation as R
from tablelens.operators import filewise as V
from tablelens.operators import groups as G
from tablelens.operators import normality as NT
from tablelens.operators import numeric as N
from tablelens.operators import roles as P
from tablelens.operators import sampling as L
from tablelens.operators import series as W
from tablelens.operators import table as T
from tablelens.operators.insights import insights
from tablelens.plans.sinks import save_tables, write_tables
from tablelens.session import materialize, materialize_all


# Sections of all files planned and written at once: their plans are large, and Spark's driver holds each while it runs.
FILE_JOBS = 2


@dataclass(frozen=True)
class Settings:
    """Report parameters; the defaults are those of the current report."""

    preview_rows: int = 8
    top_values: int = 25
    value_share_of_kept: bool = False
    corr_threshold: float = 0.65
    abs_correlations: bool = False
    facet_panels: int = 12
    sankey_top: int = 8
    bubble_sample: int = 500
    shapiro_sample: int = 5000
    alpha: float = 0.05
    qq_sample: int = 1000
    scatter_sample: int = 1000
    matrix_sample: int = 1500
    facet_sample: int = 300
    seed: int = 42
    iqr_k: float = 1.5
    bins: int = 30
    boolean_kind: bool = True
    encoding_rule: bool = True


CURRENT = Settings()
# The earlier report: 5 preview rows, 30 values with shares of the kept total, a 0.7
# correlation threshold reported as |r| with a sign, and a 2000-row scatter matrix.
CLASSIC = replace(CURRENT, preview_rows=5, top_values=30, value_share_of_kept=True, corr_threshold=0.7,
                  abs_correlations=True, matrix_sample=2000)

CURRENT_SECTIONS = [
    "overview", "type_distribution", "column_summary", "missing_ranking", "missing_matrix", "numeric_stats",
    "shape_stats", "iqr_outliers", "normality_test", "categorical_summary", "value_counts", "category_bars",
    "correlation_matrix", "correlation_dots", "high_correlations", "histogram", "box_stats", "violin_density",
    "qq_points", "scatter_points", "pair_trends", "time_trend", "group_means", "stacked_means", "bubble_points",
    "sankey_nodes", "sankey_links", "facet_histogram", "facet_sample", "facet_trends", "scatter_matrix",
    "preview", "insights",
]
CLASSIC_SECTIONS = [
    "overview", "type_distribution", "column_summary", "missing_ranking", "numeric_stats", "shape_stats",
    "iqr_outliers", "normality_test", "categorical_summary", "value_counts", "correlation_matrix",
    "high_correlations", "histogram", "box_stats", "scatter_matrix", "preview", "insights",
]


@dataclass(frozen=True)
class Dataset:
    """A table to profile and how its rows are identified and ordered."""

    df: DataFrame
    key: str
    order_by: list[str]
    tie_break: list[str]
    exclude: tuple[str, ...]


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def pair_trends(points: DataFrame) -> DataFrame:
    fit = R.line_fit(points, ["pair_no", "x_column", "y_column"])
    return fit.withColumn("r", F.when(F.col("n") <= 2, F.lit(0.0)).otherwise(F.col("r"))).orderBy("pair_no").select(
        F.col("pair_no").cast("int").alias("pair_no"), "x_column", "y_column", "n", "slope", "intercept", "x_min", "x_max", "r"
    )


def facet_trends(points: DataFrame, row: str, col: str) -> DataFrame:
    fit = R.line_fit(points, [row, col])
    return fit.where(F.col("n") > 2).orderBy(row, col).select(row, col, "n", "slope", "intercept")


def sections(ds: Dataset, s: Settings = CURRENT, names: list[str] | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Section builders of one dataset under the given settings: name -> function that
    returns the section's lazy DataFrame (so sections can be planned in parallel)."""
    df, spark = ds.df, ds.df.sparkSession
    num = columns_of_kind(df, "numeric", ds.exclude)
    cat = columns_of_kind(df, "categorical", ds.exclude)
    ties = ds.tie_break or None
    # what several sections need is computed once: counts of each text value, exact quartiles, missing cells, correlations
    text_counts, quartiles, gaps = materialize_all([C.value_count_table(df, cat), N.quartile_table(numeric_long(df, num)), T.column_counts(df)])
    matrix_of_all = R.correlation_matrix(df, num)
    picks = P.picks(P.column_roles(df, ds.exclude, text_counts))

    def first(chart: str, role: str):
        return (picks.get((chart, role)) or [None])[0]

    pairs = [(x, y) for x, y in zip(picks.get(("scatter", "x"), []), picks.get(("scatter", "y"), []))]
    bub = picks.get(("bubble", "x"), []) + picks.get(("bubble", "y"), []) + picks.get(("bubble", "size"), [])
    gx, gy, grow, gcol = first("facet_grid", "x"), first("facet_grid", "y"), first("facet_grid", "row"), first("facet_grid", "col")
    matrix_cols = picks.get(("scatter_matrix", "column"), [])

    def colored(chart: str) -> list[str]:
        return [c for c in [first(chart, "color")] if c]

    # all samples follow one order of the rows, so they are drawn from the few rows that come first in it
    samples = [([c], [], max(s.shapiro_sample, s.qq_sample)) for c in num] + [([x, y], colored("scatter"), s.scatter_sample) for x, y in pairs]
    samples += [(bub, colored("bubble"), s.bubble_sample), (matrix_cols, [], s.matrix_sample)]
    facet_cells = [c for c in (grow, gcol) if c] if gx and gy else []
    drawn = materialize(L.drawable_rows(df, ds.key, samples, facet_cells, ([gx, gy], s.facet_sample) if facet_cells else None, s.seed))

    def high():
        h = R.high_correlations(df, num, s.corr_threshold, matrix_of_all)
        return h.withColumn("r", F.col("abs_r")) if s.abs_correlations else h

    out: dict[str, Callable[[], DataFrame]] = {
        "overview": lambda: T.overview(df, s.boolean_kind, gaps),
        "type_distribution": lambda: T.type_distribution(df),
        "column_summary": lambda: T.column_summary(df, counts=gaps),
        "missing_ranking": lambda: T.missing_ranking(df, gaps),
        "missing_matrix": lambda: T.missing_matrix(df, ds.order_by, counts=gaps),
        "numeric_stats": lambda: N.numeric_stats(df, num, quartiles),
        "shape_stats": lambda: N.shape_stats(df, num),
        "iqr_outliers": lambda: N.iqr_outliers(df, num, s.iqr_k, quartiles),
        "normality_test": lambda: NT.normality_test(drawn, num, [ds.key], s.shapiro_sample, s.alpha, s.seed, ties),
        "categorical_summary": lambda: C.categorical_summary(df, cat, text_counts),
        "value_counts": lambda: C.value_counts(df, cat, s.top_values, s.value_share_of_kept, text_counts),
        "category_bars": lambda: C.category_bars(df, cat, counts=text_counts),
        "correlation_matrix": lambda: matrix_of_all,
        "correlation_dots": lambda: R.correlation_dots(df, num, m=matrix_of_all),
        "high_correlations": high,
        "histogram": lambda: N.histogram(df, num, s.bins, quartiles),
        "box_stats": lambda: N.box_stats(df, num, s.iqr_k, quartiles),
        "violin_density": lambda: N.violin_density(df, num, 100, quartiles),
        "qq_points": lambda: NT.qq_points(drawn, num, [ds.key], s.qq_sample, s.seed, tie_break=ties),
        "preview": lambda: L.preview(df, ds.order_by, s.preview_rows),
    }

    def scatter():
        return L.scatter_points(drawn, pairs, ds.key, first("scatter", "color"), s.scatter_sample, s.seed, ties)

    out["scatter_points"] = scatter
    out["pair_trends"] = lambda: pair_trends(scatter())
    time_col = first("line", "time")
    if time_col:
        out["time_trend"] = lambda: W.time_trend(df, picks.get(("line", "y"), []), [time_col, *ds.order_by],
                                                 [time_col, ds.key], 30)
    else:
        out["time_trend"] = lambda: W.index_trend(df, num[:6], ds.order_by, [ds.key], 20)
    bar_by, values = first("bar", "by"), picks.get(("bar", "value"), [])
    if bar_by and values:
        out["group_means"] = lambda: G.group_means(df, bar_by, values[0], 15)
        out["stacked_means"] = (lambda: G.stacked_means(df, bar_by, values[:2], 12)) if len(values) >= 2 \
            else (lambda: G.group_counts(df, bar_by, 15))
    else:
        out["group_means"] = lambda: _empty(spark, "rank int, by string, mean double, n long")
        out["stacked_means"] = lambda: _empty(spark, "by string, measure string, mean double, base double, top double")
    if len(bub) == 3:
        out["bubble_points"] = lambda: L.bubble_points(drawn, *bub, ds.key, first("bubble", "color"), s.bubble_sample,
                                                       s.seed, tie_break=ties)
    else:
        out["bubble_points"] = lambda: _empty(spark, "key long, x double, y double, size_value double, size double, color string")
    src, tgt = first("sankey", "source"), first("sankey", "target")
    if src and tgt:
        out["sankey_nodes"] = lambda: G.sankey_nodes(df, src, tgt, s.sankey_top)
        out["sankey_links"] = lambda: G.sankey_links(df, src, tgt, s.sankey_top)
    else:
        out["sankey_nodes"] = lambda: _empty(
            spark, "side string, label string, rank int, total long, height double, y_bottom double, y_top double")
        out["sankey_links"] = lambda: _empty(
            spark, "source string, target string, n long, width double, source_y0 double, target_y0 double")
    wrap_v, wrap_by = first("facet_wrap", "value"), first("facet_wrap", "by")
    if wrap_v and wrap_by:
        out["facet_histogram"] = lambda: G.facet_histogram(df, wrap_v, wrap_by, 20, s.facet_panels)
    else:
        out["facet_histogram"] = lambda: _empty(
            spark, "level string, bin int, lo double, hi double, n long, level_n long, level_mean double")
    if gx and gy and grow:
        def facets():
            return L.facet_sample(drawn, gx, gy, grow, gcol, ds.key, s.facet_sample, s.seed, ties)

        out["facet_sample"] = facets
        out["facet_trends"] = lambda: facet_trends(facets(), grow, gcol or "col")
    else:
        out["facet_sample"] = lambda: _empty(spark, "row string, col string, key long, x double, y double")
        out["facet_trends"] = lambda: _empty(spark, "row string, col string, n long, slope double, intercept double")
    if len(matrix_cols) >= 2:
        def matrix():
            return L.scatter_matrix(drawn, matrix_cols, ds.key, s.matrix_sample, s.seed, ties)

        out["scatter_matrix"] = matrix
        out["scatter_matrix_diagonal"] = lambda: L.scatter_matrix_diagonal(matrix(), matrix_cols)
    else:
        out["scatter_matrix"] = lambda: _empty(spark, "key long")
    if names is not None:
        keep = set(names) | ({"scatter_matrix_diagonal"} if "scatter_matrix" in names else set())
        out = {k: v for k, v in out.items() if k in keep}
    return out


def run_file_reports(columns: DataFrame, records: DataFrame, overview: DataFrame, output: str, s: Settings = CURRENT) -> DataFrame:
    """Write every section for all files at once under ``output`` and return their findings.

    The tables are described in ``tablelens.operators.filewise``; ``overview`` has one row per
    file.  The number of jobs doesn't depend on the number of files.
    """
    spark = records.sparkSession
    inputs = f"{output}/_inputs"
    save_tables({"columns": columns, "records": records, "overview": overview}, inputs, parallel=FILE_JOBS)
    shared = {"columns", "records", "overview", "value_counts", "quartiles", "values", "column_picks", "top_values", "flows"}

    def load(name: str) -> DataFrame:
        return spark.read.parquet(f"{inputs}/{name}")

    columns, records = load("columns"), load("records")
    save_tables({
        "value_counts": lambda: V.text_counts(records),
        "quartiles": lambda: N.quartile_table(V.numbers(records), V.COLUMN, few_groups=False),
        "values": lambda: V.sampled(V.numbers(records), V.COLUMN, max(s.shapiro_sample, s.qq_sample), s.seed),
    }, inputs, parallel=FILE_JOBS)
    counts = load("value_counts")
    save_tables({"column_picks": lambda: V.column_picks(columns, V.column_table(columns, counts)),
                 "top_values": lambda: V.top_values(columns, counts, max(15, s.top_values))}, inputs, parallel=FILE_JOBS)
    picks = load("column_picks")
    save_tables({"flows": lambda: V.flows(records, picks, s.sankey_top)}, inputs)
    save_tables(V.sections(records, columns, load("overview"), counts, load("quartiles"), picks, s), output, parallel=FILE_JOBS)
    # sections that build on others read what was written, so no plan holds another's again
    written = lambda name: load(name) if name in shared - {"overview", "value_counts"} else spark.read.parquet(f"{output}/{name}")
    save_tables(V.later_sections(columns, written, s), output, parallel=FILE_JOBS)
    save_tables({"insights": V.findings(*[spark.read.parquet(f"{output}/{name}") for name in FINDING_INPUTS])}, output)
    return spark.read.parquet(f"{output}/insights")


FINDING_INPUTS = ["overview", "column_summary", "shape_stats", "iqr_outliers", "high_correlations",
                  "categorical_summary", "normality_test"]


def run_report(ds: Dataset, output: str, s: Settings = CURRENT, names: list[str] | None = None) -> DataFrame:
    """Write the report's sections under ``output`` and return ``(section, n_rows)``.

    The findings are computed last, from the section tables already written, so the
    profile behind them is not computed twice.
    """
    spark = ds.df.sparkSession
    names = names or CURRENT_SECTIONS
    tables = sections(ds, s, [n for n in names if n != "insights"] + FINDING_INPUTS)
    first = {k: v for k, v in tables.items() if k in names or k == "scatter_matrix_diagonal"}
    helpers = {k: v for k, v in tables.items() if k not in first}
    manifest = write_tables(spark, first, output)
    if helpers:
        manifest = manifest.unionByName(write_tables(spark, helpers, os.path.join(output, "_inputs")).where(F.lit(False)))
    if "insights" in names:
        def load(name: str) -> DataFrame:
            base = output if name in first else os.path.join(output, "_inputs")
            return spark.read.parquet(os.path.join(base, name))

        found = insights(*[load(n) for n in FINDING_INPUTS], ds.df.columns, s.encoding_rule)
        manifest = manifest.unionByName(write_tables(spark, {"insights": found}, output))
    # the matrix diagonal is written beside the sample but is part of its section
    listed = manifest.where(F.col("table_name") != "scatter_matrix_diagonal")
    return listed.select(F.col("table_name").alias("section"), "n_rows")
