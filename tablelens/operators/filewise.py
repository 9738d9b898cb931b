"""Profiles of many small and large tables at once, one per uploaded file.

Uploads differ in their columns, so they can't be one wide table, and a job per file would
not scale with their number.  Here every record is a row with arrays of cells, and each
operator groups by file: one plan profiles all files, whatever their number, and a
file with a third of all records is spread over tasks like any other rows.

Two tables describe the files:

* ``columns``: file_name, column_no (1.. in header order), column_name, kind, data_type,
  non_null, missing;
* ``records``: file_name, record_no, ``texts`` and ``numbers``, arrays in header order.  A text
  is the value as its column's type writes it, a number is finite; what is missing is null.

Results carry ``file_name`` and ``column_no`` beside the columns of the operators for one
table; what has a column for each measure there has a row for each here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions import labels as B
from tablelens.functions.normal import with_inv_norm
from tablelens.functions.numeric import bin_edges, bin_index, corrected_kurtosis, corrected_skew, sample_key
from tablelens.functions.ordering import epoch_micros
from tablelens.functions.sampling import first_k
from tablelens.operators.correlation import line_fit
from tablelens.operators.insights import ADVICE
from tablelens.operators.normality import FILLIBEN, normality_label, shapiro_wilk
from tablelens.operators.numeric import fences, kde_grid, quartile_table, whiskers
from tablelens.operators.series import trailing_means
from tablelens.session import materialize

FILE, COLUMN = ["file_name"], ["file_name", "column_no"]


def first_rows(df: DataFrame, keys: list[str], order: list[str | Column], k: int | None = None, rank: str = "rank") -> DataFrame:
    """Rows numbered from 1 within ``keys``; with ``k`` only the first ones."""
    numbered = df.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return numbered.where(F.col(rank) <= k) if k else numbered


def numbers(records: DataFrame) -> DataFrame:
    """``(file_name, record_no, column_no, x)`` for every finite number."""
    long = records.select("file_name", "record_no", F.posexplode("numbers").alias("_p", "x")).where("x IS NOT NULL")
    return long.select("file_name", "record_no", (F.col("_p") + 1).alias("column_no"), "x")


def text_counts(records: DataFrame) -> DataFrame:
    """``(file_name, column_no, value, n)`` for every present value of every column."""
    long = records.select("file_name", F.posexplode("texts").alias("_p", "value")).where("value IS NOT NULL")
    return long.groupBy("file_name", (F.col("_p") + 1).alias("column_no"), "value").agg(F.count(F.lit(1)).alias("n"))


def named(df: DataFrame, columns: DataFrame, *kept: str) -> DataFrame:
    """``df`` with the names of its columns."""
    return df.join(columns.select(*COLUMN, "column_name", *kept), COLUMN)


def column_table(columns: DataFrame, counts: DataFrame) -> DataFrame:
    """Type, present, missing and distinct values of every column, and its rank by missing share."""
    distinct = counts.groupBy(*COLUMN).agg(F.count(F.lit(1)).alias("distinct"))
    rows = F.col("non_null") + F.col("missing")
    share = F.when(rows > 0, F.col("missing") * 100.0 / rows).otherwise(F.lit(0.0))
    table = columns.join(distinct, COLUMN, "left").withColumn("missing_pct", share)
    return first_rows(table, FILE, [F.desc("missing_pct"), "column_no"]).select(
        *COLUMN, "column_name", "data_type", "non_null", "missing", "missing_pct", F.coalesce("distinct", F.lit(0)).alias("distinct"), "rank")


def column_picks(columns: DataFrame, distinct: DataFrame) -> DataFrame:
    """One row per file: the columns that its charts use, as numbers from 1, null where none fits.

    ``nums`` holds the numeric columns and ``pairs`` the first six pairs of the first six.
    Text columns are picked in header order by their count of distinct values.
    """
    each = columns.join(distinct.select(*COLUMN, "distinct"), COLUMN)
    listed = each.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("column_no", "kind", "distinct"))).alias("c"))
    text = "filter(c, x -> x.kind = 'categorical')"
    lists = listed.selectExpr(
        "file_name", "transform(filter(c, x -> x.kind = 'numeric'), x -> x.column_no) AS nums", f"{text} AS cats",
        "get(filter(c, x -> x.kind = 'datetime'), 0).column_no AS time",
        f"array_min(transform({text}, x -> struct(x.distinct AS d, x.column_no AS no))) AS least")

    def nth(low: int, high: int, i: int = 0) -> str:
        return f"get(filter(cats, x -> x.distinct BETWEEN {low} AND {high}), {i}).column_no"

    pairs = "slice(flatten(transform(slice(nums, 1, 6), (a, i) -> transform(slice(nums, i + 2, greatest(5 - i, 0)), b -> struct(a AS a, b AS b)))), 1, 6)"
    return lists.selectExpr(
        "file_name", "nums", f"{pairs} AS pairs", "time", f"{nth(1, 8)} AS color", f"{nth(2, 8)} AS bubble_color",
        "if(least.d <= 20, least.no, NULL) AS bar", f"if({nth(2, 16, 1)} IS NOT NULL, {nth(2, 16)}, NULL) AS source", f"{nth(2, 16, 1)} AS target",
        f"{nth(2, 12)} AS wrap", f"{nth(2, 4)} AS grid_row", f"{nth(2, 4, 1)} AS grid_col")


def correlations(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Pearson r of every pair of a file's numeric columns; pairs are formed inside each record."""
    pair = "flatten(transform(numbers, (a, i) -> if(a IS NULL, array(), filter(transform(slice(numbers, i + 2, size(numbers)), (b, j) -> struct(i + 1 AS a, i + j + 2 AS b, a AS x, b AS y)), p -> p.y IS NOT NULL))))"
    fitted = line_fit(records.selectExpr("file_name", f"inline({pair})"), ["file_name", "a", "b"])
    number = columns.where("kind = 'numeric'").groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct(F.col("column_no").alias("no"), F.col("column_name").alias("name")))).alias("c"))
    every = number.selectExpr("file_name", "inline(flatten(transform(c, (p, i) -> transform(slice(c, i + 2, size(c)), q -> struct(p.no AS a, q.no AS b, p.name AS col_a, q.name AS col_b)))))")
    return every.join(fitted, ["file_name", "a", "b"], "left").select(
        "file_name", "a", "b", "col_a", "col_b", F.coalesce("n", F.lit(0)).alias("n"), F.when(F.col("n") >= 2, F.col("r")).alias("r"))


def strongest(matrix: DataFrame, threshold: float) -> DataFrame:
    """A file's pairs with ``abs(r) >= threshold``, by r to four places and then in header order."""
    hits = matrix.where(F.abs("r") >= threshold).withColumn("abs_r", F.abs("r"))
    ranked = first_rows(hits, FILE, [F.desc(F.round("abs_r", 4)), "a", "b"])
    return ranked.select("file_name", "rank", "col_a", "col_b", "r", "abs_r", B.correlation_sign(F.col("r")).alias("sign"), B.correlation_strength(F.col("abs_r")).alias("strength"))


def findings(overview: DataFrame, table: DataFrame, shape: DataFrame, outliers: DataFrame, high: DataFrame, categorical: DataFrame, normality: DataFrame) -> DataFrame:
    """The ten rules of ``insights`` for every file."""
    none = F.lit(None).cast("string")

    def row(df: DataFrame, rule: int, subject: Column, metric: Column, level: Column = none) -> DataFrame:
        return df.select("file_name", F.lit(rule).alias("rule_no"), subject.alias("subject"), metric.cast("double").alias("metric"), level.alias("level"), F.lit(ADVICE[rule]).alias("advice"))

    def columns(hits: DataFrame, rule: int, most: int | None = None) -> DataFrame:
        by_file = hits.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("column_no", "column_name"))).alias("c"))
        names = F.transform("c", lambda c: c["column_name"])
        return row(by_file, rule, F.array_join(F.slice(names, 1, most) if most else names, ", "), F.size("c"))

    pct = F.round("missing_pct", 2)
    found = [
        row(overview.where("duplicate_rows > 0"), 1, none, F.col("duplicate_rows")),
        row(overview, 2, none, pct, F.when(pct > 20, "red").when(pct > 5, "amber").otherwise("green")),
        columns(table.where(pct > 50), 3),
        columns(shape.where(F.abs(F.round("skew", 4)) > 1), 4),
        columns(outliers.where("outliers > 0"), 5, 5),
        row(high.where("rank = 1"), 6, F.concat_ws(", ", "col_a", "col_b"), F.col("r")),
        columns(categorical.where("distinct > 50"), 7),
        columns(normality.where("label = 'Non-normal'"), 8, 5),
        row(categorical.groupBy("file_name").count(), 9, none, F.col("count")),
        row(overview, 10, none, F.col("n_rows")),
    ]
    whole = found[0]
    for f in found[1:]:
        whole = whole.union(f)
    return whole


def top_values(columns: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent values of every text column with their shares."""
    text = columns.where("kind = 'categorical'").select(*COLUMN, "column_name")
    ranked = first_rows(counts.join(text, COLUMN), COLUMN, [F.desc("n"), "value"])
    return ranked.withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy(*COLUMN))).where(F.col("rank") <= k)


def sampled(df: DataFrame, keys: list[str], n: int, seed: int) -> DataFrame:
    """The first ``n`` records of every group in the order of their sample keys."""
    return first_k(df, keys, sample_key(seed, F.col("record_no")), [F.col("record_no")], n, few_groups=False)


def flows(records: DataFrame, picks: DataFrame, k: int) -> DataFrame:
    """Counts between the top ``k`` values of the two flow columns."""
    text = lambda no: F.expr(f"get(texts, {no} - 1)")
    cells = records.join(picks, "file_name").where("target IS NOT NULL").select("file_name", text("source").alias("source"), text("target").alias("target")).where("source IS NOT NULL AND target IS NOT NULL").groupBy("file_name", "source", "target").agg(F.count(F.lit(1)).alias("n"))
    kept = []
    for side in ("source", "target"):
        totals = cells.groupBy("file_name", side).agg(F.sum("n").alias("_t"))
        kept.append(first_rows(totals, FILE, [F.desc("_t"), side], k, f"{side}_rank").drop("_t"))
    return cells.join(kept[0], ["file_name", "source"]).join(kept[1], ["file_name", "target"])


def sections(records: DataFrame, columns: DataFrame, overview: DataFrame, counts: DataFrame, quartiles: DataFrame, picks: DataFrame, s) -> dict[str, Callable[[], DataFrame]]:
    """The sections of the report that read the records, for all files, under the settings ``s``.

    ``counts``, ``quartiles`` (by file and column) and ``picks`` come from ``text_counts``,
    ``quartile_table`` and ``column_picks``, so that sections share them.  The other sections
    are made from these: see ``later_sections``.
    """
    long = numbers(records)
    number = lambda no: F.expr(f"get(numbers, {no} - 1)")
    text = lambda no: F.expr(f"get(texts, {no} - 1)")
    picked = records.join(picks, "file_name")

    def shape() -> DataFrame:
        x, const = F.col("x"), F.min("x") == F.max("x")
        agg = long.groupBy(*COLUMN).agg(F.count(x).alias("n"), F.skewness(x).alias("g1"), F.kurtosis(x).alias("g2"), const.alias("c"))
        skew = corrected_skew(F.col("n"), F.col("g1"), F.col("c"))
        kurtosis = corrected_kurtosis(F.col("n"), F.col("g2"), F.col("c"))
        return named(agg.select(*COLUMN, "n", skew.alias("skew"), kurtosis.alias("kurtosis")), columns).withColumn("skew_label", B.skew_label(F.col("skew")))

    def outliers() -> DataFrame:
        f = fences(quartiles, s.iqr_k)
        out = long.join(f.select(*COLUMN, "lower_fence", "upper_fence"), COLUMN).groupBy(*COLUMN).agg(F.count_if(F.expr("x < lower_fence OR x > upper_fence")).alias("outliers"))
        return named(f.join(out, COLUMN), columns).select(*COLUMN, "column_name", F.col("n").alias("count"), "q1", "q3", "iqr", "lower_fence", "upper_fence", "outliers", (F.col("outliers") * 100.0 / F.col("n")).alias("outlier_pct"))

    def boxes() -> DataFrame:
        w = whiskers(long, quartiles, s.iqr_k, COLUMN, few_groups=False)
        beyond = long.join(w.select(*COLUMN, "lower_whisker", "upper_whisker"), COLUMN).groupBy(*COLUMN).agg(F.count_if(F.expr("x < lower_whisker OR x > upper_whisker")).alias("n_fliers"))
        return named(w.join(beyond, COLUMN), columns)

    def histogram() -> DataFrame:
        lo, hi = bin_edges(F.col("min"), F.col("max"))
        edges = quartiles.select(*COLUMN, "mean", "median", lo.alias("_lo"), hi.alias("_hi"))
        binned = long.join(edges, COLUMN).groupBy(*COLUMN, bin_index(F.col("x"), F.col("_lo"), F.col("_hi"), s.bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        grid = edges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(s.bins - 1))))
        step = (F.col("_hi") - F.col("_lo")) / F.lit(float(s.bins))
        return named(grid.join(binned, [*COLUMN, "bin"], "left"), columns).select(
            *COLUMN, "column_name", "bin", (F.col("_lo") + F.col("bin") * step).alias("lo"), (F.col("_lo") + (F.col("bin") + 1) * step).alias("hi"), F.coalesce("n", F.lit(0)).alias("n"), "mean", "median")

    def scatter() -> DataFrame:
        pairs = picked.select("file_name", "record_no", "color", "texts", "numbers", F.posexplode("pairs").alias("_p", "pair"))
        points = pairs.select("file_name", "record_no", (F.col("_p") + 1).alias("pair_no"), F.col("pair.a").alias("x_no"), F.col("pair.b").alias("y_no"), number("pair.a").alias("x"), number("pair.b").alias("y"), text("color").alias("color_value"), "color")
        complete = points.where("x IS NOT NULL AND y IS NOT NULL AND (color IS NULL OR color_value IS NOT NULL)").drop("color")
        return sampled(complete, ["file_name", "pair_no"], s.scatter_sample, s.seed).drop("_rank", "_group_n")

    def trend() -> DataFrame:
        # five measures over time, else six by position; windows of a 30th or a 20th of the series
        when = F.expr("CAST(get(texts, time - 1) AS TIMESTAMP_NTZ)")
        series = picked.select("file_name", "record_no", F.col("time").isNotNull().alias("timed"), when.alias("at"), "numbers", F.explode(F.expr("slice(nums, 1, if(time IS NULL, 6, 5))")).alias("column_no"))
        values = series.select(*COLUMN, "record_no", "timed", "at", number("column_no").alias("value")).where("value IS NOT NULL")
        lead = F.when(F.col("timed"), F.coalesce(epoch_micros(F.col("at")).cast("double"), F.lit(-1e300))).otherwise(F.col("record_no").cast("double"))
        window = F.greatest(F.lit(1), F.floor(F.col("_n") / F.when(F.col("timed"), 30).otherwise(20)))
        means = trailing_means(values, [*COLUMN, "timed"], [F.col("at"), F.col("record_no")], lead, ["record_no", "at"], window, F.col("record_no"), few_groups=False)
        return named(means, columns)

    def means(k: int, measures: int, order: list[str | Column]) -> DataFrame:
        """Means of the first measures for each value of the bar column, of the first ``k`` values."""
        rows = picked.where("bar IS NOT NULL AND size(nums) > 0").select("file_name", text("bar").alias("by"), "numbers", F.posexplode(F.slice("nums", 1, measures)).alias("_i", "column_no"))
        agg = rows.where("by IS NOT NULL").groupBy("file_name", "by", "_i", "column_no").agg(F.avg(number("column_no")).alias("mean"), F.count(number("column_no")).alias("n"))
        if measures == 1:
            return first_rows(named(agg.where("n > 0"), columns), FILE, order, k).drop("_i")
        kept = agg.withColumn("_by", F.dense_rank().over(Window.partitionBy("file_name").orderBy("by"))).where(F.col("_by") <= k)
        below = Window.partitionBy("file_name", "by").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
        based = kept.withColumn("base", F.coalesce(F.sum("mean").over(below), F.lit(0.0))).withColumn("top", F.col("base") + F.col("mean"))
        return named(based, columns).select(*COLUMN, "column_name", "by", "mean", "base", "top")

    def bubbles() -> DataFrame:
        points = picked.where("size(nums) >= 3").select("file_name", "record_no", number("nums[0]").alias("x"), number("nums[1]").alias("y"), number("nums[2]").alias("size_value"), text("bubble_color").alias("color_value"), F.col("bubble_color").isNull().alias("plain"))
        drawn = sampled(points.where("x IS NOT NULL AND y IS NOT NULL AND size_value IS NOT NULL AND (plain OR color_value IS NOT NULL)"), FILE, s.bubble_sample, s.seed)
        w = Window.partitionBy("file_name")
        least = F.min("size_value").over(w)
        scaled = F.greatest(F.lit(20.0), F.lit(20.0) + F.lit(600.0) * (F.col("size_value") - least) / (F.max("size_value").over(w) - least + F.lit(1e-9)))
        return drawn.select("file_name", "record_no", "x", "y", "size_value", scaled.alias("size"), "color_value")

    def facet_histogram() -> DataFrame:
        rows = picked.where("wrap IS NOT NULL AND size(nums) > 0").select("file_name", F.col("nums")[0].alias("column_no"), text("wrap").alias("level"), number("nums[0]").alias("x"))
        lo, hi = bin_edges(F.col("min"), F.col("max"))
        edges = quartiles.select(*COLUMN, "mean", lo.alias("_lo"), hi.alias("_hi"))
        levels = rows.where("level IS NOT NULL").groupBy(*COLUMN, "level").agg(F.count("x").alias("level_n"), F.avg("x").alias("level_mean"))
        few = levels.withColumn("_d", F.count(F.lit(1)).over(Window.partitionBy("file_name"))).where(F.col("_d") <= s.facet_panels).drop("_d")
        grid = few.join(edges, COLUMN).withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(19))))
        counted = rows.where("x IS NOT NULL AND level IS NOT NULL").join(edges, COLUMN).groupBy("file_name", "level", bin_index(F.col("x"), F.col("_lo"), F.col("_hi"), 20).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        return grid.join(counted, ["file_name", "level", "bin"], "left").selectExpr(
            "file_name", "level", "bin", "_lo + bin * (_hi - _lo) / 20 AS lo", "_lo + (bin + 1) * (_hi - _lo) / 20 AS hi", "coalesce(n, 0) AS n", "level_n", "coalesce(level_mean, mean) AS level_mean")

    def facets() -> DataFrame:
        points = picked.where("grid_row IS NOT NULL AND size(nums) >= 2").select("file_name", "record_no", text("grid_row").alias("row"), F.when(F.col("grid_col").isNull(), "All").otherwise(text("grid_col")).alias("col"), number("nums[0]").alias("x"), number("nums[1]").alias("y"))
        complete = points.where("row IS NOT NULL AND col IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")
        return sampled(complete, ["file_name", "row", "col"], s.facet_sample, s.seed).drop("_rank", "_group_n")

    def matrix() -> DataFrame:
        values = picked.where("size(nums) >= 2").select("file_name", "record_no", F.expr("transform(slice(nums, 1, 6), no -> struct(no AS column_no, get(numbers, no - 1) AS x))").alias("v"))
        complete = values.where("forall(v, e -> e.x IS NOT NULL)")
        return sampled(complete, FILE, s.matrix_sample, s.seed).select("file_name", "record_no", F.inline("v"))

    def missing_matrix() -> DataFrame:
        gaps = first_rows(columns.where("missing > 0"), FILE, ["column_no"], 30, "_r").select(*COLUMN, "column_name")
        top = first_rows(records, FILE, ["record_no"], 200, "_r")
        flags = top.select("file_name", (F.col("_r") - 1).alias("row_index"), F.posexplode(F.transform("texts", lambda v: v.isNull().cast("int"))).alias("_p", "is_missing"))
        return flags.withColumn("column_no", F.col("_p") + 1).drop("_p").join(gaps, COLUMN)

    def preview() -> DataFrame:
        top = first_rows(records, FILE, ["record_no"], s.preview_rows, "_r")
        return named(top.select("file_name", (F.col("_r") - 1).alias("row_index"), F.posexplode("texts").alias("_p", "value")).withColumn("column_no", F.col("_p") + 1).drop("_p"), columns)

    of_file = Window.partitionBy("file_name")
    return {
        "overview": lambda: overview.select("*", B.missing_status(F.col("missing_pct")).alias("missing_status"), B.duplicate_status(F.col("duplicate_rows")).alias("duplicate_status")),
        "type_distribution": lambda: columns.groupBy("file_name", "kind").agg(F.count(F.lit(1)).alias("n_columns")).withColumn("pct", F.col("n_columns") * 100.0 / F.sum("n_columns").over(of_file)),
        "column_summary": lambda: column_table(columns, counts),
        "missing_matrix": missing_matrix,
        "numeric_stats": lambda: named(quartiles, columns).withColumnRenamed("n", "count"),
        "shape_stats": shape,
        "iqr_outliers": outliers,
        "correlation_matrix": lambda: correlations(records, columns),
        "histogram": histogram,
        "box_stats": boxes,
        "violin_density": lambda: named(kde_grid(long.select(*COLUMN, "x"), COLUMN, 100, few_groups=False).join(quartiles.select(*COLUMN, "mean", "median", "min", "max"), COLUMN), columns),
        "scatter_points": scatter,
        "time_trend": trend,
        "group_means": lambda: means(15, 1, [F.desc("mean"), "by"]),
        "stacked_means": lambda: means(12, 2, ["by"]),
        "bubble_points": bubbles,
        "facet_histogram": facet_histogram,
        "facet_sample": facets,
        "scatter_matrix": matrix,
        "preview": preview,
    }


def later_sections(columns: DataFrame, written: Callable[[str], DataFrame], s) -> dict[str, Callable[[], DataFrame]]:
    """The sections made from others, whose tables ``written`` reads by name.

    Beside the results of ``sections`` it reads ``quartiles``, ``top_values``, ``flows`` and ``values``, a
    sample of every numeric column.
    """
    small = columns.select(*COLUMN, "column_name", "kind")
    table = lambda: written("column_summary")

    def ordered_sample(n: int) -> DataFrame:
        # the first of a larger sample are a smaller sample
        drawn = written("values").where(F.col("_rank") <= n).select(*COLUMN, "x", F.least(F.lit(n), "_group_n").alias("n"))
        return drawn.withColumn("i", F.row_number().over(Window.partitionBy(*COLUMN).orderBy("x")))

    def categorical() -> DataFrame:
        top = written("top_values").where("rank = 1").select(*COLUMN, F.col("value").alias("top"), F.col("n").alias("top_count"))
        base = table().join(small.where("kind = 'categorical'").select(*COLUMN), COLUMN)
        count = F.coalesce("top_count", F.lit(0))
        return base.join(top, COLUMN, "left").select(*COLUMN, "column_name", "non_null", "missing", "distinct", F.coalesce("top", F.lit("N/A")).alias("top"), count.alias("top_count"), F.when(F.col("non_null") > 0, count * 100.0 / F.col("non_null")).otherwise(F.lit(0.0)).alias("top_pct"), B.cardinality_class(F.col("distinct")).alias("cardinality"))

    def dots() -> DataFrame:
        m = written("correlation_matrix")
        both = m.select("file_name", F.expr("inline(array(struct(col_a AS row_col, col_b AS col_col, a AS row_no, b AS col_no, r), struct(col_b AS row_col, col_a AS col_col, b AS row_no, a AS col_no, r)))"))
        spread = written("quartiles").select(*COLUMN, F.when(F.col("min") < F.col("max"), F.lit(1.0)).alias("r"))
        own = small.where("kind = 'numeric'").join(spread, COLUMN, "left").selectExpr("file_name", "column_name AS row_col", "column_name AS col_col", "column_no AS row_no", "column_no AS col_no", "r")
        return both.union(own).select("*", (F.lit(500.0) * F.abs("r")).alias("size"), (F.col("r") >= 0).alias("positive"))

    def nodes() -> DataFrame:
        sides = [written("flows").groupBy("file_name", F.lit(side).alias("side"), F.col(side).alias("label"), F.col(f"{side}_rank").alias("rank")).agg(F.sum("n").alias("total")) for side in ("source", "target")]
        grand = F.greatest(F.lit(1), F.sum("total").over(Window.partitionBy("file_name", "side")))
        above = Window.partitionBy("file_name", "side").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
        high = sides[0].union(sides[1]).withColumn("height", F.lit(0.88) * F.col("total") / grand)
        placed = high.withColumn("y_top", F.lit(1.0) - F.coalesce(F.sum("height").over(above), F.lit(0.0)) - F.lit(0.012) * (F.col("rank") - 1))
        return placed.withColumn("y_bottom", F.col("y_top") - F.col("height"))

    def links() -> DataFrame:
        placed = materialize(nodes())
        wide = written("flows").withColumn("width", F.lit(0.88) * F.col("n") / F.sum("n").over(Window.partitionBy("file_name")))
        for side, other in (("source", "target"), ("target", "source")):
            bottom = placed.where(F.col("side") == side).select("file_name", F.col("label").alias(side), F.col("y_bottom").alias("_y"))
            before = Window.partitionBy("file_name", side).orderBy(f"{other}_rank").rowsBetween(Window.unboundedPreceding, -1)
            wide = wide.join(bottom, ["file_name", side]).withColumn(f"{side}_y0", F.col("_y") + F.coalesce(F.sum("width").over(before), F.lit(0.0))).drop("_y")
        return wide

    return {
        "missing_ranking": lambda: first_rows(table().where("missing > 0").withColumn("missing_pct", F.round("missing_pct", 2)), FILE, [F.desc("missing_pct"), "column_no"]).select(*COLUMN, "column_name", "missing", "missing_pct", B.missing_severity(F.col("missing_pct")).alias("severity"), (F.col("missing_pct") > 20).alias("over_20"), "rank"),
        "normality_test": lambda: named(shapiro_wilk(ordered_sample(s.shapiro_sample), tuple(COLUMN)).withColumn("label", normality_label(s.alpha)), columns),
        "categorical_summary": categorical,
        "value_counts": lambda: written("top_values").where(F.col("rank") <= s.top_values),
        "category_bars": lambda: written("top_values").drop("pct").join(table().where("distinct BETWEEN 1 AND 25").select(*COLUMN), COLUMN).where("rank <= 15").withColumn("label", F.substring("value", 1, 25)),
        "correlation_dots": dots,
        "high_correlations": lambda: strongest(written("correlation_matrix"), s.corr_threshold),
        "qq_points": lambda: named(with_inv_norm(ordered_sample(s.qq_sample).where("n >= 5"), FILLIBEN, "theoretical").select(*COLUMN, "i", "theoretical", F.col("x").alias("sample")), columns),
        "pair_trends": lambda: line_fit(written("scatter_points"), ["file_name", "pair_no", "x_no", "y_no"]).withColumn("r", F.when(F.col("n") <= 2, F.lit(0.0)).otherwise(F.col("r"))),
        "sankey_nodes": nodes,
        "sankey_links": links,
        "facet_trends": lambda: line_fit(written("facet_sample"), ["file_name", "row", "col"]).where("n > 2").select("file_name", "row", "col", "n", "slope", "intercept"),
        "scatter_matrix_diagonal": lambda: kde_grid(written("scatter_matrix").select(*COLUMN, "x"), COLUMN, 1000, few_groups=False),
    }
