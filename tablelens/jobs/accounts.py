"""Profile jobs over the customer dataset ``accounts`` (a wide, mixed churn export).

Each function takes a session and the folder that holds the tables, reads
``accounts.parquet`` from it and returns the operator's result.  ``account_id`` is
the row key: it orders previews and samples and is not profiled as a measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.columns import columns_of_kind
from tablelens.operators import categorical as C
from tablelens.operators import charts as D
from tablelens.operators import correlation as R
from tablelens.operators import groups as G
from tablelens.operators import normality as NT
from tablelens.operators import numeric as N
from tablelens.operators import roles as P
from tablelens.operators import sampling as L
from tablelens.operators import series as W
from tablelens.operators import table as T
from tablelens.operators.insights import insights as run_insights
from tablelens.plans.sinks import write_tables
from tablelens.session import materialize, materialize_all, output_dir, read_table

KEY = "account_id"
FEE, TENURE, SPEND = "monthly_fee", "tenure_months", "total_spend"


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_kind(df, "numeric", exclude=(KEY,))


def text_columns(df: DataFrame) -> list[str]:
    return columns_of_kind(df, "categorical", exclude=(KEY,))


def numeric_stats(spark, data_dir):
    df = accounts(spark, data_dir)
    return N.numeric_stats(df, numeric_columns(df))


def shape_stats(spark, data_dir):
    df = accounts(spark, data_dir)
    return N.shape_stats(df, numeric_columns(df))


def iqr_outliers(spark, data_dir):
    df = accounts(spark, data_dir)
    return N.iqr_outliers(df, numeric_columns(df))


def box_stats(spark, data_dir):
    df = accounts(spark, data_dir)
    return N.box_stats(df, numeric_columns(df))


def outlier_rows(spark, data_dir):
    df = accounts(spark, data_dir)
    return N.outlier_rows(df, numeric_columns(df), [KEY])


def histogram(spark, data_dir):
    df = accounts(spark, data_dir)
    return N.histogram(df, numeric_columns(df), 30)


def violin_density(spark, data_dir):
    df = accounts(spark, data_dir)
    return N.violin_density(df, numeric_columns(df), 100)


def normality_test(spark, data_dir):
    df = accounts(spark, data_dir)
    return NT.normality_test(df, numeric_columns(df), [KEY], 5000)


def qq_points(spark, data_dir):
    df = accounts(spark, data_dir)
    return NT.qq_points(df, numeric_columns(df), [KEY], 1000)


def qq_fit(spark, data_dir):
    return NT.qq_fit(qq_points(spark, data_dir))


def categorical_summary(spark, data_dir):
    df = accounts(spark, data_dir)
    return C.categorical_summary(df, text_columns(df))


def value_counts(spark, data_dir):
    df = accounts(spark, data_dir)
    return C.value_counts(df, text_columns(df), 25)


def category_bars(spark, data_dir):
    df = accounts(spark, data_dir)
    return C.category_bars(df, text_columns(df), 15, 25, 25)


def stacked_means(spark, data_dir):
    return G.stacked_means(accounts(spark, data_dir), "contract", [TENURE, FEE], 12)


def crosstab_top(spark, data_dir):
    return G.crosstab_top(accounts(spark, data_dir), "region", "plan", 8)


def sankey_nodes(spark, data_dir):
    return G.sankey_nodes(accounts(spark, data_dir), "region", "plan", 8)


def sankey_links(spark, data_dir):
    return G.sankey_links(accounts(spark, data_dir), "region", "plan", 8)


def facet_histogram(spark, data_dir):
    return G.facet_histogram(accounts(spark, data_dir), TENURE, "region", 20, 12)


def correlation_matrix(spark, data_dir):
    df = accounts(spark, data_dir)
    return R.correlation_matrix(df, numeric_columns(df))


def correlation_dots(spark, data_dir):
    df = accounts(spark, data_dir)
    return R.correlation_dots(df, numeric_columns(df))


def high_correlations(spark, data_dir):
    df = accounts(spark, data_dir)
    return R.high_correlations(df, numeric_columns(df), 0.65)


SCATTER_COLOR = "plan"


def scatter_points(spark, data_dir):
    df = accounts(spark, data_dir)
    return L.scatter_points(df, L.scatter_pairs(numeric_columns(df)), KEY, SCATTER_COLOR, 1000)


def pair_trends(spark, data_dir):
    pts = scatter_points(spark, data_dir)
    fit = R.line_fit(pts, ["pair_no", "x_column", "y_column"])
    from pyspark.sql import functions as F

    return fit.withColumn("r", F.when(F.col("n") <= 2, F.lit(0.0)).otherwise(F.col("r"))).orderBy("pair_no").select(
        F.col("pair_no").cast("int").alias("pair_no"), "x_column", "y_column", "n", "slope", "intercept", "x_min", "x_max", "r"
    )


def facet_sample(spark, data_dir):
    return L.facet_sample(accounts(spark, data_dir), TENURE, FEE, "plan", "contract", KEY, 300)


def facet_trends(spark, data_dir):
    from pyspark.sql import functions as F

    fit = R.line_fit(facet_sample(spark, data_dir), ["plan", "contract"])
    return fit.where(F.col("n") > 2).orderBy("plan", "contract").select("plan", "contract", "n", "slope", "intercept")


def bubble_points(spark, data_dir):
    return L.bubble_points(accounts(spark, data_dir), TENURE, FEE, SPEND, KEY, "plan", 500)


MATRIX_COLUMNS = [TENURE, FEE, SPEND, "support_calls", "data_gb", "satisfaction"]


def scatter_matrix(spark, data_dir, n: int = 1500, output=None):
    """The sample that all pairs share; its columns' densities are written beside it as ``diagonal``."""
    sample = materialize(L.scatter_matrix(accounts(spark, data_dir), MATRIX_COLUMNS, KEY, n))
    folder = output_dir(spark, "scatter_matrix", output)
    write_tables(spark, {"sample": sample, "diagonal": L.scatter_matrix_diagonal(sample, MATRIX_COLUMNS, 1000)}, folder)
    return sample


def scatter_matrix_diagonal(spark, data_dir, n: int = 1500):
    """Kernel density of each scatter-matrix column over the shared sample, on 1000 points."""
    sample = L.scatter_matrix(accounts(spark, data_dir), MATRIX_COLUMNS, KEY, n)
    return L.scatter_matrix_diagonal(sample, MATRIX_COLUMNS, 1000)


def index_trend(spark, data_dir):
    return W.index_trend(accounts(spark, data_dir), [FEE, "data_gb"], [KEY], [KEY], 20)


def preview(spark, data_dir, n: int = 8):
    return L.preview(accounts(spark, data_dir), [KEY], n)


def type_distribution(spark, data_dir):
    return T.type_distribution(accounts(spark, data_dir))


def overview(spark, data_dir):
    return T.overview(accounts(spark, data_dir))


def duplicate_rows(spark, data_dir):
    return T.duplicate_rows(accounts(spark, data_dir))


def size_estimate(spark, data_dir):
    return T.size_estimate(accounts(spark, data_dir))


def column_summary(spark, data_dir):
    return T.column_summary(accounts(spark, data_dir))


def missing_ranking(spark, data_dir):
    return T.missing_ranking(accounts(spark, data_dir))


def missing_matrix(spark, data_dir):
    return T.missing_matrix(accounts(spark, data_dir), [KEY], 200, 30)


def complete_cases(spark, data_dir):
    return T.complete_cases(accounts(spark, data_dir), [TENURE, FEE, SPEND], [KEY, TENURE, FEE, SPEND])


def coerce_numeric(spark, data_dir):
    return T.coerce_numeric(accounts(spark, data_dir), "total_charges", [KEY])


def minmax_scale(spark, data_dir):
    return T.minmax_scale(accounts(spark, data_dir), "data_gb", [KEY])


def column_roles(spark, data_dir):
    return P.column_roles(accounts(spark, data_dir), exclude=(KEY,))


def quality_report(spark, data_dir):
    df = accounts(spark, data_dir)
    return D.quality_report(T.column_summary(df), N.iqr_outliers(df, numeric_columns(df)))


def finding_inputs(df: DataFrame) -> list[DataFrame]:
    """The profile tables the findings rules read, computed once and checkpointed."""
    num, cat = numeric_columns(df), text_columns(df)
    return materialize_all([
        T.overview(df), T.column_summary(df), N.shape_stats(df, num), N.iqr_outliers(df, num),
        R.high_correlations(df, num, 0.65), C.categorical_summary(df, cat), NT.normality_test(df, num, [KEY], 5000),
    ])


def insights(spark, data_dir):
    df = accounts(spark, data_dir)
    return run_insights(*finding_inputs(df), df.columns)


# Reference SQL (DuckDB dialect) for the queries whose result SQL can state.  Each reads
# the tables as views named after them.

_ACCOUNT_NUMERIC = ["tenure_months", "monthly_fee", "total_spend", "support_calls", "data_gb", "satisfaction",
                    "churned", "tax_rate"]
_ACCOUNT_TEXT = ["region", "plan", "contract", "payment_method", "total_charges", "referral_code", "notes"]


def _finite_long_sql(cols: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, {i} AS ord, CAST({c} AS DOUBLE) AS x FROM accounts WHERE isfinite(CAST({c} AS DOUBLE))"
        for i, c in enumerate(cols)
    ]
    return " UNION ALL ".join(parts)


def _text_long_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {i} AS ord, {c} AS v FROM accounts" for i, c in enumerate(cols))


NUMERIC_STATS_SQL = f"""
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM ({_finite_long_sql(_ACCOUNT_NUMERIC)}) GROUP BY column_name
"""

SHAPE_STATS_SQL = f"""
SELECT column_name, n, skew, kurtosis,
       CASE WHEN skew IS NULL THEN 'N/A' WHEN round(skew, 4) > 1 THEN 'Right-skewed'
            WHEN round(skew, 4) < -1 THEN 'Left-skewed' ELSE 'Symmetric' END AS skew_label
FROM (
  SELECT column_name, count(x) AS n,
         CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0.0 ELSE skewness(x) END AS skew,
         CASE WHEN count(x) < 4 THEN NULL WHEN min(x) = max(x) THEN 0.0 ELSE kurtosis(x) END AS kurtosis
  FROM ({_finite_long_sql(_ACCOUNT_NUMERIC)}) GROUP BY column_name)
"""

IQR_OUTLIERS_SQL = f"""
WITH v AS ({_finite_long_sql(_ACCOUNT_NUMERIC)}),
q AS (SELECT column_name, count(x) AS count, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, f.count, f.q1, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       count_if(v.x < f.lower_fence OR v.x > f.upper_fence) AS outliers,
       100.0 * count_if(v.x < f.lower_fence OR v.x > f.upper_fence) / f.count AS outlier_pct
FROM f JOIN v USING (column_name)
GROUP BY f.column_name, f.count, f.q1, f.q3, f.iqr, f.lower_fence, f.upper_fence
"""

BOX_STATS_SQL = f"""
WITH v AS ({_finite_long_sql(_ACCOUNT_NUMERIC)}),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY column_name),
w AS (SELECT q.column_name, q1, median, q3,
             least(q1, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
             greatest(q3, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1))) AS upper_whisker
      FROM q JOIN v USING (column_name) GROUP BY q.column_name, q1, median, q3)
SELECT w.column_name, q1, median, q3, lower_whisker, upper_whisker, count_if(v.x < lower_whisker OR v.x > upper_whisker) AS n_fliers
FROM w JOIN v USING (column_name) GROUP BY w.column_name, q1, median, q3, lower_whisker, upper_whisker
"""

CATEGORICAL_SUMMARY_SQL = f"""
WITH v AS ({_text_long_sql(_ACCOUNT_TEXT)}),
c AS (SELECT column_name, v, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT column_name, sum(n) FILTER (WHERE v IS NOT NULL) AS non_null, coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS missing,
             count(v) AS distinct_n, arg_min(v, (-n, v)) FILTER (WHERE v IS NOT NULL) AS top,
             max(n) FILTER (WHERE v IS NOT NULL) AS top_count FROM c GROUP BY column_name)
SELECT column_name, coalesce(non_null, 0) AS non_null, missing, distinct_n AS "distinct", coalesce(top, 'N/A') AS top,
       coalesce(top_count, 0) AS top_count,
       CASE WHEN coalesce(non_null, 0) > 0 THEN 100.0 * top_count / non_null ELSE 0.0 END AS top_pct,
       CASE WHEN distinct_n <= 10 THEN 'Low' WHEN distinct_n <= 50 THEN 'Medium' ELSE 'High' END AS cardinality
FROM t
"""

VALUE_COUNTS_SQL = f"""
WITH v AS ({_text_long_sql(_ACCOUNT_TEXT)}),
c AS (SELECT column_name, v AS value, count(*) AS n FROM v WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank,
             sum(n) OVER (PARTITION BY column_name) AS tot FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n, 100.0 * n / tot AS pct FROM r WHERE rank <= 25
"""

STACKED_MEANS_SQL = """
WITH m AS (SELECT contract, avg(tenure_months) AS a, avg(monthly_fee) FILTER (WHERE isfinite(monthly_fee)) AS b
           FROM accounts WHERE contract IS NOT NULL GROUP BY contract ORDER BY contract LIMIT 12)
SELECT contract, 'tenure_months' AS measure, a AS mean, 0.0 AS base, a AS top FROM m
UNION ALL
SELECT contract, 'monthly_fee', b, coalesce(a, 0.0), coalesce(a, 0.0) + b FROM m
"""

CROSSTAB_TOP_SQL = """
WITH c AS (SELECT region, plan, count(*) AS n FROM accounts WHERE region IS NOT NULL AND plan IS NOT NULL GROUP BY ALL),
ra AS (SELECT region, row_number() OVER (ORDER BY sum(n) DESC, region) AS region_rank FROM c GROUP BY region),
rb AS (SELECT plan, row_number() OVER (ORDER BY sum(n) DESC, plan) AS plan_rank FROM c GROUP BY plan)
SELECT ra.region, rb.plan, coalesce(c.n, 0) AS n, CAST(region_rank AS INTEGER) AS region_rank, CAST(plan_rank AS INTEGER) AS plan_rank
FROM ra CROSS JOIN rb LEFT JOIN c ON c.region = ra.region AND c.plan = rb.plan
WHERE region_rank <= 8 AND plan_rank <= 8
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
         CASE WHEN count(*) >= 2 AND var_pop(a) > 0 AND var_pop(b) > 0 THEN corr(a, b) END AS r
       FROM (SELECT CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b FROM accounts
             WHERE isfinite(CAST({a} AS DOUBLE)) AND isfinite(CAST({b} AS DOUBLE)))"""
    for i, a in enumerate(_ACCOUNT_NUMERIC) for b in _ACCOUNT_NUMERIC[i + 1:]
)

DUPLICATE_ROWS_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS duplicate_rows
FROM accounts
"""

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY account_id) - 1 AS INTEGER) AS row_index, *
FROM (SELECT * FROM accounts ORDER BY account_id LIMIT 8)
"""

COMPLETE_CASES_SQL = """
SELECT account_id, tenure_months, monthly_fee, total_spend FROM accounts
WHERE tenure_months IS NOT NULL AND monthly_fee IS NOT NULL AND NOT isnan(monthly_fee)
  AND total_spend IS NOT NULL AND NOT isnan(total_spend)
"""

COERCE_NUMERIC_SQL = r"""
SELECT account_id, total_charges,
       CASE WHEN regexp_matches(trim(total_charges, E' \t\n\r\x0B\f'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(total_charges, E' \t\n\r\x0B\f') AS DOUBLE) END AS charges,
       coalesce(CASE WHEN regexp_matches(trim(total_charges, E' \t\n\r\x0B\f'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(total_charges, E' \t\n\r\x0B\f') AS DOUBLE) END, 0.0) AS charges_or_zero
FROM accounts
"""

SCATTER_MATRIX_SQL = """
SELECT account_id, CAST(tenure_months AS DOUBLE) AS tenure_months, monthly_fee, total_spend,
       CAST(support_calls AS DOUBLE) AS support_calls, data_gb, satisfaction
FROM accounts
WHERE isfinite(CAST(tenure_months AS DOUBLE)) AND isfinite(monthly_fee) AND isfinite(total_spend)
  AND isfinite(CAST(support_calls AS DOUBLE)) AND isfinite(data_gb) AND isfinite(satisfaction)
ORDER BY md5('42:' || CAST(account_id AS VARCHAR)), account_id
LIMIT 1500
"""

FACET_SAMPLE_SQL = """
SELECT plan, contract, account_id, x, y FROM (
  SELECT plan, contract, account_id, CAST(tenure_months AS DOUBLE) AS x, monthly_fee AS y,
         row_number() OVER (PARTITION BY plan, contract ORDER BY md5('42:' || CAST(account_id AS VARCHAR)), account_id) AS rn
  FROM accounts
  WHERE plan IS NOT NULL AND contract IS NOT NULL AND isfinite(CAST(tenure_months AS DOUBLE)) AND isfinite(monthly_fee))
WHERE rn <= 300
"""

_ACCOUNT_COLUMNS = [
    ("account_id", "bigint", False), ("signup_ts", "timestamp_ntz", False), ("region", "string", False),
    ("plan", "string", False), ("contract", "string", False), ("payment_method", "string", False),
    ("tenure_months", "int", False), ("monthly_fee", "double", True), ("total_charges", "string", False),
    ("total_spend", "double", True), ("support_calls", "int", False), ("data_gb", "double", True),
    ("satisfaction", "double", True), ("referral_code", "string", False), ("is_senior", "boolean", False),
    ("churned", "int", False), ("notes", "string", False), ("tax_rate", "double", True),
]


def _missing_sql(c: str, floating: bool) -> str:
    return f"({c} IS NULL OR isnan({c}))" if floating else f"({c} IS NULL)"


_COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{t}' AS data_type,
         count(*) FILTER (WHERE NOT {_missing_sql(c, f)}) AS non_null, count(*) FILTER (WHERE {_missing_sql(c, f)}) AS missing,
         count(*) AS n_rows,
         count(DISTINCT {c}) FILTER (WHERE NOT {_missing_sql(c, f)}) AS distinct_n FROM accounts"""
    for i, (c, t, f) in enumerate(_ACCOUNT_COLUMNS)
)

COLUMN_SUMMARY_SQL = f"""
SELECT column_name, ordinal, data_type, non_null, missing,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE 100.0 * missing / n_rows END AS missing_pct, distinct_n AS "distinct",
       CAST(row_number() OVER (ORDER BY CASE WHEN n_rows = 0 THEN 0.0 ELSE 100.0 * missing / n_rows END DESC, ordinal) AS INTEGER) AS rank
FROM ({_COLUMN_COUNTS_SQL})
"""

MISSING_RANKING_SQL = f"""
WITH c AS (SELECT column_name, ordinal, missing, round(100.0 * missing / n_rows, 2) AS missing_pct FROM ({_COLUMN_COUNTS_SQL}) WHERE missing > 0)
SELECT column_name, missing, missing_pct,
       CASE WHEN missing_pct < 5 THEN 'Low' WHEN missing_pct < 20 THEN 'Moderate' ELSE 'High' END AS severity,
       missing_pct > 20 AS over_20, CAST(row_number() OVER (ORDER BY missing_pct DESC, ordinal) AS INTEGER) AS rank
FROM c
"""

OVERVIEW_SQL = f"""
WITH m AS (SELECT CAST(sum(missing) AS BIGINT) AS missing_cells FROM ({_COLUMN_COUNTS_SQL})),
n AS (SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS duplicate_rows FROM accounts)
SELECT n_rows, 18 AS n_columns, 9 AS n_numeric, 7 AS n_categorical, 1 AS n_datetime, 1 AS n_boolean, duplicate_rows,
       missing_cells, CASE WHEN n_rows = 0 THEN 0.0 ELSE 100.0 * missing_cells / (n_rows * 18) END AS missing_pct,
       CASE WHEN 100.0 * missing_cells / (n_rows * 18) > 10 THEN 'red' WHEN missing_cells > 0 THEN 'amber' ELSE 'green' END AS missing_status,
       CASE WHEN duplicate_rows > 0 THEN 'red' ELSE 'green' END AS duplicate_status
FROM n, m
"""

HISTOGRAM_SQL = f"""
WITH v AS ({_finite_long_sql(_ACCOUNT_NUMERIC)}),
s AS (SELECT column_name, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY column_name),
g AS (SELECT v.column_name, v.x, s.lo, (s.hi - s.lo) / 30 AS step,
             greatest(0, least(CAST(floor((v.x - s.lo) / (s.hi - s.lo) * 30) AS INTEGER), 29)) AS b0 FROM v JOIN s USING (column_name)),
b1 AS (SELECT column_name, CASE WHEN x < lo + b0 * step THEN b0 - 1 ELSE b0 END AS b, x, lo, step FROM g),
b2 AS (SELECT column_name, CASE WHEN x >= lo + (b + 1) * step AND b < 29 THEN b + 1 ELSE b END AS bin FROM b1),
c AS (SELECT column_name, bin, count(*) AS n FROM b2 GROUP BY ALL),
grid AS (SELECT s.*, CAST(i AS INTEGER) AS bin FROM s, range(30) t(i))
SELECT grid.column_name, grid.bin, lo + grid.bin * ((hi - lo) / 30) AS lo, lo + (grid.bin + 1) * ((hi - lo) / 30) AS hi,
       coalesce(c.n, 0) AS n, mean, median
FROM grid LEFT JOIN c ON c.column_name = grid.column_name AND c.bin = grid.bin
"""

CATEGORY_BARS_SQL = f"""
WITH v AS ({_text_long_sql(_ACCOUNT_TEXT)}),
c AS (SELECT column_name, v AS value, count(*) AS n FROM v WHERE v IS NOT NULL GROUP BY ALL),
e AS (SELECT column_name FROM c GROUP BY column_name HAVING count(*) BETWEEN 1 AND 25),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM c WHERE column_name IN (SELECT * FROM e))
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, substring(value, 1, 25) AS label, n FROM r WHERE rank <= 15
"""

HIGH_CORRELATIONS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL}),
o AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(_ACCOUNT_NUMERIC))}) t(c, i))
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, oa.i, ob.i) AS INTEGER) AS rank, col_a, col_b, r, abs(r) AS abs_r,
       CASE WHEN r > 0 THEN 'Positive' ELSE 'Negative' END AS sign, CASE WHEN abs(r) >= 0.9 THEN 'Very high' ELSE 'High' END AS strength
FROM m JOIN o oa ON oa.c = col_a JOIN o ob ON ob.c = col_b
WHERE r IS NOT NULL AND abs(r) >= 0.65
"""

OUTLIER_ROWS_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT account_id, '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM accounts WHERE isfinite(CAST({c} AS DOUBLE))" for c in _ACCOUNT_NUMERIC)}),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name),
w AS (SELECT q.column_name, least(q1, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1))) AS lw,
             greatest(q3, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1))) AS uw FROM q JOIN v USING (column_name) GROUP BY q.column_name, q1, q3)
SELECT account_id, v.column_name, x AS value, CASE WHEN x < lw THEN 'low' ELSE 'high' END AS side
FROM v JOIN w USING (column_name) WHERE x < lw OR x > uw
"""

BUBBLE_POINTS_SQL = """
WITH s AS (SELECT account_id, CAST(tenure_months AS DOUBLE) AS x, monthly_fee AS y, total_spend AS size_value, plan AS color
           FROM accounts WHERE isfinite(CAST(tenure_months AS DOUBLE)) AND isfinite(monthly_fee) AND isfinite(total_spend) AND plan IS NOT NULL
           ORDER BY md5('42:' || CAST(account_id AS VARCHAR)), account_id LIMIT 500)
SELECT account_id, x, y, size_value,
       greatest(20.0, 20.0 + 600.0 * (size_value - min(size_value) OVER ()) / (max(size_value) OVER () - min(size_value) OVER () + 1e-9)) AS size,
       color FROM s
"""

_PAIRS = [("tenure_months", "monthly_fee"), ("tenure_months", "total_spend"), ("tenure_months", "support_calls"),
          ("tenure_months", "data_gb"), ("tenure_months", "satisfaction"), ("monthly_fee", "total_spend")]

SCATTER_POINTS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT {i + 1} AS pair_no, '{a}' AS x_column, '{b}' AS y_column, account_id, CAST({a} AS DOUBLE) AS x,
           CAST({b} AS DOUBLE) AS y, plan AS color FROM accounts
           WHERE isfinite(CAST({a} AS DOUBLE)) AND isfinite(CAST({b} AS DOUBLE)) AND plan IS NOT NULL
           ORDER BY md5('42:' || CAST(account_id AS VARCHAR)), account_id LIMIT 1000)"""
    for i, (a, b) in enumerate(_PAIRS)
)

PAIR_TRENDS_SQL = f"""
SELECT CAST(pair_no AS INTEGER) AS pair_no, x_column, y_column, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope, CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       min(x) AS x_min, max(x) AS x_max,
       CASE WHEN count(*) <= 2 THEN 0.0 WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r
FROM ({SCATTER_POINTS_SQL}) GROUP BY pair_no, x_column, y_column
"""

FACET_TRENDS_SQL = f"""
SELECT plan, contract, count(*) AS n, CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM ({FACET_SAMPLE_SQL}) GROUP BY plan, contract HAVING count(*) > 2
"""

MINMAX_SCALE_SQL = """
WITH r AS (SELECT min(data_gb) AS lo, max(data_gb) AS hi FROM accounts WHERE isfinite(data_gb))
SELECT account_id, data_gb,
       CASE WHEN data_gb IS NULL OR isnan(data_gb) THEN NULL ELSE greatest(20.0, 20.0 + 600.0 * (data_gb - lo) / (hi - lo + 1e-9)) END AS size
FROM accounts, r
"""

MISSING_MATRIX_SQL = f"""
WITH c AS (SELECT column_name, ordinal FROM ({_COLUMN_COUNTS_SQL}) WHERE missing > 0 ORDER BY ordinal LIMIT 30),
r AS (SELECT CAST(row_number() OVER (ORDER BY account_id) - 1 AS INTEGER) AS row_index, * FROM (SELECT * FROM accounts ORDER BY account_id LIMIT 200)),
f AS ({" UNION ALL ".join(f"SELECT row_index, '{c}' AS column_name, CAST({_missing_sql(c, fl)} AS INTEGER) AS is_missing FROM r" for c, _, fl in _ACCOUNT_COLUMNS)})
SELECT row_index, column_name, is_missing FROM f WHERE column_name IN (SELECT column_name FROM c)
"""

SANKEY_NODES_SQL = f"""
WITH ct AS ({CROSSTAB_TOP_SQL}),
nodes AS (SELECT 'source' AS side, region AS label, region_rank AS rank, sum(n) AS total FROM ct GROUP BY ALL
          UNION ALL SELECT 'target', plan, plan_rank, sum(n) FROM ct GROUP BY ALL),
g AS (SELECT greatest(1, sum(n)) AS grand FROM ct),
h AS (SELECT side, label, rank, total, 0.88 * total / grand AS height FROM nodes, g)
SELECT side, label, CAST(rank AS INTEGER) AS rank, CAST(total AS BIGINT) AS total, height,
       1.0 - coalesce(sum(height) OVER (PARTITION BY side ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 0.012 * (rank - 1) - height AS y_bottom,
       1.0 - coalesce(sum(height) OVER (PARTITION BY side ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 0.012 * (rank - 1) AS y_top
FROM h
"""

SANKEY_LINKS_SQL = f"""
WITH ct AS ({CROSSTAB_TOP_SQL}), nodes AS ({SANKEY_NODES_SQL}),
g AS (SELECT greatest(1, sum(n)) AS grand FROM ct),
c AS (SELECT ct.*, 0.88 * n / grand AS width FROM ct, g WHERE n > 0)
SELECT c.region, c.plan, c.n, c.width,
       s.y_bottom + coalesce(sum(width) OVER (PARTITION BY c.region ORDER BY plan_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS source_y0,
       t.y_bottom + coalesce(sum(width) OVER (PARTITION BY c.plan ORDER BY region_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS target_y0
FROM c JOIN nodes s ON s.side = 'source' AND s.label = c.region JOIN nodes t ON t.side = 'target' AND t.label = c.plan
"""

QUALITY_REPORT_SQL = f"""
WITH c AS ({_COLUMN_COUNTS_SQL}), o AS ({IQR_OUTLIERS_SQL})
SELECT c.column_name, c.ordinal, 100.0 * non_null / n_rows AS completeness_pct, 100.0 * distinct_n / n_rows AS distinct_pct,
       CASE WHEN round(100.0 * missing / n_rows, 2) = 0 THEN 'None' WHEN round(100.0 * missing / n_rows, 2) < 5 THEN 'Low'
            WHEN round(100.0 * missing / n_rows, 2) < 20 THEN 'Moderate' ELSE 'High' END AS severity,
       o.outliers, o.outlier_pct
FROM c LEFT JOIN o USING (column_name)
"""
