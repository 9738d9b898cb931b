"""End-to-end report jobs: profile a dataset and write every section as a table.

Each job takes a session, the folder holding the tables and optionally an output
folder; without one it writes under the cluster's shared folder
(``tablelens.session.output_dir``).  Every job returns a small manifest of what it
wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import finite
from tablelens.jobs import accounts as A
from tablelens.jobs import events as E
from tablelens.jobs import uploads as J
from tablelens.operators import categorical as C
from tablelens.operators import charts as D
from tablelens.operators import events as V
from tablelens.operators import groups as G
from tablelens.operators import numeric as N
from tablelens.operators import sampling as L
from tablelens.operators import series as W
from tablelens.operators import summaries
from tablelens.operators import table as T
from tablelens.operators import trends
from tablelens.operators.drivers import group_differences
from tablelens.plans.report import CLASSIC, CLASSIC_SECTIONS, CURRENT, CURRENT_SECTIONS, Dataset, run_file_reports, run_report
from tablelens.plans.sinks import write_tables
from tablelens.operators.insights import insights
from tablelens.session import materialize, output_dir
from tablelens.sources import files
from tablelens.sources import uploads as U
from tablelens.sources import workbooks as X


def accounts_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset(A.accounts(spark, data_dir), A.KEY, [A.KEY], [], (A.KEY,))


def events_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset(E.usage_events(spark, data_dir), "event_id", E.ORDER, ["ingest_ts"], ("event_id", "account_id"))


def write_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Core profile of accounts (overview, column table, numeric and text summaries) as four tables."""
    df = A.accounts(spark, data_dir)
    tables = {
        "overview": T.overview(df),
        "column_summary": T.column_summary(df),
        "numeric_stats": N.numeric_stats(df, A.numeric_columns(df)),
        "categorical_summary": C.categorical_summary(df, A.text_columns(df)),
    }
    return write_tables(spark, tables, output_dir(spark, "write_profile", output))


def profile_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The current report over accounts: every section with default settings."""
    return run_report(accounts_dataset(spark, data_dir), output_dir(spark, "profile_report", output), CURRENT, CURRENT_SECTIONS)


def profile_report_classic(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The earlier, shorter report over accounts with its older settings."""
    return run_report(accounts_dataset(spark, data_dir), output_dir(spark, "profile_report_classic", output), CLASSIC,
                      CLASSIC_SECTIONS)


def profile_report_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The current report over the whole event log, sampling and ordering by event identity."""
    return run_report(events_dataset(spark, data_dir), output_dir(spark, "profile_report_events", output), CURRENT,
                      CURRENT_SECTIONS)


def account_activity_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Accounts joined to their whole event history: the table is written, profiled in full and returned."""
    folder = output_dir(spark, "account_activity_report", output)
    joined = V.account_activity(A.accounts(spark, data_dir), E.usage_events(spark, data_dir),
                                ["plan", "contract", "tenure_months", "monthly_fee", "satisfaction", "churned"])
    write_tables(spark, {"account_activity": joined}, folder)
    table = spark.read.parquet(f"{folder}/account_activity")
    run_report(Dataset(table, A.KEY, [A.KEY], [], (A.KEY,)), f"{folder}/report", CURRENT, CURRENT_SECTIONS)
    return table


def trend_page(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The trend page of the event log: every measure by hour, day, week and month with rolling means.

    Writes and returns the table ``series``; writes each measure's headline figures (``kpis``)
    and labelled extremes (``extremes``) beside it, in place of an earlier run's.
    """
    events = E.usage_events(spark, data_dir)
    numbers = events.withColumns({m: finite(events, m) for m in E.MEASURES})

    def each(table) -> DataFrame:
        parts = [table(m).select(F.lit(m).alias("measure"), "*") for m in E.MEASURES]
        return reduce(DataFrame.unionByName, parts)

    folder = output_dir(spark, "trend_page", output)
    write_tables(spark, {
        "series": lambda: trends.bucket_series(events, "event_ts", E.MEASURES),
        "kpis": lambda: each(lambda m: W.trend_kpis(numbers, "event_ts", m, ["event_id", "ingest_ts"])),
        "extremes": lambda: each(lambda m: D.labeled_points(numbers, "event_ts", m, "event_type", ["event_id", "ingest_ts"], 5, ["event_id"]).withColumnRenamed(m, "value")),
    }, folder)
    return spark.read.parquet(f"{folder}/series")


def rolling_profile(spark: SparkSession, data_dir: str, output: str | None = None, days: int = 28) -> DataFrame:
    """Profiles of the event log over the ``days`` days up to each day, from one stored summary a day and column."""
    folder = f"{output_dir(spark, 'rolling_profile', output)}/days"
    summaries.store_days(summaries.summarise_days(E.usage_events(spark, data_dir), "event_ts", E.MEASURES), folder, only_these=True)
    return summaries.profile_spans(spark, folder, days)


def refresh_days(spark: SparkSession, data_dir: str, days: list[str], output: str | None = None) -> None:
    """Summarise single days of the event log again, or for the first time, and leave the other stored days as they are."""
    folder = f"{output_dir(spark, 'rolling_profile', output)}/days"
    events = E.usage_events(spark, data_dir).where(F.to_date("event_ts").isin(*[F.lit(d).cast("date") for d in days]))
    summaries.store_days(summaries.summarise_days(events, "event_ts", E.MEASURES), folder)


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets lost accounts apart: each attribute and event total, ranked by how far churned and kept accounts differ."""
    text = ["region", "plan", "contract", "payment_method"]
    own = ["tenure_months", "monthly_fee", "total_spend", "support_calls", "data_gb", "satisfaction"]
    activity = ["n_events", "total_amount", "total_bytes", "mean_latency_ms"]
    people = V.account_activity(A.accounts(spark, data_dir), E.usage_events(spark, data_dir), [*text, *own, "churned"])
    people = materialize(people.withColumn("mean_latency_ms", F.round("mean_latency_ms", 4)))
    found = group_differences(people, "churned", text, own + activity)
    return found.select("column_name", F.col("n_1").alias("n_churned"), F.col("n_0").alias("n_kept"), "distance", "rank")


def file_report(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """The current report over one uploaded CSV, XLSX or Parquet file, whose records are numbered in file order."""
    table = files.read_dataset(spark, path)
    if "record_no" not in table.columns:
        raise ValueError("a Parquet file needs a column record_no that numbers its rows")
    return run_report(Dataset(materialize(table), "record_no", ["record_no"], [], ("record_no",)),
                      output_dir(spark, "file_report", output), CURRENT, CURRENT_SECTIONS)


def upload_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every uploaded CSV file and workbook as a table of its own, with the current report; returns the findings.

    Files that can't be read are listed in the table ``unreadable`` with the reason.
    """
    folder = output_dir(spark, "upload_report", output)
    lines, books = J.upload_lines(spark, data_dir), J.workbooks(spark, data_dir)
    records, sheets = U.parse_once(lines), materialize(X.read_sheets(books))
    (columns, rows), (sheet_columns, sheet_rows) = U.typed_records(records), X.typed_records(sheets)
    damaged = sheets.where(F.col("record_no") < 0).select("file_name", F.col("value").alias("error"))
    unsupported = U.load_table(lines.select("file_name").union(books.select("file_name"))).where(F.col("error").isNotNull()).select("file_name", "error")
    write_tables(spark, {"unreadable": unsupported.union(damaged)}, folder)
    overview = U.csv_upload_profile(records).drop("n_bad").unionByName(X.workbook_upload_profile(sheets))
    return run_file_reports(columns.unionByName(sheet_columns), rows.unionByName(sheet_rows), overview, folder, CURRENT)


def chart_gallery(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The seven-chart gallery of accounts: bar, scatter, trend, pie, bubble, histogram and Pareto data."""
    df = A.accounts(spark, data_dir)
    num = A.numeric_columns(df)
    tables = {
        "group_means": G.group_means(df, "contract", A.TENURE, 15),
        "scatter_points": L.scatter_points(df, L.scatter_pairs(num), A.KEY, A.SCATTER_COLOR, 1000),
        "time_trend": W.time_trend(df, [A.TENURE, A.FEE, A.SPEND, "support_calls", "data_gb"], ["signup_ts", A.KEY],
                                   ["signup_ts", A.KEY], 30),
        "category_shares": D.category_shares(df, "contract"),
        "bubble_points": L.bubble_points(df, A.TENURE, A.FEE, A.SPEND, A.KEY, "plan", 500),
        "histogram": N.histogram(df, num, 30),
        "pareto": D.pareto(df, "region"),
    }
    manifest = write_tables(spark, tables, output_dir(spark, "chart_gallery", output))
    return manifest.select(F.col("table_name").alias("chart"), "n_rows")


def summary_page(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Findings, the per-column quality report and the outlier summary of accounts, written together."""
    df = A.accounts(spark, data_dir)
    inputs = A.finding_inputs(df)
    summary, outliers = inputs[1], inputs[3]
    tables = {
        "insights": insights(*inputs, df.columns),
        "quality_report": D.quality_report(summary, outliers),
        "outlier_summary": outliers.where(F.col("outliers") > 0),
    }
    manifest = write_tables(spark, tables, output_dir(spark, "summary_page", output))
    return manifest.select("table_name", "n_rows")


# Reference SQL (DuckDB dialect) over views named accounts and usage_events.
ACCOUNT_ACTIVITY_SQL = """
WITH once AS (SELECT * FROM usage_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
activity AS (SELECT account_id, count(*) AS n_events, round(sum(amount) FILTER (WHERE isfinite(amount)), 2) AS total_amount,
                    CAST(sum(bytes_used) AS BIGINT) AS total_bytes, avg(latency_ms) FILTER (WHERE isfinite(latency_ms)) AS mean_latency_ms,
                    max(event_ts) AS last_event_ts FROM once GROUP BY account_id)
SELECT DISTINCT account_id, plan, contract, tenure_months, monthly_fee, satisfaction, churned, coalesce(n_events, 0) AS n_events,
       total_amount, total_bytes, mean_latency_ms, last_event_ts
FROM accounts LEFT JOIN activity USING (account_id)
"""

TREND_PAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, '{grain}' AS grain, bucket_start, n, round(total, 6) AS total, round(total / n, 6) AS mean,
       CASE WHEN bucket_start - INTERVAL {width - 1} {grain} >= min(bucket_start) OVER () THEN
         round(sum(total) OVER w / sum(n) OVER w, 6) END AS rolling_mean
FROM (SELECT CAST(date_trunc('{grain}', event_ts) AS TIMESTAMP) AS bucket_start, count(*) AS n, sum(CAST({m} AS DOUBLE)) AS total
      FROM usage_events WHERE isfinite(CAST({m} AS DOUBLE)) AND event_ts IS NOT NULL GROUP BY 1)
WINDOW w AS (ORDER BY bucket_start RANGE BETWEEN INTERVAL {width - 1} {grain} PRECEDING AND CURRENT ROW)"""
    for m in E.MEASURES for grain, width in trends.GRAINS.items()
)

_PEOPLE_SQL = """SELECT p.*, n_events, total_amount, total_bytes, round(mean_latency_ms, 4) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM accounts) p JOIN activity USING (account_id) WHERE p.churned IN (0, 1)"""

CHURN_DRIVERS_SQL = f"WITH activity AS ({ACCOUNT_ACTIVITY_SQL}), people AS ({_PEOPLE_SQL}), d AS (" + " UNION ALL ".join(
    f"""SELECT {place} AS place, '{c}' AS column_name, (SELECT count(*) FROM people WHERE churned = 1 AND {present}) AS n_churned,
       (SELECT count(*) FROM people WHERE churned = 0 AND {present}) AS n_kept,
       (SELECT CASE WHEN min(n_1) > 0 AND min(n_0) > 0 THEN {distance} END FROM
          (SELECT sum(a) OVER () AS n_1, sum(b) OVER () AS n_0, a, b, sum(a) OVER (ORDER BY v) AS up_1, sum(b) OVER (ORDER BY v) AS up_0
           FROM (SELECT {c} AS v, count(*) FILTER (WHERE churned = 1) AS a, count(*) FILTER (WHERE churned = 0) AS b FROM people WHERE {present} GROUP BY 1))) AS distance"""
    for place, (c, present, distance) in enumerate(
        [(c, f"{c} IS NOT NULL", "sum(abs(a / n_1 - b / n_0)) / 2") for c in ("region", "plan", "contract", "payment_method")]
        + [(c, f"isfinite(CAST({c} AS DOUBLE))", "max(abs(up_1 / n_1 - up_0 / n_0))") for c in
           ("tenure_months", "monthly_fee", "total_spend", "support_calls", "data_gb", "satisfaction", "n_events", "total_amount", "total_bytes", "mean_latency_ms")])
) + """) SELECT column_name, n_churned, n_kept, distance,
  CAST(row_number() OVER (ORDER BY round(distance, 6) DESC NULLS LAST, place) AS INTEGER) AS rank FROM d"""
