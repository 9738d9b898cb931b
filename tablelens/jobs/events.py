"""Jobs over the event log ``usage_events`` (the largest table).

Events are ordered by ``(event_ts, event_id, ingest_ts)``; rows equal in all three are
identical copies, so the order is total.  ``event_id`` and ``account_id`` are
identifiers, not measures.  One house account holds about a tenth of all rows, which
is why every grouped step here aggregates map-side before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import charts as D
from tablelens.operators import correlation as R
from tablelens.operators import drift
from tablelens.operators import events as E
from tablelens.operators import groups as G
from tablelens.operators import numeric as N
from tablelens.operators import sampling as L
from tablelens.operators import series as W
from tablelens.operators import table as T
from tablelens.operators import trends
from tablelens.session import read_table

ORDER = ["event_ts", "event_id", "ingest_ts"]
CATEGORIES = ["event_type", "channel", "status", "device", "country", "user_agent"]
MEASURES = ["amount", "duration_s", "bytes_used", "latency_ms"]


def usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_events")


def group_means(spark, data_dir):
    return G.group_means(usage_events(spark, data_dir), "country", "latency_ms", 15, "mean_latency_ms")


def group_counts(spark, data_dir):
    return G.group_counts(usage_events(spark, data_dir), "account_id", 15)


def row_index(spark, data_dir):
    return W.row_index(usage_events(spark, data_dir), ORDER, keep=["event_id", "event_ts", "ingest_ts"])


def time_trend(spark, data_dir):
    return W.time_trend(usage_events(spark, data_dir), ["amount", "latency_ms"], ORDER, ["event_ts", "event_id"], 30)


def category_shares(spark, data_dir):
    return D.category_shares(usage_events(spark, data_dir), "channel")


def pareto(spark, data_dir):
    return D.pareto(usage_events(spark, data_dir), "account_id", "bytes_used")


def waterfall(spark, data_dir):
    return D.waterfall(usage_events(spark, data_dir), "event_type", "amount")


def heatmap(spark, data_dir):
    return D.heatmap(usage_events(spark, data_dir), "channel", "device", "latency_ms", "n", "mean_latency_ms")


def trend_series(spark, data_dir, window: int = 7):
    return W.trend_series(usage_events(spark, data_dir), "event_ts", "amount", window)


def trend_kpis(spark, data_dir):
    return W.trend_kpis(usage_events(spark, data_dir), "event_ts", "amount", ["event_id", "ingest_ts"])


def labeled_points(spark, data_dir):
    return D.labeled_points(usage_events(spark, data_dir), "event_ts", "amount", "event_type", ["event_id", "ingest_ts"], 5,
                            keep=["event_id"])


def sample_rows(spark, data_dir, n: int = 5000):
    return L.sample_rows(usage_events(spark, data_dir), ["event_id"], n, 42, tie_break=["ingest_ts"])


def skew_outlier_columns(spark, data_dir):
    return N.skew_outlier_columns(usage_events(spark, data_dir), MEASURES)


def events_column_summary(spark, data_dir):
    return T.column_summary(usage_events(spark, data_dir))


def approx_column_summary(spark, data_dir):
    return T.column_summary(usage_events(spark, data_dir), approx_distinct=True)


def event_replays(spark, data_dir):
    return E.event_replays(usage_events(spark, data_dir)).orderBy("event_id")


def ingest_delay_buckets(spark, data_dir):
    return E.ingest_delay_buckets(usage_events(spark, data_dir))


def events_correlations(spark, data_dir):
    return R.events_correlations(usage_events(spark, data_dir), MEASURES, 0.65)


def approx_quartiles(spark, data_dir):
    return N.approx_quartiles(usage_events(spark, data_dir), MEASURES, 10_000)


def missing_matrix(spark, data_dir):
    """Missing flags of every event in event-time order, for the columns that have gaps."""
    return T.missing_flags(usage_events(spark, data_dir), ORDER)


def monthly_drift(spark, data_dir):
    """How far each category and measure moved from one month to the next."""
    return drift.monthly_drift(usage_events(spark, data_dir), "event_ts", CATEGORIES, MEASURES)


def account_trends(spark, data_dir):
    """Accounts whose weekly money rises or falls over their whole history, tested for significance."""
    once = E.first_deliveries(usage_events(spark, data_dir), ["account_id", "event_ts", "amount"])
    return trends.group_trends(once, "account_id", "event_ts", "amount")


# Reference SQL (DuckDB dialect) for the queries whose result SQL can state; the event
# log is a view named usage_events.

GROUP_MEANS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_latency_ms DESC, country) AS INTEGER) AS rank, country, mean_latency_ms, n
FROM (SELECT country, avg(latency_ms) AS mean_latency_ms, count(*) AS n FROM usage_events
      WHERE country IS NOT NULL AND isfinite(latency_ms) GROUP BY country)
QUALIFY rank <= 15
"""
MISSING_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT row_number() OVER (ORDER BY event_ts, event_id, ingest_ts) - 1 AS row_index, '{c}' AS column_name,
         CAST(coalesce({gap}, true) AS INTEGER) AS is_missing FROM usage_events
       QUALIFY max(CAST(coalesce({gap}, true) AS INTEGER)) OVER () = 1"""
    for c, gap in [(c, f"isnan({c})" if c in ("amount", "duration_s", "latency_ms") else f"{c} IS NULL")
                   for c in ["event_id", "account_id", "event_ts", "ingest_ts", *CATEGORIES, *MEASURES]]
)

_DRIFT_MONTHS_SQL = """
WITH e AS (SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, * FROM usage_events),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM e GROUP BY month)
"""

MONTHLY_DRIFT_SQL = _DRIFT_MONTHS_SQL + " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT month, {value} AS v FROM e),
  s AS (SELECT month, count(v) AS n_values, 100.0 * count(*) FILTER (WHERE {gap}) / count(*) AS missing_pct FROM (SELECT *, {value} AS v FROM e) GROUP BY month),
  b AS (SELECT m.month, v, 1 AS now, 0 AS old FROM m JOIN v USING (month) WHERE v IS NOT NULL
        UNION ALL SELECT m.month, v, 0, 1 FROM m JOIN v ON v.month = m.before WHERE v IS NOT NULL),
  g AS (SELECT month, v, sum(now) AS now, sum(old) AS old, sum(sum(now)) OVER w AS now_up_to, sum(sum(old)) OVER w AS old_up_to,
               sum(sum(now)) OVER (PARTITION BY month) AS n, sum(sum(old)) OVER (PARTITION BY month) AS n_old
        FROM b GROUP BY month, v WINDOW w AS (PARTITION BY month ORDER BY v)),
  d AS (SELECT month, {distance} AS distance FROM g WHERE n > 0 AND n_old > 0 GROUP BY month)
  SELECT month, '{c}' AS column_name, n_values, missing_pct, distance FROM s LEFT JOIN d USING (month))"""
    for c, value, gap, distance in
    [(c, c, f"{c} IS NULL", "sum(abs(now / n - old / n_old)) / 2") for c in CATEGORIES]
    + [(c, f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END", f"coalesce(isnan(CAST({c} AS DOUBLE)), true)",
        "max(abs(now_up_to / n - old_up_to / n_old))") for c in MEASURES]
)

GROUP_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, account_id) AS INTEGER) AS rank, account_id, n, 100.0 * n / sum(n) OVER () AS pct
FROM (SELECT account_id, count(*) AS n FROM usage_events WHERE account_id IS NOT NULL GROUP BY account_id)
QUALIFY rank <= 15
"""

ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY event_ts, event_id, ingest_ts) - 1 AS row_index, event_id, event_ts, ingest_ts
FROM usage_events
"""

CATEGORY_SHARES_SQL = """
SELECT channel, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM usage_events WHERE channel IS NOT NULL GROUP BY channel
"""

PARETO_SQL = """
WITH t AS (SELECT account_id, coalesce(sum(bytes_used), 0) AS total FROM usage_events WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT row_number() OVER w AS rank, account_id, total, CAST(sum(total) OVER w AS BIGINT) AS cum_total,
       CASE WHEN sum(total) OVER () <> 0 THEN 100.0 * sum(total) OVER w / sum(total) OVER () END AS cum_pct
FROM t WINDOW w AS (ORDER BY total DESC, account_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

WATERFALL_SQL = """
WITH s AS (SELECT event_type AS step, sum(amount) AS total FROM usage_events WHERE amount IS NOT NULL GROUP BY event_type),
b AS (SELECT CAST(row_number() OVER (ORDER BY step) AS INTEGER) AS step_no, step, total,
             coalesce(sum(total) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start FROM s)
SELECT step_no, step, total, start, start + total AS "end", CASE WHEN total >= 0 THEN 'up' ELSE 'down' END AS direction FROM b
UNION ALL
SELECT CAST((SELECT count(*) FROM s) + 1 AS INTEGER), 'Total', sum(amount), 0.0, sum(amount), 'total'
FROM usage_events WHERE amount IS NOT NULL
"""

HEATMAP_SQL = """
SELECT channel, device, count(*) AS n, avg(latency_ms) FILTER (WHERE isfinite(latency_ms)) AS mean_latency_ms
FROM usage_events WHERE channel IS NOT NULL AND device IS NOT NULL GROUP BY ALL
"""

TREND_SERIES_SQL = """
WITH d AS (SELECT CAST(event_ts AS DATE) AS day, count(*) AS n, coalesce(sum(amount), 0.0) AS total FROM usage_events GROUP BY 1),
r AS (SELECT CAST(range AS DATE) AS day FROM range((SELECT min(day) FROM d), (SELECT max(day) FROM d) + INTERVAL 1 DAY, INTERVAL 1 DAY)),
f AS (SELECT r.day, coalesce(n, 0) AS n, coalesce(total, 0.0) AS total FROM r LEFT JOIN d USING (day))
SELECT day, n, total,
       CASE WHEN row_number() OVER (ORDER BY day) >= 7 THEN avg(total) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_mean
FROM f
"""

TREND_KPIS_SQL = """
SELECT count(*) AS n, arg_min(amount, (event_ts, event_id, ingest_ts)) AS first, arg_max(amount, (event_ts, event_id, ingest_ts)) AS last,
       arg_max(amount, (event_ts, event_id, ingest_ts)) - arg_min(amount, (event_ts, event_id, ingest_ts)) AS change,
       CASE WHEN arg_min(amount, (event_ts, event_id, ingest_ts)) <> 0 THEN
         100.0 * (arg_max(amount, (event_ts, event_id, ingest_ts)) - arg_min(amount, (event_ts, event_id, ingest_ts)))
         / abs(arg_min(amount, (event_ts, event_id, ingest_ts))) END AS pct_change,
       min(amount) AS min, max(amount) AS max, avg(amount) AS mean,
       regr_slope(amount, epoch_us(event_ts) / 86400000000.0) AS slope
FROM usage_events WHERE amount IS NOT NULL
"""

LABELED_POINTS_SQL = """
SELECT * FROM (
  SELECT 'high' AS kind, CAST(row_number() OVER (ORDER BY amount DESC, event_id, ingest_ts) AS INTEGER) AS rank, event_id, event_ts, amount,
         event_type || ': ' || printf('%.2f', amount) AS label FROM usage_events WHERE amount IS NOT NULL QUALIFY rank <= 5)
UNION ALL
SELECT * FROM (
  SELECT 'low', CAST(row_number() OVER (ORDER BY amount, event_id, ingest_ts) AS INTEGER) AS rank, event_id, event_ts, amount,
         event_type || ': ' || printf('%.2f', amount) FROM usage_events WHERE amount IS NOT NULL QUALIFY rank <= 5)
"""

SAMPLE_ROWS_SQL = """
SELECT * FROM usage_events ORDER BY md5('42:' || CAST(event_id AS VARCHAR)), ingest_ts LIMIT 5000
"""

EVENT_REPLAYS_SQL = """
SELECT event_id, count(*) AS n_rows, count(DISTINCT ingest_ts) AS n_arrivals, count(*) - count(DISTINCT ingest_ts) AS exact_copies,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM usage_events GROUP BY event_id HAVING count(*) > 1
"""

INGEST_DELAY_BUCKETS_SQL = """
WITH d AS (SELECT (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS s FROM usage_events),
b AS (SELECT CASE WHEN s < 0 THEN 1 WHEN s < 10 THEN 2 WHEN s < 60 THEN 3 WHEN s < 3600 THEN 4 WHEN s < 86400 THEN 5
                  WHEN s < 604800 THEN 6 ELSE 7 END AS bucket_no FROM d),
l AS (SELECT * FROM (VALUES (1, 'negative'), (2, 'under_10s'), (3, '10s_to_1m'), (4, '1m_to_1h'), (5, '1h_to_1d'),
                            (6, '1d_to_7d'), (7, '7d_plus')) t(bucket_no, bucket))
SELECT CAST(l.bucket_no AS INTEGER) AS bucket_no, bucket, count(b.bucket_no) AS n,
       100.0 * count(b.bucket_no) / (SELECT count(*) FROM usage_events) AS pct
FROM l LEFT JOIN b USING (bucket_no) GROUP BY ALL
"""

_MEASURE_PAIRS = [("amount", "duration_s"), ("amount", "bytes_used"), ("amount", "latency_ms"),
                  ("duration_s", "bytes_used"), ("duration_s", "latency_ms"), ("bytes_used", "latency_ms")]

EVENTS_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
         CASE WHEN count(*) >= 2 AND var_pop(a) > 0 AND var_pop(b) > 0 THEN corr(a, b) END AS r,
         coalesce(abs(CASE WHEN count(*) >= 2 AND var_pop(a) > 0 AND var_pop(b) > 0 THEN corr(a, b) END) >= 0.65, false) AS high
       FROM (SELECT CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b FROM usage_events
             WHERE isfinite(CAST({a} AS DOUBLE)) AND isfinite(CAST({b} AS DOUBLE)))"""
    for a, b in _MEASURE_PAIRS
)

EVENTS_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{t}' AS data_type,
         count(*) FILTER (WHERE NOT ({miss})) AS non_null, count(*) FILTER (WHERE {miss}) AS missing,
         100.0 * count(*) FILTER (WHERE {miss}) / count(*) AS missing_pct,
         count(DISTINCT {c}) FILTER (WHERE NOT ({miss})) AS "distinct" FROM usage_events"""
    for i, (c, t, miss) in enumerate([
        ("event_id", "bigint", "event_id IS NULL"), ("account_id", "bigint", "account_id IS NULL"),
        ("event_ts", "timestamp_ntz", "event_ts IS NULL"), ("ingest_ts", "timestamp_ntz", "ingest_ts IS NULL"),
        ("event_type", "string", "event_type IS NULL"), ("channel", "string", "channel IS NULL"),
        ("status", "string", "status IS NULL"), ("amount", "double", "amount IS NULL OR isnan(amount)"),
        ("duration_s", "double", "duration_s IS NULL OR isnan(duration_s)"), ("bytes_used", "bigint", "bytes_used IS NULL"),
        ("latency_ms", "double", "latency_ms IS NULL OR isnan(latency_ms)"), ("device", "string", "device IS NULL"),
        ("country", "string", "country IS NULL"), ("user_agent", "string", "user_agent IS NULL"),
    ])
)
EVENTS_COLUMN_SUMMARY_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY missing_pct DESC, ordinal) AS INTEGER) AS rank
FROM ({EVENTS_COLUMN_SUMMARY_SQL})
"""

# The p-value comes from the finite series for whole degrees of freedom, its coefficients from gamma functions.
ACCOUNT_TRENDS_SQL = """
WITH once AS (SELECT * FROM usage_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
w AS (SELECT account_id, date_diff('week', DATE '2000-01-03', CAST(date_trunc('week', event_ts) AS DATE)) AS week, round(sum(amount), 2) AS y
      FROM once WHERE account_id IS NOT NULL AND isfinite(amount) GROUP BY ALL),
span AS (SELECT account_id, min(week) AS a, max(week) AS b FROM w GROUP BY account_id),
filled AS (SELECT account_id, week - a AS x, coalesce(y, 0) AS y FROM (SELECT account_id, a, unnest(range(a, b + 1)) AS week FROM span) LEFT JOIN w USING (account_id, week)),
f AS (SELECT account_id, count(*) AS n_weeks, CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
             CASE WHEN count(*) <= 2 THEN 0 WHEN min(y) < max(y) THEN corr(y, x) END AS r FROM filled GROUP BY account_id),
t AS (SELECT *, n_weeks - 2 AS df, CASE WHEN n_weeks > 2 THEN list_sum(list_transform(range(0, (n_weeks - 2) // 2), lambda k:
               pow(1 - r * r, k) * CASE WHEN n_weeks % 2 = 0 THEN exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1.0))
                                        ELSE exp(lgamma(k + 1.0) + lgamma(1.5) - lgamma(k + 1.5)) END)) END AS series FROM f),
p AS (SELECT *, round(CASE WHEN df <= 0 THEN 1 WHEN df % 2 = 0 THEN 1 - abs(r) * series
               ELSE 1 - 2 / pi() * (asin(least(1, abs(r))) + abs(r) * sqrt(greatest(0, 1 - r * r)) * coalesce(series, 0)) END, 5) AS p_value FROM t)
SELECT account_id, n_weeks, slope, r, p_value,
       CASE WHEN p_value < 0.05 AND slope > 0 THEN 'rising' WHEN p_value < 0.05 AND slope < 0 THEN 'falling' ELSE 'flat' END AS direction FROM p
"""
