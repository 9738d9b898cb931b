"""Event-log operators: replayed deliveries, arrival delays and activity per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, q
from tablelens.functions.ordering import epoch_micros

# Arrival-delay buckets: name and lower bound in seconds (upper bound is the next one).
DELAY_BUCKETS = [
    ("negative", None),
    ("under_10s", 0),
    ("10s_to_1m", 10),
    ("1m_to_1h", 60),
    ("1h_to_1d", 3600),
    ("1d_to_7d", 86400),
    ("7d_plus", 604800),
]


def event_replays(df: DataFrame, key: str = "event_id", arrival: str = "ingest_ts") -> DataFrame:
    """Per key that occurs on more than one row: rows, distinct arrivals, exact copies, arrival span.

    Two grouped aggregates (by key and arrival, then by key) replace a distinct count,
    so no ``Expand`` is needed and copies collapse map-side.
    """
    per_arrival = df.groupBy(q(key).alias(key), q(arrival).alias(arrival)).agg(F.count(F.lit(1)).alias("_c"))
    agg = per_arrival.groupBy(key).agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_arrivals"),
        F.min(arrival).alias(f"first_{arrival}"), F.max(arrival).alias(f"last_{arrival}"),
    ).where(F.col("n_rows") > 1)
    return agg.select(
        key, F.col("n_rows").cast("long").alias("n_rows"), F.col("n_arrivals").cast("long").alias("n_arrivals"),
        (F.col("n_rows") - F.col("n_arrivals")).cast("long").alias("exact_copies"),
        f"first_{arrival}", f"last_{arrival}",
    )


def delay_bucket(seconds) -> F.Column:
    expr = None
    for i in range(len(DELAY_BUCKETS) - 1, 0, -1):
        name, lo = DELAY_BUCKETS[i]
        cond = seconds >= lo
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr.otherwise(F.lit(1))


def ingest_delay_buckets(df: DataFrame, event_ts: str = "event_ts", ingest_ts: str = "ingest_ts") -> DataFrame:
    """Rows per arrival-delay bucket (all seven, empty ones included) and their share."""
    micros = epoch_micros(q(ingest_ts)) - epoch_micros(q(event_ts))
    seconds = micros.cast("double") / F.lit(1e6)
    counts = df.groupBy(delay_bucket(seconds).alias("bucket_no")).agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    labels = df.sparkSession.createDataFrame([(i + 1, name) for i, (name, _) in enumerate(DELAY_BUCKETS)], "bucket_no int, bucket string")
    return labels.join(counts, "bucket_no", "left").select(
        "bucket_no", "bucket", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(total > 0, F.coalesce("n", F.lit(0)) * 100.0 / total).alias("pct"),
    ).orderBy("bucket_no")


def account_activity(accounts: DataFrame, events: DataFrame, keep: list[str]) -> DataFrame:
    """One row per account: its columns ``keep`` and totals over its events (0 events allowed).

    A replayed event counts once, as it first arrived.  Events are summed per account
    before the join, map-side first, so a busy account is one row by then.
    """
    measures = {"account_id": F.col("account_id"), "event_ts": F.col("event_ts"), "amount": finite(events, "amount"),
                "bytes_used": F.col("bytes_used"), "latency_ms": finite(events, "latency_ms")}
    once = events.groupBy("event_id").agg(*[F.min_by(v, "ingest_ts").alias(c) for c, v in measures.items()])
    activity = once.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.round(F.sum("amount"), 2).alias("total_amount"),
        F.sum("bytes_used").alias("total_bytes"), F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("event_ts").alias("last_event_ts"),
    )
    people = accounts.select("account_id", *keep).dropDuplicates(["account_id"])
    return people.join(activity, "account_id", "left").withColumn("n_events", F.coalesce("n_events", F.lit(0).cast("long")))


def first_deliveries(df: DataFrame, columns: list[str], key: str = "event_id", arrival: str = "ingest_ts") -> DataFrame:
    """``key`` and ``columns`` of every event once, as it first arrived."""
    return df.groupBy(q(key).alias(key)).agg(*[F.min_by(q(c), q(arrival)).alias(c) for c in columns])
