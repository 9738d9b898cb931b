import os
import tempfile
import time

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from oracle import rows_of
from tablelens.jobs import events as E
from tablelens.jobs import reports as P
from tablelens.operators import table as T
from tablelens.sources.uploads import csv_upload_profile
from tablelens.streaming.column_summary import stream_column_summary


def _same(a, b, key):
    ra = sorted(rows_of(a.toPandas()[b.columns]), key=lambda r: str(r[key]))
    rb = sorted(rows_of(b.toPandas()), key=lambda r: str(r[key]))
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(v))
            else:
                assert u == v, (x, y)


def test_write_profile_replaces_output(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="tablelens-profile-")
    first = {r["table_name"]: r["n_rows"] for r in P.write_profile(spark, data, out).collect()}
    again = {r["table_name"]: r["n_rows"] for r in P.write_profile(spark, data, out).collect()}
    assert first == again and set(first) == {"overview", "column_summary", "numeric_stats", "categorical_summary"}
    back = spark.read.parquet(os.path.join(out, "column_summary"))
    _same(back, T.column_summary(spark.read.parquet(os.path.join(data, "accounts.parquet"))), 0)


def _split(df, path, parts, order=None):
    """Add ``df`` to the stream folder ``path`` as ``parts`` new files."""
    if order:
        df.repartitionByRange(parts, order).write.mode("append").parquet(path)
    else:
        df.repartition(parts, F.xxhash64(*df.columns)).write.mode("append").parquet(path)


def test_event_stream_survives_restart(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    events = E.usage_events(spark, data)
    root = tempfile.mkdtemp(prefix="tablelens-stream-")
    source, work = os.path.join(root, "in"), os.path.join(root, "work")
    early = events.where(F.col("ingest_ts") < F.lit("2025-07-01"))
    late = events.where(~(F.col("ingest_ts") < F.lit("2025-07-01")))
    _split(early, source, 3, "ingest_ts")
    stream_column_summary(spark, source, work)
    # the stream stops; more files arrive; the job is started again on the same folders
    _split(late, source, 3, "ingest_ts")
    got = stream_column_summary(spark, source, work)
    _same(got, T.column_summary(events), 0)
    # a rerun with nothing new changes nothing
    _same(stream_column_summary(spark, source, work), T.column_summary(events), 0)


def test_event_stream_asks_its_store_once_per_value(spark):
    asked = []

    class Listener(StreamingQueryListener):
        def onQueryStarted(self, event):
            pass

        def onQueryProgress(self, event):
            asked.extend(s.customMetrics["rocksdbGetCount"] for s in event.progress.stateOperators)

        def onQueryTerminated(self, event):
            pass

    root = tempfile.mkdtemp(prefix="tablelens-repeats-")
    source, work = os.path.join(root, "in"), os.path.join(root, "work")
    rows = spark.range(0, 3000, 1, 1).select((F.col("id") % 3).alias("kind"), F.when(F.col("id") % 2 == 0, F.lit(0.5)).alias("share"))
    rows.write.parquet(source)
    rows.write.mode("append").parquet(source)
    listener = Listener()
    spark.streams.addListener(listener)
    try:
        _same(stream_column_summary(spark, source, work), T.column_summary(rows.union(rows)), 0)
        deadline = time.time() + 30
        while len(asked) < 2 and time.time() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    # two batches of 3,000 rows with four values: once each, not once per cell
    assert len(asked) >= 2 and 0 < sum(asked) <= 16


def test_report_sections_equal_their_queries(spark, data_root):
    from tablelens.jobs import accounts as A

    data = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="tablelens-report-")
    sections = {r["section"] for r in P.profile_report(spark, data, out).collect()}
    assert "insights" in sections and "scatter_matrix_diagonal" not in sections
    for name in ["numeric_stats", "iqr_outliers", "histogram", "box_stats", "violin_density", "insights", "column_summary"]:
        written = sorted(map(str, rows_of(spark.read.parquet(os.path.join(out, name)).toPandas())))
        direct = sorted(map(str, rows_of(getattr(A, name)(spark, data).toPandas())))
        assert written == direct, name
