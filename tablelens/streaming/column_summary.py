"""Keep a table's column summary current while its rows stream in.

Two Structured Streaming queries read the same file source:

* the *count* query turns each micro-batch into one small row per column (rows,
  present, missing) and writes it to ``counts/batch=<id>``;
* the *distinct* query keeps every (column, value) pair in the streaming state store with
  the times of the first and last batch that held it, and writes, per micro-batch, how many
  first-seen values each column got to ``new_values/batch=<id>``.  A batch's repeats are
  merged before the shuffle, so the store is asked once per value, not once per cell.

Both write a batch's folder with mode ``overwrite``, so a batch that is replayed after
a failure replaces its own output: with the checkpointed source offsets and state,
every input row counts exactly once across stops and restarts.  The summary is the
sum of those small partial rows, refreshed after every batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import is_floating, is_missing, q
from tablelens.session import path_exists


# The values seen so far outgrow memory: they are kept in RocksDB, whatever the session uses otherwise.
# A batch saves its changes only, and values aren't looked up again just to count the store's rows.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
COUNTS_SCHEMA = "column_name string, non_null long, missing long"
DISTINCT_SCHEMA = "column_name string, n_new long"


def _value_text(df: DataFrame, name: str):
    """Comparable text of a present value (NaN is missing; -0.0 equals 0.0)."""
    c = q(name)
    if is_floating(df.schema[name].dataType):
        return F.when(F.isnan(c) | c.isNull(), F.lit(None).cast("string")).when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    return c.cast("string")


def _batch_counts(df: DataFrame) -> DataFrame:
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(~is_missing(df, c)).alias("non_null"),
                 F.count_if(is_missing(df, c)).alias("missing"))
        for c in df.columns
    ]
    return df.agg(F.array(*entries).alias("_e")).select(F.inline("_e"))


def first_and_last_batches(stream: DataFrame) -> DataFrame:
    """``(ordinal, value, first_batch, last_batch)``: each present value of each column with the
    times of the batches that held it first and last.  In a stream the current time is the batch's."""
    cells = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), _value_text(stream, c).alias("value")) for i, c in enumerate(stream.columns)])
    present = stream.select(F.inline(cells)).where(F.col("value").isNotNull()).withColumn("_now", F.current_timestamp())
    return present.groupBy("ordinal", "value").agg(F.min("_now").alias("first_batch"), F.max("_now").alias("last_batch"))


def summary_from_parts(spark: SparkSession, work: str, schema: T.StructType) -> DataFrame:
    """The column summary from the partial tables written so far."""
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(schema.fields)],
        "column_name string, ordinal int, data_type string",
    )
    counts_path, distinct_path = os.path.join(work, "counts"), os.path.join(work, "new_values")
    # explicit schemas: a batch folder the other stream is still committing must not
    # break schema inference (the final refresh runs after both streams stop)
    if path_exists(spark, counts_path):
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path).groupBy("column_name").agg(
            F.sum("non_null").alias("non_null"), F.sum("missing").alias("missing")
        )
    else:
        counts = spark.createDataFrame([], "column_name string, non_null long, missing long")
    if path_exists(spark, distinct_path):
        distinct = spark.read.schema(DISTINCT_SCHEMA).parquet(distinct_path).groupBy("column_name").agg(
            F.sum("n_new").alias("distinct"))
    else:
        distinct = spark.createDataFrame([], "column_name string, distinct long")
    rows = F.coalesce(F.col("non_null"), F.lit(0)) + F.coalesce(F.col("missing"), F.lit(0))
    out = meta.join(counts, "column_name", "left").join(distinct, "column_name", "left").select(
        "column_name", "ordinal", "data_type",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.when(rows > 0, F.coalesce("missing", F.lit(0)) * 100.0 / rows).otherwise(F.lit(0.0)).alias("missing_pct"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
    )
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("missing_pct"), "ordinal")).cast("int"))


def stream_column_summary(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Run both streams over every file now in ``source`` and return the column summary.

    ``work`` holds the checkpoints, the partial tables and ``summary`` (the current
    result).  Run again after a stop, or after more files arrive, to continue where the
    checkpoints left off.
    """
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    summary_path = os.path.join(work, "summary")

    def refresh() -> None:
        summary_from_parts(spark, work, schema).write.mode("overwrite").parquet(summary_path)

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        _batch_counts(batch).write.mode("overwrite").parquet(os.path.join(work, "counts", f"batch={batch_id}"))
        refresh()

    def write_distinct(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_batch") == F.col("last_batch")).groupBy("ordinal").agg(F.count(F.lit(1)).alias("n_new"))
        names = F.element_at(F.array(*[F.lit(c) for c in schema.names]), F.col("ordinal"))
        new.select(names.alias("column_name"), "n_new").write.mode("overwrite").parquet(os.path.join(work, "new_values", f"batch={batch_id}"))

    values = first_and_last_batches(stream)

    counts_q = (stream.writeStream.foreachBatch(write_counts).option("checkpointLocation", os.path.join(work, "_ckpt_counts"))
                .trigger(availableNow=True).start())
    usual = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        distinct_q = (values.writeStream.foreachBatch(write_distinct).outputMode("update")
                      .option("checkpointLocation", os.path.join(work, "_ckpt_values")).trigger(availableNow=True).start())
    finally:
        for name, value in usual.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    counts_q.awaitTermination()
    distinct_q.awaitTermination()
    refresh()
    return spark.read.parquet(summary_path)
