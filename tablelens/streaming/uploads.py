"""Profile CSV uploads as their lines keep arriving, one overview row per file.

Lines may arrive in any order and over many micro-batches.  Each batch

1. appends its lines to a staging table ``lines/batch=<id>``, partitioned by a hash
   bucket of the file name;
2. recomputes the overview of every file the batch touched, from all staged lines of
   those files (duplicates of a ``(file_name, line_no)`` are dropped), reading only the
   touched buckets;
3. writes those rows to ``profiles/batch=<id>``.

The current result holds, per file, the row of the latest batch that touched it, which
is an upsert keyed by file name.  Batch folders are written with mode ``overwrite``,
so a replayed batch replaces its own output and a restart resumes from the
checkpoint without loss or double counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.session import path_exists
from tablelens.sources.uploads import csv_upload_profile

BUCKETS = 64


def current_profiles(spark: SparkSession, work: str) -> DataFrame:
    """Per file, the overview row of the latest batch that touched it."""
    path = os.path.join(work, "profiles")
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "file_name string, n_rows long, n_columns int, n_numeric int, n_categorical int, n_datetime int, "
                "n_boolean int, duplicate_rows long, missing_cells long, missing_pct double, n_bad long")
    rows = spark.read.parquet(path)
    latest = Window.partitionBy("file_name").orderBy(F.desc("batch"))
    return rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "batch")


def stream_upload_profiles(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Run the upload stream over every file now in ``source`` and return the current profiles."""
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    staged = os.path.join(work, "lines")

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("bucket", F.pmod(F.hash("file_name"), F.lit(BUCKETS)))
        tagged.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(staged, f"batch={batch_id}"))
        touched = [r["bucket"] for r in tagged.select("bucket").distinct().collect()]
        if not touched:
            return
        files = tagged.select("file_name").distinct()
        lines = (
            spark.read.parquet(staged).where(F.col("bucket").isin(touched)).where(F.col("batch") <= batch_id)
            .join(files, "file_name", "left_semi").select("file_name", "line_no", "line")
            .dropDuplicates(["file_name", "line_no"])
        )
        csv_upload_profile(lines).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(work, "profiles", f"batch={batch_id}")
        )

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(work, "_ckpt"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_profiles(spark, work)
