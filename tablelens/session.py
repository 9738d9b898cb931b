"""Session helpers: reading tables by name and finding the shared output folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only when that
    is unset and the session runs in local mode is a fresh local folder taken, as
    tests and single-machine runs need; on a cluster an unset folder is an error,
    because a machine-local path would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tablelens jobs")
    local = tempfile.mkdtemp(prefix="tablelens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession, job: str, path: str | None = None) -> str:
    """Where a job writes its tables: ``path`` if given, else a fresh folder under the shared one."""
    if path:
        return path
    configured = spark.conf.get("spark.tablelens.output.dir", None)
    if configured:
        return os.path.join(configured, job)
    return os.path.join(shared_dir(spark), "tablelens-output", job)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small result once and cut its lineage with a reliable checkpoint.

    Later plans that read it start from the checkpointed files in the shared folder
    instead of re-running (and re-optimising) the whole query behind it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize_all(dfs: list[DataFrame], parallel: int = 8) -> list[DataFrame]:
    """``materialize`` several small results, running their jobs side by side."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(materialize, dfs))
