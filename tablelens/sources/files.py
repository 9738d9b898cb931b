"""Reading uploads straight from storage paths.

``csv_lines_from_files`` turns CSV files into the ``(file_name, line_no, line)`` rows the
upload parser works on (large files are read in blocks, by many tasks), and
``workbook_files`` reads XLSX files as ``(file_name, content)``.  ``load_table`` picks
the reader by extension and rejects anything else.  ``read_dataset`` gives one file as a
wide table with typed columns, ready for queries and reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import q
from tablelens.sources import uploads as U
from tablelens.sources import workbooks as X


def csv_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line of every file under ``path`` (a file, folder or glob)."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
    )
    # ids run on within a block of a file; the blocks' counts, one small row each, join them up
    so_far = F.sum("_n").over(Window.partitionBy("file_name").orderBy("_start"))
    blocks = lines.groupBy("file_name", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "file_name", "_start", (so_far - F.col("_n") - F.col("_first")).alias("_shift"))
    return lines.join(F.broadcast(blocks), ["file_name", "_start"]).select(
        "file_name", (F.col("_id") + F.col("_shift") + 1).cast("int").alias("line_no"), "line"
    )


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, content)`` of every file under ``path``."""
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file_name"), "content")


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Typed cells of one uploaded file, with the reader chosen by its extension.

    ``.csv`` files go through the CSV parser, ``.xlsx``/``.xls`` through the workbook
    reader, ``.parquet`` is read as a table; anything else raises ``ValueError``.
    """
    ext = _extension(path)
    if ext == ".parquet":
        return spark.read.parquet(path)
    if _reader(ext) == "csv":
        return U.read_csv_cells(csv_lines_from_files(spark, path))
    return X.read_workbooks(workbook_files(spark, path))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """One uploaded file as a wide table: ``record_no`` and its columns, typed by their values.

    Dots in column names become underscores, as SQL reads a dot as a field of a struct; a
    repeated name, or one called ``record_no``, gets a number: ``a``, ``a_1``.
    """
    ext = _extension(path)
    if ext == ".parquet":
        return spark.read.parquet(path)
    if _reader(ext) == "csv":
        lines = csv_lines_from_files(spark, path)
        found = U.csv_column_types(lines).orderBy("column_no").collect()  # one row per column of one file
        names = distinct_names([c.column_name for c in found])
        return U.typed_table(lines, [(c.column_name, n, c.kind) for c, n in zip(found, names)]).select(
            "record_no", *[q(n) for n in names])
    cells = X.read_workbooks(workbook_files(spark, path))
    found = X.column_kinds(cells).orderBy("column_no").collect()
    types = {"numeric": "double", "datetime": "timestamp_ntz", "boolean": "boolean", "categorical": "string"}
    values = [F.max(F.when(F.col("column_no") == c.column_no, F.col("value"))).try_cast(types[c.column_kind]).alias(n)
              for c, n in zip(found, distinct_names([c.column_name for c in found]))]
    return cells.groupBy(F.col("record_no").cast("long").alias("record_no")).agg(*values)


def _extension(path: str) -> str:
    return os.path.splitext(path.rstrip("/"))[1].lower()


def _reader(ext: str) -> str:
    if ext not in U.READERS:
        raise ValueError(f"Unsupported format: {ext}")
    return U.READERS[ext]


def distinct_names(names: list[str]) -> list[str]:
    taken, out = {"record_no", "file_name", "n_unreadable"}, []
    for name in names:
        name = name.replace(".", "_")
        new, i = name, 0
        while new.lower() in taken:
            i += 1
            new = f"{name}_{i}"
        taken.add(new.lower())
        out.append(new)
    return out
