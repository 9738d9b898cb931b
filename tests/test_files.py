import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelens.sources import files
from test_uploads import _book


def test_reading_uploads_from_paths(spark):
    folder = tempfile.mkdtemp(prefix="tablelens-files-")
    csv_path = os.path.join(folder, "shop.csv")
    with open(csv_path, "w", newline="") as f:
        # made-up upload for the test: a quoted comma, a missing value and a trailing newline
        f.write('sku,label,qty\r\nA1,"box, small",3\r\nB2,NA,\r\n')
    cells = {(r["record_no"], r["column_name"]): r["value"] for r in files.load_table(spark, csv_path).collect()}
    assert cells == {(1, "sku"): "A1", (1, "label"): "box, small", (1, "qty"): "3",
                     (2, "sku"): "B2", (2, "label"): None, (2, "qty"): None}
    book = os.path.join(folder, "book.xlsx")
    with open(book, "wb") as f:
        f.write(_book())
    assert files.load_table(spark, book).count() == 9
    with pytest.raises(ValueError, match="Unsupported format: .txt"):
        files.load_table(spark, os.path.join(folder, "data.txt"))


def test_lines_of_a_split_file_keep_their_numbers(spark):
    folder = tempfile.mkdtemp(prefix="tablelens-files-")
    # made-up uploads for the test: blank lines, carriage returns, with and without a last line break
    texts = {"a.csv": [f"{i}," + "x" * (i % 90) + "\r" * (i % 2) if i % 7 else "" for i in range(3000)], "b.csv": ["h", "1", "é"]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n" * (name == "a.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = files.csv_lines_from_files(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, lines in texts.items():
        found = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith(name))
        assert found == list(enumerate(lines, 1))
    assert len({r.task for r in rows if r.file_name.endswith("a.csv")}) > 5
