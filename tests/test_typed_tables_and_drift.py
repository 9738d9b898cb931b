"""Typed tables from uploads, drift between months, and ordering with frequent leading values."""

import csv
import datetime
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelens.functions.ordering import ordered_positions
from tablelens.jobs import reports
from tablelens.operators.drift import monthly_drift
from tablelens.sources import files, uploads


def test_report_from_a_csv_file(spark):
    folder = tempfile.mkdtemp(prefix="tablelens-report-")
    path = os.path.join(folder, "shop.csv")
    with open(path, "w") as f:
        f.write("item,unit.price,sold,item\n" + "".join(f"i{i % 3},{i}.5,2025-01-{i % 28 + 1:02d},x\n" for i in range(40)))
    table = files.read_dataset(spark, path)
    assert table.dtypes == [("record_no", "bigint"), ("item", "string"), ("unit_price", "double"), ("sold", "timestamp_ntz"), ("item_1", "string")]
    sections = {r.section: r.n_rows for r in reports.file_report(spark, path, f"{folder}/out").collect()}
    assert sections["histogram"] == 30 and sections["preview"] == 8
    stats = spark.read.parquet(f"{folder}/out/numeric_stats").first()
    assert (stats.column_name, stats["count"], stats["mean"], stats["min"], stats["max"]) == ("unit_price", 40, 20.0, 0.5, 39.5)
    assert spark.read.parquet(f"{folder}/out/overview").first().n_rows == 40


def test_drift_distances(spark):
    day = datetime.datetime
    rows = [(day(2025, 1, 5), "a", 1.0), (day(2025, 1, 6), "a", 2.0), (day(2025, 3, 1), "a", 2.0), (day(2025, 3, 2), "b", 9.0),
            (day(2025, 4, 1), None, float("nan")), (day(2025, 5, 1), "a", 1.0), (None, "z", 5.0)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, g string, x double")
    got = {(r.month.month, r.column_name): (r.n_values, r.missing_pct, r.distance) for r in monthly_drift(df, "t", ["g"], ["x"]).collect()}
    assert got == {
        (1, "g"): (2, 0.0, None), (1, "x"): (2, 0.0, None), (3, "g"): (2, 0.0, 0.5), (3, "x"): (2, 0.0, 0.5),
        (4, "g"): (0, 100.0, None), (4, "x"): (0, 100.0, None), (5, "g"): (1, 0.0, None), (5, "x"): (1, 0.0, None),
    }
    assert monthly_drift(df.limit(0), "t", ["g"], ["x"]).count() == 0


@pytest.mark.parametrize("hot", [0.0, None])
def test_frequent_leading_value_is_spread(spark, hot):
    lead = F.when(F.col("id") % 10 > 0, F.lit(hot)).otherwise(F.col("id") - 9_000.0)
    df = spark.range(20_000).select(lead.alias("a"), (F.col("id") * 7919 % 20_011).alias("b")).repartition(5)
    out = ordered_positions(df, [F.col("a"), F.col("b")], F.coalesce("a", F.lit(-1e300)), tie_key=F.col("b"),
                            sums={"upto": F.lit(1)})
    rows = out.orderBy("position").collect()
    keys = [(r.a is not None, r.a or 0.0, r.b) for r in rows]
    assert keys == sorted(keys) and [r.upto for r in rows] == list(range(1, 20_001))
