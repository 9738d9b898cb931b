"""Edge cases: CSV quoting, constant columns, time zones and missing values."""

import csv
import io
import random

from pyspark.sql import functions as F

from tablelens.functions.ordering import epoch_micros
from tablelens.operators import events, series, table
from tablelens.sources import uploads


def parsed(spark, text, name="f.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    return [r.fields for r in uploads.csv_records(lines).orderBy("record_seq").collect()]


def test_csv_fields_match_the_csv_module(spark):
    # lines made up for the test: empty first fields, stray quotes, doubled quotes, line breaks in quotes
    text = 'a,b,c\n,x,y\n,,\n1,5" pipe,z\n2,"say ""hi"", now",w\n3,"two\nlines, ""q""",v\n4,"",u\n"5"x,6,7\n8,9,10'
    assert parsed(spark, text) == list(csv.reader(io.StringIO(text)))


def test_csv_random_texts_match_the_csv_module(spark):
    rng = random.Random(3)
    field = lambda: rng.choice(["", "x", 'in"side', "a b", "com,ma", 'q"uo,te', "line\nbreak", '""', '"\n"'])
    rows = [[field() for _ in range(3)] for _ in range(200)]
    quote = lambda f: '"' + f.replace('"', '""') + '"' if any(c in f for c in ",\n") or f.startswith('"') else f
    text = "\n".join(",".join(map(quote, r)) for r in rows)
    assert parsed(spark, text) == rows
    # a file cut into blocks of a few lines, within quoted fields too
    lines = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(text.split("\n"))], "file_name string, line_no int, line string")
    for block_lines in (1, 7):
        assert [r.fields for r in uploads.csv_records(lines, block_lines).orderBy("record_seq").collect()] == rows


def test_very_long_quoted_field_and_carriage_returns(spark):
    long = 'ab""' * 50_000
    assert [len(f) for f in parsed(spark, f'h,i\n1,"{long}"')[1]] == [1, 150_000]
    assert parsed(spark, "h,i\r\n1,2\r\r")[1] == ["1", "2\r"]


def test_zone_free_times_ignore_the_session_zone(spark):
    # hours around a clock change in New York
    stamps = "TIMESTAMP_NTZ'2025-03-09 00:30:00.000001' + make_interval(0, 0, 0, 0, cast(id AS int))"
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.range(6).selectExpr("id", f"{stamps} AS t", f"{stamps} + INTERVAL 90 MINUTES AS u")
            delays = events.ingest_delay_buckets(df, "t", "u").filter("n > 0").collect()
            found.append(([r[0] for r in df.orderBy("id").select(epoch_micros(F.col("t"))).collect()], delays))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1]
    assert found[0][0] == [1_741_480_200_000_001 + i * 3_600_000_000 for i in range(6)]


def test_rows_without_order_key_stay_in_a_trend(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, 5, 2.0), (3, 4, 3.0)], "id long, k long, v double")
    rows = series.rolling_trend(df, ["v"], ["k", "id"], ["id"], 30).orderBy("position").collect()
    assert [(r.position, r.id) for r in rows] == [(0, 1), (1, 3), (2, 2)]


def test_overview_takes_nan_for_missing(spark):
    df = spark.createDataFrame([(1, None), (1, float("nan")), (2, 3.0)], "a int, b double")
    row = table.overview(df).first()
    assert (row.duplicate_rows, row.missing_cells) == (1, 2)


def test_numbers_start_with_a_digit(spark):
    df = spark.createDataFrame([(".5",), ("0.5",), ("5.",)], "x string")
    assert [r.charges for r in table.coerce_numeric(df, "x").collect()] == [None, 0.5, 5.0]


def test_impossible_dates_stay_distinct(spark):
    df = spark.createDataFrame([("2025-02-30",), (None,)], "v string")
    assert [r[0] for r in df.select(uploads.typed_value(F.col("v"), F.lit("timestamp"))).collect()] == ["2025-02-30", None]
