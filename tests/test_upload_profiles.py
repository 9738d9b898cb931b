import pytest

from tablelens.operators.numeric import approx_quartiles
from tablelens.operators.table import column_summary
from tablelens.sources import uploads as U

# An uploaded file made up for the test: numbers with a gap and an outlier, repeated words.
READINGS = ["kwh,site", "1,a", "2,b", "NA,a", "4,a", "100,", "3,b"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("up/readings.csv", i, line) for i, line in enumerate(READINGS, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_csv_preview_keeps_the_first_records(lines):
    rows = U.csv_preview(lines, 3).orderBy("row_index", "column_no").collect()
    assert [(r.row_index, r.column_name, r.value) for r in rows] == [
        (0, "kwh", "1"), (0, "site", "a"), (1, "kwh", "2"), (1, "site", "b"), (2, "kwh", None), (2, "site", "a"),
    ]


def test_csv_column_summary_counts_gaps_and_distinct_values(lines):
    rows = {r.column_name: (r.non_null, r.missing, r.distinct) for r in U.csv_column_summary(lines).collect()}
    assert rows == {"kwh": (5, 1, 5), "site": (5, 1, 2)}


def test_csv_numeric_profile_has_exact_quartiles_and_outliers(lines):
    (r,) = U.csv_numeric_profile(lines).collect()
    assert (r.column_name, r["count"], r.mean, r.min, r.q1, r.median, r.q3, r.max, r.outliers) == ("kwh", 5, 22, 1, 2, 3, 4, 100, 1)
    assert r.std == pytest.approx(1902.5**0.5)


def test_approximate_profile_of_a_small_table_is_exact(spark):
    df = spark.range(1, 102).selectExpr("cast(id as double) AS x", "if(id % 2 = 0, null, id % 5) AS y")
    (r,) = approx_quartiles(df, ["x"]).collect()
    assert tuple(r) == ("x", 101, 1, 26, 51, 76, 101)
    rows = {r.column_name: (r.non_null, r.missing, r.approx_distinct) for r in column_summary(df, approx_distinct=True).collect()}
    assert rows["y"] == (51, 50, 5) and rows["x"][:2] == (101, 0) and abs(rows["x"][2] - 101) <= 6


def test_csv_overview_keeps_records_whole(spark, lines):
    more = spark.createDataFrame([("up/readings.csv", 8, "1.0,a"), ("up/readings.csv", 9, "5,b,c"), ("up/empty.csv", 1, "a,b")], lines.schema)
    profile = U.csv_upload_profile(lines.union(more))
    assert {tuple(r)[:9] + (r.n_bad,) for r in profile.collect()} == {
        ("up/readings.csv", 7, 2, 1, 1, 0, 0, 1, 2, 1), ("up/empty.csv", 0, 2, 2, 0, 0, 0, 0, 0, 0)}
    grouped = [line for line in profile._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert not any("record_no" in line.split("]")[0] for line in grouped)  # no regrouping of single cells into records
