import pytest

from fixtures import mixed, rows_by
from tablelens.operators import table as T


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 2)], "a int, b int")
    r = T.duplicate_rows(df).collect()[0]
    assert (r["n_rows"], r["n_distinct"], r["duplicate_rows"]) == (3, 2, 1)
    o = T.overview(df).collect()[0]
    assert o["duplicate_rows"] == 1 and o["missing_cells"] == 2 and o["duplicate_status"] == "red"


def test_overview_of_empty_table(spark):
    df = spark.createDataFrame([], "x double, g string")
    o = T.overview(df).collect()[0]
    assert (o["n_rows"], o["missing_pct"], o["missing_status"]) == (0, 0.0, "green")


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    r = T.column_summary(df).collect()[0]
    assert (r["non_null"], r["missing"], r["distinct"]) == (1, 2, 1)


def test_missing_ranking_on_mixed(spark):
    got = rows_by(T.missing_ranking(mixed(spark)), "column_name")
    assert set(got) == {"y", "g"}
    assert got["y"]["missing_pct"] == 20.0 and got["y"]["severity"] == "High" and got["y"]["over_20"] is False
    assert got["y"]["rank"] == 1 and got["g"]["rank"] == 2


def test_type_distribution_and_kinds(spark):
    df = spark.createDataFrame([], "a int, b double, c string, d timestamp, e boolean, f array<int>")
    got = {r["kind"]: (r["n_columns"], r["pct"]) for r in T.type_distribution(df).collect()}
    assert got["numeric"] == (2, pytest.approx(100 * 2 / 6)) and got["other"][0] == 1 and len(got) == 5


def test_missing_matrix_flags(spark):
    rows = T.missing_matrix(mixed(spark), ["id"], 200, 30).collect()
    assert {r["column_name"] for r in rows} == {"y", "g"}
    flags = {(r["row_index"], r["column_name"]): r["is_missing"] for r in rows}
    assert flags[(2, "y")] == 1 and flags[(8, "g")] == 1 and flags[(0, "y")] == 0 and len(flags) == 20


def test_size_estimate_units(spark):
    df = spark.createDataFrame([(1, "ab", True), (None, "ééé", None)], "a int, s string, b boolean")
    got = {r["column_name"]: r for r in T.size_estimate(df).collect()}
    assert got["a"]["logical_bytes"] == 4 and got["s"]["logical_bytes"] == 2 + 6 and got["b"]["logical_bytes"] == 1
    assert got[None]["logical_bytes"] == 13 and got[None]["readable"] == "13.0 B"


def test_coerce_and_scale(spark):
    rows = [(1, " 12.5 "), (2, "N/A"), (3, ""), (4, "1e3"), (5, "abc"), (6, "-7")]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r["id"]: (r["charges"], r["charges_or_zero"]) for r in T.coerce_numeric(df, "t", ["id"]).collect()}
    assert got == {1: (12.5, 12.5), 2: (None, 0.0), 3: (None, 0.0), 4: (1000.0, 1000.0), 5: (None, 0.0), 6: (-7.0, -7.0)}
    d = spark.createDataFrame([(1, 0.0), (2, 10.0), (3, None), (4, float("nan"))], "id long, v double")
    sizes = {r["id"]: r["size"] for r in T.minmax_scale(d, "v", ["id"]).collect()}
    assert sizes[1] == 20.0 and sizes[2] == pytest.approx(620.0) and sizes[3] is None and sizes[4] is None


def test_complete_cases_keeps_infinity(spark):
    rows = [(1, 1.0), (2, float("inf")), (3, float("nan")), (4, None)]
    df = spark.createDataFrame(rows, "id long, v double")
    assert sorted(r["id"] for r in T.complete_cases(df, ["v"]).collect()) == [1, 2]


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_values_are_grouped_one_by_one(spark):
    rows = [(1, 0.0, "a", None, {1: "x"}), (1, -0.0, "A", None, {1: "x"}), (2, float("nan"), "a ", None, {2: "x"}), (None, 1.5, None, None, None)]
    summary = T.column_summary(spark.createDataFrame(rows, "a long, b double, c string, d string, e map<int,string>"))
    assert {r["column_name"]: r["distinct"] for r in summary.collect()} == {"a": 2, "b": 2, "c": 3, "d": 0, "e": 2}
    assert "Expand" not in optimized(summary)  # which would group rows as wide as the table


def test_missing_flags_travel_packed(spark):
    df = spark.createDataFrame([(3, None, "x"), (1, 2.0, None), (2, float("nan"), "y")], "id long, v double, s string")
    flags = T.missing_flags(df, ["id"])
    assert sorted(map(tuple, flags.collect())) == [(0, "s", 1), (0, "v", 0), (1, "s", 0), (1, "v", 1), (2, "s", 0), (2, "v", 1)]
    assert "is_missing" not in optimized(flags).split("Window", 1)[1]  # rows are ordered before they are unpacked
