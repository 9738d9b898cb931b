import math

import pytest

from fixtures import mixed, rows_by
from tablelens.functions.columns import numeric_long
from tablelens.functions.quantiles import exact_quantiles
from tablelens.operators import numeric as N


def test_stats_on_mixed(spark):
    got = rows_by(N.numeric_stats(mixed(spark), ["x", "y", "z", "k"]), "column_name")
    x, y = got["x"], got["y"]
    assert x["count"] == 10 and x["mean"] == pytest.approx(14.5) and x["std"] == pytest.approx(30.1524, abs=1e-4)
    assert (x["q1"], x["median"], x["q3"]) == pytest.approx((3.25, 5.5, 7.75))
    assert y["count"] == 8 and y["mean"] == pytest.approx(11.5) and y["std"] == pytest.approx(6.5683, abs=1e-4)
    assert (y["q1"], y["median"], y["q3"]) == pytest.approx((7.0, 12.0, 16.5))


def test_shape_stats_corrected(spark):
    got = rows_by(N.shape_stats(mixed(spark), ["x", "y", "k"]), "column_name")
    assert got["x"]["skew"] == pytest.approx(3.1189, abs=1e-4)
    assert got["x"]["kurtosis"] == pytest.approx(9.7992, abs=1e-4)
    assert got["y"]["skew"] == pytest.approx(-0.2218, abs=1e-4)
    assert got["y"]["kurtosis"] == pytest.approx(-1.4152, abs=1e-4)
    assert got["k"]["skew"] == 0.0 and got["k"]["kurtosis"] == 0.0
    assert got["x"]["skew_label"] == "Right-skewed" and got["y"]["skew_label"] == "Symmetric"


def test_fences_whiskers_and_outliers(spark):
    df = mixed(spark)
    o = rows_by(N.iqr_outliers(df, ["x"]), "column_name")["x"]
    assert (o["lower_fence"], o["upper_fence"], o["outliers"]) == (pytest.approx(-3.5), pytest.approx(14.5), 1)
    b = rows_by(N.box_stats(df, ["x"]), "column_name")["x"]
    assert (b["lower_whisker"], b["upper_whisker"], b["n_fliers"]) == (1.0, 9.0, 1)
    rows = N.outlier_rows(df, ["x"], ["id"]).collect()
    assert [(r["id"], r["value"], r["side"]) for r in rows] == [(9, 100.0, "high")]


def test_value_on_fence_is_not_outlier(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 7]], "x double")
    o = N.iqr_outliers(df, ["x"]).collect()[0]
    assert o["upper_fence"] == pytest.approx(7.0) and o["outliers"] == 0


def test_histogram_bins(spark):
    h = {r["bin"]: r["n"] for r in N.histogram(mixed(spark), ["x"], 30).collect()}
    assert len(h) == 30 and sum(h.values()) == 10
    assert (h[0], h[1], h[2], h[29]) == (4, 3, 2, 1)
    assert all(v == 0 for b, v in h.items() if b not in (0, 1, 2, 29))


def test_constant_histogram_uses_unit_range(spark):
    df = spark.createDataFrame([(5.0,)] * 4, "x double")
    rows = N.histogram(df, ["x"], 30).collect()
    assert rows[0]["lo"] == 4.5 and rows[-1]["hi"] == pytest.approx(5.5)
    assert sum(r["n"] for r in rows) == 4


def test_nan_null_and_infinity_are_left_out(spark):
    rows = [(1.0,), (float("nan"),), (None,), (float("inf"),), (3.0,)]
    df = spark.createDataFrame(rows, "x double")
    s = N.numeric_stats(df, ["x"]).collect()[0]
    assert s["count"] == 2 and s["mean"] == 2.0 and s["max"] == 3.0


def test_all_null_column_gives_no_row(spark):
    df = spark.createDataFrame([(None, "a"), (None, None)], "x double, g string")
    assert N.numeric_stats(df, ["x"]).count() == 0


def test_short_columns(spark):
    for n in range(1, 6):
        df = spark.createDataFrame([(float(i * i),) for i in range(n)], "x double")
        s = N.shape_stats(df, ["x"]).collect()[0]
        st = N.numeric_stats(df, ["x"]).collect()[0]
        assert (st["std"] is None) == (n < 2)
        assert (s["skew"] is None) == (n < 3)
        assert (s["kurtosis"] is None) == (n < 4)


def test_exact_quantiles_match_numpy_with_heavy_ties(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    # one value holds a third of the rows, the rest is a skewed spread
    values = np.concatenate([np.full(3000, 7.0), rng.lognormal(1, 1.5, 6000)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    q = exact_quantiles(numeric_long(df, ["x"]), ["column_name"], [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]).collect()[0]
    want = np.quantile(values, [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0])
    assert [q[f"_q{i}"] for i in range(7)] == pytest.approx(list(want))


def test_violin_density_integrates_to_about_one(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(0, 1, 400)], "x double")
    rows = sorted(N.violin_density(df, ["x"], 100).collect(), key=lambda r: r["point"])
    xs = [r["x"] for r in rows]
    dens = [r["density"] for r in rows]
    area = sum((xs[i + 1] - xs[i]) * (dens[i] + dens[i + 1]) / 2 for i in range(99))
    assert 0.9 < area < 1.01
    # brute force at one grid point
    v = df.toPandas()["x"].to_numpy()
    h = v.std(ddof=1) * len(v) ** (-0.2)
    g = xs[50]
    want = np.exp(-(((g - v) / h) ** 2) / 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
    assert dens[50] == pytest.approx(want)


def test_events_value_minimum_slice(spark, sf01):
    df = spark.read.parquet(f"{sf01}/events.parquet")
    s = N.skew_outlier_columns(df, ["value"]).collect()[0]
    assert s["n"] == 10000 and s["mean"] == pytest.approx(49.6307, abs=1e-4)
    assert s["skew"] == pytest.approx(1.9302, abs=1e-4) and s["outliers"] == 463 and s["flagged"]
