import datetime
import math
import random
import tempfile

import pytest

from tablelens.functions.student import with_p_value
from tablelens.operators import summaries, trends
from tablelens.operators.drivers import group_differences

# Two-sided 5 % points of Student's t from published tables.
T_TABLE = [(1, 12.7062), (2, 4.30265), (3, 3.18245), (10, 2.22814), (11, 2.20099), (120, 1.97993), (1000, 1.96234), (10**9, 1.95996)]


def test_p_values_match_published_tables(spark):
    rows = [(t / math.sqrt(d + t * t), d + 2) for d, t in T_TABLE]
    got = with_p_value(spark.createDataFrame(rows, "r double, n long"), "r", "n", "p").collect()
    assert all(r["p"] == pytest.approx(0.05, abs=2e-6) for r in got)
    edges = spark.createDataFrame([(1.0, 9), (-1.0, 10**6), (0.0, 9), (0.0, 2), (None, 9)], "r double, n long")
    assert [r["p"] for r in with_p_value(edges, "r", "n", "p").collect()] == [0.0, 0.0, 1.0, 1.0, None]


def test_group_trends_count_empty_weeks(spark):
    monday = datetime.datetime(2025, 1, 6)
    rows = [("up", monday + datetime.timedelta(weeks=i), float(i)) for i in range(10) if i != 4]
    rows += [("one", monday, 5.0), ("same", monday, 2.0), ("same", monday + datetime.timedelta(weeks=1), 2.0), ("same", monday + datetime.timedelta(weeks=2), 2.0),
             ("none", monday, float("nan")), (None, monday, 1.0), ("up", None, 99.0)]
    got = {r["k"]: r for r in trends.group_trends(spark.createDataFrame(rows, "k string, t timestamp_ntz, v double"), "k", "t", "v").collect()}
    assert set(got) == {"up", "one", "same"}
    y = [0, 1, 2, 3, 0, 5, 6, 7, 8, 9]
    slope = sum((x - 4.5) * v for x, v in enumerate(y)) / 82.5
    assert got["up"]["n_weeks"] == 10 and got["up"]["slope"] == pytest.approx(slope) and got["up"]["direction"] == "rising"
    assert (got["one"]["slope"], got["one"]["r"], got["one"]["p_value"]) == (None, 0.0, 1.0)
    assert (got["same"]["slope"], got["same"]["r"], got["same"]["p_value"], got["same"]["direction"]) == (0.0, None, None, "flat")


def test_rolling_means_cover_empty_buckets(spark):
    times = [datetime.datetime(2025, 3, 30, 2, 15), datetime.datetime(2025, 3, 30, 2, 45), datetime.datetime(2025, 3, 30, 5), datetime.datetime(2025, 3, 30, 6)]
    df = spark.createDataFrame(list(zip(times, [1.0, 3.0, 10.0, float("inf")])), "t timestamp_ntz, v double")
    got = trends.bucket_series(df, "t", ["v"], {"hour": 4, "day": 1}).orderBy("grain", "bucket_start").collect()
    assert [(r["grain"], r["bucket_start"], r["n"], r["total"], r["rolling_mean"]) for r in got] == [
        ("day", datetime.datetime(2025, 3, 30), 3, 14.0, pytest.approx(14 / 3, abs=1e-6)),
        ("hour", datetime.datetime(2025, 3, 30, 2), 2, 4.0, None),
        ("hour", datetime.datetime(2025, 3, 30, 5), 1, 10.0, pytest.approx(14 / 3, abs=1e-6)),
    ]


def _rows(seed: int, day: datetime.date, n: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(datetime.datetime.combine(day, datetime.time(rng.randrange(24))), rng.choice([None, "", "a", "b"]), rng.choice([None, float("nan"), float("inf"), rng.gauss(0, 9)]))
            for _ in range(n)]


def test_spans_from_stored_days_match_their_rows(spark):
    start, schema = datetime.date(2025, 5, 1), "t timestamp_ntz, text string, v double"
    days = {start + datetime.timedelta(days=i): _rows(i, start + datetime.timedelta(days=i), 400) for i in (0, 1, 2, 5, 6)}
    folder = tempfile.mkdtemp(prefix="tablelens-days-") + "/days"
    table = lambda rows: summaries.summarise_days(spark.createDataFrame(rows, schema), "t", ["v"])
    summaries.store_days(table([r for rows in days.values() for r in rows]), folder, only_these=True)
    # one day changes and one is new: only these are summarised again
    changed, new = start + datetime.timedelta(days=2), start + datetime.timedelta(days=7)
    days[changed], days[new] = _rows(50, changed, 900), _rows(51, new, 3)
    summaries.store_days(table(days[changed] + days[new]), folder)
    got = {(r["day"], r["column_name"]): r for r in summaries.profile_spans(spark, folder, 3).collect()}
    assert set(got) == {(d, c) for d in days for c in ("t", "text", "v")}
    for day in days:
        rows = [r for d, part in days.items() if 0 <= (day - d).days < 3 for r in part]
        text, v = got[day, "text"], got[day, "v"]
        assert (text["n_rows"], text["missing"], text["min"]) == (len(rows), sum(r[1] is None for r in rows), None)
        assert text["approx_distinct"] == len({r[1] for r in rows} - {None})
        present = [r[2] for r in rows if r[2] is not None and not math.isnan(r[2])]
        values = sorted(x for x in present if math.isfinite(x))
        assert v["missing"] == len(rows) - len(present) and abs(v["approx_distinct"] - len(set(present))) <= max(2, 0.1 * len(set(present)))
        assert (v["min"], v["max"]) == (values[0], values[-1]) and v["mean"] == pytest.approx(sum(values) / len(values))
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert abs(values.index(v[name]) - (len(values) - 1) * share) <= 1 + 0.01 * len(values)


def test_group_differences(spark):
    rows = [(1, "a", 1.0, None), (1, "a", 2.0, 1.0), (0, "b", 2.0, None), (0, "a", 3.0, None), (None, "z", 9.0, 9.0)]
    got = group_differences(spark.createDataFrame(rows, "f int, t string, x double, gone double"), "f", ["t"], ["x", "gone"]).collect()
    assert sorted((r["rank"], r["column_name"], r["n_1"], r["n_0"], r["distance"]) for r in got) == [(1, "t", 2, 2, 0.5), (2, "x", 2, 2, 0.5), (3, "gone", 1, 0, None)]
