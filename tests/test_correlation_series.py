import pytest

from fixtures import mixed
from tablelens.operators import series as W


def test_index_trend_window(spark):
    rows = W.index_trend(mixed(spark), ["x"], ["id"], ["id"], 20).orderBy("position").collect()
    assert [r["rolling_mean"] for r in rows] == [float(v) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]]
    out = W.rolling_trend(mixed(spark), ["x"], ["id"], ["id"], 20, window=3).orderBy("position").collect()
    means = [r["rolling_mean"] for r in out]
    assert means[:2] == [None, None]
    assert means[2:] == pytest.approx([2, 3, 4, 5, 6, 7, 8, 39])


def test_row_index_is_gap_free_and_ordered(spark):
    import random

    random.seed(4)
    rows = [(random.randint(0, 50), i % 7) for i in range(3000)] + [(25, 3)] * 500
    df = spark.createDataFrame(rows, "a long, b long").repartition(9)
    out = W.row_index(df, ["a", "b"]).orderBy("row_index").collect()
    assert [r["row_index"] for r in out] == list(range(len(rows)))
    keys = [(r["a"], r["b"]) for r in out]
    assert keys == sorted(keys)


def test_time_trend_on_events(spark, sf01):
    df = spark.read.parquet(f"{sf01}/events.parquet")
    out = W.time_trend(df, ["value"], ["ts", "event_id"], ["ts", "event_id"], 30).orderBy("position").collect()
    means = [r["rolling_mean"] for r in out]
    assert len(out) == 10000 and sum(m is None for m in means) == 332
    assert means[332] == pytest.approx(50.1146, abs=1e-4) and means[-1] == pytest.approx(46.0677, abs=1e-4)


def test_trends_of_several_columns_skip_their_own_gaps(spark):
    rows = [(i, float(i * i % 31) if i % 3 else None, float("nan") if i % 5 == 0 else float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, a double, b double").repartition(4)
    got = {(r["column_name"], r["position"]): r for r in W.rolling_trend(df, ["a", "b"], ["id"], ["id"], 20).collect()}
    for place, name in ((1, "a"), (2, "b")):
        kept = [(r[0], r[place]) for r in rows if r[place] is not None and r[place] == r[place]]
        w = len(kept) // 20
        for i, (key, value) in enumerate(kept):
            r = got.pop((name, i))
            mean = None if i < w - 1 else pytest.approx(sum(v for _, v in kept[i - w + 1 : i + 1]) / w)
            assert (r["id"], r["value"], r["rolling_mean"]) == (key, value, mean)
    assert not got
