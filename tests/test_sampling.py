import hashlib

import pytest

from tablelens.jobs import accounts
from tablelens.functions.numeric import sample_key
from tablelens.functions.sampling import first_k
from tablelens.operators import sampling as L


def _brute(rows, k):
    ordered = sorted(rows, key=lambda r: (hashlib.md5(f"42:{r[0]}".encode()).hexdigest(), r[1]))
    return ordered[:k]


def test_first_k_matches_brute_force_with_hot_copies(spark):
    from pyspark.sql import functions as F

    # key 7 is copied 3000 times: a third of the rows is one group of copies
    rows = [(i, float(i % 13)) for i in range(6000)] + [(7, 0.0)] * 3000
    df = spark.createDataFrame(rows, "id long, v double").repartition(11)
    for k in (1, 50, 500, 9000, 10000):
        got = first_k(df, [], sample_key(42, F.col("id")), [F.col("v")], k).select("id", "v", "_rank").collect()
        want = _brute(rows, k)
        assert sorted((r["_rank"], r["id"], r["v"]) for r in got) == [(i + 1, a, b) for i, (a, b) in enumerate(want)]


def test_sample_rows_is_layout_independent(spark):
    rows = [(i, i * 2) for i in range(2000)]
    a = spark.createDataFrame(rows, "event_id long, x long").repartition(3)
    b = spark.createDataFrame(rows, "event_id long, x long").repartition(17)
    sa = sorted(tuple(r) for r in L.sample_rows(a, ["event_id"], 100).collect())
    sb = sorted(tuple(r) for r in L.sample_rows(b, ["event_id"], 100).collect())
    assert sa == sb and len(sa) == 100
    assert sorted(r[0] for r in sa) == sorted(r[0] for r in _brute([(i, 0) for i in range(2000)], 100))


def test_sample_smaller_than_cap_keeps_all(spark):
    rows = [(i, float(i), None if i == 3 else float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    out = L.bubble_points(df, "a", "b", "a", "id", None, 500).collect()
    assert len(out) == 9
    assert min(r["size"] for r in out) == 20.0
    assert max(r["size"] for r in out) == pytest.approx(620.0)


def test_facet_and_scatter_caps(spark):
    rows = [(i, float(i % 50), float(i % 7), "p" if i % 2 else "q", "c" if i % 3 else "d") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, x double, y double, plan string, contract string")
    fs = L.facet_sample(df, "x", "y", "plan", "contract", "id", 300).collect()
    cells = {}
    for r in fs:
        cells[(r["plan"], r["contract"])] = cells.get((r["plan"], r["contract"]), 0) + 1
    assert len(cells) == 4 and all(v == 300 for v in cells.values())
    sp = L.scatter_points(df, L.scatter_pairs(["x", "y"]), "id", "plan", 1000).collect()
    assert len(sp) == 1000 and {r["pair_no"] for r in sp} == {1}


def test_scatter_matrix_writes_its_diagonal(spark, sf01, tmp_path):
    sample = accounts.scatter_matrix(spark, sf01, output=str(tmp_path))
    assert accounts.scatter_matrix(spark, sf01, output=str(tmp_path)).count() == sample.count() == spark.read.parquet(f"{tmp_path}/sample").count()
    areas = {}
    for column, x, density in spark.read.parquet(f"{tmp_path}/diagonal").orderBy("column_name", "x").select("column_name", "x", "density").collect():
        areas.setdefault(column, []).append((x, density))
    assert set(areas) == set(accounts.MATRIX_COLUMNS) and all(len(p) == 1000 for p in areas.values())
    for points in areas.values():
        # the grid ends at the extremes, so a little of each density lies outside it
        assert 0.7 < sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:])) <= 1.001


def test_few_rows_yield_every_sample(spark):
    """Samples drawn from the preselected rows equal those of the whole table, also of rare cells and sparse columns."""
    def row(i):
        return (i, float(i % 97), None if i % 3 else float(i), float(i) if i % 2000 == 0 else None, "rare" if i % 1000 == 1 else "often", "u" if i % 2 else None)

    df = spark.createDataFrame([row(i) for i in range(30_000)], "id long, x double, y double, sparse double, g string, h string").repartition(5)
    samples = [(["x", "y"], ["h"], 40), (["x", "sparse"], [], 40), (["x"], [], 25)]
    few = L.drawable_rows(df, "id", samples, ["g"], (["x", "y"], 20)).localCheckpoint()
    assert few.count() < 2_000

    def drawn(rows):
        return [sorted(map(tuple, t.collect()), key=str) for t in (
            L.scatter_points(rows, [("x", "y")], "id", "h", 40), L.scatter_points(rows, [("x", "sparse")], "id", None, 40),
            L.scatter_matrix(rows, ["x"], "id", 25), L.facet_sample(rows, "x", "y", "g", None, "id", 20))]

    want = drawn(df)
    assert [len(t) for t in want] == [40, 15, 25, 30] and drawn(few) == want
