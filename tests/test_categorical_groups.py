import pytest

from fixtures import mixed, rows_by
from tablelens.operators import categorical as C
from tablelens.operators import groups as G


def test_categorical_summary_ties_and_nulls(spark):
    got = rows_by(C.categorical_summary(mixed(spark), ["g", "h"]), "column_name")
    g, h = got["g"], got["h"]
    assert (g["top"], g["top_count"], g["top_pct"], g["missing"], g["distinct"]) == ("a", 4, 50.0, 2, 3)
    assert (h["top"], h["top_count"]) == ("u", 5)
    allnull = spark.createDataFrame([(None,), (None,)], "g string")
    r = C.categorical_summary(allnull, ["g"]).collect()[0]
    assert (r["top"], r["top_count"], r["top_pct"]) == ("N/A", 0, 0.0)


def test_value_counts_shares(spark):
    rows = C.value_counts(mixed(spark), ["g"], 25).collect()
    assert [(r["rank"], r["value"], r["n"]) for r in rows] == [(1, "a", 4), (2, "b", 3), (3, "c", 1)]
    assert rows[0]["pct"] == 50.0
    kept = C.value_counts(mixed(spark), ["g"], 2, share_of_kept=True).collect()
    assert kept[0]["pct"] == pytest.approx(100 * 4 / 7)


def test_stacked_means(spark):
    rows = G.stacked_means(mixed(spark), "g", ["x", "y"]).collect()
    got = {(r["g"], r["measure"]): r for r in rows}
    assert got[("a", "x")]["mean"] == 2.5 and got[("b", "x")]["mean"] == 6.0 and got[("c", "x")]["mean"] == 8.0
    assert got[("a", "y")]["mean"] == pytest.approx(4.6667, abs=1e-4) and got[("a", "y")]["base"] == 2.5
    assert got[("c", "y")]["top"] == pytest.approx(24.0)
    assert {r["g"] for r in rows} == {"a", "b", "c"}


def test_crosstab_and_sankey_balance(spark):
    ct = {(r["g"], r["h"]): r["n"] for r in G.crosstab_top(mixed(spark), "g", "h").collect()}
    assert ct == {("a", "u"): 2, ("a", "v"): 2, ("b", "u"): 2, ("b", "v"): 1, ("c", "u"): 0, ("c", "v"): 1}
    nodes = G.sankey_nodes(mixed(spark), "g", "h").collect()
    links = G.sankey_links(mixed(spark), "g", "h").collect()
    src = {r["label"]: r for r in nodes if r["side"] == "source"}
    assert src["a"]["y_top"] == 1.0 and src["b"]["y_top"] == pytest.approx(src["a"]["y_bottom"] - 0.012)
    for label, node in src.items():
        widths = sum(r["width"] for r in links if r["g"] == label)
        assert widths == pytest.approx(node["height"])
        lowest = min(r["source_y0"] for r in links if r["g"] == label)
        assert lowest == pytest.approx(node["y_bottom"])


def test_group_means_and_counts(spark):
    rows = G.group_means(mixed(spark), "g", "x", 15).collect()
    assert [(r["rank"], r["g"]) for r in rows] == [(1, "c"), (2, "b"), (3, "a")]
    counts = G.group_counts(mixed(spark), "g", 2).collect()
    assert [(r["g"], r["n"]) for r in counts] == [("a", 4), ("b", 3)] and counts[0]["pct"] == 50.0


def test_facet_histogram_shared_edges(spark):
    rows = G.facet_histogram(mixed(spark), "x", "g", 20).collect()
    assert len(rows) == 60
    assert {r["lo"] for r in rows if r["bin"] == 0} == {1.0}
    per_level = {}
    for r in rows:
        per_level.setdefault(r["g"], 0)
        per_level[r["g"]] += r["n"]
    assert per_level == {"a": 4, "b": 3, "c": 1}
