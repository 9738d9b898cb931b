import datetime

from tablelens.operators.roles import column_roles, picks


def test_column_roles_follow_kind_position_and_cardinality(spark):
    rows = []
    for i in range(30):
        rows.append((i, float(i), float(i * 2), float(i % 4), f"t{i % 3}", f"u{i % 10}", f"v{i % 2}",
                     datetime.datetime(2025, 1, 1) + datetime.timedelta(days=i)))
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, s3 string, s10 string, s2 string, ts timestamp")
    got = picks(column_roles(df, exclude=("id",)))
    assert got[("scatter", "x")] == ["a", "a", "b"] and got[("scatter", "y")] == ["b", "c", "c"]
    assert got[("scatter", "color")] == ["s3"]
    assert got[("bar", "by")] == ["s2"] and got[("bar", "value")] == ["a", "b"]
    assert got[("bubble", "x")] == ["a"] and got[("bubble", "size")] == ["c"] and got[("bubble", "color")] == ["s3"]
    assert got[("sankey", "source")] == ["s3"] and got[("sankey", "target")] == ["s10"]
    assert got[("facet_wrap", "by")] == ["s3"] and got[("facet_grid", "row")] == ["s3"] and got[("facet_grid", "col")] == ["s2"]
    assert got[("line", "time")] == ["ts"] and got[("line", "y")] == ["a", "b", "c"]
    assert got[("scatter_matrix", "column")] == ["a", "b", "c"]
