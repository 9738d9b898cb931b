"""Duplicates found by digests, and row positions in the order of a text column."""

import random

from pyspark.sql import functions as F

from tablelens.functions.ordering import with_text_rank
from tablelens.operators import series, table


def test_duplicates_are_exact_even_if_digests_collide(spark):
    nan = float("nan")
    rows = [(1, None, 0.0), (1, None, -0.0), (None, 1, nan), (None, 1, nan), (2, 3, 1.0), (3, 2, 1.0), (2, 3, 1.0)] + [(9, 9, 9.0)] * 500
    df = spark.createDataFrame(rows, "a int, b int, c double").repartition(4)
    colliding = lambda keys: F.struct(F.coalesce(keys[2] > 0, F.lit(False)))
    for digest in (table.row_digest, colliding):
        assert tuple(table.distinct_rows(df, digest).first()) == (507, 5)
    assert tuple(table.duplicate_rows(df, ["a"]).first()) == (507, 5, 502)
    assert tuple(table.duplicate_rows(df.limit(0)).first()) == (0, 0, 0)
    odd = df.withColumn("m", F.create_map("c", "a")).withColumnRenamed("a", "a.b c")
    assert table.duplicate_rows(odd).first().duplicate_rows == 502 == table.overview(df).first().duplicate_rows


def test_only_digests_of_all_rows_are_shuffled(spark):
    df = spark.range(100).select(F.repeat(F.lit("x"), 500).alias("long_text"), "id")
    shuffled = [line for line in table.distinct_rows(df)._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning(_digest" in line]
    assert shuffled and not any("long_text" in line for line in shuffled)


def test_row_index_follows_text_with_long_common_prefixes(spark):
    rng = random.Random(5)
    words = ["https://example.org/a/very/long/common/path/" + "".join(rng.choices("abé中🙂Z", k=rng.randint(0, 6))) for _ in range(3000)]
    rows = [(i, w) for i, w in enumerate(words + ["same"] * 2000 + [None] * 50)]
    df = spark.createDataFrame(rows, "id long, t string").repartition(6)
    got = {r.id: r.row_index for r in series.row_index(df, ["t", "id"]).collect()}
    in_order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    assert got == {r[0]: i for i, r in enumerate(in_order)}
    # no task sorts more than a small share of the different texts
    parts = with_text_rank(df.where("t <> 'same'"), F.col("t"), "part").groupBy("part").agg(F.count_distinct("t").alias("n"))
    assert parts.agg(F.max("n")).first()[0] < 60
    assert series.row_index(df.limit(0), ["t"]).count() == 0
