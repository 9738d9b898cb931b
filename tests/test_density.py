"""Kernel densities against the plain sum over all values."""

import math
import random
import tempfile

from tablelens.operators.numeric import kde_grid


def test_densities_match_the_plain_sum(spark):
    rng = random.Random(7)
    groups = {"bell": [rng.gauss(0, 1) for _ in range(400)], "far": [rng.random() for _ in range(300)] + [5000.0], "whole": [float(rng.randint(0, 3)) for _ in range(50)],
              "few": [1.0, 2.0, 3.0, 4.0], "same": [2.0] * 9, "tiny": [1e-9 * i * i for i in range(20)]}
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x double").repartition(3)
    for few in (True, False):
        rows = kde_grid(df, ["g"], 40, few_groups=few).collect()
        assert {r.g for r in rows} == {"bell", "far", "whole", "tiny"} and len(rows) == 160
        for r in rows:
            xs = groups[r.g]
            n, mean = len(xs), sum(xs) / len(xs)
            h = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1)) * n**-0.2
            assert abs(r.x - (min(xs) + r.point * (max(xs) - min(xs)) / 39)) < 1e-9 * max(xs)
            want = sum(math.exp(-(((r.x - x) / h) ** 2) / 2) for x in xs) / (n * h * math.sqrt(2 * math.pi))
            assert abs(r.density - want) <= 1e-9 / h


def test_grids_of_many_groups_are_not_broadcast(spark):
    df = spark.createDataFrame([(g, float(i * i)) for g in range(3) for i in range(30)], "g int, x double")
    folder = tempfile.mkdtemp(prefix="density-")
    df.write.mode("overwrite").parquet(folder)  # a small file, which the planner takes for a small result
    plan = kde_grid(spark.read.parquet(folder), ["g"], 1000, few_groups=False)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line and "_at" in line or "_cell" in line and "Join " in line]
    assert len(joins) >= 2 and all("strategy=merge" in line for line in joins)
