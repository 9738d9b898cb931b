"""Near-duplicate embeddings by lattice hashing.

Each table projects unit vectors to eight dimensions at random and decodes the result to
the nearest point of the E8 lattice, the densest packing there.  A vector is stored under
its own point and looks under the neighbouring points that are nearest to it, so that a
close pair is missed in every table only rarely.  Candidates are verified by cosine in
double precision, and links are then counted within each connected group, where pairs that
no table brought together meet as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.linking import bounded_groups, components, stars
from tablelens.session import materialize, read_table

#: Tables, neighbouring cells looked up in each, and the size of a unit vector's image in cells.
TABLES, PROBES, SCALE = 12, 4, 1.0
#: Vectors compared at a time.
MOST = 2048


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a point to its neighbours."""
    whole = [s * np.eye(8)[i] + t * np.eye(8)[j] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [np.array(s) / 2 for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array(whole + half)


ROOTS = _roots()


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of ``x``."""

    def even(y: np.ndarray) -> np.ndarray:
        # nearest integer point with an even sum: if odd, the worst coordinate is rounded the other way
        r = np.rint(y)
        odd = np.flatnonzero(r.sum(axis=1) % 2)
        worst = np.abs(y[odd] - r[odd]).argmax(axis=1)
        r[odd, worst] += np.where(y[odd, worst] >= r[odd, worst], 1, -1)
        return r

    a, b = even(x), even(x - 0.5) + 0.5
    nearer = ((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1)
    return np.where(nearer[:, None], a, b)


def cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE, seed: int = 11) -> np.ndarray:
    """Cell keys of unit vectors, as an array rows x tables x (1 + ``probes``): the own cell first, then the nearest others."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    mixer = rng.integers(1, 2**62, size=8, dtype=np.int64) | 1
    found = []
    for _ in range(tables):
        image = unit @ rng.normal(size=(unit.shape[1], 8)) * scale
        own = nearest_points(image)
        # |image - own - root|^2 is |image - own|^2 + 2 - 2 (image - own) . root
        closest = np.argsort(-(image - own) @ ROOTS.T, axis=1, kind="stable")[:, :probes]
        points = np.concatenate([own[:, None, :], own[:, None, :] + ROOTS[closest]], axis=1)
        found.append(((2 * points).astype(np.int64) * mixer).sum(axis=2))
    return np.stack(found, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows at length one; scaling by the largest component first keeps very large and small ones exact."""
    x = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _matrix(members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, unit vectors and copies of a group of structs, in order of the ids."""
    members = sorted(members, key=lambda m: m["node"])
    vectors = np.array([m["v"] for m in members], dtype=np.float64)
    return np.array([m["node"] for m in members]), _unit(vectors), np.array([m["copies"] for m in members])


def near_vectors(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their cosine is at least ``cosine``.  ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable, and ``kept`` marks the
    row that bears it.  Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing, and vectors of different lengths do not compare.  Equal
    vectors are one node with a number of copies.  Different vectors may share an id, each with links of its own.
    Vectors without an id link like others but can't name a component.
    """
    v = F.col("v")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    source = rows.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    fit = F.coalesce(F.forall(v, number) & F.exists(v, lambda x: x != 0), F.lit(False))
    usable = source.filter(fit).groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    nodes = materialize(usable.withColumn("node", F.monotonically_increasing_id()))

    @F.pandas_udf("array<struct<t:int,home:boolean,key:long>>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            out = pd.Series([None] * len(vectors), dtype=object)
            for size, part in vectors.groupby(vectors.map(len)):
                found = cells(_unit(np.stack(part.to_numpy()).astype(np.float64)))
                for i, own in zip(part.index, found.tolist()):
                    out[i] = [{"t": t, "home": p == 0, "key": k} for t, ks in enumerate(own) for p, k in enumerate(ks)]
            yield out

    keyed = nodes.select("node", F.size("v").alias("size"), F.explode(keys("v")).alias("k")).select("node", "size", "k.*")
    # a cell counts only if some vector lives there and another one lives there or looks in
    busy = keyed.groupBy("size", "t", "key").agg(F.count("*").alias("n"), F.max("home").alias("lived"))
    keyed = materialize(keyed.join(busy.filter("n > 1 AND lived").select("size", "t", "key"), ["size", "t", "key"]).select("node", "size", "t", "key"))
    member = F.struct("node", "v", "copies").alias("m")
    found = keyed.join(nodes.select("node", member), "node")

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def connect(members: pd.Series) -> pd.Series:
        def links(group: np.ndarray) -> list[dict]:
            ids, unit, _ = _matrix(group)
            first, others = stars(len(ids), lambda i, rest: unit[rest] @ unit[i] >= cosine)
            return [{"a": a, "b": b} for a, b in zip(ids[first].tolist(), ids[others].tolist())]

        return members.map(links)

    groups = components(bounded_groups(found, ["size", "t", "key"], "m", MOST).select(F.explode(connect("members")).alias("l")).select("l.*"))
    groups = materialize(groups)

    @F.pandas_udf("array<struct<node:long,n:long>>")
    def count(members: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        def links(group: np.ndarray, low: int, high: int) -> list[dict]:
            ids, unit, copies = _matrix(group)
            block = np.array([m["block"] for m in sorted(group, key=lambda m: m["node"])])
            near = unit @ unit.T >= cosine
            np.fill_diagonal(near, False)
            if low != high:
                near &= block[:, None] != block[None, :]
            return [{"node": a, "n": n} for a, n in zip(ids.tolist(), (near @ copies).tolist())]

        return pd.Series([links(*x) for x in zip(members, low, high)], dtype=object)

    # every pair of a group's blocks, a block with itself included, is compared once
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / MOST).cast("int").alias("blocks"))
    dealt = groups.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).join(nodes, "node")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = dealt.groupBy("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(F.collect_list(F.struct("node", "v", "copies", "block")).alias("members"))
    counts = blocks.select(F.explode(count("members", "low", "high")).alias("c")).groupBy("c.node").agg(F.sum("c.n").alias("others"))

    linked = nodes.join(groups, "node", "left").join(counts, "node", "left")
    linked = linked.withColumn("root", F.coalesce("root", "node"))
    named = linked.groupBy("root").agg(F.min("first").alias("component"))
    labels = linked.join(named, "root").select("v", "component", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"))
    keyed_rows = source.select("id", F.when(fit, v).alias("v"))
    result = keyed_rows.join(labels, "v", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
