"""Connected groups from links, and hot candidate groups split into bounded ones."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import materialize


def bounded_groups(rows: DataFrame, keys: list[str], item: str, most: int) -> DataFrame:
    """Groups of ``item`` values that share ``keys``, as arrays ``members`` of 2 to about 2 * ``most``.

    A larger group is dealt into blocks of about ``most`` items, and each pair of blocks
    becomes a group of its own, so every two items still meet somewhere.  Groups of one
    are left out.
    """
    sizes = rows.groupBy(*keys).count().filter("count > 1")
    blocks = F.ceil(F.col("count") / most).cast("int")
    dealt = rows.join(sizes, keys).withColumns({"n_blocks": blocks, "block": F.pmod(F.xxhash64(item), blocks).cast("int")})
    others = F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda b: (b != F.col("block")) | (F.col("n_blocks") == 1))
    met = dealt.withColumn("other", F.explode(others))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    groups = met.groupBy(*keys, low, high).agg(F.collect_list(item).alias("members"))
    return groups.filter(F.size("members") > 1).select("members")


def stars(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect items 0 to n - 1 as ``near`` does: (first item, member) for each group.

    ``near(i, rest)`` tells which of ``rest`` item i links to.  Each found item leaves
    ``rest`` at once, so a dense group costs little more than its size.
    """
    rest, roots, members = np.arange(n), [], []
    while rest.size > 1:
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and rest.size:
            hit = near(queue.pop(), rest)
            found, rest = rest[hit], rest[~hit]
            queue.extend(found)
            roots.append(np.full(found.size, root))
            members.append(found)
    none = [np.zeros(0, dtype=np.int64)]
    return np.concatenate(roots or none), np.concatenate(members or none)


def components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for nodes with a link.

    ``links`` has long columns ``a`` and ``b``.  Large-star and small-star steps alternate:
    each hangs a node's neighbours below the smallest one, until every group is a star.
    A step aggregates by node before it joins, and its result is checkpointed.
    """

    def signature(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, last = materialize(edges), None
    for _ in range(rounds):
        if (now := signature(edges)) == last or now[0] == 0:
            break
        last = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").filter("a != b").distinct())
    else:
        raise RuntimeError(f"groups are still changing after {rounds} rounds")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(edges.select("b", "b").distinct())
