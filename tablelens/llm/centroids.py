"""Clusters of embeddings around centroids, by exact rounds that look at few vectors.

Vectors are kept in blocks.  Within a block each cluster has a heap of its vectors' gaps:
the distance to the second nearest centroid less that to the own one.  As centroids move,
a gap can shrink by no more than they drift, so one running total of drift for the cluster
stands for all of its gaps.  Only vectors whose gap the total has used up are popped from the heap
and compared with all centroids again; all others are sure to stay.

All arithmetic that decides a result is on whole numbers, so that neither the order of
the rows nor their partitions matter.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import materialize, read_table

#: Vectors in a block, and whole units in one unit of a component.
BLOCK, UNITS = 4096, 1024
#: Largest size of a scaled component, which keeps squared distances of 1,024 components within a long.
LARGEST = 1 << 25
#: Drift counts for a little more than it is, so that rounding never hides a vector that might move.
CAUTION = 1e-6


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances in whole numbers, vectors x centroids."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Heaps:
    """Which cluster each vector of a block belongs to, and for how long that is certain."""

    def __init__(self, cluster: np.ndarray, due: list[list[float]], who: list[list[int]]):
        self.cluster = cluster
        self.heaps = [list(zip(d, w)) for d, w in zip(due, who)]

    @classmethod
    def assign(cls, vectors: np.ndarray, centroids: np.ndarray) -> Heaps:
        """Every vector with its nearest centroid, the first of equally near ones."""
        cluster, gap = nearest(vectors, centroids)
        members = [np.flatnonzero(cluster == c) for c in range(len(centroids))]
        heaps = cls(cluster, [gap[m].tolist() for m in members], [m.tolist() for m in members])
        for h in heaps.heaps:
            heapify(h)
        return heaps

    def update(self, vectors: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Move what the drift so far (a total for each cluster) may have brought nearer to another centroid.

        Returns the numbers of the vectors that were compared again.
        """
        expired = []
        for heap, total in zip(self.heaps, drift):
            while heap and heap[0][0] <= total:
                expired.append(heappop(heap)[1])
        again = np.array(sorted(expired), dtype=np.int64)
        self.cluster[again], gap = nearest(vectors[again], centroids)
        for g, i, c in zip(gap.tolist(), again.tolist(), self.cluster[again].tolist()):
            heappush(self.heaps[c], (g + float(drift[c]), i))
        return again

    def pack(self) -> dict:
        parts = [tuple(zip(*h)) or ((), ()) for h in self.heaps]
        return {"cluster": self.cluster.tolist(), "due": [list(p[0]) for p in parts], "who": [list(p[1]) for p in parts]}


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, and how much farther the second nearest is."""
    squared = squared_distances(vectors, centroids)
    if len(centroids) == 1:
        return np.zeros(len(vectors), dtype=np.int64), np.full(len(vectors), np.inf)
    low = np.sqrt(np.partition(squared, 1, axis=1)[:, :2].astype(np.float64))
    return squared.argmin(axis=1), low[:, 1] - low[:, 0]


STATE = pa.struct([("cluster", pa.list_(pa.int32())), ("due", pa.list_(pa.list_(pa.float64()))), ("who", pa.list_(pa.list_(pa.int32()))), ("change", pa.list_(pa.int64()))])
STATE_DDL = "struct<cluster: array<int>, due: array<array<double>>, who: array<array<int>>, change: array<long>>"


def to_blocks(rows: DataFrame, size: int) -> DataFrame:
    """``ids`` and ``vectors`` (whole numbers as bytes) of up to ``BLOCK`` rows of ``id`` and ``v`` at a time, wherever they lie."""

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                ids, vectors = part.column(0), part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i4")
                yield pa.record_batch([pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([vectors.tobytes()])], names=["ids", "vectors"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "v").mapInArrow(pack, f"ids array<{kind}>, vectors binary")


def unpack(vectors: bytes, size: int) -> np.ndarray:
    return np.frombuffer(vectors, dtype="<i4").reshape(-1, size).astype(np.int64)


def sums(vectors: np.ndarray, cluster: np.ndarray, clusters: int) -> np.ndarray:
    """For each cluster the number of its vectors and their sum, as one row."""
    counted = np.column_stack([np.ones(len(vectors), dtype=np.int64), vectors])
    return np.stack([counted[cluster == c].sum(axis=0) for c in range(clusters)])


def cluster_vectors(
    rows: DataFrame, id: str = "vec_id", vector: str = "embedding", clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3
) -> DataFrame:
    """One row per vector: its id, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Components x become whole numbers floor(1024 x).  The first centroids are the vectors
    whose ids have the smallest SHA-256 with ``seed``.  Each round assigns every vector to
    the nearest centroid (of equally near ones the first) and moves centroids to the floor
    of their vectors' mean; those without vectors stay.  A last assignment follows.

    Left out are vectors that are null, have not exactly ``size`` components, or have one that
    is null, non-finite or 32,768 or more in size.  Repeated rows count as often as they occur;
    rows without an id take part but begin no cluster while others can.  With fewer vectors than
    clusters each begins one.  An inertia too large for a long is null.

    The vectors are written to the checkpoint folder once; each round's heaps are kept beside
    them in memory or on disk, and what a lost executor held is worked out again from there.
    """
    x = F.col("v")
    usable = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST // UNITS)
    source = rows.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("v")).filter(F.size("v") == size).filter(F.forall(x, usable))
    scaled = source.select("id", F.transform(x, lambda c: F.floor(c * UNITS).cast("int")).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([r.v for r in scaled.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()], dtype=np.int64).reshape(-1, size)
    shape = f"id {rows.schema[id].dataType.simpleString()}, cluster int, distance long"
    if not len(centroids):
        return describe(rows.sparkSession.createDataFrame([], shape), centroids, id)

    def first(centroids: np.ndarray):
        @F.arrow_udf(STATE_DDL)
        def of(blocks: pa.Array) -> pa.Array:
            def state(block: bytes) -> dict:
                vectors = unpack(block, size)
                heaps = Heaps.assign(vectors, centroids)
                return heaps.pack() | {"change": sums(vectors, heaps.cluster, len(centroids)).ravel()}

            return pa.array(map(state, blocks.to_pylist()), STATE)

        return of("vectors")

    def following(centroids: np.ndarray, drift: np.ndarray):
        @F.arrow_udf(STATE_DDL)
        def of(blocks: pa.Array, states: pa.Array) -> pa.Array:
            def state(block: bytes, old: dict) -> dict:
                vectors = unpack(block, size)
                before = np.array(old["cluster"])
                heaps = Heaps(before.copy(), old["due"], old["who"])
                again = heaps.update(vectors, centroids, drift)
                change = sums(vectors[again], heaps.cluster[again], len(centroids)) - sums(vectors[again], before[again], len(centroids))
                return heaps.pack() | {"change": change.ravel()}

            return pa.array(map(state, blocks.to_pylist(), states.to_pylist()), STATE)

        return of("vectors", "state")

    blocks = materialize(to_blocks(scaled, size))
    total, drift = np.zeros((len(centroids), size + 1), dtype=object), np.zeros(len(centroids))
    current = blocks.withColumn("state", first(centroids)).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        changes = current.select(F.posexplode("state.change")).groupBy("pos").agg(F.sum("col").alias("by")).collect()
        for r in changes:
            total[divmod(r.pos, size + 1)] += r.by
        moved = np.array([[s // t[0] for s in t[1:]] if t[0] else c for t, c in zip(total, centroids.tolist())], dtype=np.int64)
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1).astype(np.float64))
        if not steps.any():
            break
        farthest = np.array([np.delete(steps, c).max(initial=0) for c in range(len(steps))])
        drift, centroids = drift + (steps + farthest) * (1 + CAUTION) + CAUTION, moved
        last, current = current, current.withColumn("state", following(centroids, drift)).persist(StorageLevel.MEMORY_AND_DISK)
        current.select(F.count("state")).collect()
        last.unpersist()

    @F.arrow_udf("array<long>")
    def distances(blocks: pa.Array, cluster: pa.Array) -> pa.Array:
        own = [((unpack(b, size) - centroids[c]) ** 2).sum(axis=1) for b, c in zip(blocks.to_pylist(), cluster.to_pylist())]
        return pa.array(own, pa.list_(pa.int64()))

    each = current.select(F.explode(F.arrays_zip("ids", F.col("state.cluster").alias("cluster"), distances("vectors", "state.cluster").alias("distance"))).alias("e"))
    result = materialize(each.select(F.col("e.ids").alias("id"), "e.cluster", "e.distance"))
    current.unpersist()
    return describe(result, centroids, id)


def describe(found: DataFrame, centroids: np.ndarray, id: str) -> DataFrame:
    """``found`` with its clusters' inertia and a digest of their centroids."""
    inertia = {r.cluster: r.sum for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("sum")).collect()}
    by_cluster = [inertia.get(c, 0) for c in range(len(centroids))]
    whole = None if None in by_cluster or sum(by_cluster) >> 63 else sum(by_cluster)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*(F.lit(v).cast(kind) for v in values)).cast(f"array<{kind}>"), "cluster")
    return found.select(
        F.col("id").alias(id),
        "cluster",
        "distance",
        of_cluster(by_cluster, "long").alias("cluster_inertia"),
        F.lit(whole).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters after ten rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
