"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Candidates come from a covering family of bit masks: each of the 64 bits carries a
non-zero vector of ``distance + 1`` bits, and a table's mask keeps the bits whose vector
is orthogonal to the table's own.  For any ``distance`` differing bits some table's mask
avoids them all, so two fingerprints within the distance always share that table's key:
nothing is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.linking import bounded_groups, components, stars
from tablelens.session import materialize, read_table

SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 15


def fingerprint(text: str | None, width: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words.

    A bit is set if more than half of the shingles' XXH64 values have it set.  A text
    shorter than a shingle counts as one.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, n, CHUNK):
        part = words[start : min(n, start + CHUNK) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)))) if len(part) >= width else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, width: int = 4) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(x, width) for x in texts], dtype=np.uint64).astype(np.int64))

    return of(text)


def covering_masks(distance: int, bits: int = 64) -> list[int]:
    """Masks such that any ``distance`` bit positions lie outside at least one of them."""
    n = 1 << (distance + 1)
    vectors = [i % (n - 1) + 1 for i in range(bits)]
    return [sum(1 << i for i, v in enumerate(vectors) if (v & table).bit_count() % 2) for table in range(1, n)]


def _as_long(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(prints: DataFrame, distance: int = 4, most: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``f`` within ``distance`` bits.

    Not every close pair is listed, but every close pair is connected.  Two fingerprints
    alone under a key are compared in place; larger groups go to ``bounded_groups``.
    """
    masks = F.array(*(F.struct(F.lit(i).alias("t"), F.lit(_as_long(m)).alias("m")) for i, m in enumerate(covering_masks(distance))))
    keyed = prints.select("f", F.explode(masks).alias("x")).select("f", "x.t", F.col("f").bitwiseAND(F.col("x.m")).alias("key"))
    groups = keyed.groupBy("t", "key").agg(F.count("*").alias("n"), F.min("f").alias("a"), F.max("f").alias("b"))
    groups = materialize(groups.filter("n > 1"))
    pairs = groups.filter(F.col("n") == 2).select("a", "b").distinct()
    pairs = pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def connect(members: pd.Series) -> pd.Series:
        def links(group: np.ndarray) -> list[dict]:
            values = np.sort(np.asarray(group, dtype=np.int64)).view(np.uint64)
            roots, found = stars(len(values), lambda i, rest: np.bitwise_count(values[i] ^ values[rest]) <= distance)
            signed = values.view(np.int64)
            return [{"a": a, "b": b} for a, b in zip(signed[roots].tolist(), signed[found].tolist())]

        return members.map(links)

    crowded = keyed.join(groups.filter("n > 2").select("t", "key"), ["t", "key"])
    more = bounded_groups(crowded, ["t", "key"], "f", most).select(F.explode(connect("members")).alias("l")).select("l.*")
    return pairs.union(more)


def _grouped(docs: DataFrame, id: str, text: str, width: int, distance: int) -> DataFrame:
    """One row per document: ``id``, ``hash`` of its text, fingerprint ``f``, ``root`` of its group and the group's ``component_id``."""
    prints = materialize(docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("hash"), simhash(F.col(text), width).alias("f")))
    nodes = prints.groupBy("f").agg(F.min("id").alias("first"))
    groups = components(fingerprint_links(nodes, distance))
    rooted = nodes.join(groups, nodes.f == groups.node, "left").withColumn("root", F.coalesce("root", "f"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("f", "root", "component_id"), "f")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable.  Equal fingerprints are one node, so
    copies never multiply.  Null and blank texts have the fingerprint zero and link like
    any other; rows with a null id belong to their group but cannot name it.
    """
    found = _grouped(docs, id, text, width, distance)
    return found.select(F.col("id").alias(id), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with exactly one document of each group left: the one with the smallest id.

    Where rows of a group share that id, or none has an id, the smallest hash of the text
    decides, and of rows equal in both one stays.  Other groups are not touched, even if
    their rows bear the same id or none.
    """
    found = _grouped(docs, id, text, width, distance).filter(F.col("id").eqNullSafe(F.col("component_id")))
    first = found.groupBy("root", "id").agg(F.min("hash").alias("hash")).select(F.col("id").alias("first_id"), F.col("hash").alias("first_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"), F.xxhash64(text).alias("hash"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash")), "left_semi")
    place = Window.partitionBy("id", "hash").orderBy("id")
    return kept.withColumn("place", F.row_number().over(place)).filter("place = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
