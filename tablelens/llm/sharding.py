"""Placing rows in output shards by a permutation-filled lookup table.

The shards take turns: each claims the next free slot of a prime-sized table in its own
order of preference.  All get the same number of slots, to within one, and when a shard
is added or removed few slots change hands, so most rows stay where they are.  The table
has a fixed size and is broadcast; a row is placed by one look at its key's slot.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import read_table

#: Slots of the table (a prime), and shards by default.
SLOTS, SHARDS = 65_537, 64


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot.

    A shard's order of preference starts at one hash of its name and steps by another,
    which visits every slot because ``slots`` is prime.
    """
    if not 0 < len(shards) <= slots:
        raise ValueError(f"need between 1 and {slots} shards")
    place = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % slots
            owner[place[i]] = i
            free -= 1
    return owner


def place(rows: DataFrame, key: str, shards: list[str] | int = SHARDS) -> DataFrame:
    """``rows`` with a column ``shard``, the index of the shard that ``key`` belongs to.

    Equal keys share a shard, so the key should be an id, not a source.  Rows whose key is
    null are placed by all their columns.  A column of ``rows`` named ``shard`` is replaced.
    """
    names = [str(i) for i in range(shards)] if isinstance(shards, int) else shards
    table = rows.sparkSession.createDataFrame(list(enumerate(lookup_table(names))), "_slot int, shard int")
    rows = rows.drop("shard")
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    slotted = rows.select(F.struct("*").alias("row"), F.pmod(hashed, F.lit(SLOTS)).cast("int").alias("_slot"))
    # the table always has SLOTS rows, whatever the input
    return slotted.join(F.broadcast(table), "_slot").select("row.*", "shard")


def write_shards(placed: DataFrame, path: str, files: int = 1) -> None:
    """Write placed rows to ``path``, one folder a shard with at most ``files`` files."""
    part = F.pmod(F.xxhash64(*placed.columns), F.lit(files))
    placed.withColumn("_part", part).repartition("shard", "_part").drop("_part").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its output shard."""
    return place(read_table(spark, data_dir, "documents"), "doc_id")
