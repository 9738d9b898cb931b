"""Packing token ids into fixed-length training sequences.

Documents are packed best-fit-decreasing: the longest first, each into the sequence with
the least room that still holds it.  A segment tree over amounts of room finds that
sequence in logarithmic time.  Documents longer than a sequence are split without loss.
Packing happens within each partition, a bounded number of tokens at a time, so no ids
are shuffled and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablelens.llm.bpe import codec, read_ranks
from tablelens.session import read_table

#: Tokens in a sequence, and tokens packed together at a time.
LENGTH, WINDOW = 4096, 1 << 22
#: Fills the rest of a sequence; an id that the rank files leave free.
PADDING = 50_256


class Rooms:
    """Open sequences by the room they have left."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.used = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, room: int, bin: int) -> None:
        self.bins[room].append(bin)
        self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        i = room + self.size
        while i:
            self.used[i] += by
            i >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Removes the sequence with the least room that is at least ``least``; its room and number."""
        i = least + self.size
        while not self.used[i]:
            while i & 1:  # a right child: nothing more below this parent
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.size:
            i = 2 * i if self.used[2 * i] else 2 * i + 1
        self._count(i - self.size, -1)
        return i - self.size, self.bins[i - self.size].pop()


def pack(lengths: list[int], length: int) -> list[list[int]]:
    """Numbers of the segments in each sequence; no segment is longer than ``length``."""
    rooms, packed = Rooms(length), []
    for segment in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room, bin = rooms.take(lengths[segment]) or (length, len(packed))
        if bin == len(packed):
            packed.append([])
        packed[bin].append(segment)
        rooms.put(room - lengths[segment], bin)
    return packed


def _sequences(rows: list[tuple[object, int, np.ndarray]], length: int) -> list[dict]:
    """Packed sequences of (id, document number, token ids)."""
    parts = [(id, number, start, ids[start : start + length]) for id, number, ids in rows for start in range(0, len(ids), length)]
    out = []
    for segments in pack([len(p[3]) for p in parts], length):
        ids, numbers, starts, tokens = zip(*(parts[i] for i in segments))
        row = np.full(length, PADDING, dtype="<u4")
        ends = np.cumsum([0, *map(len, tokens)])
        row[: ends[-1]] = np.concatenate(tokens)
        # positions restart with a document and go on where a split one was cut
        matrix_row = row.astype("<u2").tobytes() if row.max() < 1 << 16 else row.tobytes()
        out.append({"ids": matrix_row, "cu_seqlens": ends.tolist(), "position_starts": starts, "doc_ids": ids, "doc_numbers": numbers})
    return out


def pack_documents(docs: DataFrame, ranks: bytes, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Packed sequences of all documents, one row each.

    ``ids`` is a row of the id matrix: ``length`` little-endian unsigned integers, of two
    bytes where all ids of the row fit and four otherwise, padded with ``PADDING``.  ``cu_seqlens`` are
    the cumulative lengths of its segments from 0, ``doc_ids`` their documents and
    ``position_starts`` the position id at which each begins: 0, or for a later part of a
    split document the number of its tokens before.  Sorting a document's segments by that
    gives its tokens back.

    Ids of any type come back as they are, null included.  ``doc_numbers`` tells apart documents
    that share an id or have none.  Null and empty texts have no tokens and are in no
    sequence; other columns are not read.
    """
    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("number"))
    kind = source.schema["id"].dataType
    fields = {"ids": "binary", "cu_seqlens": "array<int>", "position_starts": "array<int>", "doc_ids": f"array<{kind.simpleString()}>", "doc_numbers": "array<long>"}
    schema = pa.schema([("ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())), ("position_starts", pa.list_(pa.int32())),
                        ("doc_ids", pa.list_(to_arrow_type(kind))), ("doc_numbers", pa.list_(pa.int64()))])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, waiting, tokens = codec(ranks), [], 0
        for batch in batches:
            doc_ids, texts, numbers = (c.to_pylist() for c in batch.columns)
            for doc, number, ids in zip(doc_ids, numbers, own.encode([x or "" for x in texts])):
                waiting.append((doc, number, np.frombuffer(ids, dtype="<u4")))
                tokens += len(ids) // 4
                if tokens >= WINDOW:
                    yield pa.RecordBatch.from_pylist(_sequences(waiting, length), schema)
                    waiting, tokens = [], 0
        yield pa.RecordBatch.from_pylist(_sequences(waiting, length), schema)

    return source.mapInArrow(packed, ", ".join(map(" ".join, fields.items())))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_ranks())
