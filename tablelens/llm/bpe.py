"""Byte-level BPE encoding and decoding with a tiktoken rank file.

Texts are cut into pieces without a regular expression.  Many texts become one array of
code-point kinds, and each kind is a transition function over a few scanner states.
Function composition is associative, so doubling steps over whole arrays give the state at
every character at once; a table then tells where pieces begin.  Each distinct piece is
merged once and cached.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import itertools
import os
import struct
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Kinds of characters: letter, letter soon after a suffix's apostrophe, number, other,
#: apostrophe of a one-letter and of a two-letter suffix, space that joins the next piece,
#: other white space, end of a text.
LETTER, NEAR, NUMBER, OTHER, QUOTE1, QUOTE2, JOINED, WHITE, END = range(9)
#: Scanner states after a character: nothing open; in letters, numbers, others; after a
#: joined space; one or two letters of a suffix to come.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, SUFFIX1, SUFFIX2 = range(7)

#: Texts scanned at a time hold about so many characters; pieces kept in the cache.
SCAN_CHARS, CACHED_PIECES = 1 << 20, 250_000
#: Bytes of text or ids handled at a time, which bounds a worker's memory.
SLICE_BYTES = 4 << 20


def _transitions() -> dict[int, tuple[int, ...]]:
    """For each kind, the next state from every state."""
    after = {k: [s] * 7 for k, s in ((LETTER, IN_LETTERS), (NEAR, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (QUOTE1, SUFFIX1), (QUOTE2, SUFFIX2), (JOINED, AFTER_SPACE), (WHITE, FREE), (END, FREE))}
    after[NEAR][SUFFIX1], after[NEAR][SUFFIX2] = FREE, SUFFIX1
    for quote in (QUOTE1, QUOTE2):
        after[quote][IN_OTHERS] = after[quote][AFTER_SPACE] = IN_OTHERS
    return {k: tuple(v) for k, v in after.items()}


def _closure() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the kinds' functions: start function by kind, composition table, value of constant ones (else 255)."""
    known = list(dict.fromkeys(_transitions().values()))
    while new := {tuple(g[s] for s in f) for f, g in itertools.product(known, known)} - set(known):
        known += sorted(new)
    number = {f: i for i, f in enumerate(known)}
    table = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], dtype=np.uint8)
    first = np.array([number[f] for _, f in sorted(_transitions().items())], dtype=np.uint8)
    value = np.array([f[0] if len(set(f)) == 1 else 255 for f in known], dtype=np.uint8)
    return first, table, value


FIRST, COMPOSE, VALUE = _closure()
#: Whether a character of a kind begins a piece, by the state before it; white space is handled apart.
BEGINS = np.ones((9, 7), dtype=bool)
BEGINS[np.ix_([LETTER, NEAR], [IN_LETTERS, AFTER_SPACE, SUFFIX1, SUFFIX2])] = False
BEGINS[NUMBER, [IN_NUMBERS, AFTER_SPACE]] = False
BEGINS[np.ix_([OTHER, QUOTE1, QUOTE2], [IN_OTHERS, AFTER_SPACE])] = False


@lru_cache(maxsize=1)
def code_point_kinds() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER for every code point, by tiktoken's own Unicode tables."""
    kinds = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, sys.maxunicode + 1))))
    single_bytes = {bytes([i]): i for i in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        matching = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        members = bytes(matching.encode_ordinary(every)).decode()
        kinds[np.frombuffer(members.encode("utf-32-le"), dtype="<u4")] = kind
    return kinds


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions in ``points`` (code points) at which a piece begins; each text's end mark in ``ends`` is a piece."""
    kinds = code_point_kinds()[points]
    kinds[ends] = END
    white = (kinds == WHITE) | (kinds == END)
    before_text = np.append(~white[1:], False)  # the next character exists and is no white space
    joined = (points == 0x20) & before_text & (kinds == WHITE)
    begins_white = np.append(True, ~white[:-1]) | before_text
    begins_white[1:] |= kinds[:-1] == END
    kinds[joined] = JOINED

    quotes = np.flatnonzero((points == 0x27) & before_text)
    if quotes.size:
        one = points[quotes + 1]
        two = points[np.minimum(quotes + 2, len(points) - 1)]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE1
        pairs = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        kinds[quotes[pairs]] = QUOTE2
        near = np.concatenate([quotes + 1, np.minimum(quotes + 2, len(points) - 1)])
        kinds[near[kinds[near] == LETTER]] = NEAR

    scan, step = FIRST[kinds], 1
    while (open_ := np.flatnonzero(VALUE[scan] == 255)).size:
        scan[open_] = COMPOSE[np.where(open_ >= step, scan[open_ - step], FIRST[END]), scan[open_]]
        step *= 2
    state = np.append(np.uint8(FREE), VALUE[scan][:-1])
    begins = BEGINS[kinds, state]
    return np.flatnonzero(np.where(white & (kinds != END), begins_white, begins))


class Codec:
    """Encodes and decodes with one table of ranks; ``ranks`` is the content of a rank file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.merge = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})._core_bpe.encode_single_piece
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self.lengths = np.fromiter(map(len, self.tokens), dtype=np.uint32)
        self.cache = _Merged(self.merge)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """For each text its token ids, as little-endian unsigned 32-bit integers."""
        start = 0
        while start < len(texts):
            stop, chars = start, 0
            while stop < len(texts) and (stop == start or chars + len(texts[stop]) <= SCAN_CHARS):
                chars += len(texts[stop])
                stop += 1
            yield from self._encode("\n".join(texts[start:stop]) + "\n", list(map(len, texts[start:stop])))
            start = stop

    def _encode(self, joined: str, lengths: list[int]) -> Iterator[bytes]:
        points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        ends = np.cumsum(np.array(lengths) + 1) - 1
        starts = piece_starts(points, ends)
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)
        cuts = np.append((np.cumsum(widths) - widths)[starts], widths.sum()).tolist()
        data, ids = joined.encode(), self.cache.__getitem__
        first = 0
        for last in np.searchsorted(starts, ends).tolist():
            yield b"".join([ids(data[a:b]) for a, b in zip(cuts[first:last], cuts[first + 1 : last + 1])])
            first = last + 1

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def offsets(self, ids: bytes) -> bytes:
        """For each token the byte of the text at which it ends, as little-endian unsigned 32-bit integers."""
        return np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")], dtype="<u4").tobytes()


class _Merged(dict):
    """Token ids by piece, merged when first asked for; emptied when full."""

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self.merge(piece)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            self[piece] = found
        return found


@lru_cache(maxsize=4)
def codec(ranks: bytes) -> Codec:
    """This process's codec for a rank file's content."""
    return Codec(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; without a path, the multilingual file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in parts with at most about ``SLICE_BYTES`` in ``column``, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _replace(frame: DataFrame, column: str, new: dict[str, str], work: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``frame`` with the columns ``new`` (name: type) that ``work`` makes of ``column``, which is left out."""
    kept = [c for c in frame.columns if c != column and c not in new]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), *work(part.column(column))], names=[*kept, *new])

    schema = frame.select(*kept).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return frame.select(*kept, column).mapInArrow(mapped, schema)


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with token ids in place of the text: ``n_tokens`` and the binaries ``ids`` and ``offsets``.

    Both binaries hold little-endian unsigned 32-bit integers.  ``offsets`` are the bytes
    of the UTF-8 text at which tokens end, so a part of the ids can be decoded to its place.
    A null text is empty.  Columns of ``docs`` that bear these names are replaced.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        own = codec(ranks)
        ids = list(own.encode([x or "" for x in texts.to_pylist()]))
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(own.offsets, ids), pa.binary())]

    return _replace(docs, text, {"n_tokens": "long", "ids": "binary", "offsets": "binary"}, work)


def decode_documents(encoded: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ids stand for, in their place; null ids give null."""

    def work(rows: pa.Array) -> list[pa.Array]:
        own = codec(ranks)
        return [pa.array([None if x is None else own.decode(x) for x in rows.to_pylist()], pa.binary())]

    return _replace(encoded, ids, {"decoded": "binary"}, work)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = read_ranks()
    encoded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    digests = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_documents(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
