"""Periodic runs in texts: stretches of words that repeat with a fixed period.

The words of a batch of texts are compressed into a run-length grammar: blocks of one
repeated symbol and then pairs of neighbouring symbols become symbols of the next level.
What is cut where depends only on the symbols beside the cut, so equal stretches are cut
alike, and the grammar tells within a few steps a level how far two places agree.

A run with period q covers two neighbouring multiples of q.  Those pairs form a harmonic
grid of about n log n places in a text of n words; wherever both words of a pair are equal,
the grammar extends the match in both directions to the exact ends of the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run, in words; a run also covers its period twice.
SHORTEST = 12
#: Words that share a grammar (a longer text has one of its own), and grid pairs extended at a time.
WORDS, PAIRS = 1 << 19, 1 << 19
#: Words whose grid pairs are laid out at a time.
SPAN = 1 << 14

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Level(NamedTuple):
    """A level of the grammar, with the cuts that make the next one."""

    symbols: np.ndarray
    #: For each symbol its parent on the next level; for each parent its first and last symbol.
    parent: np.ndarray
    first: np.ndarray
    last: np.ndarray
    #: Whether parents are blocks of one repeated symbol instead of pairs.
    blocks: bool

    def left(self, x: np.ndarray, step: int) -> np.ndarray:
        """How many symbols of its parent lie from x on, in the direction of ``step``."""
        up = self.parent[x]
        return (self.last[up] - x if step > 0 else x - self.first[up]) + 1

    def beyond(self, x: np.ndarray, y: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The places after two equal symbols; within blocks, after all that are equal for certain."""
        by = step * np.minimum(self.left(x, step), self.left(y, step)) if self.blocks else step
        return x + by, y + by


class Grammar:
    """Recompression of a sequence of symbols, level by level, as far as questions need it.

    The sequence must begin and end with symbols that occur once.
    """

    def __init__(self, symbols: np.ndarray):
        self.top = symbols
        self.levels: list[Level] = []
        self.random = np.random.default_rng(len(symbols))

    def level(self, number: int) -> Level:
        while len(self.levels) <= number:
            self._compress()
        return self.levels[number]

    def _compress(self) -> None:
        s, blocks = self.top, len(self.levels) % 2 == 0
        if blocks:
            joined = s[1:] == s[:-1]
        else:
            # each symbol opens or closes pairs, by chance; an opening one before a closing one is a pair
            opens = self.random.integers(0, 2, int(s.max()) + 1).astype(bool)[s]
            joined = opens[:-1] & ~opens[1:]
        starts = np.append(True, ~joined)
        first = np.flatnonzero(starts)
        last = np.append(first[1:], len(s)) - 1
        rest = last - first if blocks else np.where(last > first, s[last] + 1, 0)
        names = s[first].astype(np.int64) * (int(rest.max()) + 1) + rest
        self.levels.append(Level(s, np.cumsum(starts) - 1, first, last, blocks))
        self.top = pd.factorize(names)[0]

    def agreement(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols from each a on equal those from b on, going right (``step`` 1) or left (-1).

        Pairs climb while they agree, skipping whole parents, and go down again to the first
        symbol that differs.  a and b must differ.
        """
        at = np.stack([a, b])
        height = np.zeros(len(a), dtype=np.int64)
        live, x, y, number = np.arange(len(a)), a, b, 0
        while live.size:
            level, lifted = self.level(number), []
            while live.size:
                same = level.symbols[x] == level.symbols[y]
                ended = live[~same]
                at[:, ended], height[ended] = (x[~same], y[~same]), number
                live, x, y = live[same], x[same], y[same]
                up, over = level.parent[x], level.parent[y]
                edge = level.first if step > 0 else level.last
                whole = (edge[up] == x) & (edge[over] == y)
                lifted.append((live[whole], up[whole], over[whole]))
                live = live[~whole]
                x, y = level.beyond(x[~whole], y[~whole], step)
            live, x, y = map(np.concatenate, zip(*lifted))
            number += 1
        for number in reversed(range(number - 1)):
            level, live = self.levels[number], np.flatnonzero(height > number)
            x, y = (level.first if step > 0 else level.last)[at[:, live]]
            while live.size:
                same = level.symbols[x] == level.symbols[y]
                at[:, live[~same]] = x[~same], y[~same]
                live = live[same]
                x, y = level.beyond(x[same], y[same], step)
        return (at[0] - a) * step


@lru_cache(maxsize=8)
def grid(start: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring multiples i < j of every distance j - i, for ``SPAN`` values of j from ``start`` on, in order of j."""
    distance = np.arange(1, start + SPAN)
    least = np.maximum(-(-start // distance), 1)
    number = (start + SPAN - 1) // distance - least + 1
    q = np.repeat(distance, number)
    j = q * (np.arange(len(q)) + np.repeat(least - np.cumsum(number) + number, number))
    order = np.argsort(j, kind="stable")
    return (j - q)[order].astype(np.int32), j[order].astype(np.int32)


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """All runs of texts given as arrays of word numbers: rows of text, start, length and period, in this order.

    A run is a stretch with smallest period q, at least ``SHORTEST`` and 2 q words long,
    that can't be extended with that period.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = np.append(1, ends[:-1] + 1)
    fences = 1 + max((int(t.max()) for t in texts if len(t)), default=0) + np.arange(len(texts) + 1)
    grammar = Grammar(np.concatenate([fences[:1], *chain.from_iterable((t, fences[i : i + 1]) for i, t in enumerate(texts, 1))]))
    found, waiting, count = [np.zeros((0, 3), dtype=np.int64)], [], 0

    def extend() -> None:
        i, j = np.concatenate(waiting, axis=1)
        begin, end = i - grammar.agreement(i, j, -1) + 1, j + grammar.agreement(i, j, 1)
        runs = np.stack([begin, end - begin, j - i], axis=1)
        found.append(smallest_periods(runs[runs[:, 1] >= np.maximum(SHORTEST, 2 * runs[:, 2])]))
        waiting.clear()

    for words, at in zip(texts, starts):
        if len(words) < SHORTEST:
            continue
        for start in range(0, len(words), SPAN):
            i, j = grid(start)
            within = np.searchsorted(j, np.int32(len(words)))
            i, j = i[:within], j[:within]
            equal = np.flatnonzero(words[i] == words[j])
            for part in range(0, len(equal), PAIRS):
                pairs = equal[part : part + PAIRS]
                waiting.append(np.stack([i[pairs], j[pairs]]).astype(np.int64) + at)
                count += len(pairs)
                if count >= PAIRS:
                    extend()
                    count = 0
    if waiting:
        extend()
    runs = smallest_periods(np.concatenate(found))
    text = np.searchsorted(ends, runs[:, 0], side="right")
    runs = np.column_stack([text, runs[:, 0] - starts[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs (start, length, period) over the same stretch, the one with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def collapse(texts: list[str | None]) -> pa.Array:
    """For each text its ``runs`` and the text ``collapsed``, as structs."""
    split = [(t or "").encode().split() for t in texts]
    sizes = [len(w) for w in split]
    numbers = pd.factorize(np.array([*chain.from_iterable(split), None], dtype=object)[:-1])[0]
    ends = np.cumsum(sizes)
    runs = find_runs(np.split(numbers, ends[:-1]))
    text, start, length, period = runs.T
    # a run's words after its first period are repeats
    offset = (ends - sizes)[text] + start
    repeats = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(repeats, offset + period, 1)
    np.add.at(repeats, offset + length, -1)
    kept = np.split(np.cumsum(repeats)[:-1] == 0, ends[:-1])
    short = [b" ".join(compress(w, k)).decode() for w, k in zip(split, kept)]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([start, length, period], names=["start", "length", "period"]))
    return pa.StructArray.from_arrays([listed.cast(RUNS), pa.array(short, pa.string())], names=["runs", "collapsed"])


def slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts with about ``WORDS`` words together, judged by their length."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t or "") // 5 + 1
        if size >= WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the periodic ``runs`` of each text and the text without their repeats, ``collapsed``.

    Words are what ASCII white space separates.  ``runs`` lists start (a word's number, from
    0), length and period in words, by start and period.  ``collapsed`` joins by one space
    the words that no run contains after its first period.  Null and blank texts have no runs and
    collapse to an empty text.  Rows are treated one by one, so copies, null ids and other
    columns don't matter; columns that bear the two new names are replaced.  A text is
    handled whole by one task, in memory proportional to its length.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [collapse(part) for part in slices(texts.to_pylist())]
            yield pa.concat_arrays(parts) if parts else collapse([])

    found = of(F.col(text))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, found.alias("_found")).select(*kept, "_found.runs", "_found.collapsed")


def run_summary(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, how many runs it has, the longest one, and digests of the results.

    Of equally long runs the first counts, then the one with the smaller period; without a
    run ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 lengths by period) are
    null.  ``runs_sha256`` covers a line ``start,length,period`` for each run, and
    ``collapsed_sha256`` the text without repeats, so that two corpora can be compared run
    by run without their texts.
    """
    found = collapse_runs(docs.select(F.col(id).alias("id"), F.col(text).alias("text")))
    order = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = found.withColumn("longest", order)
    return longest.select(
        F.col("id").alias(id),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
