"""Toxic documents, found by a learned lexicon that also catches misspelled terms.

Labelled examples teach which word stems mark toxic text.  The stems form a trie; its
product with a Levenshtein automaton, determinised as it is used, recognises in one pass
over a word both a stem and a misspelling of a whole term.  Hits in quotation marks are
kept apart from abuse by their context window, and a logistic model over the hits gives
the score.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import materialize, read_table

#: Examples learned from: at most so many of either label, in hashed order of their ids.
EXAMPLES = 4000
#: Stems have so many letters, and the lexicon so many stems.
SHORTEST, LONGEST, STEMS = 3, 12, 500
#: Evidence that a stem needs: likelihood ratio (G squared) and how much likelier it is in toxic text.
EVIDENCE, ODDS = 30.0, 6.0
#: Terms of at least so many letters may be misspelled by one edit, and then have this share of their weight.
MISSPELLED, DISCOUNT = 5, 0.5
#: Characters on either side of a hit in which quotation marks are looked for.
WINDOW = 80

WORD = re.compile(r"[^\W_]+")
OPENING, CLOSING = '"“„«', '"”“»'


class Lexicon:
    """Finds terms in words: ``terms`` maps a stem to (weight, whether it is a word of its own).

    Words in ``innocent`` are no misspellings.
    """

    def __init__(self, terms: dict[str, tuple[float, bool]], innocent: list[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[float, bool]] = {}
        for term, (weight, whole) in terms.items():
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.ends[node] = (weight, whole and len(term) >= MISSPELLED)
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.stems: list[float] = []
        self.misspelled: list[float] = []
        self.start = self._number({(0, 0)})
        self.innocent = frozenset(innocent)
        self.known: dict[str, float] = {}

    def _number(self, state: set[tuple[int, int]]) -> int:
        """A number for a set of (trie node, edits), with what a word that ends there matches."""
        skipped = {(n, 1) for node, edits in state if not edits for n in self.children[node].values()}
        whole = frozenset(state | skipped)
        if whole not in self.numbers:
            self.numbers[whole] = len(self.states)
            self.states.append(whole)
            self.steps.append({})
            ends = [(self.ends[n], e) for n, e in whole if n in self.ends]
            self.stems.append(max((w for (w, _), e in ends if e == 0), default=0.0))
            self.misspelled.append(max((w for (w, may), e in ends if e == 1 and may), default=0.0))
        return self.numbers[whole]

    def _step(self, number: int, c: str) -> int:
        after = set()
        for node, edits in self.states[number]:
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if not edits:
                after.add((node, 1))
                after.update((n, 1) for n in self.children[node].values())
        self.steps[number][c] = found = self._number(after) if after else -1
        return found

    def match(self, word: str) -> float:
        """Weight of the stem that ``word`` begins with, else of the term that it misspells, else zero."""
        if word in self.known:
            return self.known[word]
        state, stem = self.start, 0.0
        for c in word:
            following = self.steps[state].get(c)
            state = self._step(state, c) if following is None else following
            if state < 0:
                break
            stem = max(stem, self.stems[state])
        found = stem
        if not stem and state >= 0 and word not in self.innocent:
            found = DISCOUNT * self.misspelled[state]
        if len(self.known) >= 300_000:
            self.known.clear()
        self.known[word] = found
        return found

    def features(self, text: str | None) -> list[float]:
        """Of a text: weight of its hits, the same per hundred words, and of quoted hits, as logarithms."""
        lower = (text or "").lower()
        words = WORD.findall(lower)
        abuse = quotation = 0.0
        if any(map(self.match, set(words))):
            for m in WORD.finditer(lower):
                if weight := self.match(m[0]):
                    if quoted(lower, *m.span()):
                        quotation += weight
                    else:
                        abuse += weight
        return [math.log1p(x) for x in (abuse, 100 * abuse / max(len(words), 20), quotation)]


def quoted(text: str, start: int, end: int) -> bool:
    """Whether the context window has an opening quotation mark before a hit and a closing one after it, on its line."""
    before = text[max(0, start - WINDOW) : start].rpartition("\n")[2]
    after = text[end : end + WINDOW].partition("\n")[0]
    straight = before.count('"') % 2 == 1 and '"' in after
    curly = max(map(before.rfind, OPENING[1:])) > max(map(before.rfind, "”»")) and any(c in after for c in CLOSING[1:])
    return straight or curly


def held_out(id: Column) -> Column:
    """Whether a document is never learned from: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def learn_terms(examples: DataFrame) -> tuple[dict[str, tuple[float, bool]], list[str]]:
    """Stems that mark toxic text, from ``text`` and ``toxic`` of the examples, and words of clean text that resemble them.

    A stem counts once for each pair of neighbouring words, so that copies of a passage
    add nothing.  The best stems by likelihood ratio come to the driver, at most
    20 * ``STEMS``, of which those that extend or shorten a better one are left out.  Of
    stems with equal evidence the longest is best, so that a term is learned whole.
    """

    @F.pandas_udf("array<struct<word:string,around:long>>")
    def contexts(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> list[dict]:
            w = ["", *WORD.findall((text or "").lower()), ""]
            return [{"word": b, "around": hash_pair(a, c)} for a, b, c in set(zip(w, w[1:], w[2:]))]

        return texts.map(of)

    seen = examples.select("toxic", F.explode(contexts("text")).alias("c")).select("toxic", "c.*").distinct()
    toxic = F.col("toxic") == 1
    words = materialize(seen.groupBy("word").agg(F.count_if(toxic).alias("a"), F.count_if(~toxic).alias("b")))
    n1, n0 = words.agg(F.sum("a"), F.sum("b")).first()
    if not n1 or not n0:
        return {}, []
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    stems = words.filter(F.length("word") >= SHORTEST).select("word", "a", "b", F.explode(lengths).alias("n"))
    whole = F.sum(F.when(F.length("word") == F.col("n"), F.col("a")).otherwise(0)).alias("whole")
    stems = stems.groupBy(F.substring("word", F.lit(1), F.col("n")).alias("stem")).agg(F.sum("a").alias("a"), F.sum("b").alias("b"), whole)
    part = lambda k, n: F.when(k > 0, k * F.log(k / n * (n1 + n0) / (F.col("a") + F.col("b")))).otherwise(0)
    scored = stems.withColumns({
        "evidence": F.round(2 * (part(F.col("a"), n1) + part(F.col("b"), n0)), 6),
        "odds": (F.col("a") + 0.5) / n1 / ((F.col("b") + 0.5) / n0),
    })
    best = scored.filter(f"evidence >= {EVIDENCE} AND odds >= {ODDS}").orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(20 * STEMS).collect()
    terms: dict[str, tuple[float, bool]] = {}
    for r in best:
        if len(terms) < STEMS and not any(r.stem.startswith(t) or t.startswith(r.stem) for t in terms):
            terms[r.stem] = (math.log(r.odds), 2 * r.whole > r.a)

    @F.pandas_udf("boolean")
    def resembles(batch: pd.Series) -> pd.Series:
        lexicon = Lexicon(terms)
        return batch.map(lambda word: 0 < lexicon.match(word) and not any(map(word.startswith, terms)))

    # words one edit from a term are few, as the lexicon is bounded
    innocent = words.filter("b > 0").filter(resembles("word")).select("word").collect()
    return terms, sorted(r.word for r in innocent)


def hash_pair(a: str, b: str) -> int:
    """A stable 63-bit hash of two words."""
    return xxhash.xxh64_intdigest(f"{a} {b}") >> 1


def fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.05) -> list[float]:
    """Intercept and coefficients of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = ridge * np.diag([1e-3] + [1.0] * features.shape[1]) * weights.sum() / 100
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - penalty @ beta
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(beta)), slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return beta.tolist()


def learn(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", examples: int = EXAMPLES) -> str:
    """A model for ``score``, as JSON, from rows of ``labels`` (id, ``toxic``) that are not held out.

    At most ``examples`` documents of either label are read, in hashed order of their ids.
    Rows without a label are ignored.  Where the examples teach no term, as without
    examples of both labels, no text can be told to be toxic and all score zero.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col(id))).select(F.col(id).alias("_id"), "toxic").distinct()
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == t).orderBy(F.xxhash64("_id"), "_id").limit(examples) for t in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    rows = materialize(docs.select(F.col(id).alias("_id"), F.col(text).alias("text")).join(chosen, "_id").select("text", "toxic"))
    terms, innocent = learn_terms(rows)
    if not terms:
        return json.dumps({"terms": {}, "innocent": [], "beta": []})
    measured = rows.select("toxic", features(F.col("text"), terms, innocent).alias("f")).toPandas()
    share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    y = measured["toxic"].to_numpy(dtype=float)
    weight = np.where(y == 1, share / max(y.sum(), 1), (1 - share) / max((1 - y).sum(), 1)) * len(y)
    return json.dumps({"terms": terms, "innocent": innocent, "beta": fit(np.stack(measured["f"].to_numpy()), y, weight)})


def features(text: Column, terms: dict[str, tuple[float, bool]], innocent: list[str]) -> Column:
    """``Lexicon.features`` of a text column."""

    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms, innocent)
        for texts in batches:
            yield texts.map(lexicon.features)

    return of(text)


def score(text: Column, model: str) -> Column:
    """Probability that a text is toxic; null and empty texts are scored as texts without a hit."""
    parts = json.loads(model)
    if not parts["terms"]:
        return F.lit(0.0)
    first, *rest = map(float, parts["beta"])
    found = features(text, {k: tuple(v) for k, v in parts["terms"].items()}, parts["innocent"])
    logit = F.aggregate(F.zip_with(found, F.array(*map(F.lit, rest)), lambda x, b: x * b), F.lit(first), lambda a, x: a + x)
    return 1 / (1 + F.exp(-logit))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
