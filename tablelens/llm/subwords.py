"""Quality of texts, by a classifier over learned vectors of words and their parts.

Each word and each character n-gram in it is hashed to a learned vector; a text is the
average of its vectors, and a softmax over a linear layer gives the probability of each
label.  Parts let words never seen before count, and a word that repeats the one before
it also counts as a repeat, whatever the word.  The vectors are learned by stochastic
gradient descent from a bounded number of labelled texts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import read_table

#: Examples learned from: at most so many of either label, in hashed order of their ids.
EXAMPLES = 3000
#: Vectors (the first belongs to repeats) and their length; longest character n-gram (the shortest has 3).
BUCKETS, SIZE, LONGEST = 1 << 17, 12, 4
#: Texts looked at in training, over and over, and the size of the first step, which falls to zero.
STEPS, RATE = 20_000, 2.0
#: Odd factor of the polynomial hash, its inverse modulo 2 ** 64, and the factor that spreads hashes over places.
FACTOR, SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD1B54A32D192ED03)
INVERSE = pow(FACTOR, -1, 1 << 64)


def places(text: str | None) -> np.ndarray:
    """Hashed places of a text's words and their character n-grams, and place 0 for each word that repeats the last one.

    N-grams may begin or end with the white space around a word, which marks its ends, but hold none inside.
    """
    c = np.frombuffer(f" {text or ''} ".encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    word = (c != 32) & ((c < 9) | (c > 13))
    c[~word] = 32
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    power, inverse = (np.cumprod(np.full(len(c), x, dtype=np.uint64)) for x in (FACTOR, INVERSE))
    sums = np.cumsum(c * power)
    words = (sums[ends - 1] - sums[starts - 1]) * inverse[starts]
    hashes, gram, inside = [words], c[:-1] * power[0] + c[1:], np.ones(len(c) - 1, dtype=bool)
    for n in range(3, LONGEST + 1):
        gram = gram[:-1] * power[0] + c[n - 1 :]
        inside = inside[:-1] & word[n - 2 : -1]
        hashes.append(gram[inside])
    spread = (np.concatenate(hashes) * SPREAD >> np.uint64(32)) % np.uint64(BUCKETS - 1)
    repeats = np.zeros(np.count_nonzero(words[1:] == words[:-1]), dtype=np.int64)
    return np.concatenate([repeats, 1 + spread.astype(np.int64)])


class Model(NamedTuple):
    """How far each place speaks for label 1 (its vector times the difference of the softmax's two rows), and the bias."""

    votes: np.ndarray
    bias: float

    def __call__(self, text: str | None) -> float:
        """Probability of label 1."""
        found = places(text)
        logit = self.bias + (self.votes[found].mean(dtype=np.float64) if len(found) else 0.0)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, logit))))


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The places that a text uses, and the share of each among all that it uses."""
    found, counts = np.unique(places(text), return_counts=True)
    return found.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def held_out(id: Column) -> Column:
    """Whether a document is never learned from: a quarter of all, by the checksum of its id, and those without one."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weights: np.ndarray, seed: int = 3) -> Model:
    """Learn vectors and softmax from ``shares`` of texts and their labels, one text at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((SIZE, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(-(-STEPS // len(examples)))])[:STEPS]
    for step, i in enumerate(order):
        (places, share), rate = examples[i], RATE * weights[i] * (1 - step / STEPS)
        average = share @ vectors[places]
        out = average @ layer + bias
        p = np.exp(out - out.max())
        slope = p / p.sum()
        slope[labels[i]] -= 1
        back = layer @ slope
        layer -= rate * np.outer(average, slope)
        bias -= 0.1 * rate * slope
        vectors[places] -= rate * np.outer(share, back)
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def learn(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", examples: int = EXAMPLES) -> Model:
    """A model from rows of ``labels`` (id and a label 0 or 1) that are not held out.

    At most ``examples`` documents of either label are used, in hashed order of their ids,
    and weighed so that both labels count as often as they occur.  Rows without a label
    are ignored.  Without examples of both labels every text gets the share of label 1 among
    the labels, or one half if there are none.
    """
    known = labels.filter(F.col(label).isin(0, 1) & ~held_out(F.col(id))).select(F.col(id).alias("_id"), F.col(label).cast("int").alias("label")).distinct()
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    chosen = [known.filter(F.col("label") == t).orderBy(F.xxhash64("_id"), "_id").limit(examples) for t in (0, 1)]

    @F.pandas_udf("struct<places: array<int>, shares: array<float>>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shares(t) for t in texts], columns=["places", "shares"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        # sorted, as the order of the examples matters to the descent
        rows = rows.sort_values(["_id", "hash", "label"])
        y = rows["label"].to_numpy()
        if len(set(y)) < 2:
            return pd.DataFrame(columns=["votes", "bias"])
        weights = np.where(y == 1, share / (y == 1).mean(), (1 - share) / (y == 0).mean())
        model = train(list(zip(rows["places"], rows["shares"])), y, weights)
        return pd.DataFrame([(model.votes.tobytes(), model.bias)], columns=["votes", "bias"])

    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "_id")
    rows = rows.select("_id", F.xxhash64("text").alias("hash"), "label", measured("text").alias("m")).select("_id", "hash", "label", "m.*")
    # the examples are few enough for one task, and only the model comes to the driver
    model = rows.groupBy().applyInPandas(fit, "votes binary, bias double").first()
    if model is None:
        return Model(np.zeros(BUCKETS, dtype=np.float32), math.log(share / (1 - share)))
    return Model(np.frombuffer(model.votes, dtype=np.float32), model.bias)


def score(text: Column, model: Model) -> Column:
    """Probability of label 1; null, empty and blank texts get what the bias alone says."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model(t) for t in texts], dtype="float64")

    return of(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
