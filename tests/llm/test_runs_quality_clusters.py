"""Periodic runs, learned quality and centroid clusters against brute force and on odd rows."""

import hashlib
import os
import random

import numpy as np
import pytest

from tablelens.llm import centroids, runs, subwords

#: Rows made up for the tests: null, blank and repeated texts, a null id, clashing column names.
ROWS = [(1, "a b " * 10, 5, 0), (1, "a b " * 10, 5, 0), (2, None, None, 0), (3, "", 1, 0), (4, " \n\t", 1, 0), (None, "x y x", 1, 0), (5, "é " * 40_000, 2, 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, runs int, id int")


def every_run(w):
    """Start, length and period of all runs, by trying every period."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_match_brute_force(monkeypatch):
    monkeypatch.setattr(runs, "SPAN", 64)
    monkeypatch.setattr(runs, "PAIRS", 100)
    runs.grid.cache_clear()
    rng = random.Random(8)
    for _ in range(60):
        texts = []
        for _ in range(rng.randint(1, 9)):
            w = rng.choices(range(rng.choice([1, 2, 3, 9])), k=rng.choice([0, 1, 12, 40, 150]))
            if w and rng.random() < 0.5:
                a, p = rng.randrange(len(w)), rng.randint(1, len(w) // 3 + 1)
                w = [x if i < a else w[a + (i - a) % p] for i, x in enumerate(w)]
            texts.append(np.array(w, dtype=np.int64))
        found = runs.find_runs(texts).tolist()
        assert [[r[1:] for r in found if r[0] == i] for i in range(len(texts))] == [list(map(list, every_run(t.tolist()))) for t in texts]
    runs.grid.cache_clear()


def test_runs_of_odd_rows(docs):
    found = runs.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "id", "runs", "collapsed"]
    rows = {r.doc_id: (list(map(tuple, r.runs)), r.collapsed) for r in found.collect()}
    assert rows == {1: ([(0, 20, 2)], "a b"), 2: ([], ""), 3: ([], ""), 4: ([], ""), None: ([], "x y x"), 5: ([(0, 40_000, 1)], "é")}
    one = {r.doc_id: r for r in runs.run_summary(docs).collect()}
    assert (one[1].n_runs, one[1].start, one[1].length, one[1].period, one[1].exponent_milli) == (1, 0, 20, 2, 10_000)
    assert one[1].runs_sha256 == hashlib.sha256(b"0,20,2\n").hexdigest() and one[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert one[3].start is None and runs.run_summary(docs.limit(0)).count() == 0


def test_word_parts_are_those_of_the_text():
    one, two = subwords.places("Abc de"), subwords.places("  Abc\n\tde ")
    # two words; " Ab", "Abc", "bc ", " de", "de "; " Abc", "Abc ", " de "
    assert sorted(one) == sorted(two) and len(one) == 10 == len(set(one))
    assert set(subwords.places("de")) < set(one) and not len(subwords.places(None)) and not len(subwords.places(" \n"))
    assert np.count_nonzero(subwords.places("no no no yes") == 0) == 2


def test_quality_on_held_out_rows(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    rows = subwords.quality_scores(spark, sf01).filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_rows_and_without_examples(spark, docs):
    for labelled, share in (([], 0.5), ([(1, 1), (1, 1), (3, None), (5, 1)], None)):
        model = subwords.learn(docs, spark.createDataFrame(labelled, "doc_id long, quality int"))
        scores = {r.s for r in docs.select(subwords.score(docs.text, model).alias("s")).collect()}
        assert len(scores) == 1 and (share is None or scores == {share}) and 0 < min(scores) < 1


def clustered(rows, k, rounds, size):
    """Clusters and distances by comparing every vector with every centroid in each round."""
    usable = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and abs(x) < 32_768 for x in v)]
    vectors = np.array([v for _, v in usable])
    first = sorted(range(len(usable)), key=lambda j: (usable[j][0] is None, hashlib.sha256(f"3:{usable[j][0]}".encode()).hexdigest(), usable[j][1]))[:k]
    c = vectors[first]
    for _ in range(rounds + 1):
        squared = ((vectors[:, None] - c) ** 2).sum(axis=2)
        near, last = squared.argmin(axis=1), c
        c = np.array([vectors[near == j].sum(axis=0) // np.count_nonzero(near == j) if (near == j).any() else c[j] for j in range(len(c))])
    digest = [hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest() for x in last]
    least = squared.min(axis=1)
    return sorted((str(i), int(a), int(d), int(least[near == a].sum()), int(least.sum()), digest[a]) for (i, _), a, d in zip(usable, near, least))


def test_clusters_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(9)
    # coarse steps make many equally near centroids
    rows = [(i, (rng.integers(-3, 4, 4) / 8).tolist()) for i in range(700)]
    rows += [(None, [0.5] * 4), (3, [0.25] * 4), (3, [0.25] * 4), (901, None), (902, []), (903, [None] * 4), (904, [float("nan")] * 4), (905, [1e300] * 4), (906, [1.0] * 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    for k, rounds in ((8, 10), (1, 2), (3, 0)):
        found = centroids.cluster_vectors(df, clusters=k, rounds=rounds, size=4).collect()
        assert sorted((str(r[0]), *r[1:]) for r in found) == clustered(rows, k, rounds, 4)
    few = df.filter("vec_id < 3 OR vec_id > 900")
    assert sorted(r.cluster for r in centroids.cluster_vectors(few, size=4).collect()) == [0, 1, 2]
    assert centroids.cluster_vectors(df.limit(0), size=4).count() == 0


def test_heaps_look_again_only_at_few_vectors():
    rng = np.random.default_rng(10)
    start = rng.integers(-900, 900, (6, 8))
    vectors = np.repeat(start, 300, axis=0) + rng.integers(-60, 60, (1800, 8))
    heaps = centroids.Heaps.assign(vectors, start)
    again = heaps.update(vectors, start + 3, np.full(6, 2 * np.sqrt(8 * 9) + 1e-3))
    assert len(again) < 90 and (heaps.cluster == centroids.squared_distances(vectors, start + 3).argmin(axis=1)).all()
