"""Text preparation operators against brute force, exact round trips and odd rows."""

import base64
import os
import random
import textwrap
from collections import Counter
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablelens.llm import bpe, chat, lattice, licenses, linking, mixing, packing, quality, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, source string, shard int, count int, node long"
#: Rows made up for the tests: null, blank and repeated texts, a null id, clashing column names.
ROWS = [
    (1, "the cat sat on the mat and the cat sat on the rug", "b", 0, 0, 0),
    (2, "The cat sat on the mat and the cat sat on the rug", "a", 0, 0, 0),
    (3, None, None, None, None, None), (4, "", "a", 0, 0, 0), (5, " \n\t ", "a", 0, 0, 0),
    (6, "one\n\none\ntwo", None, 0, 0, 0), (6, "one\n\none\ntwo", None, 0, 0, 0),
    (None, "no id here", "b", 0, 0, 0), (7, "word " * 30_000, "c", 0, 0, 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_words_match_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc" if i % 2 else "abcdefgh", k=rng.randint(0, 40))) for i in range(200)]

    def brute(w):
        windows = Counter(zip(w, w[1:], w[2:]))
        return len({i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)})

    rows = quality.measure(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.measures.n_repeat_words for r in rows] == [brute(r.text.split()) for r in rows]


def test_quality_ledger_of_odd_rows(docs, empty):
    rows = {r.doc_id: r for r in quality.ledger(docs).collect()}
    assert tuple(rows[3].measures) == tuple(rows[4].measures) == tuple(rows[5].measures) == (0,) * 6
    assert (rows[6].measures.n_lines, rows[6].measures.n_dup_lines) == (3, 1)
    assert rows[7].measures.n_repeat_words == 30_000 and rows[7].failures == quality.rule_mask(("repeated_words",))
    found = {r.rule: (r.n_failed, r.n_rejected_alone) for r in quality.ablation(quality.ledger(docs), "base").collect()}
    assert found == {"few_words": (8, 6), "repeated_words": (3, 1)}
    assert quality.ledger(empty).count() == 0


def test_covering_masks_leave_every_close_pair_a_table():
    masks = simhash.covering_masks(2, 16)
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a, b in product(range(16), repeat=2))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    base = [rng.choices("abcdefghijklmnop", k=120) for _ in range(6)]
    texts = []
    for i in range(120):
        w = list(base[i % 6])
        w[rng.randrange(120)] = rng.choice("xyz")
        texts.append(" ".join(w))
    prints = [simhash.fingerprint(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in range(len(texts)):
        parent = [min(parent[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(parent))


def test_near_duplicates_of_odd_rows(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(ROWS) and groups[2] == 1 and groups[4] == groups[5] == 3
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 6, 7, None])
    assert simhash.near_duplicates(empty).count() == 0 == simhash.drop_near_duplicates(empty).count()


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    # different texts under one id or none, made up for the test
    texts = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=60)) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (4, texts[4]), (None, texts[4])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter({(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (4, texts[4])})


def test_split_groups_still_connect_everything(spark):
    rows = spark.range(300).select(F.lit(1).alias("k"), F.col("id").alias("f"))
    groups = [set(r.members) for r in linking.bounded_groups(rows, ["k"], "f", 40).collect()]
    assert max(map(len, groups)) < 150
    assert all(any({a, b} <= g for g in groups) for a, b in product(range(0, 300, 7), repeat=2))
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in linking.components(chain).collect()} == {(i, 0) for i in range(60)}


def test_mix_targets_and_draws(spark, empty):
    for sizes, weights, want in (([100, 100, 10], [3, 1, 2], [200.0, 95.0, 20.0]), ([0, 10], [1, 1], [0.0, 15.0]), ([4, 4], [0.5, 9], [4.0, 8.0])):
        sources = spark.createDataFrame(list(zip(sizes, map(float, weights))), "words long, weight double")
        assert [r.target for r in mixing.targets(sources).collect()] == want
    counts = np.array([50, 7, 0, 300])
    quotas = mixing.split_quotas(counts, 8, 1)
    assert (quotas.sum(axis=0) == counts).all() and np.ptp(quotas.sum(axis=1)) <= 1
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "b", "b", None])) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.draw(df).toPandas()
    drawn["taken"] = drawn["size"] * drawn["shards"].map(len)
    by_source = drawn.groupby("source_size").agg({"target": "first", "taken": "sum"})
    assert (abs(by_source.taken - by_source.target) <= 60).all() and drawn["shards"].map(len).max() <= 2
    again = mixing.draw(df.repartition(5)).toPandas().sort_values("doc_id")
    assert again["shards"].map(list).tolist() == drawn.sort_values("doc_id")["shards"].map(list).tolist()
    assert mixing.mix(df).count() == drawn["shards"].map(len).sum() and mixing.mix(empty).count() == 0


def test_mix_of_very_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUPS", 50)
    df = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.col("id").cast("string").alias("source"))
    rows = mixing.draw(df, shards=8).withColumn("times", F.size("shards")).collect()
    # of three weights the largest takes its source twice, the others share the rest
    names = sorted(str(i) for i in range(6000))
    want = {int(n): (6.0, 2.5, 5.0)[i % 3] for i, n in enumerate(names)}
    assert len(rows) == 6000 and all(abs(r.target - want[r.doc_id]) < 1e-6 and r.times == int(r.target // 3) for r in rows)
    shards = Counter(s for r in rows for s in r.shards)
    assert len(shards) == 8 and max(shards.values()) < 1.2 * min(shards.values())


def test_mix_reaches_its_targets_beside_very_long_texts(spark):
    # each source has 1,500 short texts and one of 18,000 words, made up for the test
    size = F.when(F.col("id") < 6, 18_000).otherwise(1 + F.col("id") * 7 % 59).cast("int")
    df = spark.range(9_006).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), size).alias("text"), (F.col("id") % 6).cast("string").alias("source"))
    for share in (0.4, 1.3):
        drawn = mixing.draw(df, weights=(1.0,), share=share).withColumn("times", F.size("shards"))
        rows = drawn.join(df, "doc_id").groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("times")).alias("taken"), F.max("times").alias("most")).collect()
        assert len(rows) == 6 and all(0 <= r.target - r.taken < 1 and r.most <= 2 for r in rows)


def test_mix_of_odd_rows(docs):
    assert mixing.draw(docs).count() == len(ROWS) and mixing.mix(docs).columns == docs.columns


def test_encoding_matches_tiktoken_and_decodes(docs, empty):
    raw = bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    exact = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng, own = random.Random(5), bpe.codec(raw)
    texts = ["".join(rng.choices("''strevlmda  \n\t1²!é中🙂　́ \r\x1c", k=rng.randint(0, 14))) for _ in range(5000)]
    ids = list(own.encode(texts))
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [exact.encode_ordinary(t) for t in texts]
    encoded = bpe.encode_documents(docs, raw)
    rows = bpe.decode_documents(encoded, raw).select("doc_id", "decoded").collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in rows) == Counter((r[0], r[1] or "") for r in ROWS)
    assert bpe.encode_documents(empty, raw).count() == 0


def test_packing_is_lossless(docs, empty):
    raw = bpe.read_ranks()

    def unpacked(df):
        parts = {}
        for r in packing.pack_documents(df, raw, length=64).collect():
            ids = np.frombuffer(r.ids, "<u2")
            for start, *doc, a, b in zip(r.position_starts, r.doc_ids, r.doc_numbers, r.cu_seqlens, r.cu_seqlens[1:]):
                parts.setdefault(tuple(doc), []).append((start, ids[a:b].astype("<u4").tobytes()))
        return Counter((d, bpe.codec(raw).decode(b"".join(x for _, x in sorted(p))).decode()) for (d, _), p in parts.items())

    assert unpacked(docs) == Counter((r[0], r[1]) for r in ROWS if r[1])
    # ids beyond what a double holds beside a null one, and text ids
    wide = docs.withColumn("doc_id", F.col("doc_id") + (1 << 60))
    assert unpacked(wide) == Counter((r[0] and r[0] + (1 << 60), r[1]) for r in ROWS if r[1])
    named = docs.withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    assert unpacked(named) == Counter((r[0] and f"d{r[0]}", r[1]) for r in ROWS if r[1])
    assert packing.pack_documents(empty, raw).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    vectors = [(centres[i % 20] + rng.normal(size=16) * 0.12).tolist() for i in range(160)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0]]
    usable = [i for i, v in enumerate(vectors) if v and len(v) == 16 and all(x is not None and x == x for x in v) and any(v)]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    root = np.arange(len(usable))
    for _ in usable:
        root = np.array([root[n].min() for n in near])
    want = {i: (0, i, True) for i in range(len(vectors))}
    want |= {i: (int(near[k].sum()) - 1, usable[root[k]], bool(root[k] == k)) for k, i in enumerate(usable)}
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert {r[0]: tuple(r[1:]) for r in lattice.near_vectors(df).collect()} == want
    assert lattice.near_vectors(df.limit(0)).count() == 0


def test_vectors_without_an_id_and_under_one_id(spark):
    rows = [(None, [1.0, 0.0]), (7, [1.0, 0.01]), (7, [0.0, 1.0]), (9, [0.01, 1.0]), (3, [-1.0, 0.0]), (None, [-1.0, 0.0]), (None, [1.0, -1.0])]
    found = lattice.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = [(None, 1, 7, True), (7, 1, 7, True), (7, 1, 7, True), (9, 1, 7, False), (3, 1, 3, True), (None, 1, 3, True), (None, 0, None, True)]
    assert Counter(map(tuple, found)) == Counter(want)


def test_columns_keep_their_names_and_values(docs):
    # names that the operators use themselves
    named = docs.withColumns({c: F.lit(c) for c in ("_text", "_place", "_slot", "measures", "failures", "hash", "row", "id")})
    kept = simhash.drop_near_duplicates(named)
    assert kept.columns == named.columns and {r["_place"] + r["row"] for r in kept.collect()} == {"_placerow"}
    placed = sharding.place(named, "doc_id")
    assert placed.columns == [c for c in named.columns if c != "shard"] + ["shard"] and placed.filter("_slot = '_slot'").count() == len(ROWS)


def test_licences_by_sentence_rules(docs, empty, spark):
    texts = [
        "Intro\nReleased under the MIT License.\nMore", "This program is free software: you can redistribute it and/or modify it\nunder the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.", "a licence to print money",
    ]
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [["MIT"], ["GPL-3.0-or-later"], ["Apache-2.0", "CC-BY-NC-4.0"], []]
    assert licenses.scan(docs).filter("size(licenses) > 0").count() == 0 and licenses.scan(empty).count() == 0


def test_licence_headers_with_unpunctuated_and_wrapped_lines(spark):
    # headers put together for the test, with a made-up holder
    holder = "Copyright (c) 2020 Jane Doe\n"
    mit = "\n".join(textwrap.wrap(licenses.SENTENCES["mit-grant"] + ":", 70)) + "\n\n" + "\n".join(textwrap.wrap(licenses.SENTENCES["mit-keep"] + ".", 70))
    gpl = "# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.\n"
    gpl2, gpl3 = gpl.format(";", ";", 2), gpl.format(":", ",", 3)
    bsd = licenses.SENTENCES["bsd-grant"] + ":\n"
    texts = {
        holder + mit: ["MIT"], "The MIT License (MIT)\n\n" + holder + "\n" + mit: ["MIT"], holder + gpl3: ["GPL-3.0-or-later"],
        holder + gpl3 + "\nLicensed under CC BY 4.0\nand more": ["GPL-3.0-or-later", "CC-BY-4.0"], gpl2 + gpl3: ["GPL-2.0-or-later", "GPL-3.0-or-later"],
        holder + bsd + "1. Keep this.\n2. " + licenses.SENTENCES["bsd-endorse"].replace("...", "the copyright holder") + ".": ["BSD-3-Clause"], holder + bsd: ["BSD-2-Clause"],
        "This is not the MIT License": [],
    }
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == list(texts.values())
    assert rows[1].license_sentences == ["mit-title-3", "mit-grant", "mit-keep"]


def test_every_licence_rule_finds_its_licence_however_its_lines_break(spark):
    known = {name for name, _ in licenses.RULES}
    assert {"LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "MPL-2.0", "ISC", "EPL-2.0", "Unlicense"} <= known
    plain = [". ".join(licenses.SENTENCES[s].replace("...", "the copyright holder") for s in names) + "." for _, names in licenses.RULES]
    texts = [*plain, *("# Some title\n# " + t.replace(" ", "\n# ") for t in plain)]
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [[name] for name, _ in licenses.RULES] * 2


def test_packing_takes_the_tightest_room():
    rng = random.Random(11)
    for _ in range(200):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 30))]
        rooms, want = [], []
        for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
            fitting = [r for r in rooms if r >= lengths[i]]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 20) - lengths[i])
        packed = packing.pack(lengths, 20)
        assert sorted(20 - sum(lengths[i] for i in p) for p in packed) == sorted(rooms)
        assert sorted(i for p in packed for i in p) == list(range(len(lengths)))


def test_licences_that_name_an_organisation_and_full_texts(spark):
    # headers put together for the test; the organisation is made up
    bsd = licenses.SENTENCES["bsd-grant"] + ":\n1. Keep this.\n3. " + licenses.SENTENCES["bsd-endorse"].replace("...", "{}") + "."
    texts = {
        bsd.format("Example Inc."): ["BSD-3-Clause"], bsd.format("the University of\n   Nowhere, Somewhere"): ["BSD-3-Clause"],
        "Licensed to the Apache Software Foundation (ASF) under one or more\ncontributor license agreements.  The ASF licenses this file to You under the Apache License, Version 2.0\n"
        "(the \"License\"); you may not use this file except in compliance with\nthe License.": ["Apache-2.0"],
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n": ["Apache-2.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": ["GPL-3.0-only"],
        "Neither the name of the game nor the licence matters.": [],
    }
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == list(texts.values())


def test_shards_are_even_and_stable(docs, empty):
    many, fewer = (sharding.lookup_table([str(i) for i in range(n)]) for n in (64, 63))
    assert np.ptp(list(Counter(many).values())) <= 1
    assert sum(a != b for a, b in zip(many, fewer)) < 0.05 * len(many)
    placed = sharding.place(docs, "doc_id").collect()
    assert len(placed) == len(ROWS) and len({r.shard for r in placed if r.doc_id == 6}) == 1
    assert sharding.place(empty, "doc_id").count() == 0


def test_chat_repair_is_cheapest_and_parts_join(spark):
    # roles and turns made up for the test
    for roles in product(range(4), repeat=4):
        least = min(
            (sum(chat.MOVES[a, b][0] + (0 if b == r else chat.RELABEL if r else chat.NAME) for a, b, r in zip((0, *way), way, roles)))
            for way in product((1, 2, 3), repeat=4) if all((a, b) in chat.MOVES for a, b in zip((0, *way), way))
        )
        assert min(chat.costs(roles)[:4]) == least
    rng = random.Random(7)
    turns = [(c, t, rng.choice(["user", "assistant", "system", "Human", None]), f"<|x|> {t}") for c in (1, None) for t in range(1100)]
    df = spark.createDataFrame([*turns, turns[0]], "conv_id long, turn long, role string, text string")
    rows = chat.repair(df).orderBy("conv_id", "part").collect()
    whole = "".join(r.text for r in rows if r.conv_id == 1)
    assert len(rows) == 6 and whole.endswith("\n<|end|>\n") and whole.count("< |x|> ") == 1100
    order = [line[2:-2] for line in whole.split("\n") if line.startswith("<|") and line != "<|end|>"]
    assert all(a != b for a, b in zip(order, order[1:])) and "system" not in order[1:]
    assert chat.repair(df.limit(0)).count() == 0


def test_chat_parts_stay_small_when_turn_numbers_tie(spark):
    # turns made up for the test: no id, and a conversation whose turns have two numbers or none
    turns = [(None, i % 8, "user" if i % 2 else "assistant", f"a{i}") for i in range(20_000)]
    turns += [(1, None if i % 3 == 0 else i % 3, "user", f"b{i}") for i in range(6_000)]
    turns += [(2, i // 2, "user", f"c{i}") for i in range(2_000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.repair(df).orderBy("conv_id", "part").collect()
    assert max(len(r.roles) for r in rows) <= 3 * chat.SPAN and len(rows) < 1200
    for conv in (None, 1, 2):
        parts = [r for r in rows if r.conv_id == conv]
        assert [r.part for r in parts] == list(range(len(parts)))
        texts = [x for r in parts for x in r.text.split("\n") if x[:1] in ("a", "b", "c")]
        number = {x: (t is None, t or 0) for c, t, _, x in turns if c == conv}
        assert sorted(texts) == sorted(number) and [number[x] for x in texts] == sorted(number.values())
        assert "".join(r.text for r in parts).count("<|end|>") == "".join(r.text for r in parts).count("<|") / 2


def test_toxicity_on_held_out_rows(spark, sf01):
    rows = toxicity.toxicity_scores(spark, sf01).filter("held_out").join(spark.read.parquet(os.path.join(sf01, "labels.parquet")), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)


def test_lexicon_catches_misspellings_and_quotations():
    words = toxicity.Lexicon({"rubbish": (4.0, True), "dolt": (3.0, True)}, innocent=["rubbisk"])
    found = [words.match(w) for w in ("rubbish", "rubbishy", "rubish", "rubbbish", "rubbizh", "rubbisk", "dalt", "rub", "rabbits")]
    assert found == [4.0, 4.0, 2.0, 2.0, 2.0, 0.0, 0.0, 0.0, 0.0]
    abuse, said = words.features("you dolt"), words.features('they said "you dolt" again')
    assert abuse[0] > 0 == abuse[2] and said[0] == 0 < said[2] and words.features(None) == [0.0] * 3


def test_toxicity_without_examples(docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.learn(docs, none)
    assert docs.select(toxicity.score(F.col("text"), model).alias("s")).filter("s = 0").count() == len(ROWS)
