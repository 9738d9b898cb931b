"""Mixing sources to target weights, with exact block quotas for every output shard.

Each source's documents are put in a hashed order and cut into blocks.  A source's target
decides how often its blocks are drawn; the last, partial pass draws whole blocks and then
fills the remainder from one more block, document by document; words that its documents
can't fill go to those of the blocks after it.  A splitting tree deals the
drawn blocks to the output shards: at each node a multivariate hypergeometric draw divides
the sources' block counts between the two halves, which is how a full shuffle of all
blocks would divide them, without making that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.operators.series import row_index
from tablelens.session import materialize, read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words in the mix as a share of all words, and how often a document may occur in it.
SHARE, REPEATS = 1.5, 2
#: Blocks of a source hold about so many words, but a source has no more than MOST_BLOCKS.
BLOCK_WORDS, MOST_BLOCKS = 20_000, 65_536
#: Groups of sources that shards' quotas are first drawn for; the quotas of a group are then dealt to its sources.
GROUPS = 4096
#: Tables with a row for each source are broadcast up to so many sources, so that a large source's rows stay where they are.
FEW_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """``sources`` (with ``words`` and ``weight``) and each one's ``target``, the words to take from it.

    That is ``share`` of all words by weight, but at most ``repeats`` times the source; what a full source cannot
    take is shared among the others by weight, until none is above.  A round finds the share of
    one unit of weight from a few sums over all sources; it only grows, so few rounds are needed.
    """
    most, unit, full = repeats * F.col("words"), 0.0, -1
    while True:
        is_full = most < F.lit(unit) * F.col("weight")
        of_full = F.sum(F.when(is_full, most).otherwise(0.0))
        r = sources.filter("words > 0").agg(F.count_if(is_full).alias("n"), F.sum("words").alias("words"), of_full.alias("full"), F.sum(F.when(~is_full, F.col("weight"))).alias("weight")).first()
        if r.n == full or not r.weight:
            break
        unit, full = (share * r.words - r.full) / r.weight, r.n
    # where every source is full, none takes a share by weight
    return sources.withColumn("target", F.least(most, F.lit(unit) * F.col("weight")) if r.weight else most.cast("double"))


def split_quotas(counts: np.ndarray, shards: int | Sequence[int], seed: int | Sequence[int]) -> np.ndarray:
    """Blocks of each source for each shard, as an array shards x sources whose columns sum to ``counts``.

    ``shards`` gives the blocks of each shard, or their number; then they get equally many, to within one.
    """
    rng, counts = np.random.default_rng(seed), np.asarray(counts, dtype=np.int64)
    sizes = np.diff(int(counts.sum()) * np.arange(shards + 1) // shards) if isinstance(shards, int) else np.asarray(shards)

    def split(left: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        if len(sizes) == 1:
            return [left]
        half = len(sizes) // 2
        first = rng.multivariate_hypergeometric(left, int(sizes[:half].sum()), method="marginals")
        return split(first, sizes[:half]) + split(left - first, sizes[half:])

    return np.array(split(counts, sizes))


def shard_ends(drawn: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each ``source_key`` of the drawn blocks the last ``place`` that falls to each shard, as ``ends``.

    The splitting tree first divides the blocks of groups of sources, of which there are at most
    ``GROUPS``, and within each group those of its sources, so no table of all sources is gathered.
    """
    group = F.pmod(F.xxhash64("source_key"), F.lit(GROUPS)).cast("int")
    counts = materialize(drawn.groupBy("source_key").count().withColumn("group", group))
    groups = {r.group: r.n for r in counts.groupBy("group").agg(F.sum("count").alias("n")).orderBy("group").collect()}
    quotas = split_quotas(np.array(list(groups.values()) or [0]), shards, seed)
    table = drawn.sparkSession.createDataFrame([(g, quotas[:, i].tolist()) for i, g in enumerate(groups)], "group int, quota array<long>")

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source_key")
        own = split_quotas(rows["count"].to_numpy(), rows["quota"].iloc[0], [seed, int(rows["group"].iloc[0])])
        return pd.DataFrame({"source_key": rows["source_key"], "ends": list(own.cumsum(axis=0).T)})

    return counts.join(F.broadcast(table), "group").groupBy("group").applyInPandas(deal, "source_key string, ends array<long>")


def fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Which of one block's documents to take for the words still wanted, and how many words are ``missing`` then.

    Documents are taken in hashed order at first, then the longest that fit.  The switch
    comes as late as the best of 17 fits allows, so that long documents aren't preferred.
    """
    rows = rows.sort_values(["rank", "size"])
    sizes, wanted = rows["size"].tolist(), float(rows["wanted"].iloc[0])
    n, missing, best = len(sizes), float("inf"), []
    for k in (n * i // 16 for i in range(16, -1, -1)):
        left, taken = wanted, [False] * n
        for i in (*range(k), *sorted(range(k, n), key=lambda i: -sizes[i])):
            if sizes[i] <= left:
                left, taken[i] = left - sizes[i], True
        if int(left) < missing:
            missing, best = int(left), taken
        if not missing:
            break
    return rows.assign(fits=best, missing=missing)[["source_key", "rank", "part", "fits", "missing"]]


def longest(rows: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size to ``take`` for a source's missing words, the longest that fit first."""
    rows = rows.sort_values("size", ascending=False)
    left, take = int(rows["missing"].iloc[0]), []
    for size, n in zip(rows["size"], rows["n"]):
        take.append(min(int(n), left // int(size)))
        left -= take[-1] * int(size)
    return rows.assign(take=take).query("take > 0")[["source_key", "size", "take"]]


def top_up(spare: DataFrame) -> DataFrame:
    """Of the documents ``spare``, those that fill the ``missing`` words of their source, earlier blocks first.

    Less is missing afterwards than the shortest spare document has, unless all are taken.
    """
    spare = materialize(spare)
    cells = spare.groupBy("source_key", "missing", "size", "block").agg(F.count(F.lit(1)).alias("n"))
    sizes = cells.groupBy("source_key", "missing", "size").agg(F.sum("n").alias("n"))
    takes = sizes.groupBy("source_key").applyInPandas(longest, "source_key string, size long, take long")
    # a window has a row a block, at most MOST_BLOCKS
    earlier = F.sum("n").over(Window.partitionBy("source_key", "size").orderBy("block")) - F.col("n")
    quotas = cells.join(takes, ["source_key", "size"]).withColumn("quota", F.col("take") - earlier).filter("quota > 0")
    place = F.row_number().over(Window.partitionBy("source_key", "size", "block").orderBy("rank"))
    found = spare.join(quotas.select("source_key", "size", "block", "quota"), ["source_key", "size", "block"])
    return found.withColumn("place", place).filter("place <= quota").select("source_key", "rank", "part")


def draw(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, shards: int = 64, seed: int = 7) -> DataFrame:
    """What the mix takes of every document, one row for each row of ``docs``.

    Columns: the id, ``rank`` (64-bit hash of id and text, the document's place in its
    source), ``size`` (words), ``source_size``, ``target`` and ``shards``, an array with
    the output shard of each time the document is drawn.  A null source is a source of
    its own, the last in order; documents without words are never drawn; rows that repeat
    an id with its text are drawn together.  The result depends on the rows and the seed
    alone, not on their partitions.
    """
    key = F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source)))
    rows = materialize(docs.select(F.col(id).alias("id"), key.alias("source_key"), F.xxhash64(F.lit(seed), F.col(id), F.col(text)).alias("rank"), word_count(F.col(text)).alias("size")))

    sources = row_index(materialize(rows.groupBy("source_key").agg(F.sum("size").alias("words"))), ["source_key"])
    weight = F.get(F.lit([float(w) for w in weights]), (F.col("row_index") % len(weights)).cast("int"))
    aims = targets(materialize(sources.withColumn("weight", weight)), share, repeats)
    n_blocks = F.greatest(F.lit(1), F.least(F.lit(MOST_BLOCKS), F.ceil(F.col("words") / BLOCK_WORDS)))
    plan = materialize(aims.select("source_key", F.col("words").alias("source_size"), "target", n_blocks.alias("n_blocks")))

    small = F.broadcast if plan.count() <= FEW_SOURCES else lambda table: table
    dealt = rows.join(small(plan), "source_key").withColumn("block", F.pmod(F.xxhash64("rank"), "n_blocks"))
    blocks = dealt.filter("size > 0").groupBy("source_key", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    passes = F.floor(F.col("target") / F.col("source_size"))
    upto = F.sum("words").over(Window.partitionBy("source_key").orderBy("block"))
    blocks = blocks.withColumns({"passes": passes, "wanted": F.col("target") - passes * F.col("source_size") - upto + F.col("words")})
    times = F.col("passes") + F.when(F.col("wanted") > 0, 1).otherwise(0)
    order = Window.partitionBy("source_key").orderBy(F.xxhash64(F.lit(seed), "source_key", "block", "time"), "block", "time")
    drawn = blocks.filter(times > 0).withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), times))).withColumn("place", F.row_number().over(order))
    drawn = materialize(drawn.select("source_key", "block", "words", "wanted", "place", (F.col("time") > F.col("passes")).alias("last")))

    ends = shard_ends(drawn, shards, seed)
    shard = F.size(F.filter("ends", lambda e: e < F.col("place")))
    partial = F.col("last") & (F.col("wanted") < F.col("words"))
    by_block = drawn.join(ends, "source_key").withColumn("shard", shard).groupBy("source_key", "block").agg(
        F.sort_array(F.collect_list(F.when(~partial, F.col("shard")))).alias("whole"),
        F.max(F.when(partial, F.col("shard"))).alias("part"),
        F.max(F.when(partial, F.col("wanted"))).alias("wanted"),
    )

    placed = dealt.join(by_block, ["source_key", "block"], "left")
    border = placed.filter("part IS NOT NULL AND size > 0").groupBy("source_key", "rank", "part", "wanted").agg(F.sum("size").alias("size"))
    filled = materialize(border.groupBy("source_key").applyInPandas(fill, "source_key string, rank long, part int, fits boolean, missing long"))
    short = filled.filter("missing > 0").select("source_key", "part", "missing").distinct()
    nowhere = F.array().cast("array<int>")
    drawn_whole = F.coalesce("whole", nowhere)
    # blocks that the last pass has not drawn; ``short`` has a row a source
    spare = placed.filter(F.col("part").isNull() & (F.col("size") > 0) & (F.size(drawn_whole) == passes)).drop("part").join(small(short), "source_key")
    spare = spare.filter("size <= missing").groupBy("source_key", "block", "rank", "part", "missing").agg(F.sum("size").alias("size")).filter("size <= missing")
    fitting = filled.filter("fits").select("source_key", "rank", "part").unionByName(top_up(spare)).withColumnRenamed("part", "extra")
    whole = F.when(F.col("size") > 0, drawn_whole).otherwise(nowhere)
    extra = F.when(F.col("extra").isNotNull() & (F.col("size") > 0), F.array("extra")).otherwise(nowhere)
    result = placed.join(fitting, ["source_key", "rank"], "left")
    return result.select(F.col("id").alias(id), "rank", "size", "source_size", "target", F.concat(whole, extra).alias("shards"))


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", shards: int = 64, seed: int = 7, **settings) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as it is drawn, shard by shard in random order.

    Only the columns of ``docs`` are returned.  ``settings`` are those of ``draw``.
    """
    place = F.struct("shard", F.xxhash64(F.lit(seed), "_rank", "time").alias("order"))
    drawn = draw(docs, id, text, source, shards=shards, seed=seed, **settings).filter(F.size("shards") > 0)
    drawn = drawn.select(F.col(id).alias("_id"), F.col("rank").alias("_rank"), F.posexplode("shards").alias("time", "shard"))
    places = drawn.distinct().groupBy("_id", "_rank").agg(F.collect_list(place).alias("_places"))
    ranked = docs.withColumn("_rank", F.xxhash64(F.lit(seed), F.col(id), F.col(text)))
    same = ranked[id].eqNullSafe(places["_id"]) & (ranked["_rank"] == places["_rank"])
    rows = ranked.join(places, same).withColumn("_place", F.explode("_places"))
    # sorting by range gives a large shard several tasks, so partitions stay small however few the shards
    return rows.orderBy("_place").select(*(ranked[c] for c in docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    found = draw(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    times = F.size("shards")
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), "shards")
