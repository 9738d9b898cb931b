"""Chat transcripts repaired to a legal order of roles and rendered for training.

A legal conversation is an optional system turn, then user and assistant turns in
alternation, beginning with the user.  Dynamic programming over that automaton finds the
cheapest repair: merging a turn into the one before, changing its role, or inserting an
empty turn.  Long conversations are cut into parts; the cost of a part between any two
states is a small matrix, matrices combine by (min, +), and so each part is repaired on
its own once its first and last states are known.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.session import read_table

#: States: before the first turn, and after a turn of each role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: Other names that transcripts give the roles.
SAME_AS = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant"}
#: Cost of each kind of repair; naming an unknown role is cheaper than changing a known one.
MERGE, NAME, RELABEL, INSERT = 2.0, 1.0, 3.0, 4.0
#: Turn numbers in a part; a part with more rows than this is cut further.
SPAN = 512

NEVER = float("inf")
#: Cost of a turn in one state after another, and the role inserted between them, if any.
MOVES = {
    (START, SYSTEM): (0.0, 0), (START, USER): (0.0, 0), (START, ASSISTANT): (INSERT, USER),
    (SYSTEM, SYSTEM): (MERGE, 0), (SYSTEM, USER): (0.0, 0), (SYSTEM, ASSISTANT): (INSERT, USER),
    (USER, USER): (MERGE, 0), (USER, ASSISTANT): (0.0, 0),
    (ASSISTANT, ASSISTANT): (MERGE, 0), (ASSISTANT, USER): (0.0, 0),
}


def paths(roles: tuple[int, ...], start: int) -> list[list[tuple[float, int]]]:
    """For each turn the cheapest (cost, state before) of each state after it, from ``start``.  Role 0 is unknown."""
    costs, found = [0.0 if s == start else NEVER for s in range(4)], []
    for role in roles:
        best = [(NEVER, 0)] * 4
        for (a, b), (move, _) in MOVES.items():
            label = 0.0 if b == role else RELABEL if role else NAME
            best[b] = min(best[b], (costs[a] + move + label, a))
        costs = [c for c, _ in best]
        found.append(best)
    return found


@lru_cache(maxsize=50_000)
def costs(roles: tuple[int, ...]) -> list[float]:
    """Least cost from every state before the turns to every state after them, row by row."""
    return [c for start in range(4) for c, _ in paths(roles, start)[-1]]


@lru_cache(maxsize=50_000)
def labels(roles: tuple[int, ...], start: int, end: int) -> list[int]:
    """The role of each turn in the cheapest repair between two states."""
    out = []
    for best in reversed(paths(roles, start)):
        out.append(end)
        end = best[end][1]
    return out[::-1]


def route(parts: list[list[float]]) -> list[int]:
    """States between consecutive parts, given their cost matrices: the start, then the state after each part."""
    total, back = [0.0, NEVER, NEVER, NEVER], []
    for m in parts:
        best = [min((total[a] + m[4 * a + b], a) for a in range(4)) for b in range(4)]
        total = [c for c, _ in best]
        back.append([a for _, a in best])
    state = min(range(4), key=total.__getitem__)
    out = [state]
    for before in reversed(back):
        state = before[state]
        out.append(state)
    return out[::-1]


def render(texts: list[str], roles: tuple[int, ...], start: int, end: int, last: bool) -> dict:
    """One part's text and its repairs.  Parts follow each other without a gap.

    A turn is ``<|role|>``, its text and ``<|end|>``, each on a new line; a merged turn
    goes on after a blank line.  ``<|`` within a text gets a space, so that it can't pass for a mark.
    """
    out, state, merged, inserted = [], start, 0, 0
    new = labels(roles, start, end)
    for text, role in zip(texts, new):
        cost, between = MOVES[state, role]
        if state == role:
            out.append("\n\n")
            merged += 1
        else:
            if state != START:
                out.append("\n<|end|>\n")
            if between:
                out.append(f"<|{ROLES[between]}|>\n\n<|end|>\n")
                inserted += 1
            out.append(f"<|{ROLES[role]}|>\n")
        out.append(text.replace("<|", "< |"))
        state = role
    relabelled = sum(a != b for a, b in zip(roles, new))
    return {"text": "".join(out) + "\n<|end|>\n" * last, "roles": [ROLES[r] for r in new], "n_merged": merged, "n_relabelled": relabelled, "n_inserted": inserted}


def cut_parts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``cut``, which splits every part of more than SPAN rows into pieces of about SPAN.

    Pieces are ranges of turn number and role.  More than SPAN rows that tie in both are
    split by ranges of a hash of their text.
    """
    place = [F.coalesce("turn", F.lit(0)).alias("turn"), "role"]
    cells = rows.groupBy("id", "part", *place).agg(F.count(F.lit(1)).alias("n"))
    # a part has SPAN turn numbers and four roles, so these windows are small however many rows it has
    part = Window.partitionBy("id", "part")
    order = part.orderBy("turn", "role")
    cells = cells.withColumns({"total": F.sum("n").over(part), "before": F.sum("n").over(order) - F.col("n")}).filter(F.col("total") > SPAN)
    cells = cells.withColumns({"first": F.floor(F.col("before") / SPAN), "tied": F.col("n") > SPAN})
    begins = F.coalesce((F.lag("first").over(order) != F.col("first")) | F.lag("tied").over(order), F.lit(True))
    cells = cells.withColumn("begins", begins).filter(F.col("begins") | F.col("tied"))
    starts = cells.groupBy(F.col("id").alias("_id"), F.col("part").alias("_part")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "before", "n"))).alias("starts"))

    # two starts for SPAN rows of a crowded part at most, so this table is a small share of the rows
    found = rows.join(F.broadcast(starts), rows["id"].eqNullSafe(starts["_id"]) & (rows["part"] == starts["_part"]), "left")
    at = F.struct(*place)
    found = found.withColumn("start", F.element_at(F.filter("starts", lambda x: F.struct(x["turn"], x["role"]) <= at), -1))
    share = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    within = F.when(F.col("start.n") > SPAN, F.floor(share * F.col("start.n"))).otherwise(0)
    cut = F.coalesce(F.floor((F.col("start.before") + within) / SPAN), F.lit(0))
    return found.select(*(rows[c] for c in rows.columns), cut.alias("cut"))


def repair(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repaired conversations: a row for each part, in order of ``part``, whose texts join to the whole.

    Columns: the id, ``part`` (from 0), ``text``, ``roles`` (of the turns after the repair),
    ``n_merged``, ``n_relabelled``, ``n_inserted``.  Turns go by number, then role and
    text (see ``cut_parts`` for very many ties); rows equal in all four are one delivery.  Turns without a number come last, a null text is
    empty, an unknown or null role is named as costs least, and turns with a null id form
    one conversation.
    """
    named = F.lower(F.trim(F.col(role)))
    numbers = {**{r: i for i, r in enumerate(ROLES) if i}, **{k: ROLES.index(v) for k, v in SAME_AS.items()}}
    number = F.coalesce(*(F.when(named == k, F.lit(v)) for k, v in numbers.items()), F.lit(0))
    rows = turns.select(F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"), number.alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    late = F.lit(1 << 53) + F.pmod(F.xxhash64("text"), F.lit(1024))
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / SPAN), late))
    rows = cut_parts(rows).withColumn("part", F.struct("part", "cut"))
    parts = rows.groupBy("id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    @F.pandas_udf("array<double>")
    def matrix(roles: pd.Series) -> pd.Series:
        return roles.map(lambda r: costs(tuple(r)))

    @F.pandas_udf("array<int>")
    def states(matrices: pd.Series) -> pd.Series:
        return matrices.map(route)

    @F.pandas_udf("text string, roles array<string>, n_merged int, n_relabelled int, n_inserted int")
    def rendered(texts: pd.Series, roles: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([render(list(t), tuple(r), *x) for t, r, *x in zip(texts, roles, start, end, last)], columns=["text", "roles", "n_merged", "n_relabelled", "n_inserted"])

    # a conversation's matrices are 16 numbers for each SPAN turns
    summed = parts.select("id", "part", matrix("turns.role").alias("m")).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("part", "m"))).alias("ps"))
    ways = summed.select("id", "ps.part", states("ps.m").alias("s")).select("id", "s", F.posexplode("part").alias("i", "part"))
    ways = ways.select(F.col("id").alias("_id"), F.col("part").alias("_part"), F.col("i").cast("long").alias("place"), F.get("s", F.col("i")).alias("start"), F.get("s", F.col("i") + 1).alias("end"), (F.col("i") == F.size("s") - 2).alias("last"))
    joined = parts.join(ways, parts["id"].eqNullSafe(ways["_id"]) & (parts["part"] == ways["_part"]))
    return joined.select(F.col("id").alias(id), F.col("place").alias("part"), rendered("turns.text", "turns.role", "start", "end", "last").alias("r")).select(id, "part", "r.*")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations in a legal order of roles, rendered for training."""
    return repair(read_table(spark, data_dir, "conversations"))
