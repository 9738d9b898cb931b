"""Quality rules for text, kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document.  The ledger holds the measurements and one
bit per failed rule, so a policy (a named set of rules that reject) can be applied,
compared or replaced later without reading the texts again, and an ablation is one
bitwise aggregation.  Everything is a built-in Spark expression: a document is measured
within its own row, with no shuffle whatever the length or number of copies.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import read_table

#: ASCII white space; everything else belongs to words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Characters that mark-up and code debris leave in prose.
SYMBOLS = "#*$%&|<>"

#: Rule name -> condition under which a document fails it.  A rule's bit is its position.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: Policy version -> rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols"),
    "strict": tuple(RULES),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules`` in a ledger's ``failures``."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once per row however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs more than once.

    Windows are compared by their 64-bit hashes.  A sorted array of hashes and positions puts
    equal windows side by side, so long texts cost n log n.
    """

    def covered(hashes: Column) -> Column:
        keys = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            def has_twin(x: Column, i: Column) -> Column:
                return F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))

            return F.transform(F.filter(s, has_twin), lambda x: x["i"])

        shifted = lambda p, by: F.transform(p, lambda x: x + by)
        spread = lambda p: F.concat(*(shifted(p, k) for k in range(width)))
        return F.size(F.array_distinct(let(let(keys, positions), spread)))

    def count(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0)))
        hashes = F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width))))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return let(tokens, count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The measurements that the rules read, as a struct column ``measures`` beside ``docs``.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word),
    n_dup_lines (of these, lines equal to an earlier one) and n_repeat_words.  A null text
    measures like an empty one: all zero.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    by_word = let(words(whole), lambda x: F.struct(F.size(x).alias("n"), repeated_window_words(x).alias("repeated")))
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    spaces = F.regexp_count(whole, F.lit(r"[\x20\x09-\x0D]"))
    symbols = F.regexp_count(whole, F.lit(f"[{SYMBOLS}]"))
    parts = F.struct(by_word.alias("w"), by_line.alias("l"), (F.length(whole) - spaces).alias("chars"), symbols.alias("symbols"))

    def fields(m: Column) -> Column:
        named = {
            "n_words": m["w"]["n"],
            "word_chars": m["chars"],
            "n_symbols": m["symbols"],
            "n_lines": m["l"]["n"],
            "n_dup_lines": m["l"]["n"] - m["l"]["distinct"],
            "n_repeat_words": m["w"]["repeated"],
        }
        return F.struct(*(c.cast("long").alias(k) for k, c in named.items()))

    return docs.withColumn("measures", let(parts, fields))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``measures`` and ``failures``, whose bit i is set if rule i of ``RULES`` failed.

    Columns of ``docs`` that bear these two names are replaced.
    """
    measured = measure(docs, text)
    failed = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        holds = F.expr(re.sub(r"\b([a-z]\w*)\b", r"measures.\1", condition))
        failed = failed.bitwiseOR(F.when(holds, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumn("failures", failed)


def passes(policy: str) -> Column:
    """Whether a row of a ledger passes ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does: documents it fails, and those that it alone rejects.

    One aggregation over distinct failure patterns, of which there are at most 2 ** rules.
    """
    mask = F.lit(rule_mask(POLICIES[policy])).cast("long")
    patterns = rows.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]))
    each = patterns.select("bits", "count", F.explode(rules).alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_rejected_alone"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of every document under policy ``v1``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger(docs).select(
        "doc_id",
        *(F.col(f"measures.{n}").alias(n) for n in names),
        (~passes("base")).alias("base_failed"),
        passes("v1").alias("kept"),
        "failures",
    )
