"""Quality rules with a ledger: measure once, decide by policy.

Every rule is evaluated once per document; the ledger stores its measurements and one bit per
failed rule.  A policy is a named, versioned set of rules; applying one is a bitwise AND, so a
changed policy never reads the texts again, and the effect of leaving a rule out (an ablation)
is an aggregate over the bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_columns

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name -> the condition, over the measurements, under which a document fails it.  A rule's
#: place is its bit: append new rules, never reorder.
RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "n_words > 0 and 2 * n_upper > word_chars",
    "long_words": "word_chars > 20 * n_words",
    "repeated_lines": "n_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
}
#: Policy version -> the rules it rejects by.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_short", "repeated_words"),
    "web-1": ("too_short", "repeated_words", "symbols", "shouting", "long_words", "repeated_lines"),
}


def mask(*rules: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def sorted_windows(words: Column, width: int = WINDOW) -> Column:
    """Hash and place of every window of ``width`` words, sorted, so that equal windows are neighbours."""
    starts = F.sequence(F.lit(0), F.size(words) - width)
    hashed = F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("h"), i.alias("i")
    )))
    return F.when(F.size(words) > width, hashed)


def measured(docs: DataFrame) -> DataFrame:
    """Adds each measurement of ``text`` that the rules use.  A null text counts as empty.

    ``n_repeat_words`` counts the words inside windows of five that occur twice or more, the first
    included: equal neighbours among the sorted windows are picked out, and the words they cover
    are added up in order of place, which takes n log n steps for n words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = F.translate(text, SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    df = docs.withColumns({
        "_words": F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != ""),
        "_lines": lines,
        "word_chars": F.char_length(solid).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    })
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": sorted_windows(F.col("_words")),
    })
    windows = F.col("_windows")
    repeated = F.filter(windows, lambda w, k: (
        (w["h"] == F.get(windows, k + 1)["h"]) | (w["h"] == F.get(windows, k - 1)["h"])
    ))
    df = df.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda w: w["i"])))
    at = F.col("_repeated")
    covered = F.aggregate(
        F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_windows", "_repeated"
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, and ``failed``: bit k is set if the k-th rule fails.

    One row per row of ``docs(doc_id, text)``; other columns are not read.
    """
    failed = F.lit(0).cast("long")
    for k, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return measured(docs.select("doc_id", "text")).drop("text").withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(*POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many would be kept without it."""
    used = mask(*POLICIES[policy])
    bits = F.col("failed").bitwiseAND(F.lit(used))
    sums = ledger.agg(*(
        c for rule in POLICIES[policy] for c in (
            F.coalesce(F.sum(F.getbit(bits, F.lit(mask(rule).bit_length() - 1)).cast("long")), F.lit(0)).alias(f"{rule}_failed"),
            F.count_if(bits == mask(rule)).alias(f"{rule}_alone"),
        )
    ))
    return sums.select(F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_failed").alias("n_failed"), F.col(f"{rule}_alone").alias("n_only_this"))
        for rule in POLICIES[policy]
    ))).alias("r")).select("r.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements and rule bits, and whether the current web policy keeps it."""
    ledger = rule_ledger(read_columns(spark, folder, "documents", "doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), passes("web-1").alias("kept"), "failed",
    )
