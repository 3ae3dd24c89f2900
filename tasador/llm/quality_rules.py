"""Quality rules whose outcomes are kept in a ledger.

Each text is measured once and tested against every rule. The ledger stores
the measurements and one failure bit per rule. What to reject is a separate,
versioned policy: a set of rules, applied as a bit mask. Changing a policy, or
asking what a single rule costs, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.text_columns import computed_once, words

#: Rule name and the condition on the measurements under which a text fails it. The position gives the bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines >= 5 and 2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > 3 * n_words",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
#: Rules by which each version of the policy rejects.
POLICIES = {
    "length-and-repetition": ("few_words", "repeated_words"),
    "full": tuple(RULES),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Low bits of a sort key that hold a word's position; the others hold hash bits.
_POSITION_BITS = 30


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _count_of(text: Column, symbols: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{symbols}]+", "")).cast("long")


def _same_hash(keys: Column, key: Column, i: Column) -> Column:
    return F.coalesce(F.shiftright(F.get(keys, i), _POSITION_BITS) == F.shiftright(key, _POSITION_BITS), F.lit(False))


def _same_words(grams: Column, gram: Column, i: Column) -> Column:
    other = F.get(grams, i)
    return F.coalesce((other["a"] == gram["a"]) & (other["b"] == gram["b"]) & (other["c"] == gram["c"]), F.lit(False))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``ledger``: the measurements and ``failures``, a bit for each failed rule.

    n_repeat_words counts words in three-word windows that occur twice or more.
    Windows that may repeat are found by sorting hashes within the row, then
    compared word by word, so the count is exact and takes n log n steps.
    A null text has no words. An existing column ``ledger`` is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "ledger"])
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\v\f\r"))) > 0)
    out = docs.select(row.alias("row"), text.alias("text"), words(text).alias("w"), lines.alias("lines"))
    key = lambda x, i: (F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)).bitwiseAND(F.lit(-1 << _POSITION_BITS))
                        .bitwiseOR(i.cast("long")))
    out = out.withColumn("keys", F.sort_array(F.transform("w", key)))
    near = F.filter("keys", lambda x, i: _same_hash(F.col("keys"), x, i - 1) | _same_hash(F.col("keys"), x, i + 1))
    gram = lambda i: F.struct(F.get("w", i).alias("a"), F.get("w", i + 1).alias("b"), F.get("w", i + 2).alias("c"),
                              i.alias("i"))
    out = out.withColumn("grams", F.sort_array(F.transform(
        near, lambda x: gram(x.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")))))
    repeated = F.filter("grams", lambda x, i: _same_words(F.col("grams"), x, i - 1) | _same_words(F.col("grams"), x, i + 1))
    out = out.withColumn("at", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.transform("at", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - x, F.lit(3))).cast("long"))
    out = out.select("row", F.struct(
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), "#*$%&|<>").alias("n_symbols"),
        _count_of(F.col("text"), "!").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
    ).alias("m"))
    out = out.select("row", "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return out.select("row.*", computed_once(F.struct(*MEASURES, failures.alias("failures"))).alias("ledger"))


def passes(policy: str = "full", failures: str = "ledger.failures") -> Column:
    """Whether a text fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str = "full") -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts kept if only this rule were dropped."""
    failed = F.col("ledger.failures").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.groupBy(failed.alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).alias("bit"))
                                for i, r in enumerate(RULES) if r in POLICIES[policy]])).alias("r")
    fails = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return counts.select("failed", "count", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(fails, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_failed_alone"))
