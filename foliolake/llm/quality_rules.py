"""Rule-based quality filtering with a ledger of rule results.

Every rule is evaluated once per document.  The ledger keeps the measurements and
one bit per failed rule.  Policies are named, versioned sets of rules, so trying
another policy, or asking what one rule costs, only reads the masks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
WORD_GAP = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Failure condition of every rule over the measurements.  A rule's place is its bit
# in stored masks, so new rules go to the end and old ones are never reordered.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_text_lines",
    "capitals": "100 * n_capitals > 40 * word_chars",
}

POLICIES = {
    "base-1": ["few_words", "repeated_windows"],
    "web-1": ["few_words", "repeated_windows", "word_length", "symbols", "repeated_lines", "capitals"],
}


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    return sum(rule_bit(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: Column | None = None) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return (F.col("failed") if failed is None else failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def _count_of(characters: str) -> Column:
    return (F.length("text") - F.length(F.translate("text", characters, ""))).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger: ``id_col``, the measurements and ``failed`` (long bit mask).

    * ``n_words``, ``word_chars`` - words between ASCII blanks and their characters
    * ``n_symbols``, ``n_capitals`` - characters of ``SYMBOLS`` and of A-Z
    * ``n_text_lines``, ``n_dup_lines`` - lines with a word; those equal to an earlier line
    * ``n_repeat_words`` - words inside three-word windows that occur at least twice

    A null text counts as empty.  Every input row gives one row; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = texts.withColumn("words", F.transform(
        F.filter(F.split("text", WORD_GAP), lambda w: w != ""), lambda w: F.xxhash64(w)))
    n_windows = F.greatest(F.size("words") - 2, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, n_windows), F.slice("words", 2, n_windows), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("words", 3, n_windows), lambda ab, c: F.xxhash64(ab, c))
    # Sorted by content, equal windows are neighbours; each pair of neighbours marks its words.
    ordered = words.withColumn("windows", F.array_sort(
        F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    n_pairs = F.greatest(F.size("windows") - 1, F.lit(0))
    marked = F.flatten(F.zip_with(
        F.slice("windows", 1, n_pairs), F.slice("windows", 2, n_pairs),
        lambda x, y: F.when(x["w"] == y["w"], F.array(*[p["i"] + k for p in (x, y) for k in range(3)]))
        .otherwise(F.array().cast("array<int>"))))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    measured = ordered.withColumn("text_lines", lines).select(
        F.col("id").alias(id_col),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS).alias("n_symbols"),
        _count_of(CAPITALS).alias("n_capitals"),
        F.size("text_lines").cast("long").alias("n_text_lines"),
        (F.size("text_lines") - F.size(F.array_distinct("text_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(marked)).cast("long").alias("n_repeat_words"))
    failed = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())),
                 F.lit(0).cast("long"))
    return measured.withColumn("failed", failed)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` costs: ``rule, n_failed, n_only`` and ``n_kept``.

    ``n_only`` documents fail no other rule of the policy, so they would come back if
    the rule were dropped; ``n_kept`` pass the whole policy.  An empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    totals = masks.agg(count(F.col("failed") == 0).alias("n_kept"), F.array(*[
        F.struct(F.lit(rule).alias("rule"),
                 count(F.col("failed").bitwiseAND(F.lit(rule_bit(rule))) != 0).alias("n_failed"),
                 count(F.col("failed") == rule_bit(rule)).alias("n_only"))
        for rule in POLICIES[policy]]).alias("rules"))
    return totals.select("n_kept", F.inline("rules")).select("rule", "n_failed", "n_only", "n_kept")
