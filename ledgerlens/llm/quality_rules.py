"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document. The ledger stores one bit per failed rule next to
the measurements behind it, so a new policy (a set of rules that reject) or the question "what
would dropping this rule bring back?" is answered from the ledger, without reading texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``fails`` maps the measurement columns to a condition; ``bit`` never changes once published."""

    name: str
    bit: int
    fails: Callable[[], Column]


def _share(part: str, whole: str, limit: float) -> Callable[[], Column]:
    return lambda: F.col(part) > limit * F.col(whole)


RULES = (
    Rule("too_few_words", 0, lambda: F.col("n_words") < 10),
    Rule("repeated_windows", 1, lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    Rule("symbols", 2, _share("n_symbols", "n_words", 0.1)),
    Rule("repeated_lines", 3, _share("n_dup_lines", "n_lines", 0.3)),
    Rule("short_words", 4, lambda: F.col("word_chars") < 2 * F.col("n_words")),
    Rule("long_words", 5, lambda: F.col("word_chars") > 15 * F.col("n_words")),
)
# The base failures are decided by the first two rules in every policy.
BASE = ("too_few_words", "repeated_windows")
POLICIES = {
    "v1": BASE + ("symbols", "repeated_lines"),
    "v2": BASE + ("symbols", "repeated_lines", "short_words", "long_words"),
}


def policy_mask(rules: Iterable[str]) -> int:
    bits = {rule.name: rule.bit for rule in RULES}
    return sum(1 << bits[name] for name in set(rules))


def _repeated_window_words(tokens: Column) -> Column:
    """Words covered by windows of five words that occur at least twice in the text.

    Windows are compared by a 64-bit hash. Sorting (hash, position) brings equal windows
    together; most texts have none and stop at the distinct count.
    """
    windows = let(F.transform(tokens, lambda t: F.xxhash64(t)), lambda w: F.when(F.size(w) > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(
            s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)),
                                                F.lit(WINDOW))),
            F.lit(0), lambda total, x: total + x))

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements, failures): one row per document.

    ``failures`` has bit ``rule.bit`` set for every failed rule. A null or empty text has no
    words and fails only ``too_few_words``. Other columns of ``docs`` are ignored.
    """
    has_word = F.lit(r"[^\x20\x09-\x0D]")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, has_word))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.coalesce(_repeated_window_words(w), F.lit(0)).cast("long").alias("n_repeat_words")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    measured = docs.select(
        "doc_id", counts.alias("w"), line_counts.alias("l"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
    ).select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "w.n_repeat_words")
    bits = [F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(0) for rule in RULES]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def apply_policy(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """Add base_failed and kept: a document stays if it fails no rule of the policy."""
    failed = lambda rules: F.col("failures").bitwiseAND(F.lit(policy_mask(rules))) != 0
    return ledger.withColumns({"base_failed": failed(BASE), "kept": ~failed(POLICIES[policy])})


def rule_ablation(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """(rule, n_failed, n_only): failures per rule, and documents that only this rule rejects.

    Documents are first counted per failure mask, of which there are at most 2 ** len(RULES).
    """
    mask = policy_mask(POLICIES[policy])
    by_mask = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("m")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("b"))
                      for r in RULES if r.name in POLICIES[policy]])
    hit = F.col("m").bitwiseAND(F.col("r.b")) != 0
    return (by_mask.withColumn("r", F.explode(rules)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("m") == F.col("r.b"), F.col("n"))), F.lit(0)).alias("n_only")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of the current policy for every document."""
    return apply_policy(quality_ledger(spark.read.parquet(f"{folder}/documents.parquet")))
