"""Find secrets in texts with a trigram index in front of the regular expressions.

A text can match a rule only if it contains certain trigrams. They are derived from the rule's
regular expression as a Boolean query (Cox, "Regular Expression Matching with a Trigram Index",
2012). Postings of those trigrams are intersected per document, and only documents that satisfy
a rule's query are searched with its expression. Rules without mandatory trigrams, such as long
hexadecimal runs, search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let


@dataclass(frozen=True)
class SecretRule:
    """A match counts if ``group`` of it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Runs are maximal, so asking for 16 characters here equals dropping shorter runs later.
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Formats that providers publish for their own keys.
PROVIDER_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + PROVIDER_RULES

# A query is a list of clauses that must all hold; a clause is a set of alternatives, each a
# set of trigrams that must all occur.
Clause = frozenset[frozenset[str]]
_MOST_STRINGS = 32


def _strings(nodes) -> set[str] | None:
    """All strings that the parsed expression matches, lower-cased; None if they are many."""
    found = {""}
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            part = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            part = _strings(value[-1])
        elif name == "BRANCH":
            parts = [_strings(branch) for branch in value[1]]
            part = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and value[1] <= 3 and (inner := _strings(value[2])) is not None:
            part = set()
            for n in range(value[0], value[1] + 1):
                part |= reduce(lambda a, _: {x + y for x in a for y in inner}, range(n), {""})
        else:
            part = None
        if part is None or len(found) * len(part) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def _clause(strings: set[str]) -> list[Clause]:
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    # An alternative that asks for more than another one adds nothing.
    return [] if frozenset() in sets else [frozenset(s for s in sets if not any(other < s for other in sets))]


def _query(nodes) -> list[Clause]:
    clauses: list[Clause] = []
    run: list = []
    for node in [*nodes, None]:
        if node is not None and _strings([*run, node]) is not None:
            run.append(node)
            continue
        if run:
            clauses += _clause(_strings(run))
        run = []
        if node is None:
            break
        if _strings([node]) is not None:
            run = [node]
        elif str(node[0]) == "SUBPATTERN":
            clauses += _query(node[1][-1])
        elif str(node[0]) == "MAX_REPEAT" and node[1][0] > 0:
            clauses += _query(node[1][2])
        elif str(node[0]) == "BRANCH":
            branches = [_query(branch) for branch in node[1][1]]
            if all(branches):
                clauses.append(frozenset().union(*[branch[0] for branch in branches]))
    return clauses


def trigram_query(pattern: str) -> list[Clause]:
    """Trigrams that every lower-cased match of ``pattern`` contains; empty if there are none."""
    return list(dict.fromkeys(_query(re._parser.parse(pattern))))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for each listed trigram that a lower-cased text contains."""
    listed = F.array(*[F.lit(t) for t in trigrams])
    found = let(F.lower("text"), lambda text: F.filter(listed, lambda t: F.contains(text, t)))
    return docs.select(F.explode(found).alias("trigram"), "doc_id")


def candidates(postings: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document's postings satisfy."""
    per_doc = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("present"))

    def holds(query: list[Clause]) -> Column:
        has = lambda t: F.array_contains("present", t)
        every = lambda trigrams: reduce(lambda a, b: a & b, [has(t) for t in sorted(trigrams)])
        return reduce(lambda a, b: a & b, [
            reduce(lambda a, b: a | b, [every(s) for s in sorted(clause, key=sorted)]) for clause in query])

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return per_doc.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Structs (start, order, end) of the rule's matches, in code points, end exclusive.

    The pieces between the matches and the matches themselves give the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("kept"))
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    walked = F.aggregate(
        F.filter(parts, lambda m: m["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda state, m: F.struct(
            (state["at"] + m["gap"] + m["size"]).alias("at"),
            F.when(m["kept"] >= rule.min_length, F.array_append(state["found"], F.struct(
                (state["at"] + m["gap"]).alias("start"), F.lit(order).alias("order"),
                (state["at"] + m["gap"] + m["size"]).alias("end")))).otherwise(state["found"]).alias("found")),
        lambda state: state["found"])
    return F.when(F.regexp_like(text, pattern), walked).otherwise(none)


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(doc_id, found): structs (start, order, end) by start, then rule order, for every document.

    A null or empty text has no spans. ``order`` is the rule's place in ``rules``. Matches of
    one rule never overlap; those of different rules may. Other columns of ``docs`` are ignored.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for s in clause for t in s})
    listed = candidates(trigram_postings(docs, trigrams), queries).withColumnRenamed("doc_id", "at")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    found = [_spans(text, rule, i) if rule.kind not in queries
             else F.when(F.array_contains("kinds", rule.kind), _spans(text, rule, i)).otherwise(none)
             for i, rule in enumerate(rules)]
    return (docs.select("doc_id", "text").join(listed, F.col("doc_id").eqNullSafe(F.col("at")), "left")
            .select("doc_id", F.sort_array(F.flatten(F.array(*found))).alias("found")))


def span_text(found: Column, rules: tuple[SecretRule, ...]) -> Column:
    """kind:start:end of every span, comma-joined."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(kinds, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda i: F.size(F.filter("found", lambda s: s["order"] == i)).cast("long")
    base = F.filter("found", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id", *[count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)],
        F.sha2(span_text(base, RULES), 256).alias("base_sha256"), span_text(F.col("found"), RULES).alias("spans"))
