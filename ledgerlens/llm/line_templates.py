"""Drop lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth, as for log messages (He et al., "Drain", 2017): the
first level is the number of tokens, the next ones are the leading and the closing tokens with
numbers generalised. Lines that end in the same leaf share a template; what differs between them,
in the middle, is a variable field.

A template recurs if enough unrelated documents hold it. Near copies of one document repeat all of
its lines, so they count as one document together: each weighs one over the number of its copies.
That number is read off the clauses of its text. In a copy nearly all of them stand in as many
documents as there are copies; in a document of its own, many stand nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let, words
from ledgerlens.llm.tables import unused_name
from ledgerlens.session import materialize

LEADING, CLOSING = 4, 3
# Lines of fewer tokens have no variable field in the middle.
LEAST_TOKENS = 4
# A line recurs once unrelated documents repeat this many words of it, which takes from two
# documents for long lines to LEAST_DOCUMENTS for short ones.
REPEATED_WORDS = 100
LEAST_DOCUMENTS = 8
# Near copies share at least four fifths of their text.
OWN_SHARE = 0.2
CLAUSE_END = r"[.,;:!?\n\u3002\uFF0C\u3001\uFF1B\uFF1A\uFF01\uFF1F]\s*"


def _general(text: str) -> Column:
    return F.regexp_replace(text, "[0-9]+", "0")


def template(line: Column) -> Column:
    """(template, words): hash of a line's path in the tree, and its number of tokens.

    Null for lines without tokens, and for short ones that hold numbers but no letter: these are
    all variable.
    """
    fixed = ~F.regexp_like(line, F.lit(r"^[^\p{L}]*0[^\p{L}]*$"))
    return let(words(line), lambda w: F.when((F.size(w) >= LEAST_TOKENS) | ((F.size(w) > 0) & fixed), F.struct(
        F.xxhash64(F.size(w), F.slice(w, 1, LEADING), F.slice(w, -CLOSING, CLOSING)).alias("template"),
        F.size(w).alias("words"))))


def template_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, template, words): every line that has a template; lines count from 0."""
    lines = F.transform(F.split(_general("text"), "\n", -1), template)
    return (docs.select("doc_id", F.posexplode(lines).alias("line", "l")).filter("l is not null")
            .select("doc_id", "line", "l.*"))


def copied_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, copies): documents that have near copies, and how many there are with themselves."""
    clauses = materialize(
        docs.select("doc_id", F.explode(F.array_distinct(F.split(_general("text"), CLAUSE_END, -1))).alias("c"))
        .select("doc_id", F.xxhash64("c").alias("clause"), F.length("c").alias("size")).filter("size > 0"), "clauses")
    shared = clauses.groupBy("clause").agg(F.count("*").alias("documents")).filter("documents > 1")
    repeated = materialize(clauses.join(shared, "clause").select("doc_id", "size", "documents"), "repeated_clauses")
    own = (clauses.groupBy("doc_id").agg(F.sum("size").alias("total"))
           .join(repeated.groupBy("doc_id").agg(F.sum("size").alias("repeated")), "doc_id")
           .filter(F.col("repeated") >= (1 - OWN_SHARE) * F.col("total"))
           .select("doc_id", (F.col("total") - F.col("repeated")).alias("size"), F.lit(1).cast("long").alias("documents")))
    own = materialize(own, "own_clauses")
    return (repeated.join(own.select("doc_id"), "doc_id", "left_semi").unionByName(own).groupBy("doc_id")
            .agg(F.percentile("documents", F.lit(OWN_SHARE), F.col("size")).alias("copies")).filter("copies > 1"))


def recurring_templates(lines: DataFrame, copied: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(template) of those that enough unrelated documents hold."""
    per_doc = lines.groupBy("template", "doc_id").agg(F.first("words").alias("words"))
    needed = F.least(F.lit(least_documents), F.greatest(F.lit(2), F.ceil(F.lit(REPEATED_WORDS) / F.col("words"))))
    return (per_doc.join(copied, "doc_id", "left").groupBy("template")
            .agg(F.first("words").alias("words"), F.sum(1 / F.coalesce("copies", F.lit(1.0))).alias("documents"))
            .filter(F.round("documents", 3) >= needed).select("template"))


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                         count_as: str = "dropped_lines") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and their number in a column named ``count_as``.

    All rows and other columns stay, but for one named ``count_as``, which is replaced; a null text stays
    null. Texts keep their remaining lines in order. doc_id identifies a document: rows that share one
    lose the same lines, and those without one lose none.
    """
    texts = docs.select("doc_id", "text")
    lines = materialize(template_lines(texts), "template_lines")
    copied = materialize(copied_documents(texts), "copied_documents")
    recurring = materialize(recurring_templates(lines, copied, least_documents), "templates")
    doc, gone = unused_name(docs, "dropped_doc"), unused_name(docs, "dropped_at")
    dropped = (lines.join(recurring, "template").groupBy(F.col("doc_id").alias(doc))
               .agg(F.collect_set("line").alias(gone)))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains(gone, i)), "\n")
    return (docs.join(dropped, F.col("doc_id") == F.col(doc), "left")
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept))
            .withColumn(count_as, F.coalesce(F.size(gone), F.lit(0)).cast("long")).drop(doc, gone))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its recurring lines, and how many it lost."""
    return drop_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
