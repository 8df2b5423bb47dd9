"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes the documents that the one before it wrote and returns those it keeps. What a stage
finds is tied to documents by doc_id, so rows that share one stay or go together. Those without one
pass the filters for language and near duplicates as they are; benchmark passages are searched in
them too, and the mix counts each as a document of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import contaminated_documents
from ledgerlens.llm.language_id import UNDETERMINED, identify_languages, learned_profiles
from ledgerlens.llm.line_templates import drop_recurring_lines
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.source_mix import mixed_documents
from ledgerlens.llm.tables import unused_name
from ledgerlens.session import materialize

# A document needs this much confidence in its language to stay.
LEAST_LANGUAGE_SCORE = 0.3


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is among ``ids``, and those without a doc_id."""
    kept = docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return kept.unionByName(docs.filter("doc_id is null"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    found = identify_languages(docs, learned_profiles(docs)).filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return _with_ids(docs, found)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; documents that held nothing else go."""
    dropped = unused_name(docs, "dropped_lines")
    cleaned = drop_recurring_lines(docs, count_as=dropped)
    left = (F.col(dropped) == 0) | F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))
    cleaned = cleaned.filter(left)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(dropped) > 0, length).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    kept = near_duplicates(docs).filter(F.col("doc_id") == F.col("component_id"))
    return _with_ids(docs, kept)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    # Without a doc_id, a hash of the text stands for it.
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)))
    found = contaminated_documents(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    name = unused_name(docs, "found")
    return docs.join(found.select(F.col("doc_id").alias(name)).distinct(), key == F.col(name), "left_anti").select(docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its share of the words."""
    return mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("lines", without_recurring_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
