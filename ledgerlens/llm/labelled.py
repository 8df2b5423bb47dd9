"""Training rows for classifiers: a stated part of the documents, sampled to a stated size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import uniform


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(rows: DataFrame, label: str, per_label: int, seed: int = 5) -> DataFrame:
    """About ``per_label`` rows of each non-null label (all if there are fewer), repeatably."""
    labelled = rows.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    rate = F.lit(0.0)
    for value, n in counts.items():
        rate = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(rate)
    return labelled.filter(uniform(F.col("doc_id"), F.lit(seed)) < rate)
