"""Ordinary least squares for many groups at once, from mergeable factors.

A batch of rows [1, features, label] is reduced to the triangular factor of its QR decomposition. Factors
of two batches, stacked and decomposed again, give the factor of both (a "tall skinny" QR), so a group
of any size is fitted in one pass, and squaring the features never costs digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this ratio of the smallest to the largest singular value (columns scaled to length 1),
# some column is a combination of others and no fit is unique.
RANK_TOLERANCE = 1e-11


def _factor(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r") if len(rows) else rows


def solve_factor(factor: np.ndarray) -> list[float] | None:
    """Intercept and coefficients from the factor of [1, features, label]; None without a unique fit."""
    width = factor.shape[1] - 1
    left, right = factor[:width, :width], factor[:width, width]
    scale = np.linalg.norm(left, axis=0)
    if len(left) < width or not scale.all():
        return None
    singular = np.linalg.svd(left / scale, compute_uv=False)
    if singular[-1] < RANK_TOLERANCE * singular[0]:
        return None
    return (np.linalg.solve(left / scale, right) / scale).tolist()


def fit_least_squares(rows: DataFrame, group: str, features: Column, label: str) -> DataFrame:
    """(group, coefficients) per group: intercept first, then one per element of ``features``.

    ``features`` is an array of doubles of one length within a group; rows hold no nulls. Coefficients
    are null where the rows allow no unique fit. Every batch of rows leaves one small factor per group.
    """
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, part in batch.groupby("key", sort=False):
                table = np.column_stack((np.ones(len(part)), np.stack(part["x"]).reshape(len(part), -1), part["y"]))
                found.append((key, table.shape[1], _factor(table).ravel().tolist()))
            yield pd.DataFrame(found, columns=["key", "width", "factor"])

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        width = int(parts["width"].iloc[0])
        stacked = np.vstack([np.asarray(f).reshape(-1, width) for f in parts["factor"]])
        return pd.DataFrame({"key": [parts["key"].iloc[0]], "coefficients": [solve_factor(_factor(stacked))]})

    return (rows.select(F.col(group).alias("key"), features.alias("x"), F.col(label).cast("double").alias("y"))
            .mapInPandas(reduce, "key string, width int, factor array<double>")
            .groupBy("key").applyInPandas(combine, "key string, coefficients array<double>")
            .withColumnRenamed("key", group))


def predicted(coefficients: Column, features: Column) -> Column:
    """The fitted value for an array of features; null if a feature or the fit is missing."""
    terms = F.zip_with(F.slice(coefficients, F.lit(2), F.size(features)), features, lambda b, x: b * x)
    return F.aggregate(terms, F.element_at(coefficients, 1), lambda total, term: total + term)
