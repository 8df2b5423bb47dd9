"""Regression models of the next close, tuned over a grid and scored on later bars.

Fitting uses Spark ML estimators (distributed aggregation over the training rows); tuning
is TrainValidationSplit with a fixed seed, which refits the best grid point on all
training rows. Metrics are one aggregation pass over the scored rows.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "future_price"
PRICE_FEATURES = ("open", "high", "low", "close", "volume")
LEDGER_FEATURES = ("num_tx", "mean_tx_value", "max_tx_value", "min_tx_value",
                   "mean_degree", "new_addresses")
SEED = 42
TRAIN_RATIO = 0.8
# Training rows worth a task of their own.
ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class ModelSpec:
    """An estimator factory and its tuning grid, as (param name, values) pairs."""
    name: str
    build: callable
    grid: tuple


def _glm():
    return GeneralizedLinearRegression(labelCol=LABEL, featuresCol="features")


def _linear():
    return LinearRegression(labelCol=LABEL, featuresCol="features", maxIter=5)


def _forest():
    return RandomForestRegressor(labelCol=LABEL, featuresCol="features", seed=SEED)


def _tree():
    return DecisionTreeRegressor(labelCol=LABEL, featuresCol="features", seed=SEED)


def _gbt():
    return GBTRegressor(labelCol=LABEL, featuresCol="features", lossType="squared", seed=SEED)


# Tuning grids: 48 points for the generalized linear model, 50 for linear regression,
# 15 for the random forest, 9 for one tree and 36 for gradient-boosted trees.
GLM = ModelSpec("glm", _glm, (
    ("maxIter", (5, 10, 50, 80)),
    ("regParam", (0.0, 0.1, 0.2)),
    ("family", ("gaussian", "gamma")),
    ("link", ("identity", "inverse")),
))
LINEAR = ModelSpec("linear", _linear, (
    ("regParam", (0.0, 0.2, 0.4, 0.6, 0.8)),
    ("elasticNetParam", (0.0, 0.2, 0.4, 0.6, 0.8)),
    ("fitIntercept", (True, False)),
))
RANDOM_FOREST = ModelSpec("random_forest", _forest, (
    ("numTrees", (3, 5, 10, 20, 30)),
    ("maxDepth", (3, 5, 10)),
))
DECISION_TREE = ModelSpec("decision_tree", _tree, (
    ("maxDepth", (3, 5, 10)),
    ("minInstancesPerNode", (1, 3, 5)),
))
GBT = ModelSpec("gbt", _gbt, (
    ("maxIter", (20, 40, 60)),
    ("maxDepth", (5, 8, 10)),
    ("stepSize", (0.1, 0.3, 0.5, 0.7)),
))


def _grid(estimator, spec: ModelSpec):
    builder = ParamGridBuilder()
    for name, values in spec.grid:
        builder = builder.addGrid(estimator.getParam(name), list(values))
    return builder.build()


def tune_model(train: DataFrame, spec: ModelSpec, feature_cols, parallelism: int = 8):
    """TrainValidationSplit on a seeded 80/20 split by RMSE; the winner is refitted on all rows.

    Returns (fitted PipelineModel, best parameter text).
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    estimator = spec.build()
    grid = _grid(estimator, spec)
    tvs = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse"),
        trainRatio=TRAIN_RATIO, seed=SEED, parallelism=parallelism)
    model = Pipeline(stages=[assembler, tvs]).fit(train)
    best = model.stages[-1].bestModel
    # The winner's values of the tuned parameters, read from the refitted model itself.
    names = sorted(name for name, _ in spec.grid)
    text = ", ".join(f"{n}={best.getOrDefault(best.getParam(n))}" for n in names)
    return model, text


def _rounds_scored(grid: dict) -> tuple[list[dict], tuple]:
    """The grid without its numbers of rounds, and those numbers."""
    others = [name for name in grid if name != "maxIter"]
    return [dict(zip(others, values)) for values in itertools.product(*(grid[n] for n in others))], grid["maxIter"]


def tune_boosted(train: DataFrame, spec: ModelSpec, feature_cols, parallelism: int = 8):
    """Tune boosted trees with one fit for all numbers of rounds; returns what tune_model returns.

    Rounds build on each other, so the longest model holds the shorter ones: it is scored after each
    number of rounds in the grid, and 12 fits cover 36 grid points.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    rows = assembler.transform(train).select(LABEL, "features")
    fitted, held = (part.cache() for part in rows.randomSplit([TRAIN_RATIO, 1 - TRAIN_RATIO], seed=SEED))
    points, rounds = _rounds_scored(dict(spec.grid))

    def scores(point: dict) -> list[tuple[float, dict]]:
        model = spec.build().setParams(maxIter=max(rounds), **point).fit(fitted)
        losses = model.evaluateEachIteration(held, "squared")
        return [(math.sqrt(losses[n - 1]), {"maxIter": n, **point}) for n in rounds]

    with ThreadPoolExecutor(parallelism) as pool:
        found = [score for result in pool.map(scores, points) for score in result]
    fitted.unpersist()
    held.unpersist()
    _, best = min(found, key=lambda score: score[0])
    model = spec.build().setParams(**best).fit(rows)
    return PipelineModel([assembler, model]), ", ".join(f"{n}={best[n]}" for n in sorted(best))


def regression_metrics(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction",
                       by: tuple[str, ...] = ()) -> DataFrame:
    """n, rmse, mse, mae, r2 and explained variance in one aggregation pass, per value of ``by`` if given.

    SST is n * var_pop(label); explained variance, mean((prediction - mean(label))^2), is
    var_pop(prediction) + (mean(prediction) - mean(label))^2. Rows with a null label or
    prediction are left out.
    """
    rows = predictions.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(prediction) - F.col(label)
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(label).alias("var_label"),
        F.var_pop(prediction).alias("var_pred"),
        F.avg(label).alias("mean_label"),
        F.avg(prediction).alias("mean_pred"),
    )
    return agg.select(
        *by, "n", F.sqrt("mse").alias("rmse"), "mse", "mae",
        (F.lit(1.0) - F.col("mse") / F.col("var_label")).alias("r2"),
        (F.col("var_pred") + (F.col("mean_pred") - F.col("mean_label")) ** 2).alias("explained_variance"),
    )


def fit_and_report(rows: DataFrame, spec: ModelSpec, feature_cols, split_col: str = "split"):
    """Tune on the 'train' rows, score the 'test' rows, and return (report, predictions).

    The report is one row: model, best_params, n_train, n_test and the five metrics.
    The rows are cached before they are split, so that what they come from runs once for both sides;
    all but the test rows are released once the winner is refitted. Tuning starts thousands of small
    jobs, so the rows are spread over no more tasks than their number is worth.
    """
    cached = rows.cache()
    train = cached.filter(F.col(split_col) == "train")
    test = cached.filter(F.col(split_col) == "test").cache()
    n_train = train.count()
    test.count()
    train = train.coalesce(max(1, n_train // ROWS_PER_TASK))
    model, best = (tune_boosted if spec is GBT else tune_model)(train, spec, feature_cols)
    cached.unpersist()
    predictions = model.transform(test).drop("features")
    metrics = regression_metrics(predictions)
    report = metrics.select(
        F.lit(spec.name).alias("model"), F.lit(best).alias("best_params"),
        F.lit(n_train).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test"),
        "rmse", "mse", "mae", "r2", "explained_variance")
    return report, predictions


# DuckDB statement of the metrics with label = future_price and prediction = close, over
# the BTCUSD training rows.
def _report_sql() -> str:
    from ledgerlens.operators.prices import PRICE_TRAINING_SET_SQL

    return f"WITH t AS ({PRICE_TRAINING_SET_SQL})\n" + """,
r AS (SELECT future_price AS label, close AS prediction FROM t
      WHERE symbol = 'BTCUSD' AND future_price IS NOT NULL AND close IS NOT NULL),
m AS (SELECT avg(label) AS ml FROM r)
SELECT count(*) AS n, sqrt(avg((prediction - label) ^ 2)) AS rmse,
       avg((prediction - label) ^ 2) AS mse, avg(abs(prediction - label)) AS mae,
       1 - sum((prediction - label) ^ 2) / sum((label - ml) ^ 2) AS r2,
       avg((prediction - ml) ^ 2) AS explained_variance
FROM r, m
"""


REGRESSION_REPORT_SQL = _report_sql()
