"""Price preparation jobs against DuckDB restatements, and model report sanity."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows, duckdb_frame
from ledgerlens.operators import models, prices
from ledgerlens.plans import price_jobs as jobs

CASES = [
    (jobs.parse_price_bars, prices.PARSE_PRICE_BARS_SQL),
    (jobs.price_training_set, prices.PRICE_TRAINING_SET_SQL),
    (jobs.fill_unlabelled, prices.FILL_UNLABELLED_SQL),
    (jobs.ordered_split, prices.ORDERED_SPLIT_SQL),
    (jobs.missing_value_counts, prices.MISSING_VALUE_COUNTS_SQL),
    (jobs.price_feed_gaps, prices.PRICE_FEED_GAPS_SQL),
    (jobs.scaled_price_features, prices.SCALED_PRICE_FEATURES_SQL),
    (jobs.regression_report, models.REGRESSION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    folder = str(data_root / scale)
    assert_same_rows(job(spark, folder), duckdb_frame(folder, sql))


def _naive_rmse(spark, folder):
    rows = jobs.model_rows(spark, folder).filter("split = 'test'")
    return models.regression_metrics(rows.withColumn("prediction", rows["close"])).first()["rmse"]


def test_glm_report_beats_twice_naive(spark, sf001):
    report = jobs.price_model_training(spark, sf001).first()
    assert report["model"] == "glm"
    assert math.isclose(report["rmse"] ** 2, report["mse"], rel_tol=1e-9)
    assert report["rmse"] <= 2 * _naive_rmse(spark, sf001)
    assert report["n_train"] > 0 and report["n_test"] > 0


def test_decision_tree_report(spark, sf001):
    report = jobs.fit_decision_tree(spark, sf001).first()
    assert report["model"] == "decision_tree"
    assert "maxDepth=" in report["best_params"]
    assert report["rmse"] <= 2 * _naive_rmse(spark, sf001)
