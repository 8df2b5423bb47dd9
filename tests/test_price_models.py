"""Tuned price models: sizes of the split and error against the naive forecast."""

from __future__ import annotations

import math

import pytest

from ledgerlens.operators import models, prices
from ledgerlens.plans import price_jobs as jobs


def expected_sizes(rows):
    """Rows that train and test per the split of each venue: number k = round(0.9 n) starts the test."""
    counts = [r["count"] for r in rows.groupBy("venue").count().collect()]
    train = sum(round(n * 0.9) - 1 for n in counts)
    return train, sum(counts) - train


def check(report, name, rows):
    n_train, n_test = expected_sizes(rows)
    assert (report["model"], report["n_train"], report["n_test"]) == (name, n_train, n_test)
    assert math.isclose(report["rmse"] ** 2, report["mse"], rel_tol=1e-9)
    test = prices.ordered_split(prices.number_rows(rows), 0.9).filter("split = 'test'")
    naive = models.regression_metrics(test.withColumn("prediction", test["close"])).first()
    assert report["rmse"] <= 2 * naive["rmse"]


@pytest.mark.parametrize("job,name", [(jobs.fit_linear_regression, "linear"), (jobs.fit_random_forest, "random_forest"),
                                      (jobs.fit_gbt, "gbt")], ids=["linear", "forest", "boosted"])
def test_tuned_models(spark, sf001, job, name):
    report = job(spark, sf001).first()
    check(report, name, jobs.model_table(spark, sf001).dropna())
    if name == "gbt":
        assert {p.split("=")[0] for p in report["best_params"].split(", ")} == {"maxIter", "maxDepth", "stepSize"}


def test_model_rows_are_built_once(spark):
    built = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(len(batch))
            yield batch

    rows = (spark.range(200).mapInPandas(count, "id long")
            .selectExpr("double(id) x", "2D * id + 1 future_price", "if(id < 150, 'train', 'test') split"))
    spec = models.ModelSpec("linear", models._linear, (("regParam", (0.0, 0.1)),))
    report = models.fit_and_report(rows, spec, ["x"])[0].first()
    assert (report["n_train"], report["n_test"], built.value) == (150, 50, 200)


def test_predictions_cover_the_held_out_bars(spark, sf001):
    rows = jobs.price_predictions(spark, sf001)
    held_out = jobs.model_rows(spark, sf001).filter("split = 'test'").select("venue", "id", "ts", "future_price")
    assert rows.drop("prediction").exceptAll(held_out).count() == 0 and rows.count() == held_out.count()
    assert rows.filter("prediction is null").count() == 0


def test_ledger_model_numbers_its_rows_anew(spark, sf001):
    table = jobs.ledger_price_training_set(spark, sf001).dropna()
    assert {"num_tx", "mean_degree", "future_price"} <= set(table.columns) and table.count() > 0
    check(jobs.ledger_price_model(spark, sf001).first(), "glm", table)
