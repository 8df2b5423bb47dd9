"""Folders of CSV files with columns known by name, and least-squares fits per feed."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import prices
from ledgerlens.operators.least_squares import fit_least_squares
from ledgerlens.plans import price_jobs as jobs
from ledgerlens.sources import price_files

FEATURES = ["open", "high", "low", "close", "volume"]


def test_columns_are_found_by_name(spark, tmp_path):
    """Made-up bars: other column orders, CRLF, a byte order mark, no final line end, an unknown column."""
    (tmp_path / "a.csv").write_bytes(
        b"Timestamp,Date,Symbol,Open,High,Low,Close,Volume\n1.7E+12,2024-03-05 02:00:00,BTCUSD,1,2,0.5,12.5,\n"
        b"1.7E+12,2024-03-05 01:00:00,BTCUSD,1,2,0.5,11.5,3\n1.7E+12,2024-03-05 00:00:00,BTCUSD,1,2,0.5,10.5,4\n")
    (tmp_path / "b.csv").write_bytes(
        b'\xef\xbb\xbfClose,Note,Low,High,Open,Volume,Symbol,Date\r\n7,"x, y",1,2,3,4,BTCEUR,2024/3/5 1:00\r\n'
        b"8,,1,2,3,4,BTCEUR,2024/3/5 2:00")
    got = sorted(tuple(r) for r in jobs.process_price_files(spark, str(tmp_path)).collect())
    assert got == [("a.csv", 1, "2024-03-05-00-00", 1, 2, 0.5, 10.5, 4, 11.5),
                   ("a.csv", 2, "2024-03-05-01-00", 1, 2, 0.5, 11.5, 3, 12.5),
                   ("b.csv", 1, "2024-03-05-01-00", 3, 2, 1, 7, 4, 8)]


def test_a_price_file_without_a_needed_column_is_refused(spark, tmp_path):
    (tmp_path / "c.csv").write_text("Date,Close\n2024-03-05 02:00:00,1\n")
    with pytest.raises(Exception, match="c.csv has no column"):
        price_files.read_price_files(spark, str(tmp_path)).collect()


def test_fits_equal_numpy_however_the_rows_are_split(spark):
    rng = np.random.default_rng(1)
    rows, want = [], {}
    for g, n in {"few": 3, "exact": 4, "many": 500, "copied column": 60}.items():
        x = rng.normal(50_000, 30, (n, 3))
        if g == "copied column":
            x[:, 2] = x[:, 0]
        y = x @ [0.5, -1, 2] + rng.normal(size=n)
        rows += [(g, a.tolist(), float(b)) for a, b in zip(x, y)]
        want[g] = None if g in ("few", "copied column") else np.linalg.lstsq(np.c_[np.ones(n), x], y)[0]
    df = spark.createDataFrame(rows, "g string, x array<double>, y double").repartition(7)
    got = {r.g: r.coefficients for r in fit_least_squares(df, "g", F.col("x"), "y").collect()}
    assert got.keys() == want.keys()
    for g, expected in want.items():
        assert got[g] is None if expected is None else np.allclose(got[g], expected, rtol=1e-6)


def test_forecast_of_every_feed(spark, sf001):
    table = jobs.prices.training_table(jobs.bars(spark, sf001)).toPandas().dropna()
    newest = jobs.bars(spark, sf001).toPandas().sort_values("ts").groupby("venue").last()
    got = jobs.forecast_next_close(spark, sf001).toPandas().set_index("venue")
    assert set(got.index) == set(newest.index)
    for venue, rows in table.groupby("venue"):
        fit = np.linalg.lstsq(np.c_[np.ones(len(rows)), rows[FEATURES]], rows["future_price"])[0]
        expected = fit[0] + newest.loc[venue, FEATURES].to_numpy(float) @ fit[1:]
        assert np.isclose(got.loc[venue, "forecast"], expected, rtol=1e-7, equal_nan=True)
        assert got.loc[venue, "ts"] == newest.loc[venue, "ts"]


def test_feed_models_use_the_columns_of_their_own_file(spark, tmp_path):
    rng = np.random.default_rng(2)
    want = {}
    for name, extra in (("a.csv", ["Fees"]), ("b.csv", []), ("c.csv", ["Same"])):
        n = 80
        table = pd.DataFrame({"id": range(1, n + 1), "Date": [f"2024-03-{1 + i // 24:02d}-{i % 24:02d}-00" for i in range(n)],
                              "Close": rng.normal(100, 5, n), "Note": "text"})
        for column in extra:
            table[column] = table["Close"] if column == "Same" else rng.normal(size=n)
        table["Futureprice"] = table["Close"] * 1.5 + rng.normal(size=n)
        table.loc[5, "Close"] = None
        table.sample(frac=1, random_state=1).to_csv(tmp_path / name, index=False)
        rows, features = table.dropna(), ["Close", *extra]
        k = round(len(rows) * 0.9)
        train, test = rows[:k - 1], rows[k - 1:]
        fit = np.linalg.lstsq(np.c_[np.ones(len(train)), train[features]], train["Futureprice"])[0]
        error = fit[0] + test[features] @ fit[1:] - test["Futureprice"]
        want[name] = (",".join(features), len(train), len(test), None if extra == ["Same"] else float((error ** 2).mean()))
    got = {r.file: (r.features, r.n_train, r.n_test, r.mse) for r in jobs.train_feed_models(spark, str(tmp_path)).collect()}
    assert {f: r[:3] for f, r in got.items()} == {f: r[:3] for f, r in want.items()}
    assert got["c.csv"][3] is None
    assert np.allclose([got[f][3] for f in ("a.csv", "b.csv")], [want[f][3] for f in ("a.csv", "b.csv")])


def test_pooled_model_of_every_feed(spark, data_root):
    """Both fits by numpy over the same rows, of several feeds."""
    folder = str(data_root / "sf0.1")
    rows = prices.training_table(jobs.bars(spark, folder)).dropna().toPandas().sort_values(["venue", "ts"])
    x = np.column_stack([np.ones(len(rows)), *(rows[c] / rows["close"] for c in ("open", "high", "low")), rows["volume"]])
    y, venue = (rows["future_price"] / rows["close"]).to_numpy(), rows["venue"].to_numpy()
    number, size = rows.groupby("venue").cumcount() + 1, rows.groupby("venue")["ts"].transform("size")
    train = (number < np.round(size * 0.9)).to_numpy()
    pooled = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    got = {r.venue: r for r in jobs.pooled_price_model(spark, folder).collect()}
    assert set(got) == set(venue) and len(got) > 1
    for name, r in got.items():
        mine = venue == name
        own = np.linalg.lstsq(x[mine & train], y[mine & train], rcond=None)[0]
        test = mine & ~train
        close, actual = rows["close"].to_numpy()[test], rows["future_price"].to_numpy()[test]
        errors = [np.sqrt(np.mean((f - actual) ** 2)) for f in (x[test] @ pooled * close, x[test] @ own * close, close)]
        assert (r.n_train, r.n_test) == ((mine & train).sum(), test.sum())
        assert np.allclose([r.pooled_rmse, r.own_rmse, r.naive_rmse], errors, rtol=1e-6)
