"""Hand-worked price cases: date spellings, next-close labels, split sizes and metrics."""

from __future__ import annotations

import math
from datetime import datetime

from ledgerlens.operators import models, prices


def _raw(spark, rows):
    return spark.createDataFrame(rows, "unix_ms double, date_text string, symbol string, venue string, "
                                       "open double, high double, low double, close double, volume double")


def test_every_date_spelling_parses(spark):
    texts = ["2024-03-05 07:00:00", "2024/3/5 7:00", "2024-03-05-07-00", "2024-03-05-07",
             "2024/3/5-7", "2024/3/5-7:"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(prices.parse_date_text("t")).collect()]
    assert got == [datetime(2024, 3, 5, 7)] * len(texts)


def test_unparseable_dates_drop_and_copies_fold(spark):
    rows = [(1.0, "2024-03-05 07:00:00", "BTCUSD", "v", 1.0, 1.0, 1.0, 1.0, None),
            (1.0, "2024-03-05 07:00:00", "BTCUSD", "v", 1.0, 1.0, 1.0, 1.0, None),
            (1.0, "not a date", "BTCUSD", "v", 1.0, 1.0, 1.0, 1.0, 1.0)]
    assert prices.parse_bars(_raw(spark, rows)).count() == 1


def test_next_close_across_gap_and_ids_oldest_first(spark):
    closes = [(0, 56356.18), (1, 56076.09), (3, 57335.37)]
    rows = [(0.0, f"2021-11-22 {h:02d}:00:00", "BTCUSD", "v", c, c, c, c, 1.0) for h, c in closes]
    table = prices.training_table(prices.parse_bars(_raw(spark, rows))).orderBy("id").collect()
    assert [(r["id"], r["future_price"]) for r in table] == [(1, 56076.09), (2, 57335.37)]
    filled = prices.training_table_filled(prices.parse_bars(_raw(spark, rows)), 58179.93)
    assert [r["future_price"] for r in filled.orderBy("id").collect()] == [56076.09, 57335.37, 58179.93]


def test_split_sizes_round_half_to_even(spark):
    def split(n):
        df = spark.createDataFrame([("v", i) for i in range(1, n + 1)], "venue string, id long")
        got = prices.ordered_split(df, 0.9).groupBy("split").count().collect()
        return {r["split"]: r["count"] for r in got}

    assert split(168) == {"train": 150, "test": 18}
    assert split(5) == {"train": 3, "test": 2}


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (6.0, 5.0)],
                               "future_price double, prediction double")
    r = models.regression_metrics(df).first()
    assert r["n"] == 4
    assert math.isclose(r["mse"], 1.5) and math.isclose(r["rmse"], math.sqrt(1.5))
    assert math.isclose(r["mae"], 1.0) and math.isclose(r["r2"], 4 / 7)
    assert math.isclose(r["explained_variance"], 2.5)


def test_gaps_listed_between_bars(spark):
    rows = [(0.0, f"2024-03-05 {h:02d}:00:00", "BTCUSD", "v", 1.0, 1.0, 1.0, 1.0, 1.0) for h in (0, 1, 4)]
    gaps = prices.feed_gaps(prices.parse_bars(_raw(spark, rows))).orderBy("ts").collect()
    assert [r["ts"].hour for r in gaps] == [2, 3]


def test_gaps_are_whole_hours(spark):
    rows = [(0.0, f"2024-03-05 {t}:00", "BTCUSD", "v", 1.0, 1.0, 1.0, 1.0, 1.0) for t in ("00:30", "03:30")]
    gaps = prices.feed_gaps(prices.parse_bars(_raw(spark, rows))).orderBy("ts").collect()
    assert [(r["ts"].hour, r["ts"].minute) for r in gaps] == [(1, 0), (2, 0), (3, 0)]


def test_newest_first_numbering_gives_the_old_split(spark):
    rows = [(0.0, f"2024-03-05 {h:02d}:00:00", "BTCUSD", "v", 1.0, 1.0, 1.0, float(h), 1.0)
            for h in range(11)]
    table = prices.training_table(prices.parse_bars(_raw(spark, rows)), newest_first=True)
    first = table.filter("id = 1").first()
    assert first["ts"].hour == 9  # the newest labelled bar
    split = {r["id"]: r["split"] for r in prices.ordered_split(table, 0.9).collect()}
    assert [i for i, s in sorted(split.items()) if s == "train"] == list(range(1, 9))
