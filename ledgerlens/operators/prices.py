"""Hourly price bars: parsing, labelling with the next close, numbering, splitting, scaling.

Every window is partitioned by venue (one feed), so a feed's bars are ordered within one
task while thousands of feeds spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerlens.functions.buckets import parse_date_text
from ledgerlens.operators.least_squares import fit_least_squares, predicted

BAR_COLUMNS = ("open", "high", "low", "close", "volume")


def parse_bars(raw: DataFrame) -> DataFrame:
    """Typed bars: one row per (venue, ts), ts parsed from the date text alone.

    The epoch column is not used: some feeds round it to a few significant digits. Rows
    whose date text fits no known spelling are left out; repeated bars are exact copies.
    """
    return (raw.select("venue", "symbol", parse_date_text("date_text").alias("ts"),
                       *[F.col(c).cast("double").alias(c) for c in BAR_COLUMNS])
            .filter(F.col("ts").isNotNull())
            .dropDuplicates(["venue", "ts"]))


def _by_venue(order_desc: bool = False):
    order = F.col("ts").desc() if order_desc else F.col("ts").asc()
    return Window.partitionBy("venue").orderBy(order)


def label_next_close(bars: DataFrame) -> DataFrame:
    """future_price = close of the next bar of the same venue in time, across gaps."""
    return bars.withColumn("future_price", F.lead("close").over(_by_venue()))


def number_rows(df: DataFrame, newest_first: bool = False) -> DataFrame:
    """id numbers the rows of each venue from 1, oldest first unless newest_first."""
    return df.withColumn("id", F.row_number().over(_by_venue(newest_first)).cast("long"))


def drop_unlabelled(labelled: DataFrame) -> DataFrame:
    """Rows that have a next close."""
    return labelled.filter(F.col("future_price").isNotNull())


def fill_unlabelled(labelled: DataFrame, value: float) -> DataFrame:
    """The missing next close replaced by ``value``."""
    return labelled.fillna(float(value), subset=["future_price"])


TRAINING_COLUMNS = ("venue", "symbol", "id", "ts", "open", "high", "low", "close", "volume",
                    "future_price")


def training_table(bars: DataFrame, newest_first: bool = False) -> DataFrame:
    """Label, drop each venue's newest (unlabelled) bar, then number the rest from 1."""
    labelled = drop_unlabelled(label_next_close(bars))
    return number_rows(labelled, newest_first).select(*TRAINING_COLUMNS)


def training_table_filled(bars: DataFrame, fill_price: float) -> DataFrame:
    """Like training_table but the newest bar stays, labelled with ``fill_price``."""
    labelled = fill_unlabelled(label_next_close(bars), fill_price)
    return number_rows(labelled).select(*TRAINING_COLUMNS)


def ordered_split(df: DataFrame, p: float = 0.9, order_col: str = "id") -> DataFrame:
    """Add ``split``: per venue with n rows, k = round-half-even(n * p); order < k trains.

    ``order_col`` numbers the rows from 1 in time order. The row count per venue is a
    window count, so the split needs no driver round trip.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("venue"))
    k = F.bround(n * F.lit(p), 0)
    return df.withColumn("split", F.when(F.col(order_col) < k, F.lit("train")).otherwise(F.lit("test")))


def scale_by_stddev(df: DataFrame, columns=BAR_COLUMNS) -> DataFrame:
    """Each column divided by its sample standard deviation within the venue, not centred.

    A null value stays null; a column whose deviation is 0 or undefined scales to 0.0.
    """
    w = Window.partitionBy("venue")
    out = df
    for c in columns:
        s = F.stddev_samp(F.col(c)).over(w)
        out = out.withColumn(
            f"{c}_scaled",
            F.when(F.col(c).isNull(), F.lit(None).cast("double"))
            .when(s.isNull() | (s == 0), F.lit(0.0))
            .otherwise(F.col(c) / s))
    return out


def feed_gaps(bars: DataFrame) -> DataFrame:
    """Every whole hour strictly between two consecutive bars of a venue that has no bar.

    Consecutive bars are paired with ``lead``; only pairs with a whole hour between them expand,
    so the work grows with the number of missing hours, not with the feed's time range.
    """
    nxt = F.lead("ts").over(_by_venue())
    paired = bars.select("venue", "symbol", "ts", nxt.alias("next_ts"))
    first = F.date_trunc("hour", "ts") + F.expr("INTERVAL 1 HOUR")
    last = F.date_trunc("hour", F.col("next_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    return paired.filter(first <= last).select(
        "venue", "symbol", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("ts"))


def missing_value_counts(df: DataFrame) -> DataFrame:
    """One row: per column, rows that are null (or NaN, for floating-point columns)."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, DoubleType) or field.dataType.typeName() == "float":
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).cast("long").alias(field.name))
    return df.agg(*aggs)


def forecast_next_close(bars: DataFrame) -> DataFrame:
    """Per venue: its newest bar and the close expected after it.

    The forecast is an ordinary least-squares fit of the next close on the bar's own columns, over all
    labelled bars of the venue without nulls. It is null if the newest bar lacks a value or the bars
    allow no unique fit.
    """
    labelled = label_next_close(bars)
    features = F.array(*[F.col(c) for c in BAR_COLUMNS])
    fits = fit_least_squares(labelled.dropna(subset=[*BAR_COLUMNS, "future_price"]), "venue", features, "future_price")
    newest = bars.groupBy("venue").agg(F.max_by(F.struct("symbol", "ts", *BAR_COLUMNS), "ts").alias("bar"))
    return (newest.select("venue", "bar.*").join(fits, "venue", "left")
            .select("venue", "symbol", "ts", "close", predicted(F.col("coefficients"), features).alias("forecast")))


# DuckDB statement of bar parsing; strptime tries the same spellings in the same order.
PARSE_PRICE_BARS_SQL = """
WITH p AS (
  SELECT venue, symbol,
         coalesce(try_strptime(date_text, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(date_text, '%Y/%-m/%-d %-H:%M'),
                  try_strptime(date_text, '%Y-%m-%d-%H-%M'),
                  try_strptime(date_text, '%Y-%m-%d-%H'),
                  try_strptime(date_text, '%Y/%-m/%-d-%-H'),
                  try_strptime(date_text, '%Y/%-m/%-d-%-H:')) AS ts,
         open, high, low, close, volume
  FROM price_bars)
SELECT DISTINCT venue, symbol, ts, open, high, low, close, volume FROM p WHERE ts IS NOT NULL
"""

_BARS_CTE = f"WITH bars AS ({PARSE_PRICE_BARS_SQL})\n"

# DuckDB statement of the training table: next close per venue, newest bar dropped, ids from 1.
PRICE_TRAINING_SET_SQL = _BARS_CTE + """,
l AS (SELECT *, lead(close) OVER (PARTITION BY venue ORDER BY ts) AS future_price FROM bars)
SELECT venue, symbol, row_number() OVER (PARTITION BY venue ORDER BY ts) AS id, ts,
       open, high, low, close, volume, future_price
FROM l WHERE future_price IS NOT NULL
"""

# DuckDB statement of the filled training table, fill price 67000.0.
FILL_UNLABELLED_SQL = _BARS_CTE + """,
l AS (SELECT *, coalesce(lead(close) OVER (PARTITION BY venue ORDER BY ts), 67000.0) AS future_price
      FROM bars)
SELECT venue, symbol, row_number() OVER (PARTITION BY venue ORDER BY ts) AS id, ts,
       open, high, low, close, volume, future_price
FROM l
"""

# DuckDB statement of the per-venue ordered split at p = 0.9 (round half to even).
ORDERED_SPLIT_SQL = f"WITH t AS ({PRICE_TRAINING_SET_SQL})\n" + """
SELECT venue, id, ts,
       CASE WHEN id < round_even(count(*) OVER (PARTITION BY venue) * 0.9, 0) THEN 'train'
            ELSE 'test' END AS split
FROM t
"""

# DuckDB statement of missing values per bar-export column.
MISSING_VALUE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE unix_ms IS NULL OR isnan(unix_ms)) AS unix_ms,
       count(*) FILTER (WHERE date_text IS NULL) AS date_text,
       count(*) FILTER (WHERE symbol IS NULL) AS symbol,
       count(*) FILTER (WHERE venue IS NULL) AS venue,
       count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS open,
       count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS high,
       count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS low,
       count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS close,
       count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS volume
FROM price_bars
"""

# DuckDB statement of missing hours inside each feed's range.
PRICE_FEED_GAPS_SQL = _BARS_CTE + """,
r AS (SELECT venue, date_trunc('hour', min(ts)) AS lo, max(ts) AS hi, any_value(symbol) AS symbol FROM bars GROUP BY venue),
h AS (SELECT venue, symbol, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM r)
SELECT h.venue, h.symbol, h.ts FROM h
WHERE h.ts > (SELECT min(ts) FROM bars b WHERE b.venue = h.venue)
  AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.venue = h.venue AND b.ts = h.ts)
"""

# DuckDB statement of per-venue scaling by the sample standard deviation.
SCALED_PRICE_FEATURES_SQL = f"WITH t AS ({PRICE_TRAINING_SET_SQL})\n" + """,
s AS (SELECT venue, stddev_samp(open) AS so, stddev_samp(high) AS sh, stddev_samp(low) AS sl,
             stddev_samp(close) AS sc, stddev_samp(volume) AS sv FROM t GROUP BY venue)
SELECT t.venue, t.id,
       CASE WHEN t.open IS NULL THEN NULL WHEN coalesce(s.so, 0) = 0 THEN 0.0 ELSE t.open / s.so END AS open_scaled,
       CASE WHEN t.high IS NULL THEN NULL WHEN coalesce(s.sh, 0) = 0 THEN 0.0 ELSE t.high / s.sh END AS high_scaled,
       CASE WHEN t.low IS NULL THEN NULL WHEN coalesce(s.sl, 0) = 0 THEN 0.0 ELSE t.low / s.sl END AS low_scaled,
       CASE WHEN t.close IS NULL THEN NULL WHEN coalesce(s.sc, 0) = 0 THEN 0.0 ELSE t.close / s.sc END AS close_scaled,
       CASE WHEN t.volume IS NULL THEN NULL WHEN coalesce(s.sv, 0) = 0 THEN 0.0 ELSE t.volume / s.sv END AS volume_scaled
FROM t JOIN s ON s.venue = t.venue
"""
