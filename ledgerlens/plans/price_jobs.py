"""Price preparation and model jobs over a landing folder's bar exports and ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import feed_models, models, prices
from ledgerlens.plans.ledger_jobs import hourly_features
from ledgerlens.session import run_folder
from ledgerlens.sources import exports, price_files
from ledgerlens.sources.landing import read_landed

# Price that labels each feed's newest bar when it is kept.
FILL_PRICE = 67000.0
# Share of each feed's rows, oldest first, that trains.
TRAIN_SHARE = 0.9
MODEL_SYMBOL = "BTCUSD"


def bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated bars of the landed exports."""
    return prices.parse_bars(read_landed(spark, folder, "price_bars"))


def parse_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars, written as a Parquet table partitioned by symbol."""
    path = f"{run_folder(spark, 'parse_price_bars')}/bars"
    bars(spark, folder).hint("rebalance", "symbol").write.partitionBy("symbol").parquet(path)
    return spark.read.parquet(path).select(
        "venue", "symbol", "ts", "open", "high", "low", "close", "volume")


def price_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Training table (next close, ids oldest first), written as CSV with a header."""
    table = prices.training_table(bars(spark, folder))
    path = f"{run_folder(spark, 'price_training_set')}/csv"
    return exports.export_and_reload_csv(table, path)


def fill_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Training table keeping each feed's newest bar, labelled with FILL_PRICE."""
    return prices.training_table_filled(bars(spark, folder), FILL_PRICE)


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test for every training row: the earlier 90% of each feed trains."""
    table = prices.training_table(bars(spark, folder))
    return prices.ordered_split(table, TRAIN_SHARE).select("venue", "id", "ts", "split")


def scaled_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Bar features divided by their per-feed sample standard deviation."""
    table = prices.training_table(bars(spark, folder))
    return prices.scale_by_stddev(table).select(
        "venue", "id", *[f"{c}_scaled" for c in prices.BAR_COLUMNS])


def price_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing hourly bar inside each feed's own time range."""
    return prices.feed_gaps(bars(spark, folder))


def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null (or NaN) counts of every column of the landed bar exports."""
    return prices.missing_value_counts(read_landed(spark, folder, "price_bars"))


def regression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the naive forecast (next close = this close) on BTCUSD training rows."""
    table = prices.training_table(bars(spark, folder)).filter(F.col("symbol") == MODEL_SYMBOL)
    return models.regression_metrics(table.withColumn("prediction", F.col("close")))


# ---------------------------------------------------------------- models

def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """BTCUSD training rows, nulls included."""
    return prices.training_table(bars(spark, folder)).filter(F.col("symbol") == MODEL_SYMBOL)


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """BTCUSD training rows without nulls, with the per-venue ordered split."""
    return prices.ordered_split(model_table(spark, folder).dropna(), TRAIN_SHARE)


def _train_price_model(spark: SparkSession, folder: str, spec: models.ModelSpec):
    rows = model_rows(spark, folder)
    return models.fit_and_report(rows, spec, models.PRICE_FEATURES)


def price_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the generalized linear model (48 points); also writes null counts of training rows."""
    rows = model_rows(spark, folder)
    out = run_folder(spark, "price_model_training")
    train = prices.ordered_split(model_table(spark, folder), TRAIN_SHARE).filter(F.col("split") == "train")
    prices.missing_value_counts(train.drop("split")).write.json(f"{out}/training_null_counts")
    report, _ = models.fit_and_report(rows, models.GLM, models.PRICE_FEATURES)
    return report


def price_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out bars scored by the tuned generalized linear model; prints the five earliest."""
    _, predictions = _train_price_model(spark, folder, models.GLM)
    path = f"{run_folder(spark, 'price_predictions')}/predictions"
    predictions.select("venue", "id", "ts", "future_price", "prediction").write.parquet(path)
    result = spark.read.parquet(path)
    result.orderBy("ts", "venue").limit(5).show(truncate=False)
    return result


def fit_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned linear regression (50 points) of the next close, held-out report."""
    return _train_price_model(spark, folder, models.LINEAR)[0]


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned random forest (15 points) of the next close, held-out report."""
    return _train_price_model(spark, folder, models.RANDOM_FOREST)[0]


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned regression tree (9 points) of the next close, held-out report."""
    return _train_price_model(spark, folder, models.DECISION_TREE)[0]


def fit_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned gradient-boosted trees (36 points) of the next close, held-out report."""
    return _train_price_model(spark, folder, models.GBT)[0]


def forecast_next_close(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: the close expected after its newest bar."""
    return prices.forecast_next_close(bars(spark, folder))


def pooled_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: errors of a model shared by all feeds, of the feed's own and of the naive forecast."""
    return feed_models.pooled_price_model(prices.training_table(bars(spark, folder)), TRAIN_SHARE)


# ---------------------------------------------------------------- folders of CSV files

def process_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Label and number the bars of a folder of raw price files; written as CSV with a header, by file."""
    out = f"{run_folder(spark, 'process_price_files')}/training"
    rows = price_files.training_rows(price_files.read_price_files(spark, path))
    rows.write.partitionBy("file").option("header", True).csv(out)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return spark.read.schema(schema).option("header", True).csv(out).select(*rows.columns)


def train_feed_models(spark: SparkSession, path: str) -> DataFrame:
    """One price model per training CSV file of a folder; null counts per column are written first."""
    rows = price_files.read_named_rows(spark, path)
    feed_models.null_counts(rows).write.json(f"{run_folder(spark, 'train_feed_models')}/null_counts")
    return feed_models.train_feed_models(rows, TRAIN_SHARE)


# ---------------------------------------------------------------- prices joined to the ledger

def ledger_price_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """BTCUSD training bars paired with the ledger features of the same hour.

    The feature table has one row per hour of the ledger's time range, so it is small next
    to the bars only when the range is short; the join is left to the planner, which
    broadcasts it when its measured size allows and shuffles otherwise.
    """
    table = prices.training_table(bars(spark, folder)).filter(F.col("symbol") == MODEL_SYMBOL)
    feats = hourly_features(spark, folder).withColumnRenamed("bucket", "ts")
    return table.join(feats, "ts", "inner").select(
        "venue", "id", "ts", "open", "high", "low", "close", "volume", "future_price",
        *models.LEDGER_FEATURES)


def ledger_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned generalized linear model with price and ledger features.

    Hours without ledger features leave gaps in id, so the rows are numbered anew before they are split.
    """
    table = prices.number_rows(ledger_price_training_set(spark, folder).dropna())
    rows = prices.ordered_split(table, TRAIN_SHARE)
    cols = models.PRICE_FEATURES + models.LEDGER_FEATURES
    rows = rows.select("venue", "id", "ts", models.LABEL, "split",
                       *[F.col(c).cast("double").alias(c) for c in cols])
    report, _ = models.fit_and_report(rows, models.GLM, cols)
    return report
