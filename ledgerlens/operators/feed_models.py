"""One price model per training file, whatever numeric columns the file has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.least_squares import fit_least_squares, predicted
from ledgerlens.operators.models import regression_metrics
from ledgerlens.operators.prices import number_rows, ordered_split
from ledgerlens.session import materialize

ID, DATE, LABEL = "id", "Date", "Futureprice"


def null_counts(rows: DataFrame) -> DataFrame:
    """(file, column, nulls): empty fields per column of each file of named rows."""
    pairs = rows.select("file", F.posexplode("names").alias("at", "column"), "fields")
    missing = F.try_element_at("fields", F.col("at") + 1).isNull()
    return pairs.groupBy("file", "column").agg(F.count_if(missing).alias("nulls"))


def numeric_features(rows: DataFrame) -> DataFrame:
    """(file, features): per file the columns besides id, date and label whose fields are all numbers or empty."""
    pairs = (rows.select("file", F.posexplode("names").alias("at", "column"), "fields")
             .filter(~F.col("column").isin(ID, DATE, LABEL)))
    field = F.try_element_at("fields", F.col("at") + 1)
    is_number = F.count_if(field.isNotNull() & field.try_cast("double").isNull()) == 0
    kept = pairs.groupBy("file", "at", "column").agg((is_number & (F.count(field) > 0)).alias("numeric"))
    named = F.array_sort(F.collect_list(F.when(F.col("numeric"), F.struct("at", "column"))))
    return kept.groupBy("file").agg(named.alias("f")).select("file", F.col("f.at").alias("places"),
                                                            F.col("f.column").alias("features"))


def train_feed_models(rows: DataFrame, train_share: float = 0.9) -> DataFrame:
    """Fit the next price per file on its older rows and report the error on the newer ones.

    ``rows`` come from price_files.read_named_rows. Rows with an empty field are left out, the rest are
    numbered by date and split in time. A file whose training rows allow no unique fit keeps its row,
    with null metrics. Features of a file never reach another one.
    """
    def number(name: str):
        return F.try_element_at("fields", F.array_position("names", F.lit(name)).cast("int"))

    full = (rows.filter(~F.exists("fields", lambda f: f.isNull()) & (F.size("fields") == F.size("names")))
            .join(numeric_features(rows), "file")
            .select(F.col("file").alias("venue"), "features", number(DATE).alias("ts"),
                    F.transform("places", lambda at: F.element_at("fields", at + 1).cast("double")).alias("x"),
                    number(LABEL).cast("double").alias("label")))
    split = materialize(ordered_split(number_rows(full), train_share), "feed_rows")
    fits = fit_least_squares(split.filter("split = 'train'"), "venue", F.col("x"), "label")
    test = (split.filter("split = 'test'").join(fits, "venue", "left")
            .select("venue", "label", predicted(F.col("coefficients"), F.col("x")).alias("prediction")))
    sizes = split.groupBy("venue").agg(F.first("features").alias("features"), F.count_if(F.col("split") == "train").alias("n_train"),
                                       F.count_if(F.col("split") == "test").alias("n_test"))
    metrics = regression_metrics(test, "label", "prediction", by=("venue",)).drop("n")
    return (sizes.join(metrics, "venue", "left")
            .select(F.col("venue").alias("file"), F.array_join("features", ",").alias("features"), "n_train", "n_test",
                    "rmse", "mse", "mae", "r2", "explained_variance"))


def pooled_price_model(table: DataFrame, train_share: float = 0.9) -> DataFrame:
    """One model of the next close for all feeds together against one of its own per feed.

    ``table`` is a training table. Prices enter as ratios to the close, so feeds in different currencies
    can share a model. Rows with a missing value or a close that is not above 0 are left out. Errors are
    in the feed's own currency, next to those of the close as forecast; without a unique fit they are null.
    """
    ratios = [F.col(c) / F.col("close") for c in ("open", "high", "low")]
    rows = ordered_split(number_rows(table.dropna().filter(F.col("close") > 0)), train_share)
    rows = materialize(rows.select("venue", "symbol", "ts", "split", "close", "future_price", F.lit("all").alias("feeds"),
                                   F.array(*ratios, "volume").alias("x"), (F.col("future_price") / F.col("close")).alias("label")),
                       "pooled_rows")
    train = rows.filter("split = 'train'")
    own = fit_least_squares(train, "venue", F.col("x"), "label").withColumnRenamed("coefficients", "own")
    pooled = fit_least_squares(train, "feeds", F.col("x"), "label").withColumnRenamed("coefficients", "pooled")

    def rmse(forecast):
        return F.sqrt(F.avg(F.when(F.col("split") == "test", F.pow(forecast - F.col("future_price"), F.lit(2)))))

    return (rows.join(own, "venue", "left").join(pooled, "feeds", "left").groupBy("venue")
            .agg(F.max_by("symbol", "ts").alias("symbol"), F.count_if(F.col("split") == "train").alias("n_train"),
                 F.count_if(F.col("split") == "test").alias("n_test"),
                 rmse(predicted(F.col("pooled"), F.col("x")) * F.col("close")).alias("pooled_rmse"),
                 rmse(predicted(F.col("own"), F.col("x")) * F.col("close")).alias("own_rmse"),
                 rmse(F.col("close")).alias("naive_rmse")))
