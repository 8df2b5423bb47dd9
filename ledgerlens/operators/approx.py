"""Approximate per-bucket statistics with stated error bounds.

Distinct counts use HyperLogLog++ (approx_count_distinct) and quantiles use Spark's
Greenwald-Khanna style percentile_approx. Both are mergeable sketches, so each task
summarises its rows and only the sketches are shuffled: the cost does not depend on how
many rows or distinct values an hour holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import bucket
from ledgerlens.session import materialize
from ledgerlens.sources.landing import distinct_outputs

# Relative standard deviation of the distinct-count sketch. At 1% the stated 10% bound is
# ten standard errors away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy (0.1% of n here).
QUANTILE_ACCURACY = 1000
QUANTILES = (0.5, 0.9, 0.99)


def hourly_distinct_payees(transactions: DataFrame, outputs: DataFrame,
                           unit: str = "hour", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per bucket with a paid address: an estimate of the distinct addresses paid.

    Repeated landings need no dedup: they repeat addresses, which a distinct count ignores.
    """
    tx = transactions.select("tx_hash", bucket("ts", unit).alias("bucket"))
    paid = outputs.select("tx_hash", "address").filter(F.col("address").isNotNull())
    return (paid.join(tx, "tx_hash")
            .groupBy("bucket").agg(F.approx_count_distinct("address", rsd).alias("est_payees")))


def value_quantiles(values: DataFrame, unit: str = "hour",
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per bucket: exact num_tx and approximate p50, p90 and p99 of tx_value."""
    q = F.percentile_approx("tx_value", list(QUANTILES), accuracy)
    return (values.groupBy(bucket("ts", unit).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("num_tx"), q.alias("q"))
            .select("bucket", "num_tx", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_receivers(outputs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Addresses receiving at least ``min_share`` of all (distinct, addressed) outputs.

    The per-address counts are a grouped count with map-side partial aggregation, so the
    heaviest address costs one row per task in the shuffle; the counts are exact, which is
    within any stated error. The counts are written once; their sum N comes back to
    the driver as one number and the threshold filter runs on the written counts.
    """
    outs = distinct_outputs(outputs.select("tx_hash", "output_index", "address")).filter(
        F.col("address").isNotNull())
    counts = materialize(outs.groupBy("address").agg(F.count(F.lit(1)).alias("est_outputs")),
                         "receiver_counts")
    n = counts.agg(F.sum("est_outputs")).first()[0] or 0
    return counts.filter(F.col("est_outputs") >= F.lit(min_share * n))
