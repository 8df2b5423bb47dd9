"""Per-bucket ledger features: transaction statistics and address-graph statistics.

The grain (hour or minute) is an argument. Means of satoshi values are an exact integer sum
(as decimal) divided by the count, so they do not depend on the order of summation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import bucket
from ledgerlens.operators import graph


def exact_mean(col: str):
    """Mean of a long column as sum(decimal) / count, rounded once to double."""
    return (F.sum(F.col(col).cast("decimal(38,0)")).cast("double")
            / F.count(F.col(col)).cast("double"))


def transaction_stats(values: DataFrame, unit: str = "hour") -> DataFrame:
    """Per bucket: num_tx and the mean, largest and smallest transaction value.

    ``values`` is the output of ledger.transaction_values (one row per transaction).
    """
    return (values.groupBy(bucket("ts", unit).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("num_tx"),
                 exact_mean("tx_value").alias("mean_tx_value"),
                 F.max("tx_value").alias("max_tx_value"),
                 F.min("tx_value").alias("min_tx_value")))


def day_rollup(values: DataFrame, ends: DataFrame) -> DataFrame:
    """Per UTC day: the hours that have both transactions and edges, rolled up from exact sums and counts."""
    wide = "decimal(38,0)"
    hours = values.groupBy(bucket("ts").alias("bucket")).agg(
        F.count(F.lit(1)).alias("num_tx"), F.sum(F.col("tx_value").cast(wide)).alias("total"),
        F.max("tx_value").alias("highest"), F.min("tx_value").alias("lowest"))
    days = hours.join(graph.bucket_states(ends), "bucket").groupBy(F.to_date("bucket").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("num_tx").alias("num_tx"), F.sum("total").cast(wide).alias("total_tx_value"),
        F.max("highest").alias("max_tx_value"), F.min("lowest").alias("min_tx_value"), F.sum("edges").alias("edges"),
        F.sum("addresses").alias("address_hours"), F.sum("new_addresses").alias("new_addresses"))
    return days.select(
        "day", "hours", "num_tx", "total_tx_value",
        (F.col("total_tx_value").cast("double") / F.col("num_tx")).alias("mean_tx_value"), "max_tx_value", "min_tx_value",
        "edges", "address_hours", (2 * F.col("edges") / F.col("address_hours")).alias("mean_degree"), "new_addresses")


def address_features(ends: DataFrame) -> DataFrame:
    """Per bucket with edges: local mean degree and the count of addresses first seen then.

    A bucket in which no address is new gets 0, so the column is usable as a model feature.
    """
    return graph.local_degree_and_new(ends)


def merge_features(left: DataFrame, right: DataFrame, on: str = "bucket") -> DataFrame:
    """Buckets present in both feature tables, with the columns of both."""
    return left.join(right, on, "inner")


def hourly_feature_table(tx_stats: DataFrame, addr_features: DataFrame) -> DataFrame:
    """The flagship hourly table: transaction statistics joined to address features."""
    return merge_features(tx_stats, addr_features).select(
        "bucket", "num_tx", "mean_tx_value", "max_tx_value", "min_tx_value",
        "mean_degree", "new_addresses")


# DuckDB statement of per-bucket transaction statistics; {unit} is hour or minute.
TRANSACTION_STATS_SQL = """
WITH tx AS (SELECT DISTINCT tx_hash, ts FROM ledger_tx),
outs AS (SELECT DISTINCT tx_hash, output_index, value FROM tx_outputs),
v AS (SELECT tx_hash, sum(value) AS v FROM outs GROUP BY tx_hash),
t AS (SELECT date_trunc('{unit}', tx.ts AT TIME ZONE 'UTC') AS bucket,
             coalesce(v.v, 0)::HUGEINT AS tx_value
      FROM tx LEFT JOIN v ON v.tx_hash = tx.tx_hash)
SELECT bucket, count(*) AS num_tx, sum(tx_value)::DOUBLE / count(*) AS mean_tx_value,
       max(tx_value)::BIGINT AS max_tx_value, min(tx_value)::BIGINT AS min_tx_value
FROM t GROUP BY bucket
"""

HOURLY_TRANSACTION_FEATURES_SQL = TRANSACTION_STATS_SQL.replace("{unit}", "hour")
MINUTE_TRANSACTION_FEATURES_SQL = TRANSACTION_STATS_SQL.replace("{unit}", "minute")


def _merge_sql() -> str:
    from ledgerlens.operators.graph import HOURLY_ADDRESS_FEATURES_SQL

    return f"""
SELECT t.bucket, t.num_tx, t.mean_tx_value, t.max_tx_value, t.min_tx_value,
       a.mean_degree, a.new_addresses
FROM ({HOURLY_TRANSACTION_FEATURES_SQL}) t JOIN ({HOURLY_ADDRESS_FEATURES_SQL}) a
  ON a.bucket = t.bucket
"""


# DuckDB statement of the merged hourly feature table.
MERGE_HOURLY_FEATURES_SQL = _merge_sql()


def fee_stats(fees: DataFrame, unit: str = "hour", accuracy: int = 10_000) -> DataFrame:
    """Per bucket of fully resolved transactions: count, exact mean, min, max and an
    approximate median fee (rank error at most n / accuracy)."""
    return (fees.groupBy(bucket("ts", unit).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("num_tx"), exact_mean("fee").alias("mean_fee"),
                 F.min("fee").alias("min_fee"), F.max("fee").alias("max_fee"),
                 F.percentile_approx("fee", 0.5, accuracy).alias("p50_fee")))


def inflow_to(parties: DataFrame, receivers: DataFrame, unit: str = "hour") -> DataFrame:
    """Per bucket: flow value and edges paid to ``receivers`` (column address, each once), and
    the bucket's total flow value, from the rows of ledger.transaction_parties."""
    marked = parties.join(receivers.select("address", F.lit(True).alias("heavy")), "address", "left")
    heavy = F.coalesce(F.col("heavy"), F.lit(False))
    paid = F.col("out_value").cast("double") * F.col("known_in_value") / F.col("s")
    return (marked.groupBy(bucket("ts", unit).alias("bucket")).agg(
        F.sum(F.when(heavy, paid).otherwise(0.0)).alias("inflow_value"),
        F.sum(F.when(heavy, F.col("outs") * F.col("known_ins")).otherwise(0)).alias("inflow_edges"),
        F.sum(paid).alias("total_value"), F.sum(F.col("outs") * F.col("known_ins")).alias("edges"))
        .filter(F.col("edges") > 0).drop("edges")
        .withColumn("inflow_share", F.col("inflow_value") / F.col("total_value")))


def _day_rollup_sql() -> str:
    from ledgerlens.operators.graph import HOURLY_EDGES_SQL

    return HOURLY_EDGES_SQL + """,
tx AS (SELECT DISTINCT tx_hash, ts FROM ledger_tx),
sums AS (SELECT tx_hash, sum(value) AS v FROM (SELECT DISTINCT tx_hash, output_index, value FROM tx_outputs) GROUP BY 1),
hours AS (SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS bucket, count(*) AS n, sum(coalesce(v, 0)) AS total,
                 max(coalesce(v, 0)) AS hi, min(coalesce(v, 0)) AS lo
          FROM tx LEFT JOIN sums USING (tx_hash) GROUP BY 1),
graph AS (SELECT bucket, count(*) / 2 AS edges, count(DISTINCT id) AS addresses FROM ends GROUP BY bucket),
fresh AS (SELECT bucket, count(*) AS n FROM (SELECT min(bucket) AS bucket FROM ends GROUP BY id) GROUP BY bucket)
SELECT bucket::DATE AS day, count(*) AS hours, sum(h.n)::BIGINT AS num_tx, sum(total)::DECIMAL(38,0) AS total_tx_value,
       sum(total)::DOUBLE / sum(h.n) AS mean_tx_value, max(hi)::BIGINT AS max_tx_value, min(lo)::BIGINT AS min_tx_value,
       sum(edges)::BIGINT AS edges, sum(addresses)::BIGINT AS address_hours, 2 * sum(edges) / sum(addresses) AS mean_degree,
       sum(coalesce(fresh.n, 0))::BIGINT AS new_addresses
FROM hours h JOIN graph USING (bucket) LEFT JOIN fresh USING (bucket) GROUP BY 1
"""


# DuckDB statement of the daily rollup.
LEDGER_DAY_ROLLUP_SQL = _day_rollup_sql()
