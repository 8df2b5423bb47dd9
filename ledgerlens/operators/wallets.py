"""Wallets: addresses whose money is spent together, and so by one owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.operators.ledger import resolve_inputs
from ledgerlens.session import materialize
from ledgerlens.sources.landing import distinct_outputs


def wallet_clusters(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """(address, wallet, wallet_size, wallet_balance) for every address that was ever paid.

    Each address of a transaction's resolved inputs is linked with the smallest one, so a transaction
    adds one edge per address, not per pair. Unspent value is summed per address before wallets are.
    """
    payers = (resolve_inputs(inputs, outputs).filter(F.col("address").isNotNull())
              .select("tx_hash", "address").distinct())
    payers = materialize(payers, "wallet_payers")
    first = payers.groupBy("tx_hash").agg(F.min("address").alias("dst"))
    links = payers.join(first, "tx_hash").select(F.col("address").alias("src"), "dst").distinct()
    wallets = connected_components(materialize(links, "wallet_links"))

    spent = inputs.select(F.col("prev_tx_hash").alias("tx_hash"),
                          F.col("prev_output_index").try_cast("int").alias("output_index"))
    paid = distinct_outputs(outputs.select("tx_hash", "output_index", "value", "address")).filter(F.col("address").isNotNull())
    none = F.lit(0).cast("decimal(38,0)")
    unspent = (paid.join(spent.withColumn("is_spent", F.lit(True)).distinct(), ["tx_hash", "output_index"], "left")
               .groupBy("address").agg(F.sum(F.when(F.col("is_spent").isNull(), F.col("value").cast("decimal(38,0)"))
                                             .otherwise(none)).alias("held")))
    owned = materialize(unspent.join(wallets, "address", "left").select(
        "address", "held", F.coalesce("component", "address").alias("wallet")), "wallet_owned")
    sums = owned.groupBy("wallet").agg(F.count(F.lit(1)).alias("wallet_size"),
                                       F.sum("held").cast("decimal(38,0)").alias("wallet_balance"))
    return owned.join(sums, "wallet").select("address", "wallet", "wallet_size", "wallet_balance")
