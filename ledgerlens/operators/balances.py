"""Value held by addresses over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import resolve_inputs
from ledgerlens.sources.landing import distinct_outputs


def address_movements(transactions: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """(address, ts, received, spent): one row per addressed output and per input spending one.

    A receipt has the time of its transaction, a spending that of its input. Repeated rows
    count once; an output of a transaction that never landed is not received.
    """
    amount, none = F.col("value").cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)")
    times = transactions.select("tx_hash", "ts").dropDuplicates(["tx_hash"])
    paid = distinct_outputs(outputs.select("tx_hash", "output_index", "value", "address").repartition("tx_hash"))
    received = (paid.filter(F.col("address").isNotNull()).join(times, "tx_hash")
                .select("address", "ts", amount.alias("received"), none.alias("spent")))
    spent = (resolve_inputs(inputs, outputs).filter(F.col("address").isNotNull())
             .select("address", "ts", none.alias("received"), amount.alias("spent")))
    return received.unionByName(spent)


def balance_history(movements: DataFrame) -> DataFrame:
    """Per address and UTC day with a movement: received, spent, net and the running balance.

    Movements are summed per address and day before the running sum, so an exchange address with
    a tenth of all outputs brings one row per day to it. Block clocks are not in order, so a
    balance may be negative for a day.
    """
    wide = "decimal(38,0)"
    daily = movements.groupBy("address", F.to_date("ts").alias("day")).agg(
        F.sum("received").cast(wide).alias("received"), F.sum("spent").cast(wide).alias("spent"))
    so_far = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("net", (F.col("received") - F.col("spent")).cast(wide))
            .withColumn("balance", F.sum("net").over(so_far).cast(wide)))


# DuckDB statement of the daily balance history.
ADDRESS_BALANCE_HISTORY_SQL = """
WITH tx AS (SELECT DISTINCT tx_hash, ts FROM ledger_tx),
outs AS (SELECT DISTINCT tx_hash, output_index, value, address FROM tx_outputs),
ins AS (SELECT DISTINCT tx_hash, input_index, prev_tx_hash, prev_output_index, ts FROM tx_inputs),
moves AS (
  SELECT o.address, tx.ts, o.value::HUGEINT AS received, 0::HUGEINT AS spent
  FROM outs o JOIN tx USING (tx_hash)
  UNION ALL
  SELECT o.address, i.ts, 0, o.value
  FROM ins i JOIN outs o ON o.tx_hash = i.prev_tx_hash AND o.output_index = i.prev_output_index),
daily AS (
  SELECT address, (ts AT TIME ZONE 'UTC')::DATE AS day, sum(received) AS received, sum(spent) AS spent
  FROM moves WHERE address IS NOT NULL GROUP BY ALL)
SELECT address, day, received::DECIMAL(38,0) AS received, spent::DECIMAL(38,0) AS spent,
       (received - spent)::DECIMAL(38,0) AS net,
       (sum(received - spent) OVER (PARTITION BY address ORDER BY day))::DECIMAL(38,0) AS balance
FROM daily
"""
