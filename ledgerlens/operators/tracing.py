"""Follow one address's money through the ledger, transaction by transaction.

Money mixes in a transaction: each output holds the share that traced inputs have in all resolved
inputs. So a transaction has one traced fraction, and the fractions are the solution of a linear
system over the spending graph: fraction = own share + sum of (share of a spent transaction) x
(its fraction). The system is solved front by front. A front holds what newly arrives at each
transaction; the next one is a join with the spending links and a grouped sum. A transaction's
hash covers its inputs, so links form no cycle and the fronts end after the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import resolve_inputs
from ledgerlens.session import materialize
from ledgerlens.sources.landing import distinct_outputs

# Fronts up to this many rows (a hash and a number each, about 20 MB) are copied to every task,
# so the spending links stay where they are; larger ones meet the links by a shuffle.
COPIED_FRONT_ROWS = 200_000


def busiest_receiver(outputs: DataFrame) -> str | None:
    """The address with the most distinct outputs, ties to the smaller; null if no output has one."""
    top = (distinct_outputs(outputs.select("tx_hash", "output_index", "address").filter(F.col("address").isNotNull()))
           .groupBy("address").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("address")).select("address").first())
    return top["address"] if top else None


def _spending_links(inputs: DataFrame, outputs: DataFrame, source: str) -> DataFrame:
    """(tx_hash, prev_tx_hash, own, passed): which share of a transaction's resolved input value
    comes from each spent transaction, split into outputs of ``source`` and all others."""
    is_own = F.coalesce(F.col("address") == F.lit(source), F.lit(False))
    value = F.col("value").cast("double")
    sums = (resolve_inputs(inputs, outputs).repartition("tx_hash").groupBy("tx_hash", "prev_tx_hash")
            .agg(F.sum(F.when(is_own, value).otherwise(0.0)).alias("own"),
                 F.sum(F.when(is_own, 0.0).otherwise(value)).alias("passed")))
    total = F.sum(F.col("own") + F.col("passed")).over(Window.partitionBy("tx_hash"))
    return (sums.withColumn("total", total).filter(F.col("total") > 0)
            .select("tx_hash", "prev_tx_hash", (F.col("own") / F.col("total")).alias("own"),
                    (F.col("passed") / F.col("total")).alias("passed")))


def traced_fractions(inputs: DataFrame, outputs: DataFrame, source: str) -> DataFrame:
    """(tx_hash, fraction) of every transaction that any of the source's money reaches.

    Each front is written before it is used, so a lost executor repeats one step only.
    """
    links = materialize(_spending_links(inputs, outputs, source), "spending_links")
    front = links.filter(F.col("own") > 0).groupBy("tx_hash").agg(F.sum("own").alias("fraction"))
    links = links.filter(F.col("passed") > 0)
    fronts = []
    while True:
        front = materialize(front, "traced_front")
        rows = front.count()
        if not rows:
            break
        fronts.append(front)
        arriving = front.withColumnRenamed("tx_hash", "prev_tx_hash")
        if rows <= COPIED_FRONT_ROWS:
            arriving = F.broadcast(arriving)
        front = (links.join(arriving, "prev_tx_hash").groupBy("tx_hash")
                 .agg(F.sum(F.col("passed") * F.col("fraction")).alias("fraction")))
    if not fronts:
        return front
    paths = [path for part in fronts for path in part.inputFiles()]
    return (links.sparkSession.read.schema(fronts[0].schema).parquet(*paths)
            .groupBy("tx_hash").agg(F.sum("fraction").alias("fraction")))


def trace_funds(inputs: DataFrame, outputs: DataFrame, source: str | None) -> DataFrame:
    """Every output that holds money of ``source``: its address, value, traced_value and whether it is spent.

    An output paid to ``source`` counts in full, any other by its transaction's traced fraction.
    Repeated rows count once; inputs whose spent output is not loaded take no part.
    """
    outs = distinct_outputs(outputs.select("tx_hash", "output_index", "address", "value"))
    fractions = traced_fractions(inputs, outputs, source)
    is_own = F.coalesce(F.col("address") == F.lit(source), F.lit(False))
    value = F.col("value").cast("double")
    traced = (outs.join(fractions, "tx_hash", "left")
              .withColumn("traced_value", F.when(is_own, value).otherwise(value * F.col("fraction")))
              .filter(F.col("traced_value") > 0))
    spends = inputs.select(F.col("prev_tx_hash").alias("tx_hash"),
                           F.col("prev_output_index").try_cast("int").alias("output_index"),
                           F.lit(True).alias("is_spent")).distinct()
    return (traced.join(spends, ["tx_hash", "output_index"], "left")
            .select("tx_hash", "output_index", "address", "value", "traced_value",
                    F.coalesce("is_spent", F.lit(False)).alias("spent")))


# DuckDB statement of trace_funds for the busiest receiver: one recursion step per front.
TRACE_FUNDS_SQL = """
WITH RECURSIVE outs AS (SELECT DISTINCT tx_hash, output_index, value, address FROM tx_outputs),
a AS (SELECT address FROM outs WHERE address IS NOT NULL GROUP BY address
      ORDER BY count(*) DESC, address LIMIT 1),
ins AS (SELECT DISTINCT tx_hash, input_index, prev_tx_hash, prev_output_index FROM tx_inputs),
spent AS (
  SELECT i.tx_hash, i.prev_tx_hash, o.value::DOUBLE AS value,
         coalesce(o.address = (SELECT address FROM a), false) AS own
  FROM ins i JOIN outs o ON o.tx_hash = i.prev_tx_hash AND o.output_index = i.prev_output_index),
total AS (SELECT tx_hash, sum(value) AS s FROM spent GROUP BY tx_hash HAVING sum(value) > 0),
links AS (
  SELECT tx_hash, prev_tx_hash, sum(value) FILTER (WHERE own) / any_value(s) AS own,
         sum(value) FILTER (WHERE NOT own) / any_value(s) AS passed
  FROM spent JOIN total USING (tx_hash) GROUP BY tx_hash, prev_tx_hash),
front AS (
  SELECT tx_hash, sum(own) AS fraction FROM links WHERE own > 0 GROUP BY tx_hash
  UNION ALL
  SELECT l.tx_hash, sum(l.passed * f.fraction) AS fraction
  FROM links l JOIN front f ON f.tx_hash = l.prev_tx_hash WHERE l.passed > 0 GROUP BY l.tx_hash),
fractions AS (SELECT tx_hash, sum(fraction) AS fraction FROM front GROUP BY tx_hash),
traced AS (
  SELECT o.*, CASE WHEN coalesce(o.address = (SELECT address FROM a), false) THEN o.value::DOUBLE
                   ELSE o.value * f.fraction END AS traced_value
  FROM outs o LEFT JOIN fractions f USING (tx_hash))
SELECT tx_hash, output_index, address, value, traced_value,
       EXISTS (SELECT 1 FROM ins i WHERE i.prev_tx_hash = traced.tx_hash
               AND i.prev_output_index = traced.output_index) AS spent
FROM traced WHERE traced_value > 0
"""
