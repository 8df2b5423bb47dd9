"""Peeling chains: money handed on through transactions that each split one payment off.

A peel has one input, so it continues at most one other peel. Its chain's start is found by pointer
doubling: each round, a peel that points back k steps takes over the pointer found there. A chain of
any length takes as many rounds as its length has binary digits, and peels that have found their
start take part only as a place to look up. A transaction's hash covers its input, so no chain is a ring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import is_coinbase
from ledgerlens.session import materialize
from ledgerlens.sources.landing import distinct_outputs


def peels(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Transactions with one input, not a coinbase, and two outputs above 0: the larger is the remainder,
    at a tie the one with the lower index, and the other is peeled off."""
    spent = F.min(F.struct("input_index", "prev_tx_hash", "prev_output_index", "ts"))
    coinbase = is_coinbase(F.col("spent.prev_tx_hash"), F.col("spent.prev_output_index"))
    single = (inputs.groupBy("tx_hash").agg(spent.alias("spent"), F.max("input_index").alias("last"))
              .filter((F.col("spent.input_index") == F.col("last")) & ~F.coalesce(coinbase, F.lit(False))))
    output = F.struct("value", (-F.col("output_index")).alias("place"), "address")
    split = (distinct_outputs(outputs.select("tx_hash", "output_index", "value", "address").repartition("tx_hash"))
             .groupBy("tx_hash").agg(F.count(F.lit(1)).alias("outputs"), F.max(output).alias("rest"), F.min(output).alias("peeled"))
             .filter((F.col("outputs") == 2) & (F.col("peeled.value") > 0)))
    return single.join(split, "tx_hash").select(
        "tx_hash", "spent.prev_tx_hash", "spent.prev_output_index", "spent.ts", (-F.col("rest.place")).alias("rest_index"),
        F.col("peeled.value").alias("peeled_value"), F.col("peeled.address").alias("peeled_address"),
        F.col("rest.value").alias("remaining_value"))


def _chain_starts(links: DataFrame) -> DataFrame:
    """(tx_hash, up, steps): the first peel of the chain of every peel that continues another, and the way there.

    ``links`` holds (tx_hash, up) for each of them.
    """
    inner = links.select(F.col("tx_hash").alias("up"), F.lit(False).alias("at_start"))
    found = materialize(links.join(inner, "up", "left").select(
        "tx_hash", "up", F.lit(1).cast("long").alias("steps"), F.coalesce("at_start", F.lit(True)).alias("at_start")), "peel_links")
    while not found.filter(~F.col("at_start")).isEmpty():
        there = found.select(F.col("tx_hash").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"),
                             F.col("at_start").alias("arrived"))
        moved = (found.filter(~F.col("at_start")).join(there, "up")
                 .select("tx_hash", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
                         F.col("arrived").alias("at_start")))
        found = materialize(found.filter("at_start").unionByName(moved), "peel_links")
    return found.drop("at_start")


def peel_chains(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every peel of a chain of two or more, with its chain's first peel, its position from 1 and the chain's length.

    Repeated rows count once.
    """
    found = materialize(peels(inputs, outputs), "peels")
    before = found.select(F.col("tx_hash").alias("prev_tx_hash"), F.col("rest_index").cast("long").alias("prev_output_index"))
    links = materialize(found.join(before, ["prev_tx_hash", "prev_output_index"])
                        .select("tx_hash", F.col("prev_tx_hash").alias("up")), "peel_pairs")
    later = _chain_starts(links).select("tx_hash", F.col("up").alias("chain"), (F.col("steps") + 1).alias("position"))
    lengths = materialize(later.groupBy("chain").agg((F.count(F.lit(1)) + 1).alias("chain_length")), "peel_lengths")
    first = lengths.select(F.col("chain").alias("tx_hash"), "chain", F.lit(1).cast("long").alias("position"))
    return (later.unionByName(first).join(lengths, "chain").join(found, "tx_hash")
            .select("tx_hash", "chain", "position", "chain_length", "ts", "peeled_value", "peeled_address", "remaining_value"))


# DuckDB statement of peel_chains: one recursion step per peel.
PEEL_CHAINS_SQL = """
WITH RECURSIVE ins AS (SELECT DISTINCT tx_hash, input_index, prev_tx_hash, prev_output_index, ts FROM tx_inputs),
outs AS (SELECT DISTINCT tx_hash, output_index, value, address FROM tx_outputs),
one AS (SELECT tx_hash, any_value(prev_tx_hash) AS prev, any_value(prev_output_index) AS prev_index, any_value(ts) AS ts
        FROM ins GROUP BY tx_hash HAVING count(*) = 1),
two AS (SELECT tx_hash, list({'i': output_index, 'v': value, 'a': address} ORDER BY value DESC, output_index) AS o
        FROM outs GROUP BY tx_hash HAVING count(*) = 2 AND count(value) = 2 AND min(value) > 0),
peel AS (SELECT tx_hash, prev, prev_index, ts, o[1].i AS rest, o[1].v AS remaining_value, o[2].v AS peeled_value,
                o[2].a AS peeled_address
         FROM one JOIN two USING (tx_hash)
         WHERE NOT coalesce(prev = repeat('0', 64) AND prev_index = 4294967295, false)),
chains AS (
  SELECT tx_hash, tx_hash AS chain, 1::BIGINT AS position, rest FROM peel p
  WHERE NOT EXISTS (SELECT 1 FROM peel q WHERE q.tx_hash = p.prev AND q.rest = p.prev_index)
  UNION ALL
  SELECT p.tx_hash, c.chain, c.position + 1, p.rest
  FROM chains c JOIN peel p ON p.prev = c.tx_hash AND p.prev_index = c.rest),
sized AS (SELECT *, count(*) OVER (PARTITION BY chain) AS chain_length FROM chains)
SELECT tx_hash, chain, position, chain_length, ts, peeled_value, peeled_address, remaining_value
FROM sized JOIN peel USING (tx_hash) WHERE chain_length > 1
"""
