"""Landing checks: every key of the landed ledger tables that breaks a landing rule.

Rules: 'repeated' (a key landed more than once), 'orphan' (an input or output whose
transaction is not in ledger_tx), 'bad_hash' (a tx_hash or prev_tx_hash that is not 64
lower-case hex characters) and 'off_chain' (a transaction whose block is not a main-chain
block, or whose height disagrees with that block). Each offending key gives one row with
the number of rows carrying that key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_PATTERN = r"^[0-9a-f]{64}\z"


def _keyed(df: DataFrame, table: str, index_col: str | None, extra_aggs) -> DataFrame:
    item = F.col(index_col).cast("int") if index_col else F.lit(None).cast("int")
    keys = ["tx_hash"] + ([index_col] if index_col else [])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), *extra_aggs)
            .withColumn("table_name", F.lit(table)).withColumn("item_index", item))


def _bad(col: str):
    return ~F.coalesce(F.col(col).rlike(HASH_PATTERN), F.lit(False))


def landing_violations(ledger_tx: DataFrame, tx_inputs: DataFrame, tx_outputs: DataFrame,
                       chain_blocks: DataFrame) -> DataFrame:
    """(table_name, tx_hash, item_index, rule, copies) for every rule a key breaks."""
    main = chain_blocks.filter(F.col("main_chain")).select(
        "block_hash", F.col("height").alias("chain_height"))
    tx = (ledger_tx.join(main, "block_hash", "left")
          .withColumn("off", F.col("chain_height").isNull()
                      | (F.col("chain_height") != F.col("block_height"))))
    tx_keys = _keyed(tx, "ledger_tx", None, [F.max(_bad("tx_hash")).alias("bad"),
                                             F.max("off").alias("off")])
    landed = ledger_tx.select("tx_hash").distinct()
    ins = _keyed(tx_inputs, "tx_inputs", "input_index",
                 [F.max(_bad("tx_hash") | _bad("prev_tx_hash")).alias("bad")])
    outs = _keyed(tx_outputs, "tx_outputs", "output_index", [F.max(_bad("tx_hash")).alias("bad")])

    cols = ["table_name", "tx_hash", "item_index", "copies"]
    parts = []
    for keys in (tx_keys, ins, outs):
        parts.append(keys.filter(F.col("copies") > 1).select(*cols, F.lit("repeated").alias("rule")))
        parts.append(keys.filter(F.col("bad")).select(*cols, F.lit("bad_hash").alias("rule")))
    for keys in (ins, outs):
        parts.append(keys.join(landed, "tx_hash", "left_anti")
                     .select(*cols, F.lit("orphan").alias("rule")))
    parts.append(tx_keys.filter(F.col("off")).select(*cols, F.lit("off_chain").alias("rule")))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "tx_hash", "item_index", "rule", "copies")


# DuckDB statement of the landing checks.
VALIDATE_LEDGER_LANDING_SQL = """
WITH tk AS (
  SELECT t.tx_hash, count(*) AS copies,
         bool_or(NOT coalesce(regexp_full_match(t.tx_hash, '[0-9a-f]{64}'), false)) AS bad,
         bool_or(c.block_hash IS NULL OR c.height <> t.block_height) AS off
  FROM ledger_tx t LEFT JOIN (SELECT * FROM chain_blocks WHERE main_chain) c ON c.block_hash = t.block_hash
  GROUP BY t.tx_hash),
ik AS (
  SELECT tx_hash, input_index AS item_index, count(*) AS copies,
         bool_or(NOT coalesce(regexp_full_match(tx_hash, '[0-9a-f]{64}'), false)
                 OR NOT coalesce(regexp_full_match(prev_tx_hash, '[0-9a-f]{64}'), false)) AS bad
  FROM tx_inputs GROUP BY tx_hash, input_index),
ok AS (
  SELECT tx_hash, output_index AS item_index, count(*) AS copies,
         bool_or(NOT coalesce(regexp_full_match(tx_hash, '[0-9a-f]{64}'), false)) AS bad
  FROM tx_outputs GROUP BY tx_hash, output_index),
landed AS (SELECT DISTINCT tx_hash FROM ledger_tx)
SELECT 'ledger_tx' AS table_name, tx_hash, NULL::INTEGER AS item_index, 'repeated' AS rule, copies FROM tk WHERE copies > 1
UNION ALL SELECT 'ledger_tx', tx_hash, NULL, 'bad_hash', copies FROM tk WHERE bad
UNION ALL SELECT 'ledger_tx', tx_hash, NULL, 'off_chain', copies FROM tk WHERE off
UNION ALL SELECT 'tx_inputs', tx_hash, item_index, 'repeated', copies FROM ik WHERE copies > 1
UNION ALL SELECT 'tx_inputs', tx_hash, item_index, 'bad_hash', copies FROM ik WHERE bad
UNION ALL SELECT 'tx_inputs', tx_hash, item_index, 'orphan', copies FROM ik WHERE tx_hash NOT IN (SELECT tx_hash FROM landed WHERE tx_hash IS NOT NULL)
UNION ALL SELECT 'tx_outputs', tx_hash, item_index, 'repeated', copies FROM ok WHERE copies > 1
UNION ALL SELECT 'tx_outputs', tx_hash, item_index, 'bad_hash', copies FROM ok WHERE bad
UNION ALL SELECT 'tx_outputs', tx_hash, item_index, 'orphan', copies FROM ok WHERE tx_hash NOT IN (SELECT tx_hash FROM landed WHERE tx_hash IS NOT NULL)
"""
