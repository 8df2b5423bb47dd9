"""Ledger joins: input resolution, value attribution, transaction values and fees.

All operators take the landed (or decoded) ledger tables as DataFrames and return DataFrames.
Repeated landings are folded first, so every result counts a transaction, an input and an
output once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize
from ledgerlens.sources.landing import distinct_outputs

# A coinbase input spends nothing: its previous hash is 64 zeros and its index is 2^32 - 1.
COINBASE_PREV_HASH = "0" * 64
COINBASE_PREV_INDEX = 4294967295

# Upper bound on flow rows produced by one task for one transaction. A transaction with
# r resolved inputs and p paid outputs yields r * p rows; wider ones are cut into slices.
DEFAULT_FLOW_ROWS_PER_SLICE = 200_000


def is_coinbase(prev_tx_hash: Column, prev_output_index: Column) -> Column:
    """True for the coinbase marker (64 zeros, index 2^32 - 1)."""
    return (prev_tx_hash == F.lit(COINBASE_PREV_HASH)) & (
        prev_output_index == F.lit(COINBASE_PREV_INDEX))


def _spent_outputs(outputs: DataFrame) -> DataFrame:
    """Outputs keyed the way an input points at them (plain renames, so the outputs'
    partitioning by (tx_hash, output_index) carries over to the join key)."""
    return outputs.select(
        F.col("tx_hash").alias("prev_tx_hash"),
        F.col("output_index").alias("prev_index"),
        F.col("value").alias("in_value"),
        F.col("address").alias("payer"),
    )


def _input_key(inputs: DataFrame) -> DataFrame:
    """Adds prev_index, the spent index as an int like output_index (null above 2^31 - 1,
    as for a coinbase, which then matches nothing)."""
    return inputs.withColumn("prev_index", F.col("prev_output_index").try_cast("int"))


def resolve_inputs(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Give each input the value and address of the output it spends (inner join).

    Coinbase inputs and inputs whose spent output is not loaded drop out. Inputs and outputs
    are deduplicated on their keys first.
    """
    ins = (inputs.select("tx_hash", "input_index", "prev_tx_hash", "prev_output_index", "ts")
           .filter(~is_coinbase(F.col("prev_tx_hash"), F.col("prev_output_index"))))
    ins = _input_key(ins).repartition("prev_tx_hash", "prev_index").dropDuplicates(
        ["prev_tx_hash", "prev_index", "tx_hash", "input_index"])
    spent = _spent_outputs(distinct_outputs(outputs))
    return ins.join(spent, ["prev_tx_hash", "prev_index"], "inner").select(
        "tx_hash", "input_index", "prev_tx_hash", "prev_output_index",
        F.col("in_value").alias("value"), F.col("payer").alias("address"), "ts")


def classify_inputs(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every distinct input with its resolution: in_value and payer are null when unresolved.

    Adds ``coinbase`` and ``resolved`` flags. Coinbase inputs all carry the same spent-output
    key and never resolve, so they skip the resolution shuffle (that key would otherwise
    send every coinbase to one task) and are deduplicated by their own key. The others are
    shuffled once, by the key of the output they spend: the dedup (copies share that key)
    and the left join both run in that partitioning, and the deduplicated outputs arrive
    partitioned by the same key, so the join adds no shuffle of its own. A spent key is
    unique, so the row count equals the distinct input count.
    """
    ins = inputs.select("tx_hash", "input_index", "prev_tx_hash", "prev_output_index", "ts")
    cb = is_coinbase(F.col("prev_tx_hash"), F.col("prev_output_index"))
    coinbase = (ins.filter(cb).dropDuplicates(["tx_hash", "input_index"])
                .select("tx_hash", "input_index", "prev_tx_hash", "prev_output_index", "ts",
                        F.lit(None).cast("long").alias("in_value"),
                        F.lit(None).cast("string").alias("payer"),
                        F.lit(True).alias("coinbase"), F.lit(False).alias("resolved")))
    spending = (_input_key(ins.filter(~cb))
                .repartition("prev_tx_hash", "prev_index")
                .dropDuplicates(["prev_tx_hash", "prev_index", "tx_hash", "input_index"]))
    spent = _spent_outputs(distinct_outputs(outputs))
    resolved = (spending.join(spent, ["prev_tx_hash", "prev_index"], "left").drop("prev_index")
                .select("tx_hash", "input_index", "prev_tx_hash", "prev_output_index", "ts",
                        "in_value", "payer", F.lit(False).alias("coinbase"),
                        F.col("in_value").isNotNull().alias("resolved")))
    return resolved.unionByName(coinbase)


def transaction_values(transactions: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per distinct transaction: tx_hash, ts and tx_value, the sum of its distinct outputs.

    Change is included and the fee is not; a transaction without output rows is worth 0.
    The output sum is aggregated before the join, so the join is one row per side.
    """
    tx = transactions.select("tx_hash", "ts").dropDuplicates(["tx_hash"])
    sums = (distinct_outputs(outputs.select("tx_hash", "output_index", "value"))
            .groupBy("tx_hash").agg(F.sum("value").alias("tx_value"),
                                    F.count(F.lit(1)).alias("num_outputs")))
    return (tx.join(sums, "tx_hash", "left")
            .select("tx_hash", "ts",
                    F.coalesce("tx_value", F.lit(0)).cast("long").alias("tx_value"),
                    F.coalesce("num_outputs", F.lit(0)).alias("num_outputs")))


def transaction_sides(transactions: DataFrame, inputs: DataFrame, outputs: DataFrame,
                      paid: DataFrame | None = None) -> DataFrame:
    """Inputs, non-zero outputs and transaction rows stacked: (tx_hash, side, idx, amount, addr, ts).

    side is 'in', 'out' or 'tx'. An unresolved input has a null amount; only transaction rows
    carry ts. ``paid`` holds the outputs to list where that is fewer than the spendable ones.
    """
    outs = distinct_outputs((outputs if paid is None else paid).select(
        "tx_hash", "output_index", "value", "address"))
    classified = classify_inputs(inputs, outputs)
    no_ts = F.lit(None).cast("timestamp")
    return (
        classified.select("tx_hash", F.lit("in").alias("side"), F.col("input_index").alias("idx"),
                          F.col("in_value").alias("amount"), F.col("payer").alias("addr"), no_ts.alias("ts"))
        .unionByName(outs.filter(F.col("value") != 0).select(
            "tx_hash", F.lit("out").alias("side"), F.col("output_index").alias("idx"),
            F.col("value").alias("amount"), F.col("address").alias("addr"), no_ts.alias("ts")))
        .unionByName(transactions.select(
            "tx_hash", F.lit("tx").alias("side"), F.lit(None).cast("int").alias("idx"),
            F.lit(None).cast("long").alias("amount"), F.lit(None).cast("string").alias("addr"),
            "ts")))


def transaction_parties(transactions: DataFrame, inputs: DataFrame, outputs: DataFrame,
                        paid: DataFrame | None = None) -> DataFrame:
    """Who pays and who is paid in each transaction, without pairing the two.

    One row per transaction that has flows and per known address on it: ts, the address's resolved
    inputs and non-zero outputs (ins, outs) with their values (in_value, out_value), the same
    over all known addresses of the transaction (known_ins, known_outs, known_in_value,
    known_out_value), and s, the value of all resolved inputs.

    Flows join every resolved input with every non-zero output, so whatever only counts or sums
    them follows from these rows: an address with i inputs in a transaction with q known payees
    sends i * q edges. A transaction with 300 inputs and 3,000 outputs gives at most 3,300 rows
    here and 900,000 flows. One shuffle by tx_hash serves the grouping and the totals; the
    size of a block bounds the rows of one transaction.
    """
    sides = transaction_sides(transactions, inputs, outputs, paid)
    is_in = (F.col("side") == "in") & F.col("amount").isNotNull()
    is_out = F.col("side") == "out"
    per_address = sides.repartition("tx_hash").groupBy("tx_hash", F.col("addr").alias("address")).agg(
        F.max("ts").alias("ts"),
        F.count_if(is_in).alias("ins"), F.count_if(is_out).alias("outs"),
        F.coalesce(F.sum(F.when(is_in, F.col("amount"))), F.lit(0)).alias("in_value"),
        F.coalesce(F.sum(F.when(is_out, F.col("amount"))), F.lit(0)).alias("out_value"),
        F.max(F.col("side") == "tx").alias("landed"))
    whole = Window.partitionBy("tx_hash")
    known = F.col("address").isNotNull()
    totals = per_address.select(
        "tx_hash", "address", "ins", "outs", "in_value", "out_value",
        F.max("ts").over(whole).alias("ts"), F.max("landed").over(whole).alias("landed"),
        F.sum("in_value").over(whole).alias("s"),
        *[F.sum(F.when(known, F.col(c)).otherwise(0)).over(whole).alias(f"known_{c}")
          for c in ("ins", "outs", "in_value", "out_value")])
    return totals.filter(F.col("landed") & (F.col("s") > 0) & known).drop("landed")


def attribute_flows(transactions: DataFrame, inputs: DataFrame, outputs: DataFrame,
                    flow_rows_per_slice: int = DEFAULT_FLOW_ROWS_PER_SLICE) -> DataFrame:
    """Split each transaction's non-zero outputs over its resolved inputs.

    value = in_value * out_value / S in doubles, S being the sum of the transaction's resolved
    input values; a transaction with S = 0 or no resolved input yields nothing. Flows into an
    output sum to its value, so no fee is attributed. inputs_complete tells whether every
    input of the transaction resolved.

    Plan: inputs, paid outputs and transaction rows are stacked into one relation and shuffled
    once by tx_hash; a window over each transaction adds its counts, S and ts. That relation is
    written once (below the shared checkpoint folder): both sides of the pairing read it, so the
    resolution runs once, and the flows' lineage starts there.

    A transaction yields (resolved inputs) x (paid outputs) rows. The pairing joins on
    (tx_hash, slice): a transaction wider than ``flow_rows_per_slice`` rows deals its
    larger side (inputs or outputs) round-robin into slices and copies the smaller side
    once per slice, so no task produces more than about ``flow_rows_per_slice`` rows of
    one transaction; every other transaction has one slice and nothing is copied.
    """
    stacked = transaction_sides(transactions, inputs, outputs)
    is_in, is_out = F.col("side") == "in", F.col("side") == "out"
    resolved_in = is_in & F.col("amount").isNotNull()
    # The size of a block bounds the rows of a transaction's window.
    whole = Window.partitionBy("tx_hash")
    counted = stacked.repartition("tx_hash").select(
        "tx_hash", "side", "idx", "amount", "addr",
        F.max("ts").over(whole).alias("tx_ts"),
        F.sum(F.when(resolved_in, F.col("amount"))).over(whole).alias("s"),
        F.count_if(is_in).over(whole).alias("n_inputs"),
        F.count_if(resolved_in).over(whole).alias("n_resolved"),
        F.count_if(is_out).over(whole).alias("n_paid"),
        F.max(F.col("side") == "tx").over(whole).alias("landed"))
    n_resolved, n_paid = F.col("n_resolved"), F.col("n_paid")
    live = materialize(counted.filter((F.col("side") != "tx") & F.col("landed") & (F.col("s") > 0)).select(
        "tx_hash", "side", "idx", "amount", "addr", "tx_ts", "s",
        (F.col("n_inputs") == n_resolved).alias("complete"),
        F.least(F.greatest(n_resolved, n_paid),
                F.greatest(F.lit(1), F.ceil(n_resolved * n_paid / F.lit(flow_rows_per_slice))))
        .cast("int").alias("slices"),
        (n_resolved >= n_paid).alias("deal_inputs")), "flow_sides")
    shared = ["tx_ts", "s", "complete"]
    # The larger side of each transaction is dealt round-robin into its slices and the
    # smaller side is copied into every slice.
    dealt = F.array(F.pmod(F.col("idx"), F.col("slices")))
    every = F.sequence(F.lit(0), F.col("slices") - 1)
    payers = live.filter(is_in & F.col("amount").isNotNull()).select(
        "tx_hash", F.explode(F.when(F.col("deal_inputs"), dealt).otherwise(every)).alias("slice"),
        F.col("idx").alias("input_index"), F.col("amount").alias("in_value"),
        F.col("addr").alias("payer"), *shared)
    payees = live.filter(is_out).select(
        "tx_hash", F.explode(F.when(F.col("deal_inputs"), every).otherwise(dealt)).alias("slice"),
        F.col("idx").alias("output_index"), F.col("amount").alias("out_value"),
        F.col("addr").alias("payee"))
    pairs = payers.join(payees, ["tx_hash", "slice"])
    value = (F.col("in_value").cast("double") * F.col("out_value").cast("double")
             / F.col("s").cast("double"))
    return pairs.select(
        "tx_hash", "input_index", "output_index", "payer", "payee", value.alias("value"),
        F.col("tx_ts").alias("ts"), F.col("complete").alias("inputs_complete"))


def transaction_fees(transactions: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Fee of every transaction whose inputs all resolve: in_value - out_value (may be negative)."""
    classified = classify_inputs(inputs, outputs)
    ins = (classified.groupBy("tx_hash")
           .agg(F.count(F.lit(1)).alias("n_inputs"), F.count("in_value").alias("n_resolved"),
                F.sum("in_value").alias("in_value"))
           .filter(F.col("n_inputs") == F.col("n_resolved")))
    values = transaction_values(transactions, outputs)
    return (values.join(ins, "tx_hash")
            .select("tx_hash", "ts", F.col("in_value").cast("long").alias("in_value"),
                    F.col("tx_value").alias("out_value"),
                    (F.col("in_value") - F.col("tx_value")).cast("long").alias("fee")))


def input_resolution_by_bucket(inputs: DataFrame, outputs: DataFrame, unit: str = "hour") -> DataFrame:
    """Per time bucket of input ts: distinct inputs split into coinbase, resolved, unresolved."""
    classified = classify_inputs(inputs, outputs)
    return (classified.groupBy(F.date_trunc(unit, "ts").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("inputs"),
                 F.count_if(F.col("coinbase")).alias("coinbase"),
                 F.count_if(F.col("resolved")).alias("resolved"),
                 F.count_if(~F.col("coinbase") & ~F.col("resolved")).alias("unresolved")))


def block_activity(blocks: DataFrame, transactions: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per main-chain block: distinct landed transactions and the total value of their outputs."""
    tx = transactions.select("tx_hash", "block_hash").dropDuplicates(["tx_hash"])
    values = (distinct_outputs(outputs.select("tx_hash", "output_index", "value"))
              .groupBy("tx_hash").agg(F.sum("value").alias("v")))
    per_block = (tx.join(values, "tx_hash", "left")
                 .groupBy("block_hash")
                 .agg(F.count(F.lit(1)).alias("num_tx"),
                      F.sum(F.coalesce("v", F.lit(0))).alias("total_value")))
    return (blocks.filter(F.col("main_chain")).select("block_hash", "height", "ts")
            .join(per_block, "block_hash", "left")
            .select("block_hash", "height", "ts",
                    F.coalesce("num_tx", F.lit(0)).cast("long").alias("num_tx"),
                    F.coalesce("total_value", F.lit(0)).cast("long").alias("total_value")))


def wide_transaction_fanout(transactions: DataFrame, inputs: DataFrame, outputs: DataFrame,
                            k: int = 20) -> DataFrame:
    """The k transactions with the most flow rows; ties go to the smaller tx_hash.

    A transaction's flows are counted as resolved inputs times non-zero outputs, not built.
    """
    is_in = (F.col("side") == "in") & F.col("amount").isNotNull()
    per_tx = transaction_sides(transactions, inputs, outputs).groupBy("tx_hash").agg(
        F.count_if(is_in).alias("resolved_inputs"),
        F.count_if(F.col("side") == "out").alias("paid_outputs"),
        F.sum(F.when(is_in, F.col("amount"))).alias("s"),
        F.max(F.col("side") == "tx").alias("landed"))
    sized = (per_tx.filter(F.col("landed") & (F.col("s") > 0) & (F.col("paid_outputs") > 0))
             .withColumn("flow_rows", F.col("resolved_inputs") * F.col("paid_outputs")))
    top = sized.orderBy(F.desc("flow_rows"), F.asc("tx_hash")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("flow_rows"), F.asc("tx_hash")))
    return top.select(rank.cast("int").alias("rank"), "tx_hash", "resolved_inputs", "paid_outputs", "flow_rows")


def select_transactions(transactions: DataFrame, hashes: DataFrame) -> DataFrame:
    """Transactions whose tx_hash is in ``hashes`` (column tx_hash), exact text match.

    The lookup list is a DataFrame, so it can be as long as needed: a left-semi join keeps
    each landed transaction once however often its hash is listed.
    """
    wanted = hashes.select("tx_hash").distinct()
    return (transactions.join(wanted, "tx_hash", "left_semi")
            .groupBy("tx_hash").agg(
                F.first("block_height").alias("block_height"),
                F.first("block_hash").alias("block_hash"),
                F.first("ts").alias("ts"),
                F.first("version").alias("version"),
                F.first("lock_time").alias("lock_time"),
                F.first("segwit").alias("segwit"),
                F.min("landed_at").alias("landed_at")))


def select_blocks(blocks: DataFrame, day: str | None = None, lo: int | None = None,
                  hi: int | None = None, block_hash: str | None = None) -> DataFrame:
    """Block headers on UTC ``day`` or with height in [lo, hi] or with the given hash.

    The conditions are OR-ed into one filter, so a block meeting several appears once and
    the predicates reach the scan.
    """
    cond = F.lit(False)
    if day is not None:
        start = F.to_timestamp(F.lit(day))
        cond = cond | ((F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY")))
    if lo is not None or hi is not None:
        low = F.lit(lo if lo is not None else -(2 ** 62))
        high = F.lit(hi if hi is not None else 2 ** 62)
        cond = cond | F.col("height").between(low, high)
    if block_hash is not None:
        cond = cond | (F.col("block_hash") == F.lit(block_hash))
    return blocks.filter(cond)


def resolve_heights(blocks: DataFrame, lo: int, hi: int) -> DataFrame:
    """Every height in [lo, hi]: blocks found there, the hash when exactly one, the main hash."""
    spark = blocks.sparkSession
    heights = spark.range(lo, hi + 1).select(F.col("id").alias("height"))
    found = blocks.groupBy("height").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.first("block_hash").alias("any_hash"),
        F.max(F.when(F.col("main_chain"), F.col("block_hash"))).alias("main_hash"))
    return (heights.join(found, "height", "left")
            .select("height",
                    F.coalesce("n_blocks", F.lit(0)).cast("long").alias("n_blocks"),
                    F.when(F.col("n_blocks") == 1, F.col("any_hash")).alias("block_hash"),
                    "main_hash"))


# DuckDB statement of flow attribution over the landed tables, used as a test oracle.
FLOW_ATTRIBUTION_SQL = """
WITH tx AS (SELECT DISTINCT tx_hash, ts FROM ledger_tx),
ins AS (SELECT DISTINCT tx_hash, input_index, prev_tx_hash, prev_output_index FROM tx_inputs),
outs AS (SELECT DISTINCT tx_hash, output_index, value, address FROM tx_outputs),
res AS (
  SELECT i.tx_hash, i.input_index, o.value AS in_value, o.address AS payer
  FROM ins i JOIN outs o ON i.prev_tx_hash = o.tx_hash AND i.prev_output_index = o.output_index),
stats AS (
  SELECT i.tx_hash, count(*) AS n_inputs, count(r.in_value) AS n_resolved, sum(r.in_value) AS s
  FROM ins i LEFT JOIN res r ON r.tx_hash = i.tx_hash AND r.input_index = i.input_index
  GROUP BY i.tx_hash)
SELECT r.tx_hash, r.input_index, o.output_index, r.payer, o.address AS payee,
       r.in_value::DOUBLE * o.value::DOUBLE / st.s::DOUBLE AS value,
       (tx.ts AT TIME ZONE 'UTC') AS ts, st.n_inputs = st.n_resolved AS inputs_complete
FROM res r
JOIN stats st ON st.tx_hash = r.tx_hash
JOIN tx ON tx.tx_hash = r.tx_hash
JOIN outs o ON o.tx_hash = r.tx_hash AND o.value <> 0
WHERE st.s > 0
"""

# DuckDB statement of resolved inputs.
RESOLVE_INPUTS_SQL = """
WITH ins AS (SELECT DISTINCT tx_hash, input_index, prev_tx_hash, prev_output_index, ts FROM tx_inputs),
outs AS (SELECT DISTINCT tx_hash, output_index, value, address FROM tx_outputs)
SELECT i.tx_hash, i.input_index, i.prev_tx_hash, i.prev_output_index, o.value, o.address,
       (i.ts AT TIME ZONE 'UTC') AS ts
FROM ins i JOIN outs o ON i.prev_tx_hash = o.tx_hash AND i.prev_output_index = o.output_index
"""

# DuckDB statement of transaction fees for fully resolved transactions.
TRANSACTION_FEES_SQL = """
WITH tx AS (SELECT DISTINCT tx_hash, ts FROM ledger_tx),
ins AS (SELECT DISTINCT tx_hash, input_index, prev_tx_hash, prev_output_index FROM tx_inputs),
outs AS (SELECT DISTINCT tx_hash, output_index, value FROM tx_outputs),
i AS (
  SELECT ins.tx_hash, count(*) AS n, count(o.value) AS n_res, sum(o.value) AS in_value
  FROM ins LEFT JOIN outs o ON ins.prev_tx_hash = o.tx_hash AND ins.prev_output_index = o.output_index
  GROUP BY ins.tx_hash),
v AS (SELECT tx_hash, sum(value) AS out_value FROM outs GROUP BY tx_hash)
SELECT tx.tx_hash, (tx.ts AT TIME ZONE 'UTC') AS ts, i.in_value::BIGINT AS in_value,
       coalesce(v.out_value, 0)::BIGINT AS out_value,
       (i.in_value - coalesce(v.out_value, 0))::BIGINT AS fee
FROM tx JOIN i ON i.tx_hash = tx.tx_hash LEFT JOIN v ON v.tx_hash = tx.tx_hash
WHERE i.n = i.n_res
"""

# DuckDB statement of per-hour input resolution counts.
UNRESOLVED_INPUTS_HOURLY_SQL = """
WITH ins AS (SELECT DISTINCT tx_hash, input_index, prev_tx_hash, prev_output_index, ts FROM tx_inputs),
outs AS (SELECT DISTINCT tx_hash, output_index FROM tx_outputs),
c AS (
  SELECT date_trunc('hour', ins.ts AT TIME ZONE 'UTC') AS bucket,
         (ins.prev_tx_hash = repeat('0', 64) AND ins.prev_output_index = 4294967295) AS cb,
         o.tx_hash IS NOT NULL AS res
  FROM ins LEFT JOIN outs o ON ins.prev_tx_hash = o.tx_hash AND ins.prev_output_index = o.output_index)
SELECT bucket, count(*) AS inputs, count(*) FILTER (WHERE cb) AS coinbase,
       count(*) FILTER (WHERE res) AS resolved,
       count(*) FILTER (WHERE NOT cb AND NOT res) AS unresolved
FROM c GROUP BY bucket
"""

# DuckDB statement of per-block activity over main-chain blocks.
BLOCK_ACTIVITY_SQL = """
WITH tx AS (SELECT DISTINCT tx_hash, block_hash FROM ledger_tx),
outs AS (SELECT DISTINCT tx_hash, output_index, value FROM tx_outputs),
v AS (SELECT tx_hash, sum(value) AS v FROM outs GROUP BY tx_hash),
b AS (SELECT tx.block_hash, count(*) AS num_tx, sum(coalesce(v.v, 0)) AS total_value
      FROM tx LEFT JOIN v ON v.tx_hash = tx.tx_hash GROUP BY tx.block_hash)
SELECT c.block_hash, c.height, (c.ts AT TIME ZONE 'UTC') AS ts,
       coalesce(b.num_tx, 0)::BIGINT AS num_tx, coalesce(b.total_value, 0)::BIGINT AS total_value
FROM chain_blocks c LEFT JOIN b ON b.block_hash = c.block_hash
WHERE c.main_chain
"""

# DuckDB statement of the height lookup over 833990..836020.
RESOLVE_HEIGHTS_SQL = """
WITH h AS (SELECT range AS height FROM range(833990, 836021)),
f AS (SELECT height, count(*) AS n, min(block_hash) AS any_hash,
             max(CASE WHEN main_chain THEN block_hash END) AS main_hash
      FROM chain_blocks GROUP BY height)
SELECT h.height, coalesce(f.n, 0)::BIGINT AS n_blocks,
       CASE WHEN f.n = 1 THEN f.any_hash END AS block_hash, f.main_hash
FROM h LEFT JOIN f ON f.height = h.height
"""

# DuckDB statement of block selection: UTC day 2024-03-10 or heights 834100..834199.
SELECT_BLOCKS_SQL = """
SELECT block_hash, height, prev_hash, merkle_root, version, (ts AT TIME ZONE 'UTC') AS ts,
       bits, nonce, main_chain
FROM chain_blocks
WHERE ((ts AT TIME ZONE 'UTC') >= TIMESTAMP '2024-03-10 00:00:00'
       AND (ts AT TIME ZONE 'UTC') < TIMESTAMP '2024-03-11 00:00:00')
   OR height BETWEEN 834100 AND 834199
"""

# DuckDB statement of the hash lookup with the list used by the lookup job.
SELECT_TRANSACTIONS_SQL = """
SELECT tx_hash, any_value(block_height) AS block_height, any_value(block_hash) AS block_hash,
       any_value(ts) AT TIME ZONE 'UTC' AS ts, any_value(version) AS version,
       any_value(lock_time) AS lock_time, any_value(segwit) AS segwit,
       min(landed_at) AT TIME ZONE 'UTC' AS landed_at
FROM ledger_tx WHERE right(tx_hash, 1) = '0' GROUP BY tx_hash
"""

# DuckDB statement of the 20 widest transactions by flow rows.
def _fanout_sql() -> str:
    return f"""
WITH flows AS ({FLOW_ATTRIBUTION_SQL}),
per_tx AS (SELECT tx_hash, count(DISTINCT input_index) AS resolved_inputs,
                  count(DISTINCT output_index) AS paid_outputs, count(*) AS flow_rows
           FROM flows GROUP BY tx_hash)
SELECT (row_number() OVER (ORDER BY flow_rows DESC, tx_hash))::INTEGER AS rank, tx_hash,
       resolved_inputs, paid_outputs, flow_rows
FROM per_tx ORDER BY flow_rows DESC, tx_hash LIMIT 20
"""


WIDE_TRANSACTION_FANOUT_SQL = _fanout_sql()
