"""Ledger and payment-graph jobs over a landing folder.

Each job takes a SparkSession and the folder holding the landed tables and returns a
DataFrame. Jobs that publish a table write it below the session's shared checkpoint folder
(see ledgerlens.session.run_folder) and return what they wrote, read back, which also cuts
the lineage for whoever consumes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import balances, features, graph, ledger, peeling, tracing, wallets
from ledgerlens.session import run_folder
from ledgerlens.sources import exports
from ledgerlens.sources.landing import read_landed

# Hour examined by the one-hour subgraph job.
SUBGRAPH_HOUR = "2024-03-10 12:00:00"


def landed_ledger(spark: SparkSession, folder: str):
    """The three landed ledger tables, projected to the columns the jobs use."""
    tx = read_landed(spark, folder, "ledger_tx", "tx_hash", "ts")
    ins = read_landed(spark, folder, "tx_inputs",
                      "tx_hash", "input_index", "prev_tx_hash", "prev_output_index", "ts")
    outs = read_landed(spark, folder, "tx_outputs", "tx_hash", "output_index", "value", "address")
    return tx, ins, outs


def flows_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Flows of the landed ledger (lazy; see ledger.attribute_flows)."""
    tx, ins, outs = landed_ledger(spark, folder)
    return ledger.attribute_flows(tx, ins, outs)


def edges_from_landing(spark: SparkSession, folder: str, unit: str = "hour") -> DataFrame:
    """Payment-graph edges of the landed ledger, bucketed by ``unit``."""
    return graph.address_edges(flows_from_landing(spark, folder), unit)


def parties_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Payers and payees of every landed transaction (lazy; see ledger.transaction_parties)."""
    tx, ins, outs = landed_ledger(spark, folder)
    return ledger.transaction_parties(tx, ins, outs)


def ends_from_landing(spark: SparkSession, folder: str, unit: str = "hour") -> DataFrame:
    """Edge ends of the landed ledger's payment graph, counted without building its edges."""
    return graph.party_ends(parties_from_landing(spark, folder), unit)


# ---------------------------------------------------------------- ledger joins

def _transaction_table(tx: DataFrame, ins: DataFrame, outs: DataFrame) -> DataFrame:
    """One row per transaction: its value and numbers of inputs and outputs."""
    n_inputs = (ins.dropDuplicates(["tx_hash", "input_index"]).groupBy("tx_hash")
                .agg(F.count(F.lit(1)).alias("num_inputs")))
    return (ledger.transaction_values(tx, outs).join(n_inputs, "tx_hash", "left")
            .select("tx_hash", "ts", "tx_value",
                    F.coalesce("num_inputs", F.lit(0)).cast("int").alias("num_inputs"),
                    F.col("num_outputs").cast("int").alias("num_outputs")))


def ledger_flow_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Flows of every landed transaction, written partitioned by UTC day.

    Also writes a transactions table with value, input count and output count.
    """
    out = run_folder(spark, "ledger_flow_attribution")
    tx, ins, outs = landed_ledger(spark, folder)
    flows = ledger.attribute_flows(tx, ins, outs)
    exports.write_by_day(flows, f"{out}/flows")
    exports.write_by_day(_transaction_table(tx, ins, outs), f"{out}/transactions")
    return exports.read_by_day(spark, f"{out}/flows").select(
        "tx_hash", "input_index", "output_index", "payer", "payee", "value", "ts",
        "inputs_complete")


def resolve_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed input with the value and address of the output it spends."""
    _, ins, outs = landed_ledger(spark, folder)
    return ledger.resolve_inputs(ins, outs)


def transaction_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Fee of every landed transaction whose inputs all resolve."""
    tx, ins, outs = landed_ledger(spark, folder)
    return ledger.transaction_fees(tx, ins, outs)


def unresolved_inputs_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: distinct inputs split into coinbase, resolved and unresolved."""
    _, ins, outs = landed_ledger(spark, folder)
    return ledger.input_resolution_by_bucket(ins, outs, "hour")


def block_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per main-chain block: landed transactions and the value of their outputs."""
    blocks = read_landed(spark, folder, "chain_blocks", "block_hash", "height", "ts", "main_chain")
    tx = read_landed(spark, folder, "ledger_tx", "tx_hash", "block_hash")
    outs = read_landed(spark, folder, "tx_outputs", "tx_hash", "output_index", "value")
    return ledger.block_activity(blocks, tx, outs)


def wide_transaction_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 transactions producing the most flow rows."""
    return ledger.wide_transaction_fanout(*landed_ledger(spark, folder), k=20)


def select_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of UTC day 2024-03-10 together with heights 834100 to 834199."""
    blocks = read_landed(spark, folder, "chain_blocks")
    return ledger.select_blocks(blocks, day="2024-03-10", lo=834100, hi=834199)


def select_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Look up landed transactions by a list of hashes.

    The list used here is every landed hash ending in '0', listed twice, plus spellings
    that must match nothing (upper case, padded with a space) and a few absent values;
    the lookup itself accepts any list as a DataFrame.
    """
    tx = read_landed(spark, folder, "ledger_tx")
    landed = tx.select("tx_hash").filter(F.col("tx_hash").endswith("0"))
    near_misses = landed.select(F.upper("tx_hash").alias("tx_hash")).unionByName(
        landed.select(F.concat("tx_hash", F.lit(" ")).alias("tx_hash")))
    absent = spark.createDataFrame([("NOT-A-HASH",), ("",), ("0" * 63,)], "tx_hash string")
    hashes = landed.unionByName(landed).unionByName(near_misses).unionByName(absent)
    return ledger.select_transactions(tx, hashes)


def resolve_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Every height of 833990..836020 with its block count, unique hash and main hash."""
    blocks = read_landed(spark, folder, "chain_blocks", "block_hash", "height", "main_chain")
    return ledger.resolve_heights(blocks, 833990, 836020)


# ---------------------------------------------------------------- payment graph

def address_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses of the payment graph."""
    return graph.address_vertices(ends_from_landing(spark, folder))


def active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (UTC hour, address) pairs of addresses paying or paid in the hour."""
    return graph.active_addresses(ends_from_landing(spark, folder))


def address_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The payment graph's edge list, one edge per flow, with its UTC hour."""
    return edges_from_landing(spark, folder).select(
        "tx_hash", "input_index", "output_index", "src", "dst", "bucket")


def address_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-graph degree (edge ends) of every address."""
    return graph.degrees(ends_from_landing(spark, folder))


def address_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming edges of every address that is paid at least once."""
    return graph.in_degrees(ends_from_landing(spark, folder))


def bucket_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses of the 2024-03-10 12:00 UTC hour with their in-hour degree, out and in edges.

    The hour's transactions are picked first, so only their inputs and outputs are grouped.
    """
    tx, ins, outs = landed_ledger(spark, folder)
    lo, hi = graph.bucket_bounds(SUBGRAPH_HOUR, "hour")
    tx = tx.filter((F.col("ts") >= lo) & (F.col("ts") < hi))
    hour = tx.select("tx_hash").distinct()
    parties = ledger.transaction_parties(tx, ins.join(hour, "tx_hash", "left_semi"), outs,
                                         paid=outs.join(hour, "tx_hash", "left_semi"))
    return graph.bucket_subgraph(graph.party_ends(parties), SUBGRAPH_HOUR, "hour")


def active_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """UTC hours holding at least one payment-graph edge."""
    return graph.active_buckets(ends_from_landing(spark, folder))


def address_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest UTC hour in which each address pays or is paid."""
    return graph.address_first_seen(ends_from_landing(spark, folder))


def top_addresses_by_degree(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 addresses with the most edge ends."""
    return graph.top_addresses_by_degree(ends_from_landing(spark, folder), 20)


def address_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per address: first and last activity, edges and value each way, counterparties."""
    return graph.address_activity_profile(edges_from_landing(spark, folder))


def self_loop_share_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: edges and flow value that return to the paying address."""
    return graph.self_loop_share(parties_from_landing(spark, folder))


def address_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the payment graph, ignoring direction."""
    from ledgerlens.operators.components import connected_components

    return connected_components(edges_from_landing(spark, folder))


def key_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Landed output rows per address, most frequent first: the keys that would skew a join."""
    return graph.key_frequencies(read_landed(spark, folder, "tx_outputs", "address"), "address")


# ---------------------------------------------------------------- money over time

def trace_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Outputs that hold money of the busiest receiver, with the traced part of their value."""
    _, ins, outs = landed_ledger(spark, folder)
    return tracing.trace_funds(ins, outs, tracing.busiest_receiver(outs))


def peel_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of transactions that each split one payment off and hand on the rest."""
    _, ins, outs = landed_ledger(spark, folder)
    return peeling.peel_chains(ins, outs)


def address_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per address and UTC day: value received and spent, their difference and the balance."""
    return balances.balance_history(balances.address_movements(*landed_ledger(spark, folder)))


def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses grouped into wallets by common spending, with each wallet's size and balance."""
    _, ins, outs = landed_ledger(spark, folder)
    return wallets.wallet_clusters(ins, outs)


# ---------------------------------------------------------------- features

def _transaction_stats(spark: SparkSession, folder: str, unit: str) -> DataFrame:
    tx = read_landed(spark, folder, "ledger_tx", "tx_hash", "ts")
    outs = read_landed(spark, folder, "tx_outputs", "tx_hash", "output_index", "value")
    return features.transaction_stats(ledger.transaction_values(tx, outs), unit)


def hourly_transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly transaction statistics, written as a CSV folder with a header."""
    stats = _transaction_stats(spark, folder, "hour")
    path = f"{run_folder(spark, 'hourly_transaction_features')}/csv"
    return exports.export_and_reload_csv(stats, path)


def minute_transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC minute: transaction count and mean, largest and smallest value."""
    return _transaction_stats(spark, folder, "minute")


def hourly_address_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean degree and new addresses, exported as one CSV file with a header."""
    feats = features.address_features(ends_from_landing(spark, folder, "hour"))
    path = f"{run_folder(spark, 'hourly_address_features')}/csv"
    return exports.export_and_reload_csv(feats, path, single_file=True)


def minute_address_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: mean whole-graph degree of the active addresses, exported as one CSV."""
    result = graph.mean_degree_global(ends_from_landing(spark, folder, "minute"))
    path = f"{run_folder(spark, 'minute_address_degree')}/csv"
    return exports.export_and_reload_csv(result, path, single_file=True)


def minute_new_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: addresses first seen in it, exported as one CSV."""
    result = graph.new_addresses(ends_from_landing(spark, folder, "minute"))
    path = f"{run_folder(spark, 'minute_new_addresses')}/csv"
    return exports.export_and_reload_csv(result, path, single_file=True)


def hourly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction statistics joined to address features, hours present in both (lazy)."""
    stats = _transaction_stats(spark, folder, "hour")
    addr = features.address_features(ends_from_landing(spark, folder, "hour"))
    return features.hourly_feature_table(stats, addr)


def merge_hourly_features(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship hourly ledger summary, written as CSV with a header."""
    path = f"{run_folder(spark, 'merge_hourly_features')}/csv"
    return exports.export_and_reload_csv(hourly_features(spark, folder), path)


def ledger_day_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly ledger features rolled up by UTC day from exact sums and counts."""
    tx, ins, outs = landed_ledger(spark, folder)
    ends = graph.party_ends(ledger.transaction_parties(tx, ins, outs))
    return features.day_rollup(ledger.transaction_values(tx, outs), ends)


# ---------------------------------------------------------------- exports

def transactions_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export all transactions as headerless CSV in the original column order and read them back."""
    path = f"{run_folder(spark, 'transactions_csv_roundtrip')}/transactions"
    table = _transaction_table(*landed_ledger(spark, folder))
    exports.write_ledger(table.select("tx_hash", "tx_value", "ts", "num_inputs", "num_outputs"), path, "csv")
    return exports.read_csv(spark, path, exports.TRANSACTIONS_CSV_SCHEMA, header=False).select(
        "tx_hash", "tx_value", F.col("time").alias("timestamp"), F.col("num_inputs").cast("int"),
        F.col("num_outputs").cast("int"))


def features_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the hourly feature table as CSV with a header and read it back."""
    path = f"{run_folder(spark, 'features_csv_roundtrip')}/features"
    exports.write_features_csv(hourly_features(spark, folder), path, mode="errorifexists")
    return exports.read_features_csv(spark, path)


def flows_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export flows as headerless CSV in the original column order and read them back."""
    path = f"{run_folder(spark, 'flows_csv_roundtrip')}/flows"
    exports.write_flows_csv(flows_from_landing(spark, folder), path)
    return exports.read_flows_csv(spark, path)


# ---------------------------------------------------------------- approximations and checks

def approx_hourly_distinct_payees(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: estimated distinct addresses paid (HyperLogLog++, 1% rsd)."""
    from ledgerlens.operators import approx

    tx = read_landed(spark, folder, "ledger_tx", "tx_hash", "ts")
    outs = read_landed(spark, folder, "tx_outputs", "tx_hash", "address")
    return approx.hourly_distinct_payees(tx, outs)


def approx_tx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: exact count and approximate p50, p90 and p99 of transaction value."""
    from ledgerlens.operators import approx

    tx = read_landed(spark, folder, "ledger_tx", "tx_hash", "ts")
    outs = read_landed(spark, folder, "tx_outputs", "tx_hash", "output_index", "value")
    return approx.value_quantiles(ledger.transaction_values(tx, outs))


def approx_heavy_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses receiving at least 1% of all addressed outputs, with their counts."""
    from ledgerlens.operators import approx

    outs = read_landed(spark, folder, "tx_outputs", "tx_hash", "output_index", "address")
    return approx.heavy_receivers(outs, 0.01)


def validate_ledger_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed key breaking a landing rule, also written to a quarantine table."""
    from ledgerlens.operators.quality import landing_violations

    bad = landing_violations(
        read_landed(spark, folder, "ledger_tx", "tx_hash", "block_hash", "block_height"),
        read_landed(spark, folder, "tx_inputs", "tx_hash", "input_index", "prev_tx_hash"),
        read_landed(spark, folder, "tx_outputs", "tx_hash", "output_index"),
        read_landed(spark, folder, "chain_blocks", "block_hash", "height", "main_chain"))
    path = f"{run_folder(spark, 'validate_ledger_landing')}/quarantine"
    bad.write.partitionBy("table_name").parquet(path)
    return spark.read.parquet(path).select("table_name", "tx_hash", "item_index", "rule", "copies")


# ---------------------------------------------------------------- chain features for models

# Share of all addressed outputs that makes an address a heavy receiver.
HEAVY_SHARE = 0.01


def hourly_fee_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: fee statistics of the fully resolved transactions."""
    tx, ins, outs = landed_ledger(spark, folder)
    return features.fee_stats(ledger.transaction_fees(tx, ins, outs))


def exchange_inflow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: flow value received by heavy receivers (at least 1% of outputs)."""
    from ledgerlens.operators import approx

    heavy = approx.heavy_receivers(
        read_landed(spark, folder, "tx_outputs", "tx_hash", "output_index", "address"), HEAVY_SHARE)
    return features.inflow_to(parties_from_landing(spark, folder), heavy)
