"""The hourly ledger pipeline as a data team runs it: write flows once, derive the rest.

Flows are the expensive step (two resolution shuffles and the input x output pairing), so
they are written once, partitioned by UTC day, and every feature reads that table; a
re-run for a later window prunes to the days it needs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features, graph, ledger
from ledgerlens.sources import exports
from ledgerlens.sources.landing import read_landed


def run_ledger_pipeline(spark: SparkSession, landing: str, out_dir: str,
                        mode: str = "errorifexists") -> dict[str, str]:
    """Write flows, transactions and the hourly feature table below ``out_dir``.

    Returns the written paths. ``mode`` applies to every table ('overwrite' replaces them).
    """
    tx = read_landed(spark, landing, "ledger_tx", "tx_hash", "ts")
    ins = read_landed(spark, landing, "tx_inputs",
                      "tx_hash", "input_index", "prev_tx_hash", "prev_output_index", "ts")
    outs = read_landed(spark, landing, "tx_outputs", "tx_hash", "output_index", "value", "address")
    paths = {name: f"{out_dir.rstrip('/')}/{name}"
             for name in ("flows", "transactions", "hourly_features")}

    exports.write_by_day(ledger.attribute_flows(tx, ins, outs), paths["flows"], mode=mode)
    values = ledger.transaction_values(tx, outs)
    exports.write_by_day(values, paths["transactions"], mode=mode)

    flows = spark.read.parquet(paths["flows"])
    edges = graph.address_edges(flows)
    stats = features.transaction_stats(spark.read.parquet(paths["transactions"]).select(
        "tx_hash", "ts", F.col("tx_value")))
    table = features.hourly_feature_table(stats, features.address_features(graph.edge_ends(edges)))
    exports.write_csv(table, paths["hourly_features"], header=True, mode=mode)
    return paths
