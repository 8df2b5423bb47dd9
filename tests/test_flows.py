"""Flow attribution on a hand-worked ledger, sliced pairing, and value conservation."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from ledgerlens.operators import features, graph, ledger

CB = ("0" * 64, 4294967295)


@pytest.fixture(scope="module")
def mini(spark):
    """A four-transaction ledger: t0 is a coinbase paying A, B and Z; t1 spends t0#0 and
    t0#1 into C, A and a zero output; t2 spends t1#0 and an unloaded output into D twice;
    t3 spends only unloaded history. Addresses are single letters."""
    def at(h, m):
        return datetime(2024, 1, 1, h, m)

    tx = spark.createDataFrame([("t0", at(10, 5)), ("t1", at(10, 20)), ("t2", at(11, 10)),
                                ("t3", at(11, 10)), ("t1", at(10, 20))], "tx_hash string, ts timestamp")
    ins = spark.createDataFrame([
        ("t0", 0, CB[0], CB[1], at(10, 5)), ("t1", 0, "t0", 0, at(10, 20)),
        ("t1", 1, "t0", 1, at(10, 20)), ("t2", 0, "t1", 0, at(11, 10)),
        ("t2", 1, "old", 0, at(11, 10)), ("t3", 0, "old", 1, at(11, 10)),
        ("t1", 1, "t0", 1, at(10, 20))],
        "tx_hash string, input_index int, prev_tx_hash string, prev_output_index long, ts timestamp")
    outs = spark.createDataFrame([
        ("t0", 0, 60, "A"), ("t0", 1, 40, "B"), ("t0", 2, 5, "Z"), ("t1", 0, 70, "C"),
        ("t1", 1, 20, "A"), ("t1", 2, 0, "N"), ("t2", 0, 50, "D"), ("t2", 1, 30, "D"),
        ("t3", 0, 9, "E"), ("t2", 1, 30, "D")],
        "tx_hash string, output_index int, value long, address string")
    return tx, ins, outs


def test_mini_flows(mini):
    flows = ledger.attribute_flows(*mini)
    got = sorted((r["payer"], r["payee"], round(r["value"], 9), r["inputs_complete"])
                 for r in flows.collect())
    assert got == [("A", "A", 12.0, True), ("A", "C", 42.0, True), ("B", "A", 8.0, True),
                   ("B", "C", 28.0, True), ("C", "D", 30.0, False), ("C", "D", 50.0, False)]


def test_mini_hourly_table(mini):
    tx, ins, outs = mini
    edges = graph.address_edges(ledger.attribute_flows(tx, ins, outs))
    stats = features.transaction_stats(ledger.transaction_values(tx, outs))
    table = {r["bucket"].hour: r for r in
             features.hourly_feature_table(stats, features.address_features(graph.edge_ends(edges))).collect()}
    assert (table[10]["num_tx"], table[10]["mean_tx_value"], table[10]["max_tx_value"],
            table[10]["min_tx_value"], table[10]["new_addresses"]) == (2, 97.5, 105, 90, 3)
    assert math.isclose(table[10]["mean_degree"], 8 / 3)
    assert (table[11]["num_tx"], table[11]["mean_tx_value"], table[11]["new_addresses"]) == (2, 44.5, 1)
    assert math.isclose(table[11]["mean_degree"], 2.0)
    glob = {r["bucket"].hour: r["mean_degree"] for r in graph.mean_degree_global(graph.edge_ends(edges)).collect()}
    assert math.isclose(glob[10], 10 / 3) and math.isclose(glob[11], 3.0)
    deg = {r["id"]: r["degree"] for r in graph.degrees(graph.edge_ends(edges)).collect()}
    assert deg == {"A": 4, "B": 2, "C": 4, "D": 2}


def test_zero_input_sum_yields_nothing(spark):
    tx = spark.createDataFrame([("p", datetime(2024, 1, 1)), ("q", datetime(2024, 1, 1))],
                               "tx_hash string, ts timestamp")
    ins = spark.createDataFrame([("q", 0, "p", 0, datetime(2024, 1, 1))],
                                "tx_hash string, input_index int, prev_tx_hash string, prev_output_index long, ts timestamp")
    outs = spark.createDataFrame([("p", 0, 0, "X"), ("q", 0, 7, "Y")],
                                 "tx_hash string, output_index int, value long, address string")
    assert ledger.attribute_flows(tx, ins, outs).count() == 0


def test_sliced_pairing_gives_the_same_flows(spark, data_root):
    folder = str(data_root / "odd")
    tx = spark.read.parquet(f"{folder}/ledger_tx.parquet")
    ins = spark.read.parquet(f"{folder}/tx_inputs.parquet")
    outs = spark.read.parquet(f"{folder}/tx_outputs.parquet")
    whole = ledger.attribute_flows(tx, ins, outs)
    sliced = ledger.attribute_flows(tx, ins, outs, flow_rows_per_slice=3)
    assert whole.count() == sliced.count()
    assert whole.exceptAll(sliced).count() == 0


def test_flows_into_an_output_sum_to_its_value(spark, data_root):
    from pyspark.sql import functions as F

    folder = str(data_root / "odd")
    tx = spark.read.parquet(f"{folder}/ledger_tx.parquet")
    ins = spark.read.parquet(f"{folder}/tx_inputs.parquet")
    outs = spark.read.parquet(f"{folder}/tx_outputs.parquet")
    sums = (ledger.attribute_flows(tx, ins, outs).groupBy("tx_hash", "output_index")
            .agg(F.sum("value").alias("v"))
            .join(outs.dropDuplicates(["tx_hash", "output_index"]), ["tx_hash", "output_index"]))
    bad = sums.filter(F.abs(F.col("v") - F.col("value")) > 1e-6 * F.greatest(F.lit(1.0), F.col("value")))
    assert bad.count() == 0
