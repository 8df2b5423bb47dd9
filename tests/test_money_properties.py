"""Edge counts, traced money and balances equal plain-Python restatements on random ledgers."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import balances, graph, ledger, peeling, tracing, wallets
from ledgerlens.plans import ledger_jobs as jobs
from test_flow_properties import ledgers

INPUTS = "tx_hash string, input_index int, prev_tx_hash string, prev_output_index long, ts timestamp"
OUTPUTS = "tx_hash string, output_index int, value long, address string"
RANDOM = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, case):
    tx, ins, outs = case
    return (spark.createDataFrame(tx, "tx_hash string, ts timestamp"),
            spark.createDataFrame(ins, INPUTS), spark.createDataFrame(outs, OUTPUTS))


def counted(ends):
    totals = Counter()
    for r in ends.collect():
        totals[r["bucket"], r["ts"], r["id"], r["role"]] += r["edges"]
    return totals


@RANDOM
@given(ledgers())
def test_ends_are_counted_as_if_flows_were_built(spark, case):
    tables = frames(spark, case)
    edges = graph.address_edges(ledger.attribute_flows(*tables))
    assert counted(graph.party_ends(ledger.transaction_parties(*tables))) == counted(graph.edge_ends(edges))


def test_wide_transaction_is_counted_from_its_parties(spark):
    at = datetime(2024, 1, 1)
    n_in, n_out = 400, 3000
    tx = [("old", at), ("wide", at)]
    outs = ([("old", i, 5, f"p{i % 7}") for i in range(n_in)]
            + [("wide", j, 1 + j % 3, f"q{j}" if j % 10 else "p0") for j in range(n_out)])
    ins = [("wide", i, "old", i, at) for i in range(n_in)]
    parties = ledger.transaction_parties(*frames(spark, (tx, ins, outs)))
    assert parties.count() == 7 + n_out - n_out // 10
    ends = graph.party_ends(parties)
    degree = {r["id"]: r["degree"] for r in graph.degrees(ends).collect()}
    assert sum(degree.values()) == 2 * n_in * n_out
    from_p0 = len(range(0, n_in, 7))
    assert degree["p0"] == from_p0 * n_out + n_in * n_out // 10
    assert degree["q1"] == n_in
    loops = graph.self_loop_share(parties).first()
    assert (loops["edges"], loops["self_loops"]) == (n_in * n_out, from_p0 * n_out // 10)


def expected_trace(ins, outs, source):
    out_by_key = {(h, j): (v, a) for h, j, v, a in outs}
    spends = defaultdict(list)
    for h, k, p, j, _ in dict.fromkeys(ins):
        if (p, j) in out_by_key:
            spends[h].append((p, j))

    def traced(key):
        value, address = out_by_key[key]
        if address == source:
            return float(value)
        s = sum(out_by_key[k][0] for k in spends[key[0]])
        return value * sum(map(traced, spends[key[0]])) / s if s else 0.0

    used = {(p, j) for _, _, p, j, _ in ins}
    return {(*key, a, v, key in used): traced(key) for key, (v, a) in out_by_key.items() if traced(key) > 0}


@RANDOM
@given(ledgers(), st.sampled_from([0, 200_000]))
def test_traced_money_matches_recursion(spark, case, copied_rows):
    before, tracing.COPIED_FRONT_ROWS = tracing.COPIED_FRONT_ROWS, copied_rows
    try:
        _, ins, outs = frames(spark, case)
        got = {(r["tx_hash"], r["output_index"], r["address"], r["value"], r["spent"]): r["traced_value"]
               for r in tracing.trace_funds(ins, outs, "a0").collect()}
    finally:
        tracing.COPIED_FRONT_ROWS = before
    assert got == pytest.approx(expected_trace(case[1], case[2], "a0"))


@RANDOM
@given(ledgers())
def test_last_balances_add_up_to_unspent_value(spark, case):
    history = balances.balance_history(balances.address_movements(*frames(spark, case))).collect()
    last = {}
    for r in sorted(history, key=lambda r: r["day"]):
        assert r["net"] == r["received"] - r["spent"]
        assert r["balance"] == last.get(r["address"], 0) + r["net"]
        last[r["address"]] = r["balance"]
    out_by_key = {(h, j): (v, a) for h, j, v, a in case[2]}
    held = Counter()
    for v, a in out_by_key.values():
        held[a] += v
    for h, k, p, j, _ in dict.fromkeys(case[1]):
        if (p, j) in out_by_key:
            held[out_by_key[p, j][1]] -= out_by_key[p, j][0]
    del held[None]
    assert {a: int(v) for a, v in last.items()} == dict(held)


@RANDOM
@given(ledgers())
def test_wallets_match_merging_sets(spark, case):
    _, ins, outs = frames(spark, case)
    out_by_key = {(h, j): (v, a) for h, j, v, a in case[2]}
    wallet = {a: {a} for _, a in out_by_key.values() if a}
    together = defaultdict(set)
    for h, _, p, j, _ in case[1]:
        if (p, j) in out_by_key and out_by_key[p, j][1]:
            together[h].add(out_by_key[p, j][1])
    for addresses in together.values():
        merged = set().union(*(wallet[a] for a in addresses))
        wallet.update(dict.fromkeys(merged, merged))
    used = {(p, j) for _, _, p, j, _ in case[1]}
    held = Counter()
    for key, (v, a) in out_by_key.items():
        held[a] += v * (key not in used)
    got = {tuple(r) for r in wallets.wallet_clusters(ins, outs).collect()}
    assert got == {(a, min(w), len(w), sum(held[x] for x in w)) for a, w in wallet.items()}


def test_transactions_survive_csv(spark, data_root):
    folder = str(data_root / "odd")
    got = jobs.transactions_csv_roundtrip(spark, folder)
    tx, ins, outs = jobs.landed_ledger(spark, folder)
    values = ledger.transaction_values(tx, outs)
    assert got.count() == values.count()
    assert got.select("tx_hash", "tx_value").exceptAll(values.select("tx_hash", "tx_value")).count() == 0
    assert got.groupBy().sum("num_inputs").first()[0] == ins.select("tx_hash", "input_index").distinct().join(
        tx, "tx_hash", "left_semi").count()


def test_a_long_peeling_chain(spark):
    """37 peels in a row, a tie among them; spending a peeled payment starts a chain of its own."""
    ins = [(f"t{i}", 0, f"t{i - 1}", 0) for i in range(37)] + [("side", 0, "t5", 1), ("after", 0, "side", 0)] * 2
    outs = [(t, k, v, None if k else t) for t in {r[0] for r in ins} for k, v in ((0, 50), (1, 50 if t == "t9" else 3))]
    ins = spark.createDataFrame(ins, "tx_hash string, input_index int, prev_tx_hash string, prev_output_index long")
    outs = spark.createDataFrame(outs, "tx_hash string, output_index int, value long, address string")
    got = {r.tx_hash: (r.chain, r.position, r.chain_length)
           for r in peeling.peel_chains(ins.selectExpr("*", "timestamp'2024-03-05' ts"), outs).collect()}
    assert got == {f"t{i}": ("t0", i + 1, 37) for i in range(37)} | {"side": ("side", 1, 2), "after": ("side", 2, 2)}
