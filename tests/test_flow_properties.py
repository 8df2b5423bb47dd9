"""Property tests: flow attribution equals a plain-Python restatement on random ledgers,
whatever the slicing and the number of shuffle partitions."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import ledger

BASE = datetime(2024, 1, 1)


@st.composite
def ledgers(draw):
    """Random small ledgers (made up for the test): transactions t0..tn, each with outputs
    to addresses a0..a3 (some null, some worth 0) and inputs spending earlier outputs,
    unloaded ones, or nothing; rows are sometimes landed twice."""
    n_tx = draw(st.integers(1, 6))
    tx, outs, ins = [], [], []
    for t in range(n_tx):
        name = f"t{t}"
        tx.append((name, BASE + timedelta(minutes=draw(st.integers(0, 180)))))
        for j in range(draw(st.integers(0, 4))):
            value = draw(st.sampled_from([0, 1, 7, 10**9, 5 * 10**12]))
            addr = draw(st.sampled_from([None, "a0", "a1", "a2", "a3"]))
            outs.append((name, j, value, addr))
        for k in range(draw(st.integers(0, 3))):
            if t > 0 and draw(st.booleans()):
                prev = f"t{draw(st.integers(0, t - 1))}"
            else:
                prev = "unloaded"
            ins.append((name, k, prev, draw(st.integers(0, 4)), tx[-1][1]))
    dup = draw(st.booleans())
    return tx + (tx[:1] if dup else []), ins + (ins[:1] if dup else []), outs + (outs[:1] if dup else [])


def expected_flows(tx, ins, outs):
    ts = dict(tx)
    out_by_key = {(h, j): (v, a) for h, j, v, a in outs}
    ins = {(h, k): (p, j) for h, k, p, j, _ in ins}
    by_tx = defaultdict(list)
    for (h, k), (p, j) in ins.items():
        by_tx[h].append((k, out_by_key.get((p, j))))
    rows = set()
    for h, items in by_tx.items():
        if h not in ts:
            continue
        resolved = [(k, r) for k, r in items if r is not None]
        s = sum(r[0] for _, r in resolved)
        if not resolved or s == 0:
            continue
        complete = len(resolved) == len(items)
        for (oh, j), (v, a) in out_by_key.items():
            if oh != h or v == 0:
                continue
            for k, (iv, payer) in resolved:
                rows.add((h, k, j, payer, a, float(iv) * float(v) / float(s), ts[h], complete))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ledgers(), st.sampled_from([1, 2, 1000]), st.sampled_from(["1", "3"]))
def test_flows_match_plain_python(spark, case, slice_rows, partitions):
    tx, ins, outs = case
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = ledger.attribute_flows(
            spark.createDataFrame(tx, "tx_hash string, ts timestamp"),
            spark.createDataFrame(ins, "tx_hash string, input_index int, prev_tx_hash string, "
                                       "prev_output_index long, ts timestamp"),
            spark.createDataFrame(outs, "tx_hash string, output_index int, value long, address string"),
            flow_rows_per_slice=slice_rows).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {tuple(r) for r in got} == expected_flows(tx, ins, outs)
    assert len(got) == len(expected_flows(tx, ins, outs))
