"""Components, approximations and CSV round trips against plain restatements."""

from __future__ import annotations

import math

import pandas as pd

from conftest import duckdb_frame
from ledgerlens.operators import components, graph
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.ledger import FLOW_ATTRIBUTION_SQL, TRANSACTION_FEES_SQL
from ledgerlens.plans import ledger_jobs as jobs
from ledgerlens.session import materialize


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        root = min(members)
        for m in members:
            out[m] = (root, len(members))
    return out


def test_components_on_small_graph(spark):
    edges = spark.createDataFrame(
        [("b", "a"), ("c", "b"), ("d", "d"), ("x", "y"), ("y", "z"), ("z", "x"), ("e", "c")],
        "src string, dst string")
    got = {r["address"]: (r["component"], r["component_size"])
           for r in connected_components(edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "e": ("a", 4), "d": ("d", 1),
                   "x": ("x", 3), "y": ("x", 3), "z": ("x", 3)}


def test_component_rounds_move_numbers_and_stop_at_stars(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, label: written.append((label, df.dtypes)) or materialize(df, label))
    star = spark.createDataFrame([("b", "a"), ("a", "c"), ("d", "a")], "src string, dst string")
    path = spark.createDataFrame([("a", "c"), ("c", "b"), ("b", "d")], "src string, dst string")
    assert {r["component"] for r in connected_components(path).collect()} == {"a"}
    pairs = [types for label, types in written if label == "component_pairs"]
    assert len(pairs) > 1 and all(kind == "bigint" for types in pairs for _, kind in types)
    written.clear()
    assert {r["component_size"] for r in connected_components(star.selectExpr("ascii(src) + 0L src", "ascii(dst) + 0L dst")).collect()} == {4}
    assert not [label for label, _ in written if label == "component_pairs"]


def test_components_match_union_find(spark, data_root):
    folder = str(data_root / "odd")
    flows = duckdb_frame(folder, FLOW_ATTRIBUTION_SQL).dropna(subset=["payer", "payee"])
    want = _union_find_components(zip(flows.payer, flows.payee))
    got = {r["address"]: (r["component"], r["component_size"])
           for r in jobs.address_components(spark, folder).collect()}
    assert got == want


def test_approximations_within_bounds(spark, data_root):
    folder = str(data_root / "sf0.01")
    est = jobs.approx_hourly_distinct_payees(spark, folder).toPandas()
    exact = duckdb_frame(folder, """
SELECT date_trunc('hour', t.ts AT TIME ZONE 'UTC') AS bucket, count(DISTINCT o.address) AS n
FROM tx_outputs o JOIN ledger_tx t USING (tx_hash) WHERE o.address IS NOT NULL GROUP BY 1""")
    both = est.merge(exact, on="bucket", how="outer")
    assert both.notna().all().all()
    assert ((both.est_payees - both.n).abs() <= (0.1 * both.n).clip(lower=2)).all()

    heavy = jobs.approx_heavy_receivers(spark, folder).toPandas()
    counts = duckdb_frame(folder, """
SELECT address, count(*) AS c, sum(count(*)) OVER () AS n
FROM (SELECT DISTINCT tx_hash, output_index, address FROM tx_outputs WHERE address IS NOT NULL)
GROUP BY address""")
    share = dict(zip(counts.address, counts.c / counts.n))
    listed = set(heavy.address)
    assert {a for a, s in share.items() if s >= 0.01} <= listed
    assert all(share[a] >= 0.005 for a in listed)


def test_quantiles_rank_error(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = jobs.approx_tx_value_quantiles(spark, folder).toPandas()
    values = duckdb_frame(folder, """
WITH tx AS (SELECT DISTINCT tx_hash, ts FROM ledger_tx),
outs AS (SELECT DISTINCT tx_hash, output_index, value FROM tx_outputs)
SELECT date_trunc('hour', tx.ts AT TIME ZONE 'UTC') AS bucket, coalesce(sum(o.value), 0) AS v
FROM tx LEFT JOIN outs o USING (tx_hash) GROUP BY tx.tx_hash, 1""")
    groups = {b: sorted(g.v) for b, g in values.groupby("bucket")}
    for row in got.itertuples():
        vals = groups[pd.Timestamp(row.bucket)]
        n = len(vals)
        assert row.num_tx == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            slack = math.ceil(0.01 * n)
            assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_csv_round_trips_lose_nothing(spark, data_root):
    folder = str(data_root / "odd")
    feats = jobs.hourly_features(spark, folder)
    back = jobs.features_csv_roundtrip(spark, folder)
    assert back.count() == feats.count()
    expected = feats.selectExpr("date_format(bucket, 'yyyy-MM-dd-HH') AS bucket", "num_tx",
                                "mean_tx_value", "max_tx_value", "min_tx_value", "mean_degree",
                                "new_addresses")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    flows = jobs.flows_from_landing(spark, folder).selectExpr(
        "payer", "payee", "value", "tx_hash", "date_format(ts, \"yyyy-MM-dd'T'HH:mm:ss\") AS time")
    read = jobs.flows_csv_roundtrip(spark, folder)
    assert read.exceptAll(flows).count() == 0 and flows.exceptAll(read).count() == 0


def test_degree_sums(spark, data_root):
    folder = str(data_root / "odd")
    n_edges = jobs.edges_from_landing(spark, folder).count()
    ends = jobs.ends_from_landing(spark, folder)
    assert graph.degrees(ends).groupBy().sum("degree").first()[0] == 2 * n_edges
    assert graph.in_degrees(ends).groupBy().sum("in_degree").first()[0] == n_edges
    assert (graph.new_addresses(ends).groupBy().sum("new_addresses").first()[0]
            == graph.address_vertices(ends).count())


def test_fee_features_and_inflow(spark, data_root):
    folder = str(data_root / "sf0.01")
    fees = jobs.hourly_fee_features(spark, folder).toPandas()
    exact = duckdb_frame(folder, """
WITH f AS (""" + TRANSACTION_FEES_SQL + """)
SELECT date_trunc('hour', ts) AS bucket, count(*) AS n, avg(fee) AS mean_fee, min(fee) AS lo, max(fee) AS hi
FROM f GROUP BY 1""")
    both = fees.merge(exact, on="bucket")
    assert len(both) == len(fees) == len(exact)
    assert (both.num_tx == both.n).all() and (both.min_fee == both.lo).all()
    assert ((both.mean_fee_x - both.mean_fee_y).abs() <= 1e-6 * both.mean_fee_y.abs().clip(lower=1)).all()
    assert ((both.p50_fee >= both.lo) & (both.p50_fee <= both.hi)).all()

    inflow = jobs.exchange_inflow_hourly(spark, folder).toPandas()
    assert ((inflow.inflow_value <= inflow.total_value + 1e-6) & (inflow.inflow_value >= 0)).all()
    assert inflow.inflow_edges.sum() > 0


def test_pipeline_writes_and_matches_jobs(spark, data_root, tmp_path):
    from ledgerlens.plans.pipeline import run_ledger_pipeline
    from ledgerlens.sources.exports import read_csv

    folder = str(data_root / "odd")
    paths = run_ledger_pipeline(spark, folder, str(tmp_path / "out"))
    direct = jobs.hourly_features(spark, folder)
    written = read_csv(spark, paths["hourly_features"], direct.schema)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
