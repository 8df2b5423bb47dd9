"""Ledger, graph and feature jobs against DuckDB restatements over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_frame
from ledgerlens.operators import balances, features, graph, ledger, peeling, quality, tracing
from ledgerlens.plans import ledger_jobs as jobs

CASES = [
    (jobs.ledger_flow_attribution, ledger.FLOW_ATTRIBUTION_SQL),
    (jobs.resolve_inputs, ledger.RESOLVE_INPUTS_SQL),
    (jobs.transaction_fees, ledger.TRANSACTION_FEES_SQL),
    (jobs.unresolved_inputs_hourly, ledger.UNRESOLVED_INPUTS_HOURLY_SQL),
    (jobs.block_activity, ledger.BLOCK_ACTIVITY_SQL),
    (jobs.resolve_heights, ledger.RESOLVE_HEIGHTS_SQL),
    (jobs.select_blocks, ledger.SELECT_BLOCKS_SQL),
    (jobs.address_vertices, graph.ADDRESS_VERTICES_SQL),
    (jobs.active_addresses, graph.ACTIVE_ADDRESSES_SQL),
    (jobs.active_buckets, graph.ACTIVE_BUCKETS_SQL),
    (jobs.address_edges, graph.ADDRESS_EDGES_SQL),
    (jobs.address_degrees, graph.ADDRESS_DEGREES_SQL),
    (jobs.address_in_degrees, graph.ADDRESS_IN_DEGREES_SQL),
    (jobs.bucket_subgraph, graph.BUCKET_SUBGRAPH_SQL),
    (jobs.address_first_seen, graph.ADDRESS_FIRST_SEEN_SQL),
    (jobs.top_addresses_by_degree, graph.TOP_ADDRESSES_BY_DEGREE_SQL),
    (jobs.address_activity_profile, graph.ADDRESS_ACTIVITY_PROFILE_SQL),
    (jobs.self_loop_share_hourly, graph.SELF_LOOP_SHARE_HOURLY_SQL),
    (jobs.hourly_address_features, graph.HOURLY_ADDRESS_FEATURES_SQL),
    (jobs.minute_address_degree, graph.MINUTE_ADDRESS_DEGREE_SQL),
    (jobs.minute_new_addresses, graph.MINUTE_NEW_ADDRESSES_SQL),
    (jobs.hourly_transaction_features, features.HOURLY_TRANSACTION_FEATURES_SQL),
    (jobs.minute_transaction_features, features.MINUTE_TRANSACTION_FEATURES_SQL),
    (jobs.merge_hourly_features, features.MERGE_HOURLY_FEATURES_SQL),
    (jobs.select_transactions, ledger.SELECT_TRANSACTIONS_SQL),
    (jobs.wide_transaction_fanout, ledger.WIDE_TRANSACTION_FANOUT_SQL),
    (jobs.key_frequencies, graph.KEY_FREQUENCIES_SQL),
    (jobs.trace_funds, tracing.TRACE_FUNDS_SQL),
    (jobs.peel_chains, peeling.PEEL_CHAINS_SQL),
    (jobs.address_balance_history, balances.ADDRESS_BALANCE_HISTORY_SQL),
    (jobs.ledger_day_rollup, features.LEDGER_DAY_ROLLUP_SQL),
    (jobs.validate_ledger_landing, quality.VALIDATE_LEDGER_LANDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    folder = str(data_root / scale)
    assert_same_rows(job(spark, folder), duckdb_frame(folder, sql))
