"""Incremental jobs: several landed files, replays and restarts give the batch result."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from conftest import assert_same_rows, duckdb_frame
from ledgerlens.operators import ledger
from ledgerlens.session import apply_recommended_conf
from ledgerlens.streaming import landing_streams as S


def _land_in_parts(src: str, dest, key: str, parts: int):
    """Split a landed table into ``parts`` files in ``key`` order, as successive landings."""
    table = pq.read_table(src).sort_by(key)
    dest.mkdir(parents=True, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), dest / f"part-{i:03d}.parquet")


@pytest.fixture(scope="module")
def landing(data_root, tmp_path_factory):
    folder = str(data_root / "odd")
    root = tmp_path_factory.mktemp("landing")
    _land_in_parts(f"{folder}/ledger_tx.parquet", root / "ledger_tx", "landed_at", 4)
    return folder, root


def test_flow_stream_equals_batch_flows(spark, landing, tmp_path):
    folder, root = landing
    state = str(tmp_path / "flows")
    inputs = spark.read.parquet(f"{folder}/tx_inputs.parquet")
    outputs = spark.read.parquet(f"{folder}/tx_outputs.parquet")
    schema = spark.read.parquet(f"{folder}/ledger_tx.parquet").schema
    # Two runs over the same landing: the second finds nothing new and changes nothing.
    for _ in range(2):
        S.flow_stream(spark, str(root / "ledger_tx"), inputs, outputs, state, schema, 1)
    assert_same_rows(S.flow_result(spark, state), duckdb_frame(folder, ledger.FLOW_ATTRIBUTION_SQL))


def test_flows_of_one_batch_are_read_without_a_shuffle(spark, landing, tmp_path):
    folder, root = landing
    state = str(tmp_path / "flows")
    inputs, outputs, tx = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("tx_inputs", "tx_outputs", "ledger_tx"))
    S.flow_stream(spark, str(root / "ledger_tx"), inputs, outputs, state, tx.schema)
    result = S.flow_result(spark, state)
    assert "Exchange" not in result._jdf.queryExecution().toString()
    assert_same_rows(result, duckdb_frame(folder, ledger.FLOW_ATTRIBUTION_SQL))


def test_hourly_stats_stream(spark, landing, tmp_path):
    folder, root = landing
    state = str(tmp_path / "stats")
    outputs = spark.read.parquet(f"{folder}/tx_outputs.parquet")
    schema = spark.read.parquet(f"{folder}/ledger_tx.parquet").schema
    S.hourly_stats_stream(spark, str(root / "ledger_tx"), outputs, state, schema, 1)
    got = S.hourly_stats_result(spark, state)
    want = duckdb_frame(folder, """
WITH tx AS (SELECT tx_hash, any_value(ts) AS ts, min(landed_at) AS landed_at FROM ledger_tx GROUP BY tx_hash),
outs AS (SELECT DISTINCT tx_hash, output_index, value FROM tx_outputs),
v AS (SELECT tx_hash, sum(value) AS v FROM outs GROUP BY tx_hash),
t AS (SELECT date_trunc('hour', tx.ts AT TIME ZONE 'UTC') AS bucket, coalesce(v.v, 0)::HUGEINT AS val,
             (tx.landed_at AT TIME ZONE 'UTC') < date_trunc('hour', tx.ts AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS ok
      FROM tx LEFT JOIN v ON v.tx_hash = tx.tx_hash)
SELECT bucket, count(*) FILTER (WHERE ok) AS num_tx,
       (sum(val) FILTER (WHERE ok))::DOUBLE / nullif(count(*) FILTER (WHERE ok), 0) AS mean_tx_value,
       (max(val) FILTER (WHERE ok))::BIGINT AS max_tx_value, (min(val) FILTER (WHERE ok))::BIGINT AS min_tx_value,
       count(*) FILTER (WHERE NOT ok) AS late_tx
FROM t GROUP BY bucket""")
    assert_same_rows(got, want)


def test_new_payees_stream(spark, landing, tmp_path):
    folder, root = landing
    state = str(tmp_path / "payees")
    outputs = spark.read.parquet(f"{folder}/tx_outputs.parquet")
    schema = spark.read.parquet(f"{folder}/ledger_tx.parquet").schema
    S.new_payees_stream(spark, str(root / "ledger_tx"), outputs, state, schema, 1)
    want = duckdb_frame(folder, """
WITH f AS (SELECT o.address, min(t.ts AT TIME ZONE 'UTC') AS first_paid
           FROM tx_outputs o JOIN ledger_tx t ON t.tx_hash = o.tx_hash
           WHERE o.address IS NOT NULL GROUP BY o.address)
SELECT date_trunc('hour', first_paid) AS bucket, count(*) AS new_payees FROM f GROUP BY 1""")
    assert_same_rows(S.new_payees_result(spark, state), want)


MERGED_SQL = """
SELECT tx_hash, arg_max(block_height, landed_at) AS block_height, arg_max(block_hash, landed_at) AS block_hash,
       arg_max(ts, landed_at) AT TIME ZONE 'UTC' AS ts, arg_max(version, landed_at) AS version,
       arg_max(lock_time, landed_at) AS lock_time, arg_max(segwit, landed_at) AS segwit,
       max(landed_at) AT TIME ZONE 'UTC' AS landed_at, min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at
FROM ledger_tx GROUP BY tx_hash"""


def test_merge_stream_stopped_in_a_batch_resumes(spark, landing, tmp_path, monkeypatch):
    """The job breaks off after writing its second batch; more files land before it runs again."""
    folder, root = landing
    apply_recommended_conf(spark)
    landed, target = tmp_path / "landed", str(tmp_path / "merged")
    landed.mkdir()
    parts = sorted((root / "ledger_tx").glob("*.parquet"))
    for part in parts[:2]:
        shutil.copy(part, landed)
    schema = spark.read.parquet(f"{folder}/ledger_tx.parquet").schema
    write = S.write_batch

    def write_and_stop(rows, where, table, batch_id):
        write(rows, where, table, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setattr(S, "write_batch", write_and_stop)
        with pytest.raises(StreamingQueryException):
            S.merge_stream(spark, str(landed), target, schema, 1)
    for part in parts[2:]:
        shutil.copy(part, landed)
    S.merge_stream(spark, str(landed), target, schema, 1)
    # The same rows landing again in another file change nothing.
    shutil.copy(parts[1], landed / "again.parquet")
    S.merge_stream(spark, str(landed), target, schema, 1)
    want = duckdb_frame(folder, MERGED_SQL)
    assert_same_rows(S.read_merged(spark, target).select(*want.columns), want)
    # A batch writes the transactions it brings, not those that landed before.
    brought = spark.read.parquet(str(parts[1])).select("tx_hash").distinct().count()
    assert spark.read.parquet(f"{target}/merged").filter("batch_id = 4").count() == brought


def test_block_stream_matches_batch_ingest(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    root = tmp_path / "blocks"
    _land_in_parts(f"{folder}/block_files.parquet", root, "path", 3)
    out = str(tmp_path / "ingested")
    S.ingest_block_stream(spark, str(root), out, 1)
    S.ingest_block_stream(spark, str(root), out, 1)
    from ledgerlens.plans.ingest_jobs import ingest_block_files, read_ingested

    got = read_ingested(spark, out, "blocks").select(*ingest_block_files(spark, folder).columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ingest_block_files(spark, folder).collect()))
    assert read_ingested(spark, out, "quarantine").count() >= 1


def test_state_probe_keeps_rows_of_the_batch_keys(spark):
    state = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "tx_hash string, v int")
    keys = spark.createDataFrame([("k3",), ("k7",), ("k7",), ("zz",)], "tx_hash string")
    assert sorted(map(tuple, S.rows_with_keys(state, keys, "tx_hash").collect())) == [("k3", 3), ("k7", 7)]
