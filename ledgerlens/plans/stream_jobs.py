"""Incremental jobs run over a landing folder until they have caught up.

Each job streams the folder's landed files (the streaming file source; here the landing
folder holds one Parquet dataset per table, so the glob picks exactly that dataset) into
state below the shared checkpoint folder, then returns the result table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.ingest_jobs import read_ingested
from ledgerlens.session import run_folder
from ledgerlens.sources import blocks as B
from ledgerlens.sources.landing import read_landed
from ledgerlens.streaming import landing_streams as S


def landed_glob(folder: str, name: str) -> str:
    """A glob naming exactly the landed dataset ``name`` of a landing folder."""
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def _schema(spark: SparkSession, folder: str, name: str):
    return read_landed(spark, folder, name).schema


def stream_block_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Block files ingested as a restartable file stream; one row per decoded block."""
    out = run_folder(spark, "stream_block_file_ingest")
    S.ingest_block_stream(spark, landed_glob(folder, "block_files"), out)
    return read_ingested(spark, out, "blocks").select(*B.BLOCK_COLUMNS)


def stream_hourly_transaction_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics kept as transactions land, late landings reported."""
    state = run_folder(spark, "stream_hourly_transaction_stats")
    outputs = read_landed(spark, folder, "tx_outputs", "tx_hash", "output_index", "value")
    S.hourly_stats_stream(spark, landed_glob(folder, "ledger_tx"), outputs, state,
                          _schema(spark, folder, "ledger_tx"))
    return S.hourly_stats_result(spark, state)


def stream_new_payees(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour, addresses first paid then, kept as (late) transactions land."""
    state = run_folder(spark, "stream_new_payees")
    outputs = read_landed(spark, folder, "tx_outputs", "tx_hash", "address")
    S.new_payees_stream(spark, landed_glob(folder, "ledger_tx"), outputs, state,
                        _schema(spark, folder, "ledger_tx"))
    return S.new_payees_result(spark, state)


def stream_flow_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The flow table kept as transactions land, revised when spent outputs land later."""
    state = run_folder(spark, "stream_flow_attribution")
    inputs = read_landed(spark, folder, "tx_inputs")
    outputs = read_landed(spark, folder, "tx_outputs")
    S.flow_stream(spark, landed_glob(folder, "ledger_tx"), inputs, outputs, state,
                  _schema(spark, folder, "ledger_tx"))
    return S.flow_result(spark, state)


def upsert_ledger_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transaction rows merged by tx_hash, latest landing wins."""
    target = run_folder(spark, "upsert_ledger_transactions")
    S.merge_stream(spark, landed_glob(folder, "ledger_tx"), target,
                   _schema(spark, folder, "ledger_tx"))
    return S.read_merged(spark, target).select("tx_hash", *S.TX_MERGE_COLUMNS, "landed_at", "first_landed_at")
