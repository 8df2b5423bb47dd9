"""Block-archive ingest: decode landed block files into day-partitioned ledger tables.

ingest_archive is restartable. Every run tags its rows with a run id and writes the blocks
table last; the blocks table is the commit record. A rerun skips paths already in the
blocks or quarantine tables, and readers keep only rows of committed runs, so a run that
died half-way leaves rows nobody reads and its files are decoded again by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ledgerlens.session import materialize, run_folder
from ledgerlens.operators import ledger
from ledgerlens.sources import blocks as B
from ledgerlens.sources import exports
from ledgerlens.sources.exports import with_day
from ledgerlens.sources.landing import read_files, read_landed

DATA_TABLES = ("transactions", "inputs", "outputs", "witnesses")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _committed_paths(spark: SparkSession, out_dir: str) -> DataFrame | None:
    parts = []
    for table in ("blocks", "quarantine"):
        df = read_if_present(spark, f"{out_dir}/{table}")
        if df is not None:
            parts.append(df.select("path"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_archive(files: DataFrame, out_dir: str, tables: tuple[str, ...] = DATA_TABLES) -> str:
    """Decode every landed file not yet ingested into ``out_dir``; returns this run's id.

    Writes blocks, transactions, inputs, outputs and witnesses partitioned by the UTC day
    of block time, and quarantine (path, height, reason) for files that are empty or do not
    decode. ``tables`` names the ones wanted besides blocks and quarantine; keep to one choice
    per ``out_dir``, as files once ingested are not read again.
    """
    spark = files.sparkSession
    run_id = uuid.uuid4().hex
    todo, empty = B.landed_bodies(files), B.empty_files(files)
    done = _committed_paths(spark, out_dir)
    if done is not None:
        todo, empty = (df.join(done, "path", "left_anti") for df in (todo, empty))
    # Decoding is the expensive Python stage: do it once and let all writers read the
    # written result.
    decoded = materialize(B.decode_blocks(todo), "decoded_blocks")
    ok = B.decoded_ok(decoded)
    extract = {
        "transactions": B.transactions_table,
        "inputs": B.inputs_table,
        "outputs": B.outputs_table,
        "witnesses": lambda blocks: B.witnesses_table(blocks, keep_ts=True),
    }
    for name in tables:
        (with_day(extract[name](ok)).withColumn("ingest_run", F.lit(run_id))
         .hint("rebalance", "day").write.mode("append").partitionBy("day")
         .parquet(f"{out_dir}/{name}"))
    B.quarantine(decoded).unionByName(empty).withColumn("ingest_run", F.lit(run_id)).write.mode("append").parquet(
        f"{out_dir}/quarantine")
    (with_day(B.blocks_table(ok))
     .withColumn("ingest_run", F.lit(run_id))
     .write.mode("append").partitionBy("day").parquet(f"{out_dir}/blocks"))
    return run_id


def read_ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rows of committed runs only, without the bookkeeping columns."""
    df = spark.read.parquet(f"{out_dir}/{table}")
    if table in ("blocks", "quarantine"):
        return df.drop("ingest_run", "day")
    runs = spark.read.parquet(f"{out_dir}/blocks").select("ingest_run").distinct()
    return df.join(runs, "ingest_run", "left_semi").drop("ingest_run", "day")


# ---------------------------------------------------------------- jobs over a landing folder

def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, body) rows of the landed block archive."""
    return read_landed(spark, folder, "block_files", "path", "body")


def _decoded_ok(spark: SparkSession, folder: str) -> DataFrame:
    return B.decoded_ok(B.decode_blocks(B.landed_bodies(landed_files(spark, folder))))


def scan_raw_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct non-empty landed block file: path, height and cleaned hex."""
    return B.scan_raw_blocks(landed_files(spark, folder))


def ingest_block_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the archive into written tables; one row per decoded block."""
    out = run_folder(spark, "ingest_block_files")
    ingest_archive(landed_files(spark, folder), out)
    return read_ingested(spark, out, "blocks").select(*B.BLOCK_COLUMNS)


def _ingest_and_read(spark: SparkSession, folder: str, job: str, table: str) -> DataFrame:
    out = run_folder(spark, job)
    ingest_archive(landed_files(spark, folder), out, (table,))
    return read_ingested(spark, out, table)


def extract_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of the decoded archive, written by day and read back."""
    return _ingest_and_read(spark, folder, "extract_transactions", "transactions")


def extract_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs of the decoded archive, written by day and read back."""
    return _ingest_and_read(spark, folder, "extract_inputs", "inputs")


def extract_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Outputs of the decoded archive with standard addresses, written by day and read back."""
    return _ingest_and_read(spark, folder, "extract_outputs", "outputs").drop("ts")


def extract_witnesses(spark: SparkSession, folder: str) -> DataFrame:
    """Witness stack items of the SegWit inputs of the decoded archive."""
    return B.witnesses_table(_decoded_ok(spark, folder))


def standard_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Script type and standard address of every decoded output."""
    outs = B.outputs_table(_decoded_ok(spark, folder), "standard")
    return outs.select("tx_hash", "output_index", "script_type", "address")


def marker_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address of every decoded output by the older marker rule."""
    outs = B.outputs_table(_decoded_ok(spark, folder), "marker")
    return outs.select("tx_hash", "output_index", "address")


def block_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One status per landed block file path: ok, empty or malformed, with copies."""
    files = landed_files(spark, folder)
    decoded = B.decode_blocks(B.landed_bodies(files))
    return B.audit(files, decoded)


# ---------------------------------------------------------------- explorer pages

def _explorer_blocks(spark: SparkSession, folder: str):
    from ledgerlens.sources import explorer as X

    parsed = X.parse_pages(read_landed(spark, folder, "explorer_json", "path", "body"))
    return X, parsed, X.explode_blocks(parsed)


def scan_json_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per block of every undamaged explorer page."""
    X, _, blocks = _explorer_blocks(spark, folder)
    return X.blocks_table(blocks).select(
        "block_hash", "height", "ts", "n_tx", "tx_rows", "fee", "size", "main_chain", "path"
    ).dropDuplicates(["block_hash"])


def explorer_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write blocks, transactions, inputs, outputs and damaged-page tables; return outputs."""
    X, parsed, blocks = _explorer_blocks(spark, folder)
    out = run_folder(spark, "explorer_json_ingest")
    blocks = materialize(blocks, "explorer_blocks")
    X.blocks_table(blocks).dropDuplicates(["block_hash"]).write.parquet(f"{out}/blocks")
    X.transactions_table(blocks).dropDuplicates(["tx_hash"]).write.parquet(f"{out}/transactions")
    X.inputs_table(blocks).dropDuplicates(["tx_hash", "input_index"]).write.parquet(f"{out}/inputs")
    X.outputs_table(blocks).dropDuplicates(["tx_hash", "output_n"]).write.parquet(f"{out}/outputs")
    X.damaged_pages(parsed).write.parquet(f"{out}/damaged_pages")
    return spark.read.parquet(f"{out}/outputs").select(
        "block_hash", "block_height", "tx_hash", "tx_time", "output_n", "value", "address",
        "script", "spent")


# ---------------------------------------------------------------- folders of files

def block_folder_flows(spark: SparkSession, path: str) -> DataFrame:
    """Flows of a folder of raw block files, with their exports, in one run.

    Writes headerless CSV of transactions and of flows, and a table of the files that are empty or do
    not decode. Blocks are decoded once; inputs find the outputs they spend in any file.
    """
    out = run_folder(spark, "block_folder_flows")
    files = read_files(spark, path, "*.dat")
    decoded = materialize(B.decode_blocks(B.landed_bodies(files)), "decoded_blocks")
    B.quarantine(decoded).unionByName(B.empty_files(files)).write.parquet(f"{out}/undecodable")
    ok = B.decoded_ok(decoded)
    tx = B.transactions_table(ok)
    exports.write_ledger(tx.select("tx_hash", "tx_value", "ts", "num_inputs", "num_outputs"), f"{out}/transactions", "csv")
    flows = materialize(ledger.attribute_flows(tx, B.inputs_table(ok), B.outputs_table(ok)), "block_flows")
    exports.write_flows_csv(flows, f"{out}/flows")
    return flows


def explorer_page_flows(spark: SparkSession, path: str) -> DataFrame:
    """Flows of a folder of explorer pages; damaged pages are written to a table by path."""
    from ledgerlens.sources import explorer as X

    parsed = X.parse_pages(read_files(spark, path, "*.json"))
    X.damaged_pages(parsed).write.parquet(f"{run_folder(spark, 'explorer_page_flows')}/damaged_pages")
    return X.page_flows(X.explode_blocks(parsed))
