"""Readers for the landed ledger, block, explorer and price tables.

A landing folder holds one Parquet dataset per table (``<folder>/<name>.parquet``). Readers
select only the columns a job needs so the scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = (
    "chain_blocks", "ledger_tx", "tx_inputs", "tx_outputs",
    "block_files", "explorer_json", "price_bars",
)


def table_path(folder: str, name: str) -> str:
    """Path of a landed table's Parquet dataset."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one landed table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """(path, body) of every file below ``folder`` whose name matches the glob ``name``, empty ones included.

    path is relative to the folder.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", name)
             .load(folder))
    inside = F.element_at(F.split("path", F.concat(F.lit(r"\Q"), F.lit(folder.rstrip("/").split(":")[-1]), F.lit(r"/\E"))), -1)
    return files.select(inside.alias("path"), F.col("content").cast("string").alias("body"))


def distinct_outputs(tx_outputs: DataFrame) -> DataFrame:
    """One row per (tx_hash, output_index); repeated landings are exact copies."""
    return tx_outputs.dropDuplicates(["tx_hash", "output_index"])
