"""Raw block archives: scan, decode and flatten into ledger tables.

A landed block file holds one block serialized as ASCII hex, starting at the 80-byte
header. The scan cleans and deduplicates the files; the decoder turns each block into a
row with a nested transaction array in a mapInArrow task (one block at a time, blocks in
parallel); the extractors explode that array into transactions, inputs, outputs and
witness items with built-in generators. Decode once and keep the Parquet tables: the
decoder is a Python stage and cannot prune columns.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerlens.functions.addresses import with_addresses
from ledgerlens.functions.blockcodec import MalformedBlock, decode_block
from ledgerlens.session import ship_package

HEIGHT_PATTERN = r"blk(\d+)\.dat$"

INPUT_TYPE = StructType([
    StructField("prev_tx_hash", StringType()),
    StructField("prev_output_index", LongType()),
    StructField("script", BinaryType()),
    StructField("sequence", LongType()),
    StructField("witness", ArrayType(BinaryType())),
])
OUTPUT_TYPE = StructType([
    StructField("value", LongType()),
    StructField("script", BinaryType()),
])
TX_TYPE = StructType([
    StructField("tx_hash", StringType()),
    StructField("version", LongType()),
    StructField("segwit", BooleanType()),
    StructField("lock_time", LongType()),
    StructField("inputs", ArrayType(INPUT_TYPE)),
    StructField("outputs", ArrayType(OUTPUT_TYPE)),
])
DECODED_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("height", LongType()),
    StructField("block_hash", StringType()),
    StructField("version", LongType()),
    StructField("prev_hash", StringType()),
    StructField("merkle_root", StringType()),
    StructField("time", LongType()),
    StructField("bits", LongType()),
    StructField("nonce", LongType()),
    StructField("tx_count", IntegerType()),
    StructField("txs", ArrayType(TX_TYPE)),
    StructField("error", StringType()),
])

BLOCK_COLUMNS = ("block_hash", "height", "version", "prev_hash", "merkle_root", "ts", "bits",
                 "nonce", "tx_count")


def clean_body(body) -> F.Column:
    """Body without trailing spaces, tabs, CR or LF, in lower case."""
    col = F.col(body) if isinstance(body, str) else body
    return F.lower(F.regexp_replace(col, r"[ \t\r\n]+$", ""))


def landed_bodies(files: DataFrame) -> DataFrame:
    """(path, height, hex) of every landed file with a non-empty body, repeated paths included.

    height is the number in the name blk<height>.dat. The hex is not validated here. Jobs that
    decode read this: the tables made from blocks drop repeated rows themselves, so that whole
    bodies never move between executors.
    """
    cleaned = files.select(
        "path",
        F.regexp_extract("path", HEIGHT_PATTERN, 1).try_cast("long").alias("height"),
        clean_body("body").alias("hex"))
    return cleaned.filter(F.length("hex") > 0)


def scan_raw_blocks(files: DataFrame) -> DataFrame:
    """landed_bodies with one row per path; copies of a path are identical, so any one is kept."""
    return landed_bodies(files).dropDuplicates(["path"])


def empty_files(files: DataFrame) -> DataFrame:
    """(path, height, reason): one row per distinct path without a body."""
    return (files.filter(F.coalesce(F.length(clean_body("body")), F.lit(0)) == 0)
            .select("path", F.regexp_extract("path", HEIGHT_PATTERN, 1).try_cast("long").alias("height"),
                    F.lit("empty file").alias("reason")).dropDuplicates(["path"]))


def _decode_batches(batches):
    """Decode each block of each incoming Arrow batch; one output batch per block, so a
    task holds one decoded block at a time however many blocks its input batch carries."""
    names = [f.name for f in DECODED_SCHEMA.fields]
    arrow_schema = _arrow_schema()
    for batch in batches:
        for path, height, raw in zip(batch.column("path").to_pylist(),
                                     batch.column("height").to_pylist(),
                                     batch.column("raw").to_pylist()):
            row = dict.fromkeys(names)
            row["path"], row["height"] = path, height
            if raw is None:
                row["error"] = "non-hex text"
            else:
                try:
                    row.update(decode_block(raw))
                except MalformedBlock as exc:
                    row["error"] = str(exc)
            yield pa.RecordBatch.from_pylist([row], schema=arrow_schema)


def _arrow_schema() -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(DECODED_SCHEMA)


def decode_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Decode (path, height, hex) rows; the ``error`` column names undecodable blocks.

    Non-hex text (including an odd number of digits) is caught JVM-side before the bytes
    are handed over; blocks that end before their last transaction fail in the decoder.
    """
    ship_package(raw_blocks.sparkSession)
    valid = F.col("hex").rlike("^([0-9a-f]{2})+$")
    prepared = raw_blocks.select(
        "path", "height", F.when(valid, F.unhex("hex")).alias("raw"))
    return prepared.mapInArrow(_decode_batches, DECODED_SCHEMA)


def decoded_ok(decoded: DataFrame) -> DataFrame:
    """Successfully decoded blocks, with ts as a UTC timestamp."""
    return (decoded.filter(F.col("error").isNull())
            .withColumn("ts", F.timestamp_seconds("time")).drop("time", "error"))


def quarantine(decoded: DataFrame) -> DataFrame:
    """(path, height, reason) of every path whose block did not decode."""
    return decoded.filter(F.col("error").isNotNull()).select(
        "path", "height", F.col("error").alias("reason")).dropDuplicates(["path"])


def blocks_table(ok: DataFrame) -> DataFrame:
    """path and header columns of the decoded blocks, one row per path."""
    return ok.select("path", *BLOCK_COLUMNS).dropDuplicates(["path"])


def transactions_table(ok: DataFrame) -> DataFrame:
    """One row per transaction; tx_value sums all outputs (change in, fee not deducted)."""
    tx = ok.select("block_hash", "height", "ts", F.explode("txs").alias("tx"))
    value = F.aggregate("tx.outputs", F.lit(0).cast("long"), lambda acc, o: acc + o["value"])
    return tx.select(
        F.col("tx.tx_hash").alias("tx_hash"), "block_hash", "height", "ts",
        value.alias("tx_value"),
        F.size("tx.inputs").alias("num_inputs"), F.size("tx.outputs").alias("num_outputs"),
        F.col("tx.version").alias("version"), F.col("tx.lock_time").alias("lock_time"),
        F.col("tx.segwit").alias("segwit")).dropDuplicates(["tx_hash"])


def inputs_table(ok: DataFrame) -> DataFrame:
    """One row per input of the decoded blocks, numbered from 0 within its transaction."""
    tx = ok.select("ts", F.explode("txs").alias("tx"))
    ins = tx.select("ts", F.col("tx.tx_hash").alias("tx_hash"),
                    F.posexplode("tx.inputs").alias("input_index", "i"))
    return ins.select(
        "tx_hash", F.col("input_index").cast("int"),
        F.col("i.prev_tx_hash").alias("prev_tx_hash"),
        F.col("i.prev_output_index").alias("prev_output_index"),
        F.col("i.script").alias("script"), F.col("i.sequence").alias("sequence"),
        "ts").dropDuplicates(["tx_hash", "input_index"])


def outputs_table(ok: DataFrame, address_mode: str = "standard") -> DataFrame:
    """One row per output, zero values included, with script type and address."""
    tx = ok.select("ts", F.explode("txs").alias("tx"))
    outs = tx.select("ts", F.col("tx.tx_hash").alias("tx_hash"),
                     F.posexplode("tx.outputs").alias("output_index", "o"))
    flat = outs.select(
        "tx_hash", F.col("output_index").cast("int"), F.col("o.value").alias("value"),
        F.col("o.script").alias("script"), "ts").dropDuplicates(["tx_hash", "output_index"])
    return with_addresses(flat, "script", address_mode).select(
        "tx_hash", "output_index", "value", "script", "script_type", "address", "ts")


def witnesses_table(ok: DataFrame, keep_ts: bool = False) -> DataFrame:
    """One row per witness stack item of SegWit inputs; legacy inputs give none.

    keep_ts carries the block time along, for writers that partition by day.
    """
    tx = ok.select("ts", F.explode("txs").alias("tx")).filter(F.col("tx.segwit"))
    ins = tx.select("ts", F.col("tx.tx_hash").alias("tx_hash"),
                    F.posexplode("tx.inputs").alias("input_index", "i"))
    items = ins.select("ts", "tx_hash", "input_index",
                       F.posexplode("i.witness").alias("item_index", "data"))
    cols = ["tx_hash", F.col("input_index").cast("int"), F.col("item_index").cast("int"), "data"]
    return items.select(*cols, *(["ts"] if keep_ts else [])).dropDuplicates(
        ["tx_hash", "input_index", "item_index"])


def audit(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """One status per distinct landed path: ok, empty or malformed, with copy count."""
    landed = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.length(clean_body("body"))).alias("n_chars"))
    result = decoded.select("path", "block_hash", "tx_count", "error").dropDuplicates(["path"])
    return (landed.join(result, "path", "left")
            .select("path",
                    F.regexp_extract("path", HEIGHT_PATTERN, 1).try_cast("long").alias("height"),
                    "copies",
                    F.when(F.col("n_chars") == 0, F.lit("empty"))
                    .when(F.col("block_hash").isNotNull() & F.col("error").isNull(), F.lit("ok"))
                    .otherwise(F.lit("malformed")).alias("status"),
                    F.when(F.col("error").isNull(), F.col("block_hash")).alias("block_hash"),
                    F.when(F.col("error").isNull(), F.col("tx_count")).alias("tx_count")))
