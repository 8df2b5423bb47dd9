"""Incremental jobs over landing zones, as Structured Streaming queries with checkpoints.

Each job reads landed files with the streaming file source (the checkpoint records which
files were committed, so a restart resumes after the last committed batch) and applies
each micro-batch in foreachBatch. Every batch writes only below folders named by its batch
id, overwriting them, so a batch replayed after a crash replaces its own partial output
instead of adding to it.

Jobs that keep one row per transaction hold it in Spark's state store, which is split by key
hash: a batch reads and updates the keys it brings, whatever landed before. The rows it emits
supersede those of earlier batches when the result is read.

The state tables live below a caller-supplied folder that must be shared by the cluster
(normally below spark.checkpoint.dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators import ledger
from ledgerlens.session import materialize
from ledgerlens.plans.ingest_jobs import ingest_archive

# A transaction counts towards its hour when it first lands before the hour's end plus
# this allowance; later first landings are reported as late.
LATE_ALLOWANCE = "INTERVAL 2 HOURS"


def landed_stream(spark: SparkSession, source: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows from Parquet files landing under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything landed so far in micro-batches, then stop (restartable).

    With mode "update", an aggregated stream hands over the groups that a batch touched.
    """
    query = (stream.writeStream.foreachBatch(handler).outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def rows_with_keys(state: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``state`` whose ``key`` is among ``keys`` (one column named ``key``).

    The key set comes from one batch; adaptive execution broadcasts it if its measured size allows.
    """
    return state.join(keys.select(key).distinct(), key, "left_semi")


def _batch_dir(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id}"


def write_batch(rows: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write a batch's rows of a state table, replacing what an interrupted try left."""
    rows.write.mode("overwrite").parquet(_batch_dir(root, table, batch_id))


# ---------------------------------------------------------------- block files

def ingest_block_stream(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Decode landed block files as they arrive into the tables of ingest_archive.

    ingest_archive skips paths already committed to ``out_dir`` and commits by writing the
    blocks table last, so a replayed batch adds nothing twice and a path landed again in a
    later file adds nothing.
    """
    schema = StructType.fromDDL("path string, body string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_archive(batch.select("path", "body"), out_dir)

    run_until_caught_up(landed_stream(spark, source, schema, max_files_per_trigger), handle,
                        f"{out_dir}/_checkpoint")


# ---------------------------------------------------------------- hourly transaction statistics

def hourly_stats_stream(spark: SparkSession, tx_source: str, outputs: DataFrame, state_dir: str,
                        tx_schema: StructType, max_files_per_trigger: int | None = None) -> None:
    """Maintain hourly statistics as transactions land; ``outputs`` is a static table.

    The state store keeps each transaction's earliest landing. A batch writes the transactions it
    brings with their values; a second landing writes the same row again.
    """
    values = (outputs.select("tx_hash", "output_index", "value")
              .dropDuplicates(["tx_hash", "output_index"])
              .groupBy("tx_hash").agg(F.sum("value").alias("tx_value")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = batch.join(values, "tx_hash", "left").withColumn("tx_value", F.coalesce("tx_value", F.lit(0)).cast("long"))
        write_batch(placed, state_dir, "placed", batch_id)

    firsts = (landed_stream(spark, tx_source, tx_schema, max_files_per_trigger)
              .groupBy("tx_hash").agg(F.min("landed_at").alias("landed_at"), F.min("ts").alias("ts")))
    run_until_caught_up(firsts, handle, f"{state_dir}/_checkpoint", "update")


def hourly_stats_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Statistics per hour; a transaction counts if it landed before its hour's end plus two hours, else it is late."""
    placed = (spark.read.parquet(f"{state_dir}/placed").groupBy("tx_hash")
              .agg(F.min("landed_at").alias("landed_at"), F.min("ts").alias("ts"), F.max("tx_value").alias("tx_value")))
    bucket = F.date_trunc("hour", "ts")
    in_time = F.col("landed_at") < bucket + F.expr(LATE_ALLOWANCE) + F.expr("INTERVAL 1 HOUR")
    placed = placed.select(bucket.alias("bucket"), in_time.alias("in_time"),
                           F.when(in_time, F.col("tx_value")).alias("counted_value"))
    n = F.count_if("in_time")
    total = F.sum(F.col("counted_value").cast("decimal(38,0)")).cast("double")
    return placed.groupBy("bucket").agg(
        n.alias("num_tx"), F.when(n > 0, total / n).alias("mean_tx_value"),
        F.max("counted_value").alias("max_tx_value"), F.min("counted_value").alias("min_tx_value"),
        F.count_if(~F.col("in_time")).alias("late_tx"))


# ---------------------------------------------------------------- first payments

def new_payees_stream(spark: SparkSession, tx_source: str, outputs: DataFrame, state_dir: str,
                      tx_schema: StructType, max_files_per_trigger: int | None = None) -> None:
    """Keep each address's earliest payment time as transactions land (late ones included).

    Every batch writes, per address it pays, the earliest ts in that batch; the address
    state is the minimum over batches, so a late landing can move an address earlier.
    """
    outs = outputs.select("tx_hash", "address").filter(F.col("address").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select("tx_hash", "ts").dropDuplicates(["tx_hash"])
        firsts = (landed.join(outs, "tx_hash")
                  .groupBy("address").agg(F.min("ts").alias("first_paid")))
        write_batch(firsts, state_dir, "first_paid", batch_id)

    run_until_caught_up(landed_stream(spark, tx_source, tx_schema, max_files_per_trigger),
                        handle, f"{state_dir}/_checkpoint")


def new_payees_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """New payees per UTC hour from the per-batch first-payment state."""
    state = (spark.read.parquet(f"{state_dir}/first_paid")
             .groupBy("address").agg(F.min("first_paid").alias("first_paid")))
    return (state.groupBy(F.date_trunc("hour", "first_paid").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("new_payees")))


# ---------------------------------------------------------------- flows

def flow_stream(spark: SparkSession, tx_source: str, inputs: DataFrame, outputs: DataFrame,
                state_dir: str, tx_schema: StructType,
                max_files_per_trigger: int | None = None) -> None:
    """Maintain the flow table as transactions land.

    Each batch stores the landed transactions with their inputs and outputs, then
    recomputes the flows of every affected transaction: those landed now, and those whose
    inputs spend an output landed now (their resolution and the sum S change). The new
    flows of a transaction replace its older ones when the table is read.
    """
    ins_all = inputs.select("tx_hash", "input_index", "prev_tx_hash", "prev_output_index", "ts")
    outs_all = outputs.select("tx_hash", "output_index", "value", "address")

    def written(table: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(_batch_dir(state_dir, table, batch_id))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("tx_hash", "ts").dropDuplicates(["tx_hash"]), state_dir, "tx", batch_id)
        tx = written("tx", batch_id)
        keys = tx.select("tx_hash")
        write_batch(ins_all.join(keys, "tx_hash", "left_semi"), state_dir, "inputs", batch_id)
        write_batch(outs_all.join(keys, "tx_hash", "left_semi"), state_dir, "outputs", batch_id)
        ins, outs = written("inputs", batch_id), written("outputs", batch_id)
        if not batch_id:
            write_batch(keys, state_dir, "affected", batch_id)
        else:
            # All rows of this batch take part; of earlier ones only the transactions that spend
            # an output landed now, and the outputs that affected transactions spend or create.
            earlier = lambda table: (spark.read.parquet(f"{state_dir}/{table}")
                                     .filter(F.col("batch_id") < batch_id).drop("batch_id"))
            spenders = rows_with_keys(earlier("inputs"), keys.withColumnRenamed("tx_hash", "prev_tx_hash"),
                                      "prev_tx_hash").select("tx_hash")
            write_batch(keys.unionByName(spenders).distinct(), state_dir, "affected", batch_id)
            affected = written("affected", batch_id)
            ins = materialize(ins.unionByName(rows_with_keys(earlier("inputs"), affected, "tx_hash")), "affected_inputs")
            needed = ins.select(F.col("prev_tx_hash").alias("tx_hash")).unionByName(affected)
            tx = tx.unionByName(rows_with_keys(earlier("tx"), affected, "tx_hash"))
            outs = outs.unionByName(rows_with_keys(earlier("outputs"), needed, "tx_hash"))
        flows = ledger.attribute_flows(tx, ins, outs)
        write_batch(flows, state_dir, "flows", batch_id)

    run_until_caught_up(landed_stream(spark, tx_source, tx_schema, max_files_per_trigger),
                        handle, f"{state_dir}/_checkpoint")


def flow_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each transaction's flows from the last batch that recomputed it.

    Flows of a single batch replace none, so they are read without a shuffle.
    """
    flows, affected = (spark.read.parquet(f"{state_dir}/{table}") for table in ("flows", "affected"))
    if affected.select("batch_id").distinct().count() < 2:
        return flows.drop("batch_id")
    latest = affected.groupBy("tx_hash").agg(F.max("batch_id").alias("batch_id"))
    return flows.join(latest, ["tx_hash", "batch_id"], "left_semi").drop("batch_id")


# ---------------------------------------------------------------- keyed merge of transactions

TX_MERGE_COLUMNS = ("block_height", "block_hash", "ts", "version", "lock_time", "segwit")


def merge_stream(spark: SparkSession, tx_source: str, target: str, tx_schema: StructType,
                 max_files_per_trigger: int | None = None) -> None:
    """Merge landed transaction rows into the table at ``target`` keyed by tx_hash.

    The state store holds the row of each transaction's latest landing (of two at the same time, the
    larger in column order) and its earliest landing. A batch writes the merged rows of the
    transactions it brings, so applying the same rows again changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, "merged", batch_id)

    landed = landed_stream(spark, tx_source, tx_schema, max_files_per_trigger)
    run_until_caught_up(_latest_landing(landed.withColumn("first_landed_at", F.col("landed_at"))), handle,
                        f"{target}/_checkpoint", "update")


def _latest_landing(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("tx_hash").agg(F.max(F.struct("landed_at", *TX_MERGE_COLUMNS)).alias("row"),
                                        F.min("first_landed_at").alias("first_landed_at"))
            .select("tx_hash", "row.*", "first_landed_at"))


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: one row per transaction."""
    return _latest_landing(spark.read.parquet(f"{target}/merged"))
