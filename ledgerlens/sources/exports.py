"""Sinks: CSV exports, one-file exports and day-partitioned Parquet tables.

Writers take an explicit ``mode``; nothing is overwritten unless the caller asks for it.
Readers that pair with a writer use the same header setting and a declared schema, so a
round trip neither loses the first row nor changes a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Text spelling of timestamps in CSV exports (UTC session time zone).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write a folder of CSV parts."""
    (df.write.mode(mode).option("header", header)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))


def write_single_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write a small result as one CSV part. Only for results bounded by the time range
    (one row per hour or minute), never for ledger-sized tables."""
    write_csv(df.coalesce(1), path, header=header, mode=mode)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read CSV parts with a declared schema and the writer's header setting."""
    return (spark.read.schema(schema).option("header", header)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("mode", "FAILFAST").csv(path))


def with_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the UTC day of ``ts`` as a date partition column."""
    return df.withColumn("day", F.to_date(F.col(ts)))


def write_by_day(df: DataFrame, path: str, ts: str = "ts", mode: str = "errorifexists") -> None:
    """Write Parquet partitioned by the UTC day of ``ts``, so day filters prune files.

    The rebalance hint clusters rows by day without a sampling pass: adaptive execution
    splits a busy day over several tasks and merges quiet days, so files come out near the
    advisory partition size instead of one per task and day.
    """
    (with_day(df, ts).hint("rebalance", "day").write.mode(mode)
     .partitionBy("day").parquet(path))


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned table back without its partition column."""
    return spark.read.parquet(path).drop("day")


def export_and_reload_csv(df: DataFrame, path: str, single_file: bool = False,
                          mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as CSV with a header and return what was written, read back typed."""
    (write_single_csv if single_file else write_csv)(df, path, header=True, mode=mode)
    return read_csv(df.sparkSession, path, df.schema, header=True)


# Column order and types of a headerless flow export.
FLOW_CSV_SCHEMA = StructType([
    StructField("payer", StringType()), StructField("payee", StringType()),
    StructField("value", DoubleType()), StructField("tx_hash", StringType()),
    StructField("time", StringType())])
# Flow time spelling in exports (UTC).
FLOW_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


# Address text survives exactly: spaces stay, null has its own marker, quotes are doubled.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N",
              "emptyValue": "", "quoteAll": True, "escape": '"'}


# A text with line breaks cannot be split, so one task reads a whole file; this keeps each near 50 MB.
FLOWS_PER_FILE = 250_000


def write_flows_csv(flows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV of payer, payee, value, tx_hash, time, in that order."""
    out = flows.select("payer", "payee", "value", "tx_hash",
                       F.date_format("ts", FLOW_TIME_FORMAT).alias("time"))
    out.write.mode(mode).options(header=False, maxRecordsPerFile=FLOWS_PER_FILE, **EXACT_TEXT).csv(path)


def read_flows_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless flow export with the fixed flow schema."""
    return (spark.read.schema(FLOW_CSV_SCHEMA).options(header=False, multiLine=True, mode="FAILFAST", **EXACT_TEXT)
            .csv(path))


# Types of the hourly feature export; the bucket is text such as 2024-03-05-07.
FEATURES_CSV_SCHEMA = StructType([
    StructField("bucket", StringType()), StructField("num_tx", LongType()),
    StructField("mean_tx_value", DoubleType()), StructField("max_tx_value", LongType()),
    StructField("min_tx_value", LongType()), StructField("mean_degree", DoubleType()),
    StructField("new_addresses", LongType())])


def write_features_csv(feats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header of the hourly feature table, bucket spelled yyyy-MM-dd-HH."""
    from ledgerlens.functions.buckets import bucket_text

    out = feats.withColumn("bucket", bucket_text("bucket", "hour"))
    out.select(*FEATURES_CSV_SCHEMA.fieldNames()).write.mode(mode).option("header", True).csv(path)


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly feature export with its declared types."""
    return read_csv(spark, path, FEATURES_CSV_SCHEMA, header=True)


# Column order and types of a transaction export (value widened to bigint satoshi).
TRANSACTIONS_CSV_SCHEMA = StructType([
    StructField("tx_hash", StringType()), StructField("tx_value", LongType()),
    StructField("time", StringType()), StructField("num_inputs", LongType()),
    StructField("num_outputs", LongType())])


def write_ledger(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                 ts: str = "ts") -> None:
    """Save a ledger table: Parquet partitioned by UTC day, or headerless CSV.

    The CSV form spells ``ts`` as 'yyyy-MM-ddTHH:mm:ss' in a column named time, the layout
    older exports use; read it back with the matching fixed schema and header=False.
    """
    if fmt == "parquet":
        write_by_day(df, path, ts=ts, mode=mode)
    elif fmt == "csv":
        cols = [F.date_format(c, FLOW_TIME_FORMAT).alias("time") if c == ts else F.col(c)
                for c in df.columns]
        df.select(*cols).write.mode(mode).option("header", False).csv(path)
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")


def read_transactions_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read a transaction export (tx_hash, tx_value, time, num_inputs, num_outputs) with
    its fixed schema; time is parsed to a UTC timestamp column ts."""
    raw = read_csv(spark, path, TRANSACTIONS_CSV_SCHEMA, header=header)
    return raw.withColumn("ts", F.to_timestamp("time", FLOW_TIME_FORMAT)).drop("time")
