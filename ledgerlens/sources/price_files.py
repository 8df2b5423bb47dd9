"""Folders of CSV files whose columns are known by name only, each file with a header of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import prices

# Header names of a raw price file and the column each becomes.
PRICE_HEADER = {"Date": "date_text", "Symbol": "symbol", "Open": "open", "High": "high", "Low": "low",
                "Close": "close", "Volume": "volume"}


BYTE_ORDER_MARK = "\ufeff"


def read_named_rows(spark: SparkSession, path: str) -> DataFrame:
    """(file, names, fields) per data line: the file's name without folder, its header and the line's fields.

    Files are read as lines, so each may have its own columns in its own order, LF or CRLF line ends and
    a last line without one. An empty field is null; a line shorter than its header lacks the last
    fields. Quoted fields may hold commas, not line breaks. A line equal to its file's header is a header.
    """
    lines = (spark.read.text(path).filter(F.length(F.trim("value")) > 0)
             .select(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"), "value",
                     F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place")))
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    # A field needs a comma before the next, so this is the widest header a file can have.
    widest = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(widest))

    def fields(text):
        """All fields of a line; the line is parsed once."""
        parsed = F.array(F.from_csv(text, F.lit(schema)))
        return F.transform(parsed, lambda line: F.array(*[line[f"c{i}"] for i in range(widest)]))[0]

    data = lines.join(headers, "file").filter(F.col("value") != F.col("header"))
    names = headers.select("file", fields(F.ltrim(F.col("header"), F.lit(BYTE_ORDER_MARK))).alias("names")).select(
        "file", F.slice("names", F.lit(1), F.array_max(F.transform(
            "names", lambda name, i: F.when(name.isNotNull(), i + 1)))).alias("names"))
    return (data.join(names, "file")
            .select("file", F.transform("names", lambda name: F.coalesce(F.trim(name), F.lit(""))).alias("names"),
                    F.slice(fields(F.col("value")), F.lit(1), F.size("names")).alias("fields")))


def _named(name: str):
    """The field of a row under the header ``name``; a file without it is refused."""
    at = F.array_position("names", F.lit(name)).cast("int")
    return F.when(at > 0, F.try_element_at("fields", at)).otherwise(
        F.raise_error(F.concat("file", F.lit(f" has no column {name}"))))


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw price files as (venue, symbol, date_text, open, high, low, close, volume), venue being the file's name."""
    text = {"date_text", "symbol"}
    return read_named_rows(spark, path).select(
        F.col("file").alias("venue"), *[(_named(name) if column in text else _named(name).try_cast("double")).alias(column)
                                        for name, column in PRICE_HEADER.items()])


def training_rows(raw: DataFrame) -> DataFrame:
    """Labelled, numbered bars of raw price files in the layout that model training reads."""
    table = prices.training_table(prices.parse_bars(raw))
    return table.select(
        F.col("venue").alias("file"), "id", F.date_format("ts", "yyyy-MM-dd-HH-mm").alias("Date"),
        F.col("open").alias("Open"), F.col("high").alias("High"), F.col("low").alias("Low"),
        F.col("close").alias("Close"), F.col("volume").alias("Volume"), F.col("future_price").alias("Futureprice"))
