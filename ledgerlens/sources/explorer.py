"""Explorer block pages (JSON) as typed block, transaction, input and output tables.

Pages come in two key spellings: lower-case keys ("prev_block") and keys with a capital
first letter ("Prev_block"); only "blocks" and "type" are always lower case. The built-in
JSON parser matches keys by exact case, so a page holding any capitalised key first has
the first letter of every key lowered (one regular-expression pass per capital letter,
JVM-side; a JSON string followed by a colon is always a key), then every page is parsed
once with one schema. Unknown keys are ignored. A body that is not one complete JSON
document is a damaged page: it yields no rows and is reported by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# A key whose first letter is a capital.
CAPITALISED_KEY = r'"[A-Z][A-Za-z0-9_]*"\s*:'


def _schema() -> StructType:
    def struct(fields):
        return StructType([StructField(n, t) for n, t in fields])

    output = struct([("type", LongType()), ("spent", BooleanType()), ("value", LongType()),
                     ("n", LongType()), ("tx_index", LongType()), ("script", StringType()),
                     ("addr", StringType())])
    inp = struct([("sequence", LongType()), ("witness", StringType()), ("script", StringType()),
                  ("index", LongType()), ("prev_out", output)])
    tx = struct([("hash", StringType()), ("ver", LongType()), ("vin_sz", LongType()),
                 ("vout_sz", LongType()), ("size", LongType()), ("weight", LongType()),
                 ("fee", LongType()), ("relayed_by", StringType()), ("lock_time", LongType()),
                 ("tx_index", LongType()), ("double_spend", BooleanType()), ("time", LongType()),
                 ("block_index", LongType()), ("block_height", LongType()),
                 ("inputs", ArrayType(inp)), ("out", ArrayType(output))])
    block = struct([("hash", StringType()), ("ver", LongType()), ("prev_block", StringType()),
                    ("mrkl_root", StringType()), ("time", LongType()), ("bits", LongType()),
                    ("fee", LongType()), ("nonce", LongType()), ("n_tx", LongType()),
                    ("size", LongType()), ("block_index", LongType()),
                    ("main_chain", BooleanType()), ("height", LongType()),
                    ("weight", LongType()), ("tx", ArrayType(tx))])
    return StructType([StructField("blocks", ArrayType(block))])


# The page document under lower-case keys.
PAGE = _schema()


def field(struct: Column, name: str) -> Column:
    """A field of a parsed page struct."""
    return struct[name]


def lower_key_initials(body: Column) -> Column:
    """The JSON text with the first letter of every key in lower case."""
    out = body
    for upper in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        out = F.regexp_replace(out, f'"{upper}([A-Za-z0-9_]*)"(\\s*):', f'"{upper.lower()}$1"$2:')
    return out


def parse_pages(pages: DataFrame) -> DataFrame:
    """(path, page, damaged): the parsed document under lower-case keys, and whether the
    body is not one valid JSON document.

    The body is read as the only element of an array, so text after the document, or a second
    document, breaks the array.
    """
    body = F.col("body")
    text = F.when(body.rlike(CAPITALISED_KEY), lower_key_initials(body)).otherwise(body)
    parsed = pages.select("path", F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(PAGE)).alias("pages"),
                          body.rlike(r"\}\s*\z").alias("closed"))
    whole = F.col("closed") & (F.size("pages") == 1)
    return parsed.select("path", F.get("pages", F.lit(0)).alias("page"), (~F.coalesce(whole, F.lit(False))).alias("damaged"))


def damaged_pages(parsed: DataFrame) -> DataFrame:
    """(path, reason) of every page that is not one complete JSON document."""
    return parsed.filter(F.col("damaged") | F.col("page.blocks").isNull()).select(
        "path", F.lit("not one complete JSON document").alias("reason"))


def explode_blocks(parsed: DataFrame) -> DataFrame:
    """One row per block of every undamaged page: (path, b)."""
    good = parsed.filter(~F.col("damaged") & F.col("page.blocks").isNotNull())
    return good.select("path", F.explode("page.blocks").alias("b"))


def blocks_table(blocks: DataFrame) -> DataFrame:
    """One typed row per block of the exploded pages."""
    b = F.col("b")
    return blocks.select(
        field(b, "hash").alias("block_hash"), field(b, "height").alias("height"),
        F.timestamp_seconds(field(b, "time")).alias("ts"), field(b, "n_tx").alias("n_tx"),
        F.size(field(b, "tx")).alias("tx_rows"), field(b, "fee").alias("fee"),
        field(b, "size").alias("size"), field(b, "main_chain").alias("main_chain"),
        field(b, "ver").alias("version"), field(b, "prev_block").alias("prev_hash"),
        field(b, "mrkl_root").alias("merkle_root"), field(b, "bits").alias("bits"),
        field(b, "nonce").alias("nonce"), "path")


def _transactions(blocks: DataFrame) -> DataFrame:
    b = F.col("b")
    return blocks.select(field(b, "hash").alias("block_hash"),
                         field(b, "height").alias("block_height"),
                         F.explode(field(b, "tx")).alias("t"))


def transactions_table(blocks: DataFrame) -> DataFrame:
    """One typed row per transaction of the exploded pages."""
    t = F.col("t")
    return _transactions(blocks).select(
        "block_hash", "block_height", field(t, "hash").alias("tx_hash"),
        F.timestamp_seconds(field(t, "time")).alias("tx_time"),
        field(t, "ver").alias("version"), field(t, "vin_sz").alias("vin_sz"),
        field(t, "vout_sz").alias("vout_sz"), field(t, "size").alias("size"),
        field(t, "weight").alias("weight"), field(t, "fee").alias("fee"),
        field(t, "lock_time").alias("lock_time"), field(t, "tx_index").alias("tx_index"),
        field(t, "double_spend").alias("double_spend"))


def inputs_table(blocks: DataFrame) -> DataFrame:
    """One row per input, numbered from 0, with its previous output as stated."""
    t = F.col("t")
    ins = _transactions(blocks).select(
        field(t, "hash").alias("tx_hash"),
        F.posexplode(field(t, "inputs")).alias("input_index", "i"))
    i, p = F.col("i"), field(F.col("i"), "prev_out")
    return ins.select(
        "tx_hash", F.col("input_index").cast("int"), field(i, "sequence").alias("sequence"),
        field(i, "witness").alias("witness"), field(i, "script").alias("script"),
        field(i, "index").alias("index"), field(p, "tx_index").alias("prev_tx_index"),
        field(p, "n").alias("prev_output_n"), field(p, "value").alias("prev_value"),
        field(p, "addr").alias("prev_address"), field(p, "script").alias("prev_script"))


def outputs_table(blocks: DataFrame) -> DataFrame:
    """One row per output with its block and transaction."""
    t = F.col("t")
    outs = _transactions(blocks).select(
        "block_hash", "block_height", field(t, "hash").alias("tx_hash"),
        F.timestamp_seconds(field(t, "time")).alias("tx_time"),
        F.explode(field(t, "out")).alias("o"))
    o = F.col("o")
    return outs.select(
        "block_hash", "block_height", "tx_hash", "tx_time",
        field(o, "n").alias("output_n"), field(o, "value").alias("value"),
        field(o, "addr").alias("address"), field(o, "script").alias("script"),
        field(o, "spent").alias("spent"), field(o, "type").alias("type"))


def page_flows(blocks: DataFrame) -> DataFrame:
    """Flows of the exploded pages, paired inside each transaction's own arrays.

    An input of a page carries the value and address of the output it spends, so no other page and no
    join is needed. Only these and the outputs' own fields move when repeated transactions are
    dropped. A transaction without input value, such as a coinbase, has no flows.
    """
    t = F.col("t")

    def side(value: Column, index: Column, address: Column) -> Column:
        return F.struct(index.alias("index"), F.coalesce(value, F.lit(0)).alias("value"), address.alias("address"))

    inputs = F.transform(field(t, "inputs"), lambda i, at: side(
        field(field(i, "prev_out"), "value"), at, field(field(i, "prev_out"), "addr")))
    outputs = F.transform(field(t, "out"), lambda o: side(field(o, "value"), field(o, "n"), field(o, "addr")))
    tx = (_transactions(blocks).select(
        field(t, "hash").alias("tx_hash"), F.timestamp_seconds(field(t, "time")).alias("ts"), inputs.alias("inputs"),
        F.filter(outputs, lambda o: o["value"] != 0).alias("outputs")).dropDuplicates(["tx_hash"])
        .withColumn("s", F.aggregate("inputs", F.lit(0).cast("long"), lambda total, i: total + i["value"])))
    pairs = (tx.filter("s > 0").withColumn("i", F.explode("inputs"))
             .select("tx_hash", "ts", "s", "i", F.explode("outputs").alias("o")))
    value = F.col("i.value").cast("double") * F.col("o.value").cast("double") / F.col("s").cast("double")
    return pairs.select("tx_hash", F.col("i.index").cast("int").alias("input_index"), F.col("o.index").alias("output_index"),
                        F.col("i.address").alias("payer"), F.col("o.address").alias("payee"), value.alias("value"), "ts")


# DuckDB statement of the per-block scan of explorer pages, both key spellings.
SCAN_JSON_BLOCKS_SQL = """
WITH pages AS (SELECT path, body FROM explorer_json WHERE json_valid(body)),
b AS (SELECT path, unnest(from_json(json_extract(body, '$.blocks'), '["JSON"]')) AS blk FROM pages)
SELECT coalesce(blk->>'hash', blk->>'Hash') AS block_hash,
       coalesce(blk->>'height', blk->>'Height')::BIGINT AS height,
       to_timestamp(coalesce(blk->>'time', blk->>'Time')::BIGINT) AT TIME ZONE 'UTC' AS ts,
       coalesce(blk->>'n_tx', blk->>'N_tx')::BIGINT AS n_tx,
       json_array_length(coalesce(blk->'tx', blk->'Tx'))::INTEGER AS tx_rows,
       coalesce(blk->>'fee', blk->>'Fee')::BIGINT AS fee,
       coalesce(blk->>'size', blk->>'Size')::BIGINT AS size,
       coalesce(blk->>'main_chain', blk->>'Main_chain')::BOOLEAN AS main_chain,
       path
FROM b
"""

# DuckDB statement of the output rows of explorer pages, both key spellings.
EXPLORER_OUTPUTS_SQL = """
WITH pages AS (SELECT path, body FROM explorer_json WHERE json_valid(body)),
b AS (SELECT unnest(from_json(json_extract(body, '$.blocks'), '["JSON"]')) AS blk FROM pages),
t AS (SELECT coalesce(blk->>'hash', blk->>'Hash') AS block_hash,
             coalesce(blk->>'height', blk->>'Height')::BIGINT AS block_height,
             unnest(from_json(coalesce(blk->'tx', blk->'Tx'), '["JSON"]')) AS tx FROM b),
o AS (SELECT block_hash, block_height, coalesce(tx->>'hash', tx->>'Hash') AS tx_hash,
             to_timestamp(coalesce(tx->>'time', tx->>'Time')::BIGINT) AT TIME ZONE 'UTC' AS tx_time,
             unnest(from_json(coalesce(tx->'out', tx->'Out'), '["JSON"]')) AS out FROM t)
SELECT DISTINCT block_hash, block_height, tx_hash, tx_time,
       coalesce(out->>'n', out->>'N')::BIGINT AS output_n,
       coalesce(out->>'value', out->>'Value')::BIGINT AS value,
       coalesce(out->>'addr', out->>'Addr') AS address,
       coalesce(out->>'script', out->>'Script') AS script,
       coalesce(out->>'spent', out->>'Spent')::BOOLEAN AS spent
FROM o
"""

# DuckDB statement of the flows inside explorer pages, both key spellings.
EXPLORER_PAGE_FLOWS_SQL = """
WITH pages AS (SELECT path, body FROM explorer_json WHERE json_valid(body)),
b AS (SELECT unnest(from_json(json_extract(body, '$.blocks'), '["JSON"]')) AS blk FROM pages),
t AS (SELECT unnest(from_json(coalesce(blk->'tx', blk->'Tx'), '["JSON"]')) AS tx FROM b),
d AS (SELECT coalesce(tx->>'hash', tx->>'Hash') AS tx_hash, any_value(tx) AS tx FROM t GROUP BY 1),
i AS (SELECT tx_hash, unnest(from_json(coalesce(tx->'inputs', tx->'Inputs'), '["JSON"]')) AS i,
             generate_subscripts(from_json(coalesce(tx->'inputs', tx->'Inputs'), '["JSON"]'), 1) - 1 AS input_index FROM d),
p AS (SELECT tx_hash, input_index, coalesce(i->'prev_out', i->'Prev_out') AS p FROM i),
ins AS (SELECT tx_hash, input_index::INTEGER AS input_index, coalesce(p->>'addr', p->>'Addr') AS payer,
               coalesce(coalesce(p->>'value', p->>'Value')::BIGINT, 0) AS value FROM p),
s AS (SELECT tx_hash, sum(value) AS s FROM ins GROUP BY tx_hash HAVING sum(value) > 0),
o AS (SELECT tx_hash, to_timestamp(coalesce(tx->>'time', tx->>'Time')::BIGINT) AT TIME ZONE 'UTC' AS ts,
             unnest(from_json(coalesce(tx->'out', tx->'Out'), '["JSON"]')) AS o FROM d),
outs AS (SELECT tx_hash, ts, coalesce(o->>'n', o->>'N')::BIGINT AS output_index,
                coalesce(o->>'addr', o->>'Addr') AS payee, coalesce(o->>'value', o->>'Value')::BIGINT AS value FROM o)
SELECT tx_hash, input_index, output_index, payer, payee,
       ins.value::DOUBLE * outs.value::DOUBLE / s.s::DOUBLE AS value, ts
FROM ins JOIN s USING (tx_hash) JOIN outs USING (tx_hash) WHERE outs.value <> 0
"""
