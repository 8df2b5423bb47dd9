"""The payment graph: addresses as vertices, flows as directed payer -> payee edges.

Edges are not deduplicated: parallel edges each count and a self-loop contributes two edge
ends. Whatever counts edges reads *ends*: rows (bucket, ts, id, role, edges), each standing for
that many ends of an address in one transaction. They come from a transaction's parties
(``party_ends``), so no flow is built to be counted, or from an edge list (``edge_ends``).
Every degree is a grouped sum with map-side partial aggregation, which also absorbs the few
addresses that appear on a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import bucket


def address_edges(flows: DataFrame, unit: str = "hour") -> DataFrame:
    """One edge per flow with both ends known: (tx_hash, input_index, output_index, src, dst, bucket).

    Flows with an unknown payer or payee are not edges. Value and ts stay on the rows so
    value-weighted statistics can use them; callers project them away when not needed.
    """
    return (flows.filter(F.col("payer").isNotNull() & F.col("payee").isNotNull())
            .select("tx_hash", "input_index", "output_index",
                    F.col("payer").alias("src"), F.col("payee").alias("dst"),
                    bucket("ts", unit).alias("bucket"), "value", "ts"))


def edge_ends(edges: DataFrame) -> DataFrame:
    """Both ends of every edge; a self-loop gives two rows."""
    return edges.select(
        "bucket", "ts",
        F.explode(F.array(
            F.struct(F.col("src").alias("id"), F.lit("out").alias("role")),
            F.struct(F.col("dst").alias("id"), F.lit("in").alias("role")))).alias("end"),
    ).select("bucket", "ts", "end.id", "end.role", F.lit(1).cast("long").alias("edges"))


def party_ends(parties: DataFrame, unit: str = "hour") -> DataFrame:
    """Edge ends of the rows of ledger.transaction_parties, at most two per row.

    Each input of an address meets every known payee of its transaction, each output every known payer.
    """
    return parties.select(
        bucket("ts", unit).alias("bucket"), "ts", F.col("address").alias("id"),
        F.explode(F.array(
            F.struct(F.lit("out").alias("role"), (F.col("ins") * F.col("known_outs")).alias("edges")),
            F.struct(F.lit("in").alias("role"), (F.col("outs") * F.col("known_ins")).alias("edges")))).alias("end"),
    ).select("bucket", "ts", "id", "end.role", "end.edges").filter(F.col("edges") > 0)


def address_vertices(ends: DataFrame) -> DataFrame:
    """Distinct addresses on at least one edge."""
    return ends.select("id").distinct()


def active_addresses(ends: DataFrame) -> DataFrame:
    """Distinct (bucket, address) pairs of addresses paying or paid in the bucket."""
    return ends.select("bucket", F.col("id").alias("address")).distinct()


def active_buckets(ends: DataFrame) -> DataFrame:
    """Distinct buckets holding at least one edge."""
    return ends.select("bucket").distinct()


def degrees(ends: DataFrame) -> DataFrame:
    """Whole-graph degree: edge ends per address (in plus out, self-loops twice)."""
    return ends.groupBy("id").agg(F.sum("edges").alias("degree"))


def in_degrees(ends: DataFrame) -> DataFrame:
    """Incoming edges per address; addresses that only pay have no row."""
    return ends.filter(F.col("role") == "in").groupBy("id").agg(F.sum("edges").alias("in_degree"))


def top_addresses_by_degree(ends: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with the most edge ends; ties go to the smaller address."""
    top = (degrees(ends).orderBy(F.desc("degree"), F.asc("id")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("degree"), F.asc("id")))
    return top.select(rank.cast("int").alias("rank"), F.col("id").alias("address"),
                      F.col("degree").alias("ct"))


def bucket_subgraph(ends: DataFrame, start: str, unit: str = "hour") -> DataFrame:
    """Addresses on the edges of one bucket with their in-bucket degree, out and in counts."""
    lo, hi = bucket_bounds(start, unit)
    sub = ends.filter((F.col("ts") >= lo) & (F.col("ts") < hi))
    return sub.groupBy("id").agg(
        F.sum("edges").alias("degree"),
        F.sum(F.when(F.col("role") == "out", F.col("edges")).otherwise(0)).alias("out_edges"),
        F.sum(F.when(F.col("role") == "in", F.col("edges")).otherwise(0)).alias("in_edges"))


def bucket_bounds(start: str, unit: str):
    """First instant of the bucket starting at ``start`` and of the next one."""
    lo = F.to_timestamp(F.lit(start))
    return lo, lo + F.expr(f"INTERVAL 1 {unit.upper()}")


def _bucket_degrees(ends: DataFrame) -> DataFrame:
    """Edge ends per bucket and address: at most one row per address and bucket of time."""
    return ends.groupBy("bucket", "id").agg(F.sum("edges").alias("d"))


def bucket_states(ends: DataFrame) -> DataFrame:
    """Per bucket: edges, active addresses and how many of them first appear in it.

    Sums over several buckets stay exact, which means of means would not. One pass gives all: a window over the
    per-bucket rows of an address tells its first bucket.
    """
    first = F.min("bucket").over(Window.partitionBy("id"))
    return (_bucket_degrees(ends).withColumn("first_seen", first).groupBy("bucket")
            .agg((F.sum("d") / 2).cast("long").alias("edges"), F.count(F.lit(1)).alias("addresses"),
                 F.count_if(F.col("bucket") == F.col("first_seen")).alias("new_addresses")))


def local_degree_and_new(ends: DataFrame) -> DataFrame:
    """Per bucket: mean degree of its own subgraph and how many addresses first appear in it."""
    return bucket_states(ends).select("bucket", (2 * F.col("edges") / F.col("addresses")).alias("mean_degree"), "new_addresses")


def mean_degree_global(ends: DataFrame) -> DataFrame:
    """Per bucket: mean whole-graph degree of the addresses active in it, and their count.

    The whole-graph degree includes edges of later buckets, so this is descriptive only.
    """
    degree = F.sum("d").over(Window.partitionBy("id"))
    return (_bucket_degrees(ends).withColumn("degree", degree).groupBy("bucket")
            .agg(F.avg("degree").alias("mean_degree"), F.count(F.lit(1)).alias("active_addresses")))


def address_first_seen(ends: DataFrame) -> DataFrame:
    """Earliest bucket in which each address pays or is paid."""
    return ends.groupBy(F.col("id").alias("address")).agg(F.min("bucket").alias("first_seen"))


def new_addresses(ends: DataFrame) -> DataFrame:
    """Per bucket: addresses first seen in it. Buckets with none have no row."""
    return (address_first_seen(ends).groupBy(F.col("first_seen").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("new_addresses")))


def key_frequencies(df: DataFrame, key: str) -> DataFrame:
    """(key, ct): rows per distinct value of the column ``key``, most frequent first; null is a key too.

    Rows are counted before the shuffle, so a key holding most of the table costs one row per task.
    """
    return df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("ct")).orderBy(F.desc("ct"))


def address_activity_profile(edges: DataFrame) -> DataFrame:
    """Per address: first and last edge time, edges and value sent and received, counterparties.

    Counterparties are distinct other addresses; they are counted from distinct
    (address, other) pairs, so a heavy address's pair list is spread over the shuffle
    instead of being collected into one set.
    """
    ends = edges.select(
        "ts", "value",
        F.explode(F.array(
            F.struct(F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(True).alias("out")),
            F.struct(F.col("dst").alias("id"), F.col("src").alias("other"), F.lit(False).alias("out")),
        )).alias("e")).select("ts", "value", "e.id", "e.other", "e.out")
    stats = ends.groupBy("id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(F.col("out")).alias("out_edges"),
        F.count_if(~F.col("out")).alias("in_edges"),
        F.sum(F.when(F.col("out"), F.col("value")).otherwise(0.0)).alias("value_sent"),
        F.sum(F.when(~F.col("out"), F.col("value")).otherwise(0.0)).alias("value_received"))
    partners = (ends.filter(F.col("id") != F.col("other")).select("id", "other").distinct()
                .groupBy("id").agg(F.count(F.lit(1)).alias("counterparties")))
    return (stats.join(partners, "id", "left")
            .select(F.col("id").alias("address"), "first_ts", "last_ts",
                    F.col("out_edges").cast("long"), F.col("in_edges").cast("long"),
                    "value_sent", "value_received",
                    F.coalesce("counterparties", F.lit(0)).cast("long").alias("counterparties")))


def self_loop_share(parties: DataFrame, unit: str = "hour") -> DataFrame:
    """Per bucket: edges, self-loops, self-loop value and total value, from a transaction's parties.

    A flow is worth in_value * out_value / s, so sums over flows are products of the parties' sums.
    """
    sent = F.col("in_value").cast("double") / F.col("s").cast("double")
    loops = F.col("ins") * F.col("outs")
    return parties.groupBy(bucket("ts", unit).alias("bucket")).agg(
        F.sum(F.col("ins") * F.col("known_outs")).alias("edges"),
        F.sum(loops).alias("self_loops"),
        F.sum(F.when(loops > 0, sent * F.col("out_value")).otherwise(0.0)).alias("self_loop_value"),
        F.sum(sent * F.col("known_out_value")).alias("total_value")).filter(F.col("edges") > 0)


# ---------------------------------------------------------------- DuckDB oracles
# The statements below restate the graph operators in SQL over the landed tables, as tests.

def _edges_sql(unit: str) -> str:
    from ledgerlens.operators.ledger import FLOW_ATTRIBUTION_SQL

    return f"""
WITH flows AS ({FLOW_ATTRIBUTION_SQL}),
edges AS (
  SELECT tx_hash, input_index, output_index, payer AS src, payee AS dst, value, ts,
         date_trunc('{unit}', ts) AS bucket
  FROM flows WHERE payer IS NOT NULL AND payee IS NOT NULL),
ends AS (
  SELECT bucket, ts, src AS id, 'out' AS role FROM edges
  UNION ALL SELECT bucket, ts, dst AS id, 'in' AS role FROM edges)
"""


HOURLY_EDGES_SQL = _edges_sql("hour")
MINUTE_EDGES_SQL = _edges_sql("minute")

ADDRESS_VERTICES_SQL = HOURLY_EDGES_SQL + "SELECT DISTINCT id FROM ends"

ACTIVE_ADDRESSES_SQL = HOURLY_EDGES_SQL + "SELECT DISTINCT bucket, id AS address FROM ends"

ACTIVE_BUCKETS_SQL = HOURLY_EDGES_SQL + "SELECT DISTINCT bucket FROM edges"

ADDRESS_EDGES_SQL = HOURLY_EDGES_SQL + (
    "SELECT tx_hash, input_index, output_index, src, dst, bucket FROM edges")

ADDRESS_DEGREES_SQL = HOURLY_EDGES_SQL + "SELECT id, count(*) AS degree FROM ends GROUP BY id"

ADDRESS_IN_DEGREES_SQL = HOURLY_EDGES_SQL + (
    "SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst")

BUCKET_SUBGRAPH_SQL = HOURLY_EDGES_SQL + """
SELECT id, count(*) AS degree, count(*) FILTER (WHERE role = 'out') AS out_edges,
       count(*) FILTER (WHERE role = 'in') AS in_edges
FROM ends
WHERE ts >= TIMESTAMP '2024-03-10 12:00:00' AND ts < TIMESTAMP '2024-03-10 13:00:00'
GROUP BY id
"""

ADDRESS_FIRST_SEEN_SQL = HOURLY_EDGES_SQL + (
    "SELECT id AS address, min(bucket) AS first_seen FROM ends GROUP BY id")

TOP_ADDRESSES_BY_DEGREE_SQL = HOURLY_EDGES_SQL + """
SELECT (row_number() OVER (ORDER BY ct DESC, id))::INTEGER AS rank, id AS address, ct
FROM (SELECT id, count(*) AS ct FROM ends GROUP BY id)
ORDER BY ct DESC, id LIMIT 20
"""

# Landed output rows per address.
KEY_FREQUENCIES_SQL = "SELECT address AS key, count(*) AS ct FROM tx_outputs GROUP BY address"

ADDRESS_ACTIVITY_PROFILE_SQL = HOURLY_EDGES_SQL + """,
pairs AS (
  SELECT src AS id, dst AS other, value, ts, true AS out FROM edges
  UNION ALL SELECT dst AS id, src AS other, value, ts, false AS out FROM edges)
SELECT id AS address, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE out) AS out_edges, count(*) FILTER (WHERE NOT out) AS in_edges,
       coalesce(sum(value) FILTER (WHERE out), 0) AS value_sent,
       coalesce(sum(value) FILTER (WHERE NOT out), 0) AS value_received,
       count(DISTINCT other) FILTER (WHERE other <> id) AS counterparties
FROM pairs GROUP BY id
"""

SELF_LOOP_SHARE_HOURLY_SQL = HOURLY_EDGES_SQL + """
SELECT bucket, count(*) AS edges, count(*) FILTER (WHERE src = dst) AS self_loops,
       coalesce(sum(value) FILTER (WHERE src = dst), 0) AS self_loop_value,
       sum(value) AS total_value
FROM edges GROUP BY bucket
"""

HOURLY_ADDRESS_FEATURES_SQL = HOURLY_EDGES_SQL + """,
local AS (SELECT bucket, avg(d) AS mean_degree
          FROM (SELECT bucket, id, count(*) AS d FROM ends GROUP BY bucket, id) GROUP BY bucket),
fresh AS (SELECT first_seen AS bucket, count(*) AS n
          FROM (SELECT id, min(bucket) AS first_seen FROM ends GROUP BY id) GROUP BY first_seen)
SELECT local.bucket, local.mean_degree, coalesce(fresh.n, 0)::BIGINT AS new_addresses
FROM local LEFT JOIN fresh ON fresh.bucket = local.bucket
"""

MINUTE_ADDRESS_DEGREE_SQL = MINUTE_EDGES_SQL + """,
deg AS (SELECT id, count(*) AS degree FROM ends GROUP BY id),
active AS (SELECT DISTINCT bucket, id FROM ends)
SELECT active.bucket, avg(deg.degree) AS mean_degree, count(*) AS active_addresses
FROM active JOIN deg ON deg.id = active.id GROUP BY active.bucket
"""

MINUTE_NEW_ADDRESSES_SQL = MINUTE_EDGES_SQL + """
SELECT first_seen AS bucket, count(*) AS new_addresses
FROM (SELECT id, min(bucket) AS first_seen FROM ends GROUP BY id) GROUP BY first_seen
"""
