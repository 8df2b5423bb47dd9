"""Connected components of the payment graph, ignoring edge direction.

Alternating large-star / small-star rounds (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014). Each round is a
grouped minimum and a join. The minima are written before they are joined: adaptive execution
splits a skewed join between plain shuffles, but not one with an aggregate as a side, and the
centre of a large component has most of the edges. So no neighbour list is gathered in one task;
the number of rounds grows with the logarithm of the component size, not its diameter.
When the edges form one star per component, centred on its smallest member, they name it.

Addresses are numbered once and the rounds move only the numbers. Each round's edge set is
written below the shared checkpoint folder, which keeps the lineage to one round and lets a
lost executor recompute only that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlens.session import materialize


def _numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(address, id) of every address, and the distinct (u, v) ids, u > v, of edges between two addresses."""
    pairs = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    pairs = materialize(pairs, "component_edges")
    names = pairs.select(F.explode(F.array("u", "v")).alias("address")).distinct().filter("address is not null")
    between = pairs.filter(F.col("u") != F.col("v"))
    if isinstance(edges.schema["src"].dataType, LongType):
        return names.withColumn("id", F.col("address")), between
    names = materialize(names.withColumn("id", F.monotonically_increasing_id()), "component_names")
    for end in ("u", "v"):
        between = (between.join(names.withColumnRenamed("address", end), end).drop(end)
                   .withColumnRenamed("id", f"{end}_id"))
    return names, materialize(between.select(F.greatest("u_id", "v_id").alias("u"), F.least("u_id", "v_id").alias("v")),
                              "component_pairs")


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _minima(pairs: DataFrame) -> DataFrame:
    """Smallest member m of every closed neighbourhood; ``open`` where u is no centre or leaf of a finished star."""
    smaller, larger = F.count_if(F.col("v") < F.col("u")), F.count_if(F.col("v") > F.col("u"))
    return materialize(_both_ways(pairs).groupBy("u").agg(
        F.least(F.min("v"), F.col("u")).alias("m"),
        ((smaller > 1) | ((smaller > 0) & (larger > 0))).alias("open")), "component_minima")


def _large_star(pairs: DataFrame, minima: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest member of u's closed neighbourhood."""
    return (_both_ways(pairs).filter(F.col("v") > F.col("u")).join(minima.select("u", "m"), "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    mins = materialize(pairs.groupBy("u").agg(F.min("v").alias("m")), "component_minima")
    linked = pairs.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = mins.select("u", F.col("m").alias("v"))
    return linked.unionByName(centre).filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(address, component, component_size) for every address on an edge (src, dst).

    component is the smallest address of the component in binary order.
    """
    names, pairs = _numbered(edges)
    while not (minima := _minima(pairs)).filter("open").isEmpty():
        pairs = materialize(_small_star(materialize(_large_star(pairs, minima), "component_pairs")), "component_pairs")
    # Every number but a component's smallest has exactly one edge, to that smallest one.
    parent = pairs.select(F.col("u").alias("id"), F.col("v").alias("part"))
    labelled = materialize(names.join(parent, "id", "left").select("address", F.coalesce("part", "id").alias("part")),
                           "component_labels")
    sizes = materialize(labelled.groupBy("part").agg(F.min("address").alias("component"),
                                                     F.count(F.lit(1)).alias("component_size")), "component_sizes")
    return labelled.join(sizes, "part").select("address", "component", "component_size")
