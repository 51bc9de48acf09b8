"""Connected components of an undirected graph by alternating star contractions.

Each round points every vertex at the smallest vertex it can see, first along its larger
neighbours and then along its smaller ones, until the edges are stars around each
component's smallest vertex.  The number of rounds grows with the logarithm of the graph's
size, only a count and a checksum per round reach the Spark driver, and minima are
aggregated per task before the shuffle, so a hub costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each vertex to the smallest vertex around it."""
    both = edges.select(F.explode(F.array(F.struct(F.col("u"), F.col("v")),
                                          F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")) \
                .select("e.u", "e.v")
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(lowest, "u")
            .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                      F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").filter(F.col("u") > F.col("v")).distinct())


def connected_components(pairs: DataFrame, a: str = "source", b: str = "target") -> DataFrame:
    """Rows ``(vertex, component)`` for every vertex that has a link to another one.

    ``component`` is the smallest vertex reachable.  Self-links, repeated links and links
    with a null end are ignored; vertices without other links have no row.
    """
    edges = (pairs.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges = stored(edges, "components")
    seen = None
    while True:
        state = edges.agg(F.count("u").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state == seen or state["n"] == 0:
            break
        seen = state
        edges = stored(_small_star(_large_star(edges)), "components")
    roots = edges.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)
