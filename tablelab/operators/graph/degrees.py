"""Degree measures of a directed multigraph held as an edge frame.

Each measure reads every edge once, emits one or two rows per edge (one per endpoint) with
``inline`` and sums per vertex, so aggregation is partial on the map side: a vertex that is
the target of a third of all rows costs one partial sum per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_in_degree(edges: DataFrame, dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Total inbound weight per target, repeated and parallel rows included, as 64-bit sums.

    Vertices with no inbound edge are absent.  Columns: vertex_id, in_weight.
    """
    return (edges.groupBy(F.col(dst).alias("vertex_id"))
            .agg(F.sum(F.col(weight).cast("bigint")).alias("in_weight")))


def _endpoint_weights(edges: DataFrame, src: str, dst: str, weight: str) -> DataFrame:
    """One row per endpoint of each edge: (vertex_id, in_w, out_w)."""
    w = F.col(weight).cast("bigint")
    return edges.select(F.inline(F.array(
        F.struct(F.col(dst).alias("vertex_id"), w.alias("in_w"), F.lit(0).cast("bigint").alias("out_w")),
        F.struct(F.col(src).alias("vertex_id"), F.lit(0).cast("bigint").alias("in_w"), w.alias("out_w")),
    )))


def in_out_weights(edges: DataFrame, src: str = "src", dst: str = "dst",
                   weight: str = "weight") -> DataFrame:
    """Inbound and outbound weight per vertex over all rows; a missing side counts as 0.

    This is the full outer merge of the in- and out-weight tables, computed as a single
    aggregate over both endpoints instead of two aggregates and a join.
    Columns: vertex_id, in_weight, out_weight.
    """
    return (_endpoint_weights(edges, src, dst, weight).groupBy("vertex_id")
            .agg(F.sum("in_w").alias("in_weight"), F.sum("out_w").alias("out_weight")))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; parallel edges of other weights stay."""
    return edges.distinct()


def weighted_degrees(edges: DataFrame, min_weight: int = 5, src: str = "src", dst: str = "dst",
                     weight: str = "weight") -> DataFrame:
    """In, out and total weight per vertex over distinct edges with weight >= ``min_weight``.

    Rows are deduplicated on all three columns first, so parallel edges with different
    weights both count; a self-loop adds to both sides.
    Columns: vertex_id, in_weight, out_weight, total_weight.
    """
    kept = edges.select(src, dst, weight).filter(F.col(weight) >= min_weight).distinct()
    return (in_out_weights(kept, src, dst, weight)
            .withColumn("total_weight", F.col("in_weight") + F.col("out_weight")))


def degree_leaders(degrees: DataFrame) -> DataFrame:
    """The vertex of largest in (``i``), out (``o``) and total (``t``) weight; lowest id wins ties.

    Input columns: vertex_id, in_weight, out_weight, total_weight.  Output: v, d, c.
    The three leaders come from one aggregate over an unpivoted frame: each task keeps
    one running maximum per tag, so no sort or single-partition step is needed.
    """
    tagged = degrees.select("vertex_id", F.inline(F.array(
        F.struct(F.lit("i").alias("c"), F.col("in_weight").alias("d")),
        F.struct(F.lit("o").alias("c"), F.col("out_weight").alias("d")),
        F.struct(F.lit("t").alias("c"), F.col("total_weight").alias("d")),
    )))
    best = tagged.groupBy("c").agg(
        F.max(F.struct(F.col("d"), (-F.col("vertex_id")).alias("neg_v"))).alias("m"))
    return best.select((-F.col("m.neg_v")).alias("v"), F.col("m.d").alias("d"), "c")


def degree_balance(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Out-degree minus in-degree per vertex, counting every row; a self-loop cancels.

    Columns: vertex_id, diff.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col(src).alias("vertex_id"), F.lit(1).cast("bigint").alias("d")),
        F.struct(F.col(dst).alias("vertex_id"), F.lit(-1).cast("bigint").alias("d")),
    )))
    return ends.groupBy("vertex_id").agg(F.sum("d").alias("diff"))


def balance_histogram(balance: DataFrame) -> DataFrame:
    """Number of vertices at each balance value, zero included.  Columns: diff, count."""
    return balance.groupBy("diff").agg(F.count(F.lit(1)).alias("count"))


def vertex_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected degree per vertex (rows as src plus rows as dst) and chart size 3 + 4*log2(degree).

    Columns: vertex_id, degree, size.
    """
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("vertex_id"))
    return (ends.groupBy("vertex_id").agg(F.count(F.lit(1)).alias("degree"))
            .withColumn("size", F.lit(3.0) + F.lit(4.0) * F.log2(F.col("degree"))))
