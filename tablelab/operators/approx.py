"""One-pass sketches: distinct counts, quantiles and heavy hitters with bounded memory.

Each runs as a partial aggregate per task merged in a small final step, so the data is
read once and no key-partitioned shuffle of the full table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, cols: dict[str, str], rsd: float = 0.01, by: Sequence[str] = ()) -> DataFrame:
    """HyperLogLog++ estimates of distinct values; ``cols`` maps output name to input column."""
    aggs = [F.approx_count_distinct(src, rsd).alias(out) for out, src in cols.items()]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def approx_distinct_ends(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vertices at either end and distinct targets of an edge frame."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("v"), F.col("dst"))
    # Every edge contributes both ends to ``v`` while ``dst`` repeats per end; the
    # sketch is insensitive to repeats, so one pass serves both counts.
    return ends.agg(F.approx_count_distinct("v", rsd).alias("n_vertices"),
                    F.approx_count_distinct("dst", rsd).alias("n_targets"))


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Values at the given probabilities with rank error about 1 / ``accuracy``.

    Returned values are present in the column.  Columns: p, <col>.
    """
    probs = list(probabilities)
    qs = df.agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias(col))
    return qs.select(F.inline(zipped))


def heavy_hitters(df: DataFrame, col: str, min_share: float, out: str = "vertex_id") -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their row counts.

    A frequent-items pass (Karp, Schenker and Papadimitriou, 2003) with a slightly lower
    support finds a candidate set of bounded size (at most 1 / support values) that holds
    every value at or above ``min_share``; a second pass counts the candidates exactly
    and keeps those at or above the share.  Columns: ``out``, est_rows.
    """
    support = min_share * 0.9
    candidates = df.stat.freqItems([col], support).first()[0] or []
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = (df.filter(F.col(col).isin(list(candidates)))
              .groupBy(F.col(col).alias(out)).agg(F.count(F.lit(1)).alias("est_rows")))
    return (counts.crossJoin(F.broadcast(total))
            .filter(F.col("est_rows") >= F.lit(min_share) * F.col("_n")).select(out, "est_rows"))
