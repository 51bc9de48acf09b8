"""Queries over the weighted link graph ``link_edges(src, dst, weight)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.graph import degrees
from tablelab.operators.graph.components import connected_components
from tablelab.session import state_path, work_path
from tablelab.sources.delimited import write_delimited
from tablelab.sources.tables import read_table


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_edges")


def weighted_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound weight per target vertex, also written as headerless tab-separated text."""
    result = degrees.weighted_in_degree(_edges(spark, tables_dir))
    out = work_path(spark, "weighted_in_degree")
    write_delimited(result, out, sep="\t")
    return spark.read.schema("vertex_id bigint, in_weight bigint").csv(out, sep="\t")


WEIGHTED_IN_DEGREE_SQL = """
SELECT dst AS vertex_id, CAST(SUM(weight) AS BIGINT) AS in_weight
FROM link_edges GROUP BY dst
"""


def weighted_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In, out and total weight per vertex over distinct edges of weight five or more."""
    return degrees.weighted_degrees(_edges(spark, tables_dir), min_weight=5)


WEIGHTED_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT src, dst, weight FROM link_edges WHERE weight >= 5),
ins AS (SELECT dst AS v, SUM(weight) AS w FROM e GROUP BY dst),
outs AS (SELECT src AS v, SUM(weight) AS w FROM e GROUP BY src)
SELECT COALESCE(ins.v, outs.v) AS vertex_id,
       CAST(COALESCE(ins.w, 0) AS BIGINT) AS in_weight,
       CAST(COALESCE(outs.w, 0) AS BIGINT) AS out_weight,
       CAST(COALESCE(ins.w, 0) + COALESCE(outs.w, 0) AS BIGINT) AS total_weight
FROM ins FULL OUTER JOIN outs ON ins.v = outs.v
"""


def degree_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of highest in, out and total weight over distinct edges of weight >= 5."""
    return degrees.degree_leaders(degrees.weighted_degrees(_edges(spark, tables_dir), 5))


DEGREE_LEADERS_SQL = f"""
WITH d AS ({WEIGHTED_DEGREES_SQL}),
t AS (
  SELECT vertex_id AS v, in_weight AS d, 'i' AS c FROM d
  UNION ALL SELECT vertex_id, out_weight, 'o' FROM d
  UNION ALL SELECT vertex_id, total_weight, 't' FROM d)
SELECT v, d, c FROM (
  SELECT v, d, c, ROW_NUMBER() OVER (PARTITION BY c ORDER BY d DESC, v ASC) AS rn FROM t)
WHERE rn = 1
"""


def in_out_weight_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In and out weight per vertex over all rows, a missing side counting zero."""
    return degrees.in_out_weights(_edges(spark, tables_dir))


IN_OUT_WEIGHT_MERGE_SQL = """
WITH ins AS (SELECT dst AS v, SUM(weight) AS w FROM link_edges GROUP BY dst),
outs AS (SELECT src AS v, SUM(weight) AS w FROM link_edges GROUP BY src)
SELECT COALESCE(ins.v, outs.v) AS vertex_id,
       CAST(COALESCE(ins.w, 0) AS BIGINT) AS in_weight,
       CAST(COALESCE(outs.w, 0) AS BIGINT) AS out_weight
FROM ins FULL OUTER JOIN outs ON ins.v = outs.v
"""


def degree_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree minus in-degree per vertex, counting every edge row."""
    return degrees.degree_balance(_edges(spark, tables_dir))


DEGREE_BALANCE_SQL = """
SELECT v AS vertex_id, CAST(SUM(d) AS BIGINT) AS diff FROM (
  SELECT src AS v, 1 AS d FROM link_edges UNION ALL SELECT dst, -1 FROM link_edges)
GROUP BY v
"""


def degree_balance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per out-minus-in balance, also written as one headerless tab-separated file."""
    hist = degrees.balance_histogram(degrees.degree_balance(_edges(spark, tables_dir)))
    out = work_path(spark, "degree_balance_histogram")
    write_delimited(hist, out, sep="\t", single_file=True, order_by=["diff"])
    return spark.read.schema("diff bigint, count bigint").csv(out, sep="\t")


DEGREE_BALANCE_HISTOGRAM_SQL = f"""
SELECT diff, COUNT(*) AS count FROM ({DEGREE_BALANCE_SQL}) GROUP BY diff
"""


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows with exact repeats removed."""
    return degrees.distinct_edges(_edges(spark, tables_dir))


DISTINCT_EDGES_SQL = "SELECT DISTINCT src, dst, weight FROM link_edges"


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected degree and chart circle size of every vertex."""
    return degrees.vertex_degrees(_edges(spark, tables_dir))


VERTEX_DEGREES_SQL = """
SELECT v AS vertex_id, COUNT(*) AS degree, 3 + 4 * LOG2(COUNT(*)) AS size FROM (
  SELECT src AS v FROM link_edges UNION ALL SELECT dst FROM link_edges)
GROUP BY v
"""


# ---------------------------------------------------------------- PageRank

def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every vertex id after ten iterations (rank at dead ends is lost)."""
    from tablelab.operators.graph.rank import pagerank as run
    return run(_edges(spark, tables_dir), 0.85, 10, state_dir=state_path(spark, "pagerank"))


def pagerank_top_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest PageRank scores after 10, 25 and 50 iterations, from one run."""
    from tablelab.operators.graph.rank import top_ranked
    return top_ranked(_edges(spark, tables_dir), (10, 25, 50), 10, state_dir=state_path(spark, "pagerank"))


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected component of every vertex, whatever the direction of its links, and its size."""
    edges = _edges(spark, tables_dir)
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex_id")).distinct()
    parts = connected_components(edges, "src", "dst").withColumnRenamed("vertex", "vertex_id")
    found = vertices.join(parts, "vertex_id", "left") \
                    .select("vertex_id", F.coalesce("component", "vertex_id").alias("component"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select("vertex_id", "component", "component_size")


def _pagerank_sql(iterations: int) -> str:
    """PageRank unrolled into one CTE per iteration."""
    parts = ["e AS (SELECT src, dst FROM link_edges)",
             "n AS (SELECT GREATEST(MAX(src), MAX(dst)) + 1 AS n FROM e)",
             "od AS (SELECT src, COUNT(*) AS k FROM e GROUP BY src)",
             "a AS (SELECT e.src, e.dst, 1.0 / od.k AS share FROM e JOIN od USING (src))",
             "r0 AS (SELECT range AS v, 1.0 / n.n AS r FROM n, range(n.n))"]
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS (SELECT r.v, 0.15 / n.n + COALESCE(c.c, 0) AS r FROM r{i-1} r CROSS JOIN n LEFT JOIN "
            f"(SELECT a.dst AS v, 0.85 * SUM(a.share * p.r) AS c FROM a JOIN r{i-1} p ON a.src = p.v GROUP BY a.dst) c "
            f"ON c.v = r.v)")
    return "WITH " + ",\n".join(parts) + "\n"


PAGERANK_SQL = _pagerank_sql(10) + "SELECT v AS vertex_id, r::DOUBLE AS score FROM r10"

PAGERANK_TOP_SNAPSHOTS_SQL = _pagerank_sql(50) + " UNION ALL ".join(
    f"(SELECT {i} AS iterations, CAST(ROW_NUMBER() OVER (ORDER BY r DESC, v) AS INTEGER) AS rank, v AS vertex_id, "
    f"r::DOUBLE AS score FROM r{i} ORDER BY r DESC, v LIMIT 10)" for i in (10, 25, 50))


# ---------------------------------------------------------------- sketches

def approx_distinct_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vertices and distinct targets of the link graph."""
    from tablelab.operators.approx import approx_distinct_ends
    return approx_distinct_ends(_edges(spark, tables_dir))


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge weight at probabilities 0.5, 0.9, 0.99 and 0.999, rank error well under 0.001."""
    from tablelab.operators.approx import approx_quantiles
    return approx_quantiles(_edges(spark, tables_dir), "weight", (0.5, 0.9, 0.99, 0.999))


def approx_heavy_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices receiving at least one percent of all edge rows."""
    from tablelab.operators.approx import heavy_hitters
    return heavy_hitters(_edges(spark, tables_dir), "dst", 0.01)


def read_packed_edges_from(spark: SparkSession, path: str) -> DataFrame:
    """Edges from packed big-endian (src, dst) int32 records under ``path``."""
    from tablelab.sources.packed import read_packed_records
    return read_packed_records(spark, path, ("src", "dst"), ">")


def write_clustered_edges_to(spark: SparkSession, edges: DataFrame, path: str) -> DataFrame:
    """Store edges range-clustered by src under ``path``; return the rows with src in 0..999."""
    from tablelab.sources.catalog import write_clustered
    write_clustered(edges, path, "src")
    return spark.read.parquet(path).filter(F.col("src").between(0, 999))


def write_clustered_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link graph stored range-clustered by source; rows of sources 0..999 read back."""
    return write_clustered_edges_to(spark, _edges(spark, tables_dir), work_path(spark, "edges_by_src"))


WRITE_CLUSTERED_EDGES_SQL = "SELECT src, dst, weight FROM link_edges WHERE src BETWEEN 0 AND 999"


def export_tab_separated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The degree balance histogram written as one tab-separated file, read back as numbered lines."""
    hist = degrees.balance_histogram(degrees.degree_balance(_edges(spark, tables_dir)))
    out = work_path(spark, "balance_histogram_tsv")
    write_delimited(hist, out, sep="\t", single_file=True, order_by=["diff"])
    from tablelab.sources.delimited import read_numbered_lines
    return read_numbered_lines(spark, out)


EXPORT_TAB_SEPARATED_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY diff) AS line_no, CAST(diff AS VARCHAR) || chr(9) || CAST(count AS VARCHAR) AS line
FROM ({DEGREE_BALANCE_HISTOGRAM_SQL})
"""


# ---------------------------------------------------------------- sampled distances

SAMPLE_SOURCES = 64
SAMPLE_SEED = 3


def sampled_path_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diameter (a lower bound) and mean shortest-path length (an estimate) of the link graph,
    from breadth-first searches out of a seeded sample of 64 source vertices.

    Arcs are the distinct (src, dst) pairs; the sample is the 64 vertices with the
    smallest seeded hash, so it is reproducible and independent of partitioning.
    """
    from tablelab.functions.hashing import seeded_uniform
    from tablelab.operators.graph.paths import search_levels
    from tablelab.operators.relational import top_k
    arcs = _edges(spark, tables_dir).select("src", "dst")
    verts = arcs.select(F.explode(F.array("src", "dst")).alias("vertex_id")).distinct()
    sample = top_k(verts.withColumn("_u", seeded_uniform(SAMPLE_SEED, F.col("vertex_id"))),
                   [F.col("_u"), F.col("vertex_id")], SAMPLE_SOURCES, rank_col=None).select("vertex_id")
    s = search_levels(arcs, sources=sample)
    n_sources = min(SAMPLE_SOURCES, verts.count())
    avg = s.distance_sum / s.reachable_pairs if s.reachable_pairs else None
    return spark.createDataFrame([(n_sources, s.reachable_pairs, s.max_distance, avg)],
                                 "n_sources bigint, reachable_pairs bigint, diameter_lower_bound bigint, "
                                 "avg_path_length double")


def link_closeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonic closeness of every vertex of the link graph over all sources, within a few percent."""
    from tablelab.operators.graph.closeness import harmonic_closeness
    return harmonic_closeness(_edges(spark, tables_dir))
