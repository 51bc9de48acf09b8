"""PageRank over a dense-id directed multigraph.

Vertices are all ids 0..N-1 with N = largest id + 1, used or not.  Every edge row is an
arc (weights ignored), so a repeated row doubles that arc's share; out-degree counts rows.
Rank at a vertex without outgoing arcs is not passed on, so the total can fall below 1:
the scores follow exactly

    r'(v) = (1 - d) / N + sum over arcs u -> v of d * r(u) / outdeg(u)

Only vertices with outgoing arcs carry rank into the next iteration, so the loop state is
one row per source vertex, and the loop follows only the arcs between sources.  The full score table
is formed only when asked for: one more step over all arcs, from the ranks before the last
iteration, joined onto ``spark.range(N)``.  Arcs are collapsed to (src, dst, share),
partitioned on src and checkpointed once, so each iteration shuffles only contributions.
With ``state_dir`` the rank state is written every ``checkpoint_every`` iterations, in a
subfolder named by a fingerprint of the arcs and the damping, and a rerun over the same graph
resumes from the last complete write.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.session import checkpoint_root


def _prepare(edges: DataFrame, src: str, dst: str) -> tuple[DataFrame, int]:
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    n = e.agg(F.greatest(F.max("src"), F.max("dst")).alias("m")).first().m
    num_vertices = 0 if n is None else int(n) + 1
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    arcs = (e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
            .join(outdeg, "src")
            .select("src", "dst", (F.col("mult") / F.col("outdeg")).alias("share")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return arcs.repartition(parts, "src").checkpoint(), num_vertices


def _last_saved(spark, state_dir: str, upto: int) -> int | None:
    """The latest iteration <= upto whose ranks were fully written, if any."""
    from pyspark.errors import AnalysisException
    try:
        saved = spark.read.parquet(f"{state_dir}/ranks")
    except AnalysisException:
        return None
    last = saved.filter(F.col("iteration") <= upto).agg(F.max("iteration").alias("i")).first().i
    return None if last is None else int(last)


class PageRankRun:
    """One PageRank computation; ``scores_at`` gives the full score table after an iteration."""

    def __init__(self, edges: DataFrame, damping: float = 0.85, src: str = "src", dst: str = "dst",
                 state_dir: str | None = None, checkpoint_every: int = 5):
        checkpoint_root(edges.sparkSession)
        self.spark = edges.sparkSession
        self.damping = damping
        self.arcs, self.n = _prepare(edges, src, dst)
        self.base = (1.0 - damping) / self.n if self.n else 0.0
        self.state_dir = state_dir and f"{state_dir.rstrip('/')}/{self._fingerprint()}"
        self.checkpoint_every = checkpoint_every
        self.sources = self.arcs.select(F.col("src").alias("v")).distinct().checkpoint()
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.inner = (self.arcs.join(self.sources.withColumnRenamed("v", "dst"), "dst", "left_semi")
                      .select("src", "dst", "share").repartition(parts, "src").checkpoint())
        self.iteration = 0
        self.before = None  # the ranks that the last iteration started from
        self.ranks = self.sources.withColumn("r", F.lit(1.0 / self.n if self.n else 0.0))

    def _fingerprint(self) -> str:
        """Equal for equal arcs and damping, whatever the order of the edge rows."""
        total = self.arcs.agg(F.count("src").alias("n"),
                              F.sum(F.xxhash64("src", "dst", "share").cast("decimal(38,0)")).alias("h")).first()
        return f"{total.n}-{total.h or 0}-{self.damping}"

    def _received(self, arcs: DataFrame, ranks: DataFrame) -> DataFrame:
        """What every target of ``arcs`` receives from ``ranks``: v, c."""
        return (arcs.join(ranks.withColumnRenamed("v", "src"), "src").groupBy(F.col("dst").alias("v"))
                .agg((F.sum(F.col("share") * F.col("r")) * F.lit(self.damping)).alias("c")))

    def _step(self) -> None:
        ranks = (self.sources.join(self._received(self.inner, self.ranks), "v", "left")
                 .select("v", (F.lit(self.base) + F.coalesce("c", F.lit(0.0))).alias("r")))
        self.iteration += 1
        # Cached every iteration; lineage is cut with a reliable checkpoint every few.
        cut = self.iteration % self.checkpoint_every == 0
        ranks = ranks.checkpoint() if cut else ranks.persist()
        if not cut:
            ranks.count()
        if self.before is not None:
            self.before.unpersist()
        self.before, self.ranks = self.ranks, ranks
        if self.state_dir and cut:
            # One partition per saved iteration; a rerun overwrites only its own partition.
            (self.ranks.join(self.before.withColumnRenamed("r", "before"), "v").withColumn("iteration", F.lit(self.iteration))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("iteration").parquet(f"{self.state_dir}/ranks"))

    def _resume(self, upto: int) -> None:
        if not self.state_dir:
            return
        last = _last_saved(self.spark, self.state_dir, upto)
        if last is not None and last > self.iteration:
            saved = self.spark.read.parquet(f"{self.state_dir}/ranks").filter(F.col("iteration") == last).checkpoint()
            self.ranks, self.before = saved.select("v", "r"), saved.select("v", F.col("before").alias("r"))
            self.iteration = last

    def run_to(self, iterations: int) -> None:
        self._resume(iterations)
        while self.iteration < iterations:
            self._step()

    def scores(self) -> DataFrame:
        """Scores of every id 0..N-1 after the current iteration: (vertex_id, score)."""
        verts = self.spark.range(self.n).withColumnRenamed("id", "vertex_id")
        if self.before is None:
            return verts.withColumn("score", F.lit(1.0 / self.n))
        received = self._received(self.arcs, self.before).withColumnRenamed("v", "vertex_id")
        return (verts.join(received, "vertex_id", "left")
                .select("vertex_id", (F.lit(self.base) + F.coalesce("c", F.lit(0.0))).alias("score")))


def pagerank(edges: DataFrame, damping: float = 0.85, iterations: int = 10, src: str = "src",
             dst: str = "dst", state_dir: str | None = None) -> DataFrame:
    """PageRank of every vertex id after ``iterations`` rounds.  Columns: vertex_id, score."""
    run = PageRankRun(edges, damping, src, dst, state_dir)
    run.run_to(iterations)
    return run.scores()


def top_ranked(edges: DataFrame, at: Iterable[int] = (10, 25, 50), k: int = 10, damping: float = 0.85,
               state_dir: str | None = None) -> DataFrame:
    """The ``k`` highest scores after each iteration count in ``at``, from one run.

    Columns: iterations, rank, vertex_id, score (ties to the lower id).
    """
    from tablelab.operators.relational import top_k
    run = PageRankRun(edges, damping, state_dir=state_dir)
    out = None
    for it in sorted(at):
        run.run_to(it)
        top = top_k(run.scores(), [F.col("score").desc(), F.col("vertex_id").asc()], k) \
            .select(F.lit(it).alias("iterations"), F.col("rank").cast("int"), "vertex_id", "score").checkpoint()
        out = top if out is None else out.unionByName(top)
    return out
