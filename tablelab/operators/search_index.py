"""A stored full-text index: searches read the terms they ask for, never the texts.

The index is three tables.  ``<name>_terms`` is the dictionary.  ``<name>_blocks`` holds the postings
in blocks of one term each: ids, lengths and positions as arrays, which Parquet keeps small.
``<name>_totals`` has the number of documents and their mean length.  Terms and blocks are clustered
by term, so that a search opens few files.

The documents of a block weigh about the same, and the block carries the greatest weight among
them.  Ranked search looks at the heaviest blocks first and then skips those that can't reach the
best k scores (block-max indexes; Ding and Suel, 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.text import fold_ascii, tokens
from tablelab.operators.relational import top_k
from tablelab.session import stored
from tablelab.sources.catalog import publish_table

#: Classes of weight that blocks are made of, and documents per block.
LEVELS = 32
BLOCK_DOCS = 2_000
#: Saturation of repeated terms and share of the length, as in search.search_ranked.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def build_index(docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """Store an index of all non-null texts under ``name``, replacing an earlier one; returns its dictionary.

    Ids are expected once.  Texts without a token count as documents of length 0.
    """
    texts = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), tokens(F.col(text_col)).alias("tokens"))
    totals = stored(texts.agg(F.count(F.lit(1)).alias("n_docs"), F.avg(F.size("tokens")).alias("mean_length")), "index-totals")
    mean = totals.first()["mean_length"] or 1.0
    length = F.size("tokens").alias("length")
    posted = (texts.select("id", length, F.posexplode("tokens").alias("pos", "term"))
              .groupBy("term", "id", "length").agg(F.array_sort(F.collect_list("pos")).alias("positions")))
    times = F.size("positions")
    weight = times / (times + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean))
    posted = stored(posted.withColumn("weight", weight).withColumn("level", F.floor(F.col("weight") * LEVELS)), "postings")
    key = ["term", "level"]
    large = (posted.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias("parts")).filter("parts > 1"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    blocks = stored(posted.join(large, key, "left").withColumn("part", part).groupBy(*key, "part").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.size("positions")).alias("n_tokens"), F.max("weight").alias("best"),
        F.array_sort(F.collect_list(F.struct("id", "weight", "positions"))).alias("docs")), "blocks")
    terms = blocks.groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    publish_table(stored(terms, "terms"), f"{name}_terms", ["term"])
    publish_table(blocks, f"{name}_blocks", ["term"], rows_per_file=20_000)
    publish_table(totals, f"{name}_totals", ["n_docs"])
    return docs.sparkSession.table(f"{name}_terms")


def _folded(term: str) -> Column:
    return fold_ascii(F.lit(term))


def _blocks(spark: SparkSession, name: str, terms: Sequence[str]) -> DataFrame:
    return spark.table(f"{name}_blocks").filter(F.col("term").isin(*[_folded(t) for t in terms]))


def count_matching(spark: SparkSession, name: str, term: str) -> DataFrame:
    """Number of documents that have ``term``: n_docs; one row."""
    found = spark.table(f"{name}_terms").filter(F.col("term") == _folded(term))
    return found.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).cast("bigint").alias("n_docs"))


def search_near(spark: SparkSession, name: str, a: str, b: str, gap: int = 5) -> DataFrame:
    """Ids of documents where ``a`` and ``b`` occur with at most ``gap`` tokens between them, in either order."""
    def places(term: str, out: str) -> DataFrame:
        return _blocks(spark, name, [term]).select(F.explode("docs").alias("d")).select("d.id", F.col("d.positions").alias(out))

    close = F.exists("p", lambda p: F.exists("q", lambda q: F.abs(p - q).between(1, gap + 1)))
    return places(a, "p").join(places(b, "q"), "id").filter(close).select("id")


def search_ranked(spark: SparkSession, name: str, terms: Sequence[str], k: int) -> DataFrame:
    """The ``k`` documents most relevant to ``terms`` by BM25: rank, id, score, as search.search_ranked has them.

    Two small passes over the blocks' figures and the heaviest blocks give a score that k documents
    reach.  Only blocks whose documents could reach it, too, are then read.
    """
    n = spark.table(f"{name}_totals").first()["n_docs"]
    levels = {}
    for r in _blocks(spark, name, terms).groupBy("term", "level").agg(F.sum("n_docs").alias("n"), F.max("best").alias("best")).collect():
        levels.setdefault(r.term, []).append((r.level, r.n, r.best))
    # How often a term is asked for counts, too.
    folded = [r[0] for r in spark.range(1).select(F.explode(F.array(*[_folded(t) for t in terms]))).collect()]
    asked = {t: folded.count(t) for t in levels}
    df = {t: sum(count for _, count, _ in found) for t, found in levels.items()}
    worth = {t: F.log(F.lit(1 + (n - df[t] + 0.5) / (df[t] + 0.5))) * (SATURATION + 1) * asked[t] for t in levels}
    value = F.coalesce(*[F.when(F.col("term") == t, w) for t, w in worth.items()], F.lit(0.0))

    def scored(blocks: DataFrame) -> DataFrame:
        found = blocks.select(value.alias("worth"), F.explode("docs").alias("d"))
        return found.groupBy("d.id").agg(F.sum(F.col("worth") * F.col("d.weight")).alias("score"))

    heavy = F.lit(False)
    for t, found in levels.items():
        held = 0
        for level, count, _ in sorted(found, reverse=True):
            if held < k:
                heavy, held = heavy | ((F.col("term") == t) & (F.col("level") == level)), held + count
    order = [F.round("score", 9).desc(), F.col("id").asc()]
    blocks = _blocks(spark, name, terms)
    first = scored(blocks.filter(heavy)).orderBy(*order).limit(k).agg(F.count("score"), F.min("score")).first()
    if first[0] == k:
        most = sum((w * max(best for _, _, best in levels[t]) for t, w in worth.items()), F.lit(0.0))
        top = F.coalesce(*[F.when(F.col("term") == t, F.lit(max(best for _, _, best in levels[t]))) for t in levels])
        blocks = blocks.filter(most - value * (top - F.col("best")) >= first[1] - 1e-8)
    return top_k(scored(blocks), order, k).select(F.col("rank").cast("int").alias("rank"), "id", "score")
