"""Queries over sharded trigram counts (``ngram_shards``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators.approx import approx_distinct
from tablelab.operators.reports import top_ratio
from tablelab.session import work_path
from tablelab.sources.delimited import read_sharded, write_delimited
from tablelab.sources.tables import read_table

NGRAM_SCHEMA = "trigram string, yr int, occurrences bigint, books bigint"


def ratio_ranking(rows: DataFrame, min_occurrences: int = 400, min_books: int = 15, k: int = 20) -> DataFrame:
    """Trigrams by total occurrences per book over well-attested rows, top ``k``."""
    return top_ratio(rows, "trigram", "occurrences", "books", min_occurrences, min_books, k)


def ngram_ratio_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty trigrams by occurrences per book, also written as tab-separated text."""
    top = ratio_ranking(read_table(spark, tables_dir, "ngram_shards"))
    out = work_path(spark, "ngram_ratio_ranking")
    write_delimited(top, out, sep="\t", single_file=True, order_by=[F.col("ratio").desc(), F.col("trigram")])
    return spark.read.schema("trigram string, ratio double").option("sep", "\t").option("quote", '"') \
        .option("escape", '"').csv(out)


NGRAM_RATIO_RANKING_SQL = """
SELECT trigram, SUM(occurrences)::DOUBLE / SUM(books) AS ratio FROM ngram_shards
WHERE occurrences >= 400 AND books >= 15 GROUP BY trigram ORDER BY ratio DESC, trigram ASC LIMIT 20
"""


def ngram_frequency_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trigram's share of each year's occurrences, and its mean share over the years around."""
    return yearly_shares(read_table(spark, tables_dir, "ngram_shards"))


def yearly_shares(rows: DataFrame, around: int = 3) -> DataFrame:
    """``trigram``, ``yr``, ``occurrences``, their ``share`` of the year's total, and the share ``smoothed``.

    Rows without occurrences are left out, repeated ones count.  The smoothed share is the mean over up to ``around`` years
    before and after; a year without the trigram counts as 0, a year whose total is 0 or unknown not at all.
    """
    counts = rows.filter("occurrences IS NOT NULL").groupBy("trigram", "yr").agg(F.sum("occurrences").alias("occurrences"))
    totals = counts.groupBy("yr").agg(F.sum("occurrences").alias("total"))
    near = F.explode(F.sequence(F.col("yr") - around, F.col("yr") + around))
    counted = totals.filter("total != 0").select(near.alias("yr")).groupBy("yr").agg(F.count(F.lit(1)).alias("years"))
    shares = (counts.join(totals.join(counted, "yr", "left"), "yr")
              .withColumn("share", F.try_divide(F.col("occurrences").cast("double"), F.col("total"))))
    nearby = Window.partitionBy("trigram").orderBy("yr").rangeBetween(-around, around)
    # Where the trigram's years all have a total of 0, the other years count as 0.
    smoothed = F.coalesce(F.sum("share").over(nearby), F.lit(0.0)) / F.col("years")
    return shares.select("trigram", "yr", "occurrences", "share", smoothed.alias("smoothed"))


NGRAM_FREQUENCY_CHART_SQL = """
WITH c AS (SELECT trigram, yr, SUM(occurrences) AS n FROM ngram_shards WHERE occurrences IS NOT NULL GROUP BY ALL),
t AS (SELECT yr, SUM(n) AS total FROM c GROUP BY yr)
SELECT c.trigram, c.yr, c.n::BIGINT AS occurrences, CASE WHEN t.total <> 0 THEN c.n::DOUBLE / t.total END AS share,
  (SELECT SUM(o.n::DOUBLE / s.total) FROM c o JOIN t s USING (yr)
   WHERE o.trigram = c.trigram AND o.yr BETWEEN c.yr - 3 AND c.yr + 3 AND s.total <> 0)
  / (SELECT COUNT(*) FROM t s WHERE s.yr BETWEEN c.yr - 3 AND c.yr + 3 AND s.total <> 0) AS smoothed
FROM c JOIN t USING (yr)
"""


def approx_distinct_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct trigrams per year."""
    rows = read_table(spark, tables_dir, "ngram_shards")
    return approx_distinct(rows, {"n_trigrams": "trigram"}, 0.01, by=["yr"])


def read_sharded_ngrams_from(spark: SparkSession, pattern: str) -> DataFrame:
    """All shard files matching ``pattern`` as one typed table; unreadable fields become null."""
    return read_sharded(spark, pattern, NGRAM_SCHEMA)
