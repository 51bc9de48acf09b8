"""Exact token counts for every context limit, from one histogram of encoded lengths.

Documents are encoded once and only their lengths go on, summed per length within each task
before the shuffle.  The histogram has one row per distinct length, however many documents
there are, and running sums over it answer how many documents fit a limit, how many tokens
they hold, and how many tokens remain when longer documents are cut at the limit.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.bpe import codec_of


def token_count(text: Column, ranks: bytes) -> Column:
    """Number of byte-level BPE tokens of a text column; 0 for null and empty texts."""
    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        codec = codec_of(ranks)
        return pd.Series([len(codec.encode(t or "")) for t in texts], dtype="int64")

    return count(text)


def length_profile(counts: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """One row per distinct length L, rising, from a frame of document lengths.

    * ``n_docs``, ``docs_within``, ``docs_over``: documents of length L, up to L, and above L
    * ``tokens_within``: tokens of the documents up to L
    * ``tokens_over``: tokens of the documents above L
    * ``tokens_cut_at``: tokens that remain when every document is cut at L
    * ``quantile``: the share of documents up to L

    Null lengths are left out; no documents give no rows.
    """
    histogram = (counts.filter(F.col(n_tokens).isNotNull()).groupBy(F.col(n_tokens).alias("length"))
                 .agg(F.count(F.lit(1)).alias("n_docs")))
    # One row per distinct length: bounded by the longest document, not by their number.
    up_to = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("length") * F.col("n_docs")
    return (histogram
            .select("length", "n_docs", F.sum("n_docs").over(up_to).alias("docs_within"),
                    F.coalesce(F.sum("n_docs").over(after), F.lit(0)).alias("docs_over"),
                    F.sum(tokens).over(up_to).alias("tokens_within"),
                    F.coalesce(F.sum(tokens).over(after), F.lit(0)).alias("tokens_over"))
            .withColumn("tokens_cut_at", F.col("tokens_within") + F.col("docs_over") * F.col("length"))
            .withColumn("quantile", F.col("docs_within") / (F.col("docs_within") + F.col("docs_over"))))


def tokens_at_limits(profile: DataFrame, limits: DataFrame) -> DataFrame:
    """For each row of ``limits`` (column ``limit``): documents over it and tokens left when cutting there.

    Any limit works, also one that no document has as its length; a null one has null answers.
    """
    events = (profile.select(F.col("length").alias("at"), "docs_over", "tokens_within", F.lit(None).cast("bigint").alias("limit"))
              .unionByName(limits.select(F.col("limit").alias("at"), F.lit(None).cast("bigint").alias("docs_over"),
                                         F.lit(None).cast("bigint").alias("tokens_within"),
                                         F.col("limit").cast("bigint").alias("limit"))))
    total = profile.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).alias("all_docs"))
    upto = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("over", F.last("docs_over", ignorenulls=True).over(upto))
            .withColumn("within", F.last("tokens_within", ignorenulls=True).over(upto))
            .filter(F.col("limit").isNotNull()).join(F.broadcast(total))
            .select("limit", F.coalesce("over", "all_docs").alias("docs_over"),
                    (F.coalesce("within", F.lit(0)) + F.coalesce("over", "all_docs") * F.col("limit")).alias("tokens")))
