"""From raw documents to token ids: the stages of preparing a training corpus.

Toxic documents go, then poor ones, then near duplicates; what is left is mixed by source and
encoded.  Each stage gets all that the one before kept.  ``run`` writes every stage's result
as Parquet under the session's shared scratch folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.llm import mixing, quality, queries, simhash, toxicity
from tablelab.session import stored
from tablelab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are likelier of the lowest grade than of a better one."""
    grades = quality.graded(read_table(spark, tables_dir, "labels"))
    return quality.drop_poor(docs, quality.fit_quality(docs, grades))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked by three bits or fewer."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take whole documents up to each source's share of words, repeated at most three times."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), most_epochs=3)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return queries.digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
