"""The operators of this subpackage applied to whole tables, each as a function (spark, tables_dir).

``documents`` has doc_id, text and source, ``labels`` has doc_id, quality and toxic, ``pages``
has page_id, url and html, ``embeddings`` has vec_id, embedding and label, and ``benchmark`` has text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import (bpe, cover_tree, extraction, lengths, mixing, neighbours, quality, reputation, resampling,
                          sharding, simhash, toxicity)
from tablelab.llm.reputation import Rule
from tablelab.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]
URL_RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
             Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block")]


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest found vectors of every hundredth vector id."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    return digests(read_table(spark, tables_dir, "documents"))


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and the packed ``ids`` of every row."""
    ranks = bpe.read_ranks()
    return (docs.select("doc_id", bpe.encoded(F.col("text"), ranks).alias("ids"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"), "ids"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot and shard of every document among 64 shards."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_pages(read_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of sources weighing 1, 2, 3 in turn takes of every document, three epochs at most."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, mixing.word_count(F.col("text")), weights=(1, 2, 3), most_epochs=3) \
                 .select("doc_id", "size", "source_size", "target", "taken")


def token_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens within, over and cut at every encoded length that occurs."""
    n_tokens = lengths.token_count(F.col("text"), bpe.read_ranks())
    return lengths.length_profile(read_table(spark, tables_dir, "documents").select(n_tokens.alias("n_tokens")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is acceptable."""
    docs = read_table(spark, tables_dir, "documents")
    grades = quality.graded(read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, quality.fit_quality(docs, grades))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components among vectors of equal labels, from a cosine of 0.93."""
    return cover_tree.linked_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from fitting, to measure it on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash.near_duplicate_groups(docs, words_per_shingle=3, max_bits=3)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn so that their words resemble the benchmark's."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                               percent=10, seed=2024)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether curated rules or the reputation of its host let every page through."""
    return reputation.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)
