"""Streaming versions of the in-degree, degree-balance, n-gram ranking and ingest jobs.

Each ``run_*`` function starts a query over the files under ``source`` (one Parquet file
per arrival), processes everything available, and returns when done; calling it again
later with the same ``checkpoint`` continues with files that arrived since.  Each
``read_*`` function turns the job's result table into the current answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.relational import latest_per_key
from tablelab.plans.ngrams import ratio_ranking
from tablelab.sources.pages import flatten_results
from tablelab.streaming import tables

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"
NGRAM_SCHEMA = "trigram string, yr int, occurrences bigint, books bigint, shard int"
COUNTY_SCHEMA = "census_id string, state string, county string, poverty double, reported_at timestamp_ntz"
PAGE_SCHEMA = ("request_id bigint, seed_film_id bigint, page int, fetched_at timestamp_ntz, "
               "results array<struct<id:bigint,title:string,popularity:double>>")


#: Bytes of arrived files that a batch takes, so that many small files don't each cost a batch.
BATCH_BYTES = 256 * 1024 * 1024


def _stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """Arriving files, in batches of ``files_per_batch`` files or, if that is None, of ``BATCH_BYTES``."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).option("recursiveFileLookup", "true").parquet(source)


def _run(df: DataFrame, checkpoint: str, mode: str, handler: Callable[[DataFrame, int], None]) -> None:
    query = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- inbound weight

def run_weighted_in_degree(spark: SparkSession, source: str, checkpoint: str, result: str,
                           files_per_batch: int | None = None) -> None:
    """Keep inbound weight per target up to date; running sums live in the checkpoint."""
    edges = _stream(spark, source, EDGE_SCHEMA, files_per_batch)
    sums = edges.groupBy(F.col("dst").alias("vertex_id")).agg(F.sum("weight").alias("in_weight"))
    _run(sums, checkpoint, "update", lambda df, bid: tables.write_batch(df, result, bid, ["vertex_id"]))


def read_weighted_in_degree(spark: SparkSession, result: str) -> DataFrame:
    return tables.read_latest(spark, result, ["vertex_id"]).select("vertex_id", "in_weight")


# ---------------------------------------------------------------- degree balance

def run_degree_balance(spark: SparkSession, source: str, checkpoint: str, result: str,
                       files_per_batch: int | None = None) -> None:
    """Keep each vertex's out-minus-in row count up to date; balances live in the checkpoint."""
    edges = _stream(spark, source, EDGE_SCHEMA, files_per_batch)
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("vertex_id"), F.lit(1).cast("bigint").alias("d")),
        F.struct(F.col("dst").alias("vertex_id"), F.lit(-1).cast("bigint").alias("d")))))
    bal = ends.groupBy("vertex_id").agg(F.sum("d").alias("diff"))
    _run(bal, checkpoint, "update", lambda df, bid: tables.write_batch(df, result, bid, ["vertex_id"]))


def read_degree_balance_histogram(spark: SparkSession, result: str) -> DataFrame:
    """Vertices per balance value from the current balances.  Columns: diff, count."""
    bal = tables.read_latest(spark, result, ["vertex_id"])
    return bal.groupBy("diff").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- n-gram ratio ranking

def run_ngram_sums(spark: SparkSession, source: str, checkpoint: str, result: str, min_occurrences: int = 400,
                   min_books: int = 15, files_per_batch: int | None = None) -> None:
    """Keep per-trigram sums of occurrences and books over well-attested rows."""
    rows = _stream(spark, source, NGRAM_SCHEMA, files_per_batch)
    kept = rows.filter((F.col("occurrences") >= min_occurrences) & (F.col("books") >= min_books))
    sums = kept.groupBy("trigram").agg(F.sum("occurrences").alias("occurrences"), F.sum("books").alias("books"))
    _run(sums, checkpoint, "update", lambda df, bid: tables.write_batch(df, result, bid, ["trigram"]))


def read_ngram_ranking(spark: SparkSession, result: str, k: int = 20) -> DataFrame:
    """The current top-``k`` trigrams by ratio of sums."""
    sums = tables.read_latest(spark, result, ["trigram"])
    return ratio_ranking(sums, 0, 0, k)


# ---------------------------------------------------------------- county report upsert

COUNTY_ORDER = ("reported_at", "poverty", "county", "state")


def _upsert(result: str, key: list[str], order: tuple[str, ...]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = latest_per_key(batch, key, [F.col(c) for c in order])
        earlier = tables.read_changes(spark, result, before=batch_id)
        merged = incoming
        if earlier is not None:
            stored = tables.latest(earlier.join(incoming.select(*key), key, "left_semi"), key)
            merged = latest_per_key(incoming.unionByName(stored), key, [F.col(c) for c in order])
        tables.write_batch(merged, result, batch_id, key)
    return handle


def run_county_upsert(spark: SparkSession, source: str, checkpoint: str, result: str,
                      files_per_batch: int | None = None) -> None:
    """Merge each batch of poverty reports into the table of latest reports per county.

    For the counties in a batch, the stored report and the batch's reports compete; the
    latest reported_at wins (ties: larger poverty, then county and state text), so a late
    older report never replaces a newer one.  Only touched counties are rewritten.
    """
    reports = _stream(spark, source, COUNTY_SCHEMA, files_per_batch)
    _run(reports, checkpoint, "append", _upsert(result, ["census_id"], COUNTY_ORDER))


def read_county_table(spark: SparkSession, result: str) -> DataFrame:
    return tables.read_latest(spark, result, ["census_id"]).select(
        "census_id", "state", "county", "poverty", "reported_at")


# ---------------------------------------------------------------- result page ingest

def run_result_pages_ingest(spark: SparkSession, source: str, checkpoint: str, results: str, ledger: str,
                            files_per_batch: int | None = None) -> None:
    """Append flattened result pages, each request once even when delivered again.

    A ledger of ingested request ids ('failed' for pages with null results, else 'ok')
    is written with every batch; requests already in the ledger from earlier batches
    are skipped, and duplicates inside a batch collapse to one.
    """
    pages = _stream(spark, source, PAGE_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        fresh = batch.dropDuplicates(["request_id"])
        seen = tables.read_changes(spark_, ledger, before=batch_id)
        if seen is not None:
            fresh = fresh.join(seen.select("request_id"), "request_id", "left_anti")
        fresh = fresh.persist()
        tables.write_batch(flatten_results(fresh), results, batch_id, ["request_id", "pos"])
        status = F.when(F.col("results").isNull(), "failed").otherwise("ok")
        tables.write_batch(fresh.select("request_id", status.alias("status")), ledger, batch_id, ["request_id"])
        fresh.unpersist()

    _run(pages, checkpoint, "append", handle)


def read_ingested_results(spark: SparkSession, results: str) -> DataFrame:
    rows = tables.read_changes(spark, results)
    return rows.drop(tables.BATCH)


def count_requests(spark: SparkSession, ledger: str) -> DataFrame:
    """Ingested requests by ``status``: 'ok' and 'failed'."""
    return tables.read_changes(spark, ledger).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
