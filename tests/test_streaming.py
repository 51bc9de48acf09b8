"""Change tables of streaming jobs on made-up batches."""

import pytest
from pyspark.sql import functions as F

from tablelab.streaming import jobs, tables


def test_rows_to_read_stay_flat(spark, tmp_path):
    """Twenty batches rewrite the same ten keys; readers see at most a snapshot and four batches."""
    path = f"{tmp_path}/table"
    assert tables.read_changes(spark, path) is None
    for batch in range(20):
        rows = spark.range(0, 10, 1, 1).select("id", F.lit(batch).alias("v"))
        tables.write_batch(rows, path, batch, ["id"], compact_every=4)
        if batch % 5 == 4:
            assert tables.read_changes(spark, path).count() <= 40
    assert {tuple(r) for r in tables.read_latest(spark, path, ["id"]).collect()} == {(i, 19) for i in range(10)}
    # A replayed batch sees what was there before it, though later snapshots exist.
    assert tables.read_changes(spark, path, before=11).agg(F.max(tables.BATCH)).first()[0] == 10
    tables.write_batch(spark.range(0, 10, 1, 1).select("id", F.lit(19).alias("v")), path, 19, ["id"], compact_every=4)
    assert {tuple(r) for r in tables.read_latest(spark, path, ["id"]).collect()} == {(i, 19) for i in range(10)}


def test_late_reports_never_win(spark, tmp_path):
    source, state, table = f"{tmp_path}/in", f"{tmp_path}/state", f"{tmp_path}/table"
    for day, poverty in ((3, 9.5), (1, 20.0), (5, 7.0), (4, 30.0)):
        rows = spark.range(1).select(F.lit("A1").alias("census_id"), F.lit("X").alias("state"), F.lit("Y").alias("county"),
                                     F.lit(poverty).alias("poverty"),
                                     F.expr(f"TIMESTAMP_NTZ '2024-01-0{day} 00:00:00'").alias("reported_at"))
        rows.coalesce(1).write.mode("append").parquet(source)
        jobs.run_county_upsert(spark, source, state, table)
    assert [r.poverty for r in jobs.read_county_table(spark, table).collect()] == [7.0]


@pytest.mark.parametrize("run, columns, key", [
    (jobs.run_result_pages_ingest, "id AS request_id, id AS seed_film_id, 1 AS page, TIMESTAMP_NTZ '2024-01-01 00:00:00' AS fetched_at, "
                                   "array(named_struct('id', id, 'title', 'A', 'popularity', 1D)) AS results", "request_id"),
    (jobs.run_degree_balance, "id AS src, id + 100 AS dst, 1L AS weight", "vertex_id"),
    (jobs.run_ngram_sums, "concat('a b ', id) AS trigram, 2000 AS yr, 500L AS occurrences, 20L AS books, 0 AS shard", "trigram"),
    (jobs.run_weighted_in_degree, "id AS src, id AS dst, 1L AS weight", "vertex_id"),
], ids=["pages", "balance", "ngrams", "weight"])
def test_small_files_share_a_batch(spark, tmp_path, run, columns, key):
    """Twelve small files of made-up rows arrive at once and are taken together, unless a number of files is asked for."""
    source = f"{tmp_path}/in"
    spark.range(0, 12, 1, 12).selectExpr(f"inline(array(struct({columns})))").write.parquet(source)
    for files, batches in ((None, 1), (6, 2)):
        paths = [f"{tmp_path}/{name}{batches}" for name in ("state", "table", "ledger")]
        run(spark, source, *(paths if run is jobs.run_result_pages_ingest else paths[:2]), files_per_batch=files)
        rows = tables.read_changes(spark, paths[1])
        assert rows.select(tables.BATCH).distinct().count() == batches
        assert rows.select(key).distinct().count() == (24 if run is jobs.run_degree_balance else 12)
