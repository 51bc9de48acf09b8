"""Joins that look back in time, and joins of tables stored by their key."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from tablelab.operators.relational import as_of_join
from tablelab.plans import charts, films, ngrams
from tablelab.sources.packed import PackedRecords
from tests.oracle import assert_same_bag, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(charts.county_report_timeline, charts.COUNTY_REPORT_TIMELINE_SQL),
                                       (ngrams.ngram_frequency_chart, ngrams.NGRAM_FREQUENCY_CHART_SQL),
                                       (films.bucketed_credit_scores, films.CREDIT_SCORES_SQL)])
def test_matches_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    assert_same_bag(query(spark, tables), duck(sql, tables))


def test_no_shuffle_between_bucketed_tables(spark, sf0001):
    plan = films.bucketed_credit_scores(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_latest_row_of_a_key_with_most_rows(spark):
    """A made-up key whose rows fill many ranges, next to keys without earlier rows and a null key."""
    start = datetime(2020, 1, 1)
    asking = [("hot", i, start + timedelta(minutes=i)) for i in range(2000)] + [("cold", 1, start), (None, 2, start), ("hot", 3, None)]
    known = [("hot", i, start + timedelta(minutes=500 * i)) for i in range(1, 4)] + [
        ("hot", None, start + timedelta(minutes=500)), ("cold", 9, start + timedelta(seconds=1)), (None, 7, start)]
    left = spark.createDataFrame(asking, "k string, id bigint, t timestamp_ntz").repartition(7)
    right = spark.createDataFrame(known, "k string, v bigint, t timestamp_ntz")
    got = [(r.k, r.id, r.t, r.found) for r in as_of_join(left, right, "k", "t", {"v": "found"}, ["v"]).collect()]
    want = [(k, i, t, (i // 500 or None) if k == "hot" and t else None) for k, i, t in asking]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_packed_files_in_sql(spark, tmp_path):
    rows = np.array([(i, i * i) for i in range(1000)], dtype=[("a", ">i4"), ("b", ">f8")])
    rows[:600].tofile(tmp_path / "one.bin")
    rows[600:].tofile(tmp_path / "two.bin")
    spark.dataSource.register(PackedRecords)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW squares USING packed_records OPTIONS (path '{tmp_path}', fields 'a,b', "
              "kinds 'i4,f8', chunk_records '64')")
    assert spark.sql("SELECT COUNT(*), SUM(a), SUM(b) FROM squares WHERE a >= 10").first() == (
        990, sum(range(10, 1000)), sum(i * i for i in range(10, 1000)))
