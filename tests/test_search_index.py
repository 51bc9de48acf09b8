"""The stored index answers as the searches over the texts do."""

import os

import pytest

from tablelab.operators import search, search_index
from tablelab.plans import films
from tests.oracle import assert_same_bag, duck

QUESTIONS = [("love", "story", "fight"), ("LOVE", "love"), ("the", "of"), ("nowhere",), ("Étoile", "love", "nowhere")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_same_answers(spark, tables, monkeypatch):
    monkeypatch.setattr(search_index, "BLOCK_DOCS", 50)
    for _ in range(2):  # the second index replaces the first
        assert_same_bag(films.overview_search_index(spark, tables), duck(films.OVERVIEW_SEARCH_INDEX_SQL, tables))
    docs = spark.read.parquet(f"{tables}/films.parquet")
    for terms in QUESTIONS:
        want = search.search_ranked(docs, "film_id", "title", "overview", terms, 20).collect()
        got = search_index.search_ranked(spark, "overview_index", terms, 20).collect()
        assert [(r["rank"], r.id, pytest.approx(r.score)) for r in got] == [(r["rank"], r.film_id, r.score) for r in want]
        want = search.search_near(docs, "film_id", "overview", terms[0], terms[-1], 5).collect()
        got = search_index.search_near(spark, "overview_index", terms[0], terms[-1], 5).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))
        assert search_index.count_matching(spark, "overview_index", terms[0]).first()[0] == \
            search.count_matching(docs, "film_id", "overview", terms[0]).first()[0]


def test_texts_without_terms(spark):
    docs = spark.createDataFrame([(1, None), (2, "..."), (3, "one")], "id bigint, text string")
    assert [tuple(r) for r in search_index.build_index(docs, "id", "text", "made_up_index").collect()] == [("one", 1, 1)]
    assert [r.id for r in search_index.search_ranked(spark, "made_up_index", ["One"], 5).collect()] == [3]
    search_index.build_index(docs.limit(0), "id", "text", "made_up_index")
    assert search_index.search_ranked(spark, "made_up_index", ["one"], 5).count() == 0
