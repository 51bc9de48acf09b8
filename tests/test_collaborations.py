"""Pairs of members on made-up credits: repeated rows, films with very many credits, and odd ids."""

import os
from collections import Counter, defaultdict
from itertools import product

import pytest

from tablelab.operators import reports
from tablelab.plans import films
from tests.oracle import assert_same_bag, duck

CREDITS = [(f, m) for f in range(12) for m in range(f % 5, 9)] + [(3, 5)] * 3 + [(3, 8)] * 2 + [(99, 1), (99, 2)] * 4 + \
    [(7, m) for m in range(100, 160)] + [(40, 200), (40, 201)] * 2
SCORES = {f: f * 10 if f % 4 else None for f in range(12)} | {40: 90}


@pytest.mark.parametrize("block", [2000, 7])
def test_same_as_loops(spark, monkeypatch, block):
    monkeypatch.setattr(reports, "BLOCK_MEMBERS", block)
    credits = spark.createDataFrame(CREDITS, "film_id bigint, cast_id bigint")
    by_film = defaultdict(list)
    for f, m in CREDITS:
        by_film[f].append(m)
    pairs = Counter((f, a, b) for f, cast in by_film.items() for a, b in product(cast, cast) if a < b)
    assert Counter(map(tuple, reports.cooccurring_pairs(credits).collect())) == pairs
    strong = defaultdict(list)
    for (f, a, b), n in pairs.items():
        if f in SCORES:
            strong[a, b] += [SCORES[f]] * n
    want = {}
    for pair, scores in strong.items():
        known = [s for s in scores if s is not None]
        if len(scores) > 2 and known and sum(known) / len(known) > 40:
            want[pair] = (len(scores), pytest.approx(sum(known) / len(known)))
    got = reports.strong_collaborations(credits, spark.createDataFrame(list(SCORES.items()), "film_id bigint, score bigint"))
    assert {(r.cast_a, r.cast_b): (r.item_count, r.avg_score) for r in got.collect()} == want and (200, 201) in want


def test_large_film_is_shared_by_tasks(spark, monkeypatch):
    """Two million pairs of one film, in tasks of at most half of them each."""
    monkeypatch.setattr(reports, "BLOCK_MEMBERS", 250)
    credits = spark.range(2_000).selectExpr("1L film_id", "id cast_id")
    tasks = reports.cooccurring_pairs(credits).selectExpr("spark_partition_id() task").groupBy("task").count().collect()
    sizes = [r["count"] for r in tasks]
    assert sum(sizes) == 2_000 * 1_999 // 2 and len(sizes) > 4 and max(sizes) < sum(sizes) / 2


@pytest.mark.parametrize("name", ["strong_collaborations", "cooccurring_pairs"])
def test_odd_tables(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    assert_same_bag(getattr(films, name)(spark, tables), duck(getattr(films, f"{name.upper()}_SQL"), tables))
