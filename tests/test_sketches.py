import os

import pytest

from tablelab.plans import link_graph, ngrams
from tests.oracle import assert_same_bag, duck


@pytest.mark.parametrize("name", ["pagerank", "pagerank_top_snapshots", "write_clustered_edges",
                                  "export_tab_separated"])
def test_link_graph_sql(spark, sf001, name):
    assert_same_bag(getattr(link_graph, name)(spark, sf001), duck(getattr(link_graph, name.upper() + "_SQL"), sf001),
                    rel=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ngram_ranking(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assert_same_bag(ngrams.ngram_ratio_ranking(spark, tables), duck(ngrams.NGRAM_RATIO_RANKING_SQL, tables))


def test_pagerank_small_case(spark):
    from tablelab.operators.graph.rank import pagerank
    edges = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "src bigint, dst bigint")
    got = {r.vertex_id: r.score for r in pagerank(edges, iterations=1).collect()}
    assert got[0] == pytest.approx(0.05)
    assert got[1] == pytest.approx(0.191667, abs=1e-6)
    assert got[2] == pytest.approx(0.475)


def test_pagerank_resumes_from_saved_state(spark, tmp_path):
    from tablelab.operators.graph.rank import pagerank
    edges = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (2, 1), (3, 2)], "src bigint, dst bigint")
    state = str(tmp_path / "state")
    first = {r.vertex_id: r.score for r in pagerank(edges, iterations=10, state_dir=state).collect()}
    again = {r.vertex_id: r.score for r in pagerank(edges, iterations=10, state_dir=state).collect()}
    fresh = {r.vertex_id: r.score for r in pagerank(edges, iterations=10).collect()}
    assert first == pytest.approx(fresh) and again == pytest.approx(fresh)


def test_sketch_bounds(spark, sf001):
    v = link_graph.approx_distinct_vertices(spark, sf001).first()
    exact = duck("SELECT (SELECT COUNT(DISTINCT x) FROM (SELECT src x FROM link_edges UNION ALL "
                 "SELECT dst FROM link_edges)) a, (SELECT COUNT(DISTINCT dst) FROM link_edges) b", sf001).iloc[0]
    assert abs(v.n_vertices - exact.a) <= 0.05 * exact.a
    assert abs(v.n_targets - exact.b) <= 0.05 * exact.b
    weights = sorted(duck("SELECT weight FROM link_edges", sf001).weight.tolist())
    n = len(weights)
    for r in link_graph.approx_weight_quantiles(spark, sf001).collect():
        below = sum(1 for w in weights if w < r.weight) / n
        at_most = sum(1 for w in weights if w <= r.weight) / n
        assert below <= r.p + 0.001 and at_most >= r.p - 0.001
        assert r.weight in weights
    counts = duck("SELECT dst, COUNT(*) c FROM link_edges GROUP BY dst", sf001)
    share = {int(d): c / n for d, c in zip(counts.dst, counts.c)}
    got = {r.vertex_id: r.est_rows for r in link_graph.approx_heavy_targets(spark, sf001).collect()}
    assert {d for d, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[d] >= 0.009 for d in got)
    assert all(abs(got[d] - share[d] * n) <= 0.001 * n for d in got)


def test_distinct_trigrams_bounds(spark, sf001):
    exact = duck("SELECT yr, COUNT(DISTINCT trigram) n FROM ngram_shards GROUP BY yr", sf001)
    want = dict(zip(exact.yr, exact.n))
    got = {r.yr: r.n_trigrams for r in ngrams.approx_distinct_trigrams(spark, sf001).collect()}
    assert set(got) == set(want)
    for yr, n in want.items():
        assert abs(got[yr] - n) <= max(0.05 * n, 2 if n < 40 else 0)
