from collections import deque

import pytest

from tablelab.plans import link_graph
from tests.oracle import assert_same_bag, duck

CASES = [
    ("weighted_in_degree", link_graph.weighted_in_degree, link_graph.WEIGHTED_IN_DEGREE_SQL),
    ("weighted_degrees", link_graph.weighted_degrees, link_graph.WEIGHTED_DEGREES_SQL),
    ("degree_leaders", link_graph.degree_leaders, link_graph.DEGREE_LEADERS_SQL),
    ("in_out_weight_merge", link_graph.in_out_weight_merge, link_graph.IN_OUT_WEIGHT_MERGE_SQL),
    ("degree_balance", link_graph.degree_balance, link_graph.DEGREE_BALANCE_SQL),
    ("degree_balance_histogram", link_graph.degree_balance_histogram,
     link_graph.DEGREE_BALANCE_HISTOGRAM_SQL),
    ("distinct_edges", link_graph.distinct_edges, link_graph.DISTINCT_EDGES_SQL),
    ("vertex_degrees", link_graph.vertex_degrees, link_graph.VERTEX_DEGREES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, query, sql):
    assert_same_bag(query(spark, sf001), duck(sql, sf001))


def test_degree_operators_on_toy_graph(spark):
    from tablelab.operators.graph import degrees
    # A small hand-made graph: a self-loop, parallel edges with other weights, a repeated row.
    edges = spark.createDataFrame(
        [(1, 2, 5), (1, 2, 5), (1, 2, 6), (1, 2, 4), (2, 3, 9), (3, 3, 7), (4, 1, 9)],
        "src bigint, dst bigint, weight bigint")
    wd = {r.vertex_id: tuple(r[1:]) for r in degrees.weighted_degrees(edges, 5).collect()}
    # (1,2,5) counts once, (1,2,6) counts, (1,2,4) is below the threshold.
    assert wd[1] == (9, 11, 20)
    assert wd[3] == (16, 7, 23)
    leaders = {r.c: (r.v, r.d) for r in degrees.degree_leaders(
        degrees.weighted_degrees(edges, 5)).collect()}
    assert leaders == {"i": (3, 16), "o": (1, 11), "t": (3, 23)}
    bal = {r.vertex_id: r.diff for r in degrees.degree_balance(edges).collect()}
    assert bal == {1: 3, 2: -3, 3: -1, 4: 1}
    assert sum(bal.values()) == 0


def test_leader_ties_go_to_lowest_id(spark):
    from tablelab.operators.graph import degrees
    edges = spark.createDataFrame([(7, 5, 10), (6, 4, 10)], "src bigint, dst bigint, weight bigint")
    leaders = {r.c: r.v for r in degrees.degree_leaders(degrees.weighted_degrees(edges, 5)).collect()}
    assert leaders == {"i": 4, "o": 6, "t": 4}


def test_closeness_within_a_tenth(spark, sf0001):
    before, exact = {}, {}
    for e in spark.read.parquet(f"{sf0001}/link_edges.parquet").select("src", "dst").distinct().collect():
        before.setdefault(e.dst, set()).add(e.src)
        before.setdefault(e.src, set())
    for v in before:
        steps, queue = {v: 0}, deque([v])
        while queue:
            at = queue.popleft()
            for u in before[at] - steps.keys():
                steps[u] = steps[at] + 1
                queue.append(u)
        exact[v] = sum(1 / d for d in steps.values() if d)
    got = {r.vertex_id: r.closeness for r in link_graph.link_closeness(spark, sf0001).collect()}
    assert got == {v: pytest.approx(c, rel=0.1, abs=0) for v, c in exact.items()}


def test_pagerank_loops_over_arcs_between_sources_only(spark):
    """Arcs to made-up dead ends count in the scores, but aren't followed in every iteration."""
    from tablelab.operators.graph.rank import PageRankRun
    edges = spark.createDataFrame([(0, 1), (1, 0), (0, 2), (0, 3), (1, 4)], "src bigint, dst bigint")
    run = PageRankRun(edges)
    run.run_to(7)
    assert sorted((r.src, r.dst) for r in run.inner.collect()) == [(0, 1), (1, 0)]
    want = [0.2] * 5
    for _ in range(7):
        a, b = 0.85 * want[0] / 3, 0.85 * want[1] / 2
        want = [0.03 + c for c in (b, a, a, a, b)]
    assert [r.score for r in run.scores().orderBy("vertex_id").collect()] == pytest.approx(want)
