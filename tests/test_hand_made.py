"""Small made-up tables with answers worked out by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.functions import scales
from tablelab.functions.hashing import seeded_index
from tablelab.operators.graph import rank
from tablelab.operators.graph.components import connected_components
from tablelab.plans import charts, films, link_graph
from tablelab.sources.catalog import publish_table
from tablelab.sources.delimited import read_delimited, read_feature_table, write_delimited
from tests.oracle import assert_same_bag, duck


def save(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_missing_votes_leave_the_log_domain_alone(spark, tmp_path):
    save(spark.createDataFrame([(1, "10"), (2, "250"), (3, None), (4, "n/a")], "film_id bigint, votes string"), tmp_path, "films")
    got = {r.film_id: r.scaled for r in films.scale_log(spark, str(tmp_path)).collect()}
    assert got[1] == 0 and got[2] == pytest.approx(0.698970) and got[3] is None and got[4] is None


def test_a_count_on_a_cut_goes_up(spark):
    cuts = scales.anchor_cuts(F.array(F.lit(0.0), F.lit(8.0), F.lit(98.0)), 9)
    row = spark.range(1).select(cuts.alias("cuts"), scales.bin_index(F.lit(18), cuts).alias("bin")).first()
    assert row.cuts[4] == 18.0 and row.bin == 5


def test_empty_text_stays_apart_from_null(spark, tmp_path):
    rows = [(1, "", 5), (2, None, None), (3, ' "a", b\nc ', 7)]
    write_delimited(spark.createDataFrame(rows, "id bigint, title string, score bigint"), f"{tmp_path}/out")
    got = read_delimited(spark, f"{tmp_path}/out", "id bigint, title string, score bigint")
    assert sorted(tuple(r) for r in got.collect()) == rows


def test_only_numbers_are_inferred(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("true,2020-01-02,5,1.5,1\nfalse,2020-01-03,6,2,0\n")
    got = read_feature_table(spark, str(tmp_path / "rows.csv"))
    assert [t for _, t in got.dtypes] == ["string", "string", "bigint", "double", "int"]
    assert tuple(got.first()) == ("true", "2020-01-02", 5, 1.5, 1)


def test_draws_pass_32_bits(spark):
    n = 1 << 50
    drawn = [r[0] for r in spark.range(2000).select(seeded_index(3, n, F.col("id"))).collect()]
    assert all(0 <= d < n for d in drawn) and len({d % (1 << 18) for d in drawn}) > 1900
    assert sum(d > n // 2 for d in drawn) == pytest.approx(1000, abs=120)


def test_pagerank_restarts_where_it_stopped(spark, tmp_path, monkeypatch):
    edges = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (3, 0), (1, 3)], "src bigint, dst bigint")
    state = f"{tmp_path}/state"
    rank.pagerank(edges, iterations=5, state_dir=state).collect()
    steps, step = [], rank.PageRankRun._step
    monkeypatch.setattr(rank.PageRankRun, "_step", lambda self: (steps.append(1), step(self))[1])
    again = {tuple(r) for r in rank.pagerank(edges, iterations=10, state_dir=state).collect()}
    assert len(steps) == 5
    fresh = dict(tuple(r) for r in rank.pagerank(edges, iterations=10).collect())
    assert {v: pytest.approx(s) for v, s in again} == fresh
    steps.clear()
    rank.pagerank(edges.filter("src < 3"), iterations=10, state_dir=state).collect()
    assert len(steps) == 10


def test_components(spark, tmp_path):
    rng = np.random.default_rng(0)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (170, 2))] + [(i, i + 1) for i in range(400, 460)] + [(900, 900)]
    group = {v: v for e in links for v in e}
    for _ in range(70):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    frame = spark.createDataFrame([(a, b, 1) for a, b in links], "src bigint, dst bigint, weight bigint")
    save(frame, tmp_path, "link_edges")
    got = link_graph.link_components(spark, str(tmp_path)).collect()
    assert {r.vertex_id: r.component for r in got} == group
    assert all(r.component_size == list(group.values()).count(r.component) for r in got)
    assert connected_components(frame.limit(0), "src", "dst").count() == 0


def test_a_failed_publication_leaves_the_table(spark):
    publish_table(spark.range(5), "hand_made_ids", ["id"])
    broken = spark.range(5).select(F.raise_error(F.lit("made up")).cast("bigint").alias("id"))
    with pytest.raises(Exception):
        publish_table(broken, "hand_made_ids", ["id"])
    assert spark.table("hand_made_ids").count() == 5


def test_film_points(spark, tmp_path):
    rows = [(1, 10, 70.0), (2, 60, 2.0005), (3, 110, 2.0005), (4, None, 1.0), (5, 90, None)]
    save(spark.createDataFrame(rows, "film_id bigint, score bigint, popularity double"), tmp_path, "films")
    got = {r.film_id: r for r in films.film_point_chart(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].x_pos, got[1].y_pos, got[1].radius) == (30, pytest.approx(30), pytest.approx(5 ** 0.5))
    assert (got[2].x_pos, got[2].above_mean, got[3].above_mean) == (pytest.approx(300), 0, 1)
    assert (got[2].label, got[3].label, got[1].label) == ("Y Min: 2.001", None, None)


def test_growth_lines(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        assert_same_bag(charts.growth_line_chart(spark, tables), duck(charts.GROWTH_LINE_CHART_SQL, tables))


def test_film_reports(spark, tmp_path):
    """Two members share three films; one credit is repeated, one name has two spellings, one score is missing."""
    scores = [(1, "A", 90), (2, "B", 60), (3, "C", 60), (4, "D", None), (5, "E", 10)]
    save(spark.createDataFrame(scores, "film_id bigint, title string, score bigint"), tmp_path, "films")
    credits = [(1, 7, "Ann"), (1, 7, "Ann"), (1, 8, "Bo"), (2, 7, "ANN "), (2, 8, "Bo"), (4, 7, "Ann"), (4, 8, None),
               (5, 9, "Cy"), (99, 9, "Cy")]
    save(spark.createDataFrame([(*c, 0) for c in credits], "film_id bigint, cast_id bigint, cast_name string, credit_order int"),
         tmp_path, "film_credits")
    tables = str(tmp_path)
    assert [r.film_id for r in films.top_films_by_score(spark, tables).collect()][:3] == [1, 2, 3]
    assert films.score_share_above(spark, tables).first()[0] == pytest.approx(60.0)
    strong = films.strong_collaborations(spark, tables).collect()
    assert [tuple(r) for r in strong] == [(7, 8, 4, pytest.approx(80.0))]
    assert {r.cast_id for r in films.collaborating_members(spark, tables).collect()} == {7, 8}
    assert {(r.cast_id, r.film_id) for r in films.frequent_member_credits(spark, tables).collect()} == \
        {(7, 1), (7, 2), (7, 4), (8, 1), (8, 2), (8, 4)}
    listed = films.collaboration_views(spark, tables).orderBy(F.desc("view_name"), "position").collect()
    assert [(r.column_name, r.data_type, r.row_count) for r in listed] == [
        ("cast_id_1", "bigint", 1), ("cast_id_2", "bigint", 1), ("movie_count", "bigint", 1),
        ("average_movie_score", "double", 1), ("cast_id", "bigint", 2)]
    assert [r.mean_value for r in listed] == [None, None, None, pytest.approx(80.0), None]
