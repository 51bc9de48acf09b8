import numpy as np

from tablelab.llm import cover_tree, neighbours
from pyspark.sql import functions as F

VECTORS = "vec_id bigint, embedding array<float>, label int, part int, rep int"
ODD = [(9001, None), (9002, [0.0] * 8), (9003, [1.0] * 7 + [None]), (9004, [float("nan")] * 8),
       (9005, [float("inf")] + [0.0] * 7), (9006, []), (9007, [1.0, 2.0])]


def made_up_vectors(n=900, seed=2):
    """Invented vectors: loose directions, tight clusters and exact copies."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 8))
    x[n // 3: n // 2] = x[0] + 0.05 * rng.normal(size=(n // 2 - n // 3, 8))
    x[n // 2: n // 2 + 60] = 3 * x[1]
    return x.astype(np.float32).astype(float)


def frame(spark, x):
    rows = [(i, v.tolist(), i % 3 if i % 50 else None, 1, 2) for i, v in enumerate(x)]
    return spark.createDataFrame(rows + [(i, v, 1, 1, 2) for i, v in ODD], VECTORS)


def test_neighbours_reach_the_recall(spark):
    x = made_up_vectors()
    got = {}
    for r in neighbours.nearest_neighbours(frame(spark, x), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q in range(0, len(x), 20):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        best = np.lexsort((np.arange(len(x)), d))[:10]
        found = sorted(got[q])
        assert [k for k, _, _ in found] == list(range(1, 11))
        assert np.allclose([s for _, _, s in found], [d[v] for _, v, _ in found], atol=1e-12)
        assert [(s, v) for _, v, s in found] == sorted((s, v) for _, v, s in found)
        hits += len(set(best) & {v for _, v, _ in found})
    assert set(got) == set(range(0, len(x), 20)) and hits >= 0.9 * 10 * len(got)


def test_repeated_ids_in_small_blocks(spark, monkeypatch):
    """Ids with several made-up vectors are found once, by the nearest, in parts of many blocks."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    x = made_up_vectors(600)
    ids = np.arange(600) % 450
    rows = spark.createDataFrame([(int(i), v.tolist(), 1, 1, 2) for i, v in zip(ids, x)], VECTORS)
    got = {}
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, parts=4, recall=1.0).collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(got) == set(range(0, 450, 20))
    for q, found in got.items():
        start = min(x[ids == q].tolist())
        nearest = sorted((min(np.sqrt(((x[ids == i] - start) ** 2).sum(axis=1))), i) for i in range(450) if i != q)[:10]
        assert len({v for _, v in found}) == 10
        assert np.allclose(sorted(found), nearest)


def test_few_or_no_candidates(spark):
    some = frame(spark, made_up_vectors(6))
    got = neighbours.nearest_neighbours(some, F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in got) == [1, 2, 3, 4, 5]
    assert neighbours.nearest_neighbours(some.limit(0), F.col("vec_id") == 0).count() == 0


def test_links_match_brute_force(spark):
    x = made_up_vectors()
    got = {r.vec_id: r for r in cover_tree.linked_vectors(frame(spark, x), 0.93, block_rows=70).collect()}
    assert len(got) == len(x) + len(ODD)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([i % 3 if i % 50 else -1 - i for i in range(len(x))])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    component = np.arange(len(x))
    for _ in range(len(x)):
        low = np.where(linked, component, len(x)).min(axis=1).clip(max=component)
        if (low == component).all():
            break
        component = low
    for i in range(len(x)):
        links = 0 if label[i] < 0 else linked[i].sum() - 1
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (links, component[i], component[i] == i)
    assert all(got[i].n_links == (0) and got[i].kept for i, _ in ODD)


def test_no_vectors(spark):
    assert cover_tree.linked_vectors(frame(spark, made_up_vectors(5)).limit(0)).count() == 0
