from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablelab.llm import mixing, sharding

DOCS = "doc_id bigint, text string, source string, size int, target int, row int, kept int"


def docs_of(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], DOCS)


def test_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    shares = Counter(table)
    assert max(shares.values()) - min(shares.values()) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.1 * 1009
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"], 7)


def test_equal_keys_share_a_shard(spark):
    docs = docs_of(spark, [(i // 2, "x", "s") for i in range(200)] + [(None, None, None)] * 2)
    rows = sharding.assign_shards(docs, ["a", "b", "c"], slots=101).collect()
    assert len(rows) == 202 and len({(r.doc_id, r.shard) for r in rows}) == 101
    assert {r.shard for r in rows} == {"a", "b", "c"}
    assert sharding.assign_shards(docs.limit(0), ["a"], slots=101).count() == 0


def plain_targets(sizes, weights, most):
    """Water filling by repetition: full sources drop out until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = {s for s in names if not sizes[s]}
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / share for s in names}
        over = {s for s in names if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def made_up_rows():
    """Invented sources of very different sizes, one without words, one null, with repeated rows."""
    rows = [(i, "w " * (i % 37), "big") for i in range(900)] + [(i, "a\tb\nc", "é") for i in range(1000, 1010)]
    rows += [(i, "only two", None) for i in range(2000, 2040)] + [(3000, None, "void"), (3001, " ", "void")]
    return rows + [(4000, "word " * 50_000, "long"), (5000, "same row", "tiny"), (5000, "same row", "tiny")]


def test_mix_meets_every_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    rows = made_up_rows()
    docs = docs_of(spark, rows)
    got = mixing.mix(docs, mixing.word_count(F.col("text")), keep=["doc_id", "source"]).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = plain_targets(sizes, (1, 2, 3), 3)
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    again = mixing.mix(docs.repartition(5), mixing.word_count(F.col("text")), keep=["doc_id", "source"]).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_mixed_documents_keep_their_columns(spark):
    docs = docs_of(spark, made_up_rows())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert max(Counter(r.doc_id for r in mixed.filter("doc_id != 5000").collect()).values()) <= 3
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_mix_is_the_same_in_any_partitions(spark):
    docs = docs_of(spark, [(i, f"word{i} " * (i % 13 + 1), "abc"[i % 3]) for i in range(300)])
    copies = [Counter(r.doc_id for r in mixing.mixed_documents(docs.repartition(n)).collect()) for n in (1, 7)]
    assert copies[0] == copies[1] and len(set(copies[0].values())) > 1
