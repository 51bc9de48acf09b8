import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from tablelab.llm import resampling

DOCS = "doc_id bigint, text string, score int, rank int, weight int, row int, n_words int"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(docs, target, percent, seed, buckets):
    """The same scores and ranks in one loop over rows."""
    def found(text):
        return [crc32(w.encode()) % buckets for w in WORDS.findall(lower(text))]

    s, t = (Counter(b for text in texts for b in found(text)) for texts in ([d[1] for d in docs], target))
    ns, nt = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, text in docs:
        words = found(text)
        weight = sum(floor(1000 * log((t[b] + 1) * ns / ((s[b] + 1) * nt))) for b in words)
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(words), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = long[:len(long) * percent // 100]
    return Counter((*r, i) for i, r in enumerate(drawn, 1)) + Counter((*r, None) for r in Counter(rows) - Counter(drawn)
                                                                     for _ in range((Counter(rows) - Counter(drawn))[r]))


def rows_of(spark):
    texts = [f"Alpha beta{i % 7} GAMMA, été-{i} " * (3 + i % 9) for i in range(120)]
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(7, None), (8, ""), (9, "Öl \x00 ÉTÉ 😀 42"), (None, "one two " * 15)]
    rows += [(500, "the same row of several words " * 5)] * 40
    return rows, spark.createDataFrame([(*r, 1, 2, 3, 4, 5) for r in rows], DOCS).repartition(5)


@pytest.mark.parametrize("percent", [10, 35, 100, 0])
def test_same_as_one_loop(spark, percent):
    rows, docs = rows_of(spark)
    target = ["gamma beta3 words", None, "été of the 42"]
    got = resampling.resample(docs, spark.createDataFrame([(t, 1) for t in target], "text string, rank int"), percent, 11,
                              buckets=50)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == plain(rows, target, percent, 11, 50)


def test_runs_of_words():
    n, found = resampling.hashed_features("a B c", 2, 1000)
    assert n == 3 and found.tolist() == [crc32(w) % 1000 for w in (b"a", b"b", b"c", b"a b", b"b c")]


@pytest.mark.parametrize("rows", [1, 2, 5, 6])
def test_cutoff(spark, rows):
    values = [-2 ** 63, 2 ** 63 - 1, 5, 5, -1]
    frame = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert resampling.cutoff(frame, rows) == (sorted(values, reverse=True)[rows - 1] if rows <= 5 else None)


def test_no_rows(spark):
    _, docs = rows_of(spark)
    empty = docs.limit(0)
    assert resampling.resample(empty, docs, 10, 1).count() == 0
    assert resampling.resample(docs, empty, 10, 1).filter("rank is not null").count() == 14
