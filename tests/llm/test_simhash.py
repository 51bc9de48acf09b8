import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablelab.llm import simhash

DOCS = "doc_id bigint, text string, code string, row int, best int"


def plain_fingerprint(text):
    """The definition, bit by bit."""
    words = []
    for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split():
        words.append(w.decode())
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    """Smallest id reachable from each row over fingerprints that differ in three bits or fewer."""
    codes = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= 3:
                group = [group[i] if g == group[j] else g for g in group]
    return {(d, f"{c:016x}", min(rows[k][0] for k in range(len(rows)) if group[k] == g))
            for (d, _), c, g in zip(rows, codes, group)}


def made_up_rows():
    """Invented documents: near copies, exact copies, blanks, short and very long texts."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(600)]
    rows = [(100 - i, " ".join(base[:i] + ["NEW"] + base[i + 1:])) for i in range(40)]
    return rows + [(7, None), (3, ""), (9, " \t\n"), (8, "Ünïcode É"), (2, "one"), (1, "ONE"), (1, "ONE"),
                   (200, "one two"), (201, " ".join(base * 300)), (202, "a\x1cb c\x85d")]


def test_groups_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 1, 2) for d, t in rows], DOCS)
    got = [tuple(r) for r in simhash.near_duplicate_groups(docs).collect()]
    assert set(got) == plain_components(rows)
    assert len(got) == len(rows)


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 1, 2) for d, t in rows], DOCS)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in plain_components(rows)})


@pytest.mark.parametrize("block_rows", [2, 5])
def test_long_posting_lists_lose_no_link(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 12)
    codes = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 5))) for c in centres for _ in range(30)}
    distinct = spark.createDataFrame([(c,) for c in codes], "code bigint")
    want = simhash._grouped(distinct, 3).collect()
    parts = simhash.connected_components(simhash.fingerprint_links(distinct, 3, block_rows, pair_rows=2))
    got = distinct.join(parts, F.col("code") == F.col("vertex"), "left").select("code", F.coalesce("component", "code"))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want}


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
