import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tablelab.operators.relational import with_running_totals


def _h(labels):
    n = len(labels)
    return -sum(c / n * math.log2(c / n) for c in Counter(labels).values()) if n else 0.0


def _brute_best(rows):
    feats = ["n0", "n1", "n2", "c0", "c1"]
    best = None
    ys = [r["label"] for r in rows]
    for fi, f in enumerate(feats):
        for v in set(r[f] for r in rows):
            left = [r["label"] for r in rows if (r[f] <= v if fi < 3 else r[f] == v)]
            right = [r["label"] for r in rows if not (r[f] <= v if fi < 3 else r[f] == v)]
            if not left or not right:
                continue
            g = _h(ys) - len(left) / len(ys) * _h(left) - len(right) / len(ys) * _h(right)
            key = (round(g, 12), fi, v)
            if best is None or key > best[0]:
                best = (key, f, v, g)
    return best


def test_running_totals_over_ranges(spark):
    """One key holds most rows, which several ranges share."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(2000).select(F.when(F.col("id") < 1900, 0).otherwise(F.col("id") % 3).alias("k"), "id")
        got = with_running_totals(rows, ["k"], ["id"], ["id"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    key = lambda i: 0 if i < 1900 else i % 3
    sums = Counter()
    upto = {}
    for i in range(2000):
        sums[key(i)] += i
        upto[i] = sums[key(i)]
    assert {r.id: (r.id_upto, r.id_all) for r in got} == {i: (upto[i], sums[key(i)]) for i in range(2000)}
