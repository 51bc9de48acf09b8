"""Documents resampled so that their words resemble a target collection.

Words fall into hashed buckets.  A bucket's gain says how much more of the target than of the
documents it holds, and a document's weight adds up the gains of its words (importance weights
of hashed n-grams; Xie et al., 2023).  Weights plus Gumbel noise turn the highest scores into a
weighted draw without replacement (Efraimidis and Spirakis, 2006; Kool et al., 2019).

Only counts leave the executors: one per bucket and table, then those of a threshold search
that narrows the score, and the id among equal scores, until exactly the wanted rows are above.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.operators.relational import with_global_index
from tablelab.session import stored

#: Thresholds counted at once in the search for a cutoff.
THRESHOLDS = 31
#: Bytes of a text after folding: lower-case letters, digits and all but ASCII stay, the rest is blank.
_FOLDED = bytes(b | 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else
                b if b >= 128 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else 32 for b in range(256))
_LAST_ID = (1 << 63) - 1


def hashed_features(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of 1 to ``longest`` of them."""
    words = (text or "").encode("utf-8", "replace").translate(_FOLDED).split()
    runs = [words] + [[b" ".join(run) for run in zip(*(words[i:] for i in range(n)))] for n in range(2, longest + 1)]
    hashes = [np.fromiter(map(crc32, run), np.uint32, len(run)) for run in runs]
    return len(words), np.concatenate(hashes) % buckets


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts per bucket; a task sends one row per bucket, whatever it reads."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = hashed_features(text, longest, buckets)[1]
                if len(found) > buckets:
                    total += np.bincount(found, minlength=buckets)
                else:
                    np.add.at(total, found, 1)
        held = total.nonzero()[0]
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    rows = docs.select("text").mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the source, in whole thousandths."""
    buckets = len(source)
    all_source, all_target = float(source.sum()) + buckets, float(target.sum()) + buckets
    return np.array([floor(1000 * log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise of a document in whole thousandths, from a hash of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))


def cutoff(values: DataFrame, rows: int) -> int | None:
    """The greatest integer that at least ``rows`` values of the only column reach; null if there are fewer.

    Every pass counts the values at or above some thresholds and keeps the interval between two
    of them, so that the search needs a few passes at any number of rows.
    """
    value = F.col(values.columns[0])
    n, low, high = values.agg(F.count(value), F.min(value), F.max(value)).first()
    if n < rows or not n:
        return None
    while low < high:
        marks = sorted({low + -(-(high - low) * i // THRESHOLDS) for i in range(1, THRESHOLDS + 1)})
        reached = values.agg(*[F.count_if(value >= F.lit(m)) for m in marks]).first()
        enough = sum(count >= rows for count in reached)
        low, high = marks[enough - 1] if enough else low, marks[enough] - 1 if enough < len(marks) else high
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored.  Of the rows with
    ``least_words`` words or more, ``percent`` in a hundred are drawn, rounded down: the highest scores,
    ties to the smaller doc_id.  They are ranked from 1; all other rows have a null rank.  Null and
    empty texts have no features and the weight 0.  A null doc_id comes after all others.  Repeated
    rows are scored and drawn one by one.  An empty table on either side holds 0 features.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, found = hashed_features(text, longest, buckets)
            rows.append((n_words, len(found), int(gains[found].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    scored = stored(docs.select("doc_id", weigh("text").alias("w"))
                    .select("doc_id", "w.*", (F.col("w.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
                            # Tells repeated rows apart, so that they needn't share a task when ranked.
                            F.monotonically_increasing_id().alias("row")), "resampling")
    eligible = scored.filter(F.col("n_words") >= least_words)
    result = ["doc_id", "n_features", "weight", "score"]
    wanted = eligible.count() * percent // 100
    if not wanted:
        return scored.select(*result, F.lit(None).cast("bigint").alias("rank"))
    least = cutoff(eligible.select("score"), wanted)
    above = eligible.filter(F.col("score") > least).count()
    # The complement turns the order of ids round without leaving their range.
    turned = F.bitwise_not(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID)))
    least_turned = cutoff(eligible.filter(F.col("score") == least).select(turned.alias("turned")), wanted - above)
    drawn = ((F.col("n_words") >= least_words)
             & ((F.col("score") > least) | ((F.col("score") == least) & (turned >= F.lit(least_turned)))))
    ranked = with_global_index(scored.filter(drawn), [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")],
                               "rank")
    # Rows that share the last score and id may be more than are wanted.
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    return (ranked.select(*result, rank.alias("rank"))
            .unionByName(scored.filter(~drawn).select(*result, F.lit(None).cast("bigint").alias("rank"))))
