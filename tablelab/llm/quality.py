"""Document quality by ordinal regression on graded ratings.

The model is a cumulative-link one: a text has one worth, the weighted mean of its hashed
token features, and ordered thresholds cut the worth into grades, so that
P(grade >= k) = logistic(worth - threshold k).  All grades share the same weights, and each
rating informs every threshold.  The expected grade ranks documents; a tail probability
selects them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.labelled import REMEMBERED, SLOTS, labelled_sample, slot

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
#: Each task keeps the worth of this many tokens at most; the table is emptied when full.
_KNOWN_TOKENS = 1 << 17


def shape(token: str) -> str:
    """A token's form: runs of letters as A, Aa or a, of digits as 0, other characters as they are."""
    if token.isalpha():
        return "a" if token.islower() else "A" if token.isupper() and len(token) > 1 else "Aa"
    runs = _LETTERS.sub(lambda m: "a" if m[0].islower() else "A" if m[0].isupper() and len(m[0]) > 1 else "Aa", token)
    return _DIGITS.sub("0", runs)


#: Place of the weight of a token that repeats the one before it.
_AGAIN = slot("again")


def token_slots(token: str) -> tuple[int, int]:
    """Places of a token's two weights: of its lower-case form and of its shape."""
    return slot(token.lower()), slot("shape " + shape(token))


@dataclass
class GradeModel:
    """Weights by feature, and thresholds in rising order: one fewer than there are ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: list[int]

    def scorer(self) -> Callable[[str | None], np.ndarray]:
        """A function from text to P(grade >= g) for every grade above the lowest."""
        known: dict[str, float] = {}
        weights = self.weights.tolist()
        again = weights[_AGAIN]

        def tails(text: str | None) -> np.ndarray:
            total, before, tokens = 0.0, None, (text or "").split()
            for t in tokens:
                if t == before:
                    total += again
                before = t
                v = known.get(t)
                if v is None:
                    word, form = token_slots(t)
                    v = weights[word] + weights[form]
                    if len(t) <= REMEMBERED:
                        if len(known) >= _KNOWN_TOKENS:
                            known.clear()
                        known[t] = v
                total += v
            return 1 / (1 + np.exp(np.clip(self.thresholds - total / max(1, len(tokens)), -50, 50)))

        return tails


def fit_grades(texts: list[str], grade: np.ndarray, steps: int = 150, rate: float = 0.3,
               decay: float = 1e-3, least_docs: int = 5) -> GradeModel:
    """Fit shared weights and ordered thresholds to graded texts by gradient descent.

    The lowest threshold is free and the gaps between thresholds are exponentials, which keeps
    them in order.  Features of fewer than ``least_docs`` texts get no weight.  With a single
    grade there is no threshold, and every text has that grade; without graded texts every
    text is acceptable and its grade is not a number.
    """
    grades = sorted({int(g) for g in grade})
    if len(grades) < 2:
        return GradeModel(np.zeros(SLOTS, dtype=np.float32), np.zeros(0), grades)
    column, row, value = [], [], []
    for d, text in enumerate(texts):
        tokens = text.split()
        slots = [i for t in tokens for i in token_slots(t)] + [_AGAIN for a, b in pairwise(tokens) if a == b]
        found, counts = np.unique(np.array(slots, dtype=np.int64), return_counts=True)
        column.append(found)
        row.append(np.full(len(found), d))
        value.append(counts / max(1, len(tokens)))
    column, row, value = np.concatenate(column), np.concatenate(row), np.concatenate(value)
    usual = np.bincount(column, minlength=SLOTS)[column] >= least_docs
    column, row, value = column[usual], row[usual], value[usual]
    above = (grade[:, None] >= np.array(grades[1:])).astype(float)
    weights, cuts = np.zeros(SLOTS), np.zeros(len(grades) - 1)
    params, m, v = [weights, cuts], [0.0, 0.0], [0.0, 0.0]
    for t in range(1, steps + 1):
        worth = np.bincount(row, weights[column] * value, len(texts))
        # P(grade = k) is a difference of neighbouring tails; its log-likelihood's slope in each tail follows.
        thresholds = np.concatenate((cuts[:1], cuts[0] + np.cumsum(np.exp(cuts[1:]))))
        tail = 1 / (1 + np.exp(thresholds - worth[:, None]))
        full = np.hstack((np.ones((len(texts), 1)), tail, np.zeros((len(texts), 1))))
        k = above.sum(axis=1).astype(int)
        at = np.arange(len(texts))
        likely = np.maximum(full[at, k] - full[at, k + 1], 1e-9)
        slope = np.zeros_like(full)
        slope[at, k] += 1 / likely
        slope[at, k + 1] -= 1 / likely
        pull = slope[:, 1:-1] * tail * (1 - tail) / len(texts)
        by_cut = pull.sum(axis=0)
        rest = np.cumsum(by_cut[::-1])[::-1]
        grads = [decay * weights / len(texts) - np.bincount(column, pull.sum(axis=1)[row] * value, SLOTS),
                 np.concatenate((rest[:1], rest[1:] * np.exp(cuts[1:])))]
        for i, g in enumerate(grads):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.99 * v[i] + 0.01 * g * g
            params[i] -= rate * math.sqrt(1 - 0.99 ** t) / (1 - 0.9 ** t) * m[i] / (np.sqrt(v[i]) + 1e-8)
    thresholds = np.concatenate((cuts[:1], cuts[0] + np.cumsum(np.exp(cuts[1:]))))
    return GradeModel(weights.astype(np.float32), thresholds, grades)


def graded(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``grade``: 0 for poor text, 1 for good text with abuse in it, 2 for good text without.

    A label with either judgement missing gets no grade.
    """
    return labels.select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))


def fit_quality(docs: DataFrame, grades: DataFrame, max_rows: int = 6000, max_chars: int = 50_000) -> GradeModel:
    """Fit on at most ``max_rows`` documents of up to ``max_chars`` characters that have a ``grade``."""
    sample = labelled_sample(docs, grades, ["grade"], max_rows, max_chars)
    return fit_grades(sample["text"].tolist(), sample["grade"].to_numpy(dtype=int))


def quality(text: Column, model: GradeModel, least_grade: int = 1) -> Column:
    """Struct of ``expected_grade`` and ``acceptable``, the probability of ``least_grade`` or better.

    Whole texts are read; null and blank texts have a worth of zero and so the scores of a
    text without evidence.
    """
    @F.pandas_udf("expected_grade double, acceptable double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        score = model.scorer()
        gaps = np.diff(model.grades)
        lowest = model.grades[0] if model.grades else math.nan
        at = int(np.searchsorted(model.grades, least_grade))
        rows = []
        for text in texts:
            tails = np.concatenate(([1.0], score(text), [0.0]))
            rows.append((lowest + float(tails[1:len(gaps) + 1] @ gaps), float(tails[at])))
        return pd.DataFrame(rows, columns=["expected_grade", "acceptable"])

    return scored(text)


def score_quality(docs: DataFrame, model: GradeModel, least_grade: int = 1) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``acceptable`` and ``keep`` (acceptable from one half) of every row.

    Repeated rows and null ids stay; other columns are ignored.
    """
    return (docs.select("doc_id", quality(F.col("text"), model, least_grade).alias("q"))
            .select("doc_id", "q.expected_grade", "q.acceptable", (F.col("q.acceptable") >= 0.5).alias("keep")))


def drop_poor(docs: DataFrame, model: GradeModel, least_grade: int = 1, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are acceptable with ``threshold`` probability."""
    return docs.filter(quality(F.col("text"), model, least_grade)["acceptable"] >= threshold)
