"""Toxic documents by multiple-instance learning over their sentences.

Only whole documents carry labels.  Each sentence gets a probability from a logistic model
over its words, and a document's score is their noisy-or: the chance that at least one
sentence is toxic.  Fitting that score to the document labels teaches the sentence model
which words matter, so the same model also tells where the offending sentences are.

The chance that a text without any telling word is toxic counts once per document.  Sentences
add only what their words raise it by, so a clean text stays clean at any length.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.labelled import labelled_sample

_SENTENCE = re.compile(r"[^.!?\n]+")
_MARKS = "".join(map(chr, range(33, 65))) + "[\\]^_`{|}~"
#: Features of a word: the whole word, and the first 4, 5 and 6 letters of a longer one, for unseen forms.
LENGTHS = (None, 4, 5, 6)


def sentences(text: str | None) -> Iterator[tuple[int, int, set[str]]]:
    """(start, end, distinct lower-case tokens without marks around them) of each sentence that isn't blank."""
    for m in _SENTENCE.finditer(text or ""):
        if tokens := {t.strip(_MARKS) for t in m[0].lower().split()}:
            yield m.start(), m.end(), tokens


@dataclass
class SentenceModel:
    """Log-odds of a toxic sentence: ``bias`` plus the weights of its tokens' features, none below zero.

    ``weights`` holds one table per entry of ``LENGTHS``, each with the features that matter.
    """

    weights: list[dict[str, float]]
    bias: float

    def scorer(self) -> Callable[[str | None], tuple[float, list[tuple[int, int, float]]]]:
        """A function from text to (document score, [(start, end, log-odds) per sentence])."""
        whole, four, five, six = (w.get for w in self.weights)
        bias, clean = self.bias, _softplus(self.bias)

        def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
            spans = []
            log_clean = -clean
            for start, end, tokens in sentences(text):
                z = bias
                for t in tokens:
                    z += whole(t, 0.0) + four(t[:4], 0.0) + five(t[:5], 0.0) + six(t[:6], 0.0)
                if z > bias:
                    log_clean -= _softplus(z) - clean
                spans.append((start, end, z))
            return -math.expm1(log_clean) if spans else 0.0, spans

        return score


def _softplus(z: float) -> float:
    return math.log1p(math.exp(z)) if z < 30 else z


def fit_sentences(texts: list[str], toxic: np.ndarray, steps: int = 300, rate: float = 0.1,
                  sparsity: float = 1e-4, least_docs: int = 5, lift: float = 2.0) -> SentenceModel:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    A feature gets a weight if it occurs in at least ``least_docs`` documents and in ``lift`` times
    as large a share of the toxic ones as of the clean ones, which holds at any share of toxic
    labels; each step draws weights towards zero by ``sparsity``.  So neither rare nor everyday
    words are learnt by heart.  With one label alone there is nothing to tell apart, and every text
    gets that label.
    """
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return SentenceModel([{} for _ in LENGTHS], 30.0 if len(toxic) and toxic.min() else -30.0)
    seen: Counter[tuple[int, str]] = Counter()
    bad: Counter[tuple[int, str]] = Counter()
    for text, label in zip(texts, toxic):
        tokens = set().union(*(t for _, _, t in sentences(text)))
        found = {(i, t[:n]) for t in tokens for i, n in enumerate(LENGTHS) if len(t) > (n or 0)}
        seen.update(found)
        if label:
            bad.update(found)
    odds = lift * toxic.sum() / (len(toxic) - toxic.sum())
    telling = sorted(f for f, n in bad.items() if seen[f] >= least_docs and n >= odds * (seen[f] - n))
    feature = {f: i for i, f in enumerate(telling)}
    column, row, bag = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for _, _, tokens in sentences(text):
            found = [feature[f] for t in sorted(tokens) for i, n in enumerate(LENGTHS)
                     if (f := (i, t[:n])) in feature and len(t) > (n or 0)]
            column.extend(found)
            row.extend([len(bag)] * len(found))
            bag.append(d)
    column, row, bag = (np.frombuffer(x, dtype=np.int32) for x in (column, row, bag))
    weights, bias = np.zeros(len(feature)), -4.0
    m, v, mb, vb = np.zeros(len(feature)), np.zeros(len(feature)), 0.0, 0.0
    for t in range(1, steps + 1):
        z = bias + np.bincount(row, weights[column], len(bag))
        base = np.logaddexp(0, bias)
        clean = np.exp(-base - np.bincount(bag, np.logaddexp(0, z) - base, len(texts)))
        # The loss changes with z by p in a clean document and by -p (1 - P) / P in a toxic one.
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) / len(texts)
        p, rest = 1 / (1 + np.exp(-z)), 1 / (1 + math.exp(-bias))
        dz = pull[bag] * p
        g, gb = np.bincount(column, dz[row], len(feature)), pull.sum() * rest + (pull[bag] * (p - rest)).sum()
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        mb, vb = 0.9 * mb + 0.1 * gb, 0.99 * vb + 0.01 * gb * gb
        step = rate * math.sqrt(1 - 0.99 ** t) / (1 - 0.9 ** t)
        scale = step / (np.sqrt(v) + 1e-8)
        weights = np.maximum(weights - scale * (m + sparsity), 0)
        bias -= step * mb / (math.sqrt(vb) + 1e-8)
    tables: list[dict[str, float]] = [{} for _ in LENGTHS]
    for (i, name), k in feature.items():
        if weights[k]:
            tables[i][name] = float(weights[k])
    return SentenceModel(tables, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_chars: int = 50_000) -> SentenceModel:
    """Fit on at most ``max_rows`` documents of up to ``max_chars`` characters that ``labels.toxic`` covers."""
    sample = labelled_sample(docs, labels, ["toxic"], max_rows, max_chars)
    return fit_sentences(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=int))


def toxicity(text: Column, model: SentenceModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``offending``: start, end and score of sentences likelier toxic than not.

    Whole texts are read.  Null and blank texts have no sentence and score 0; positions count
    characters.
    """
    @F.pandas_udf("score double, offending array<struct<start: int, end: int, score: double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        score = model.scorer()
        rows = []
        for text in texts:
            total, spans = score(text)
            rows.append((total, [{"start": a, "end": b, "score": 1 / (1 + math.exp(-z))} for a, b, z in spans if z > 0]))
        return pd.DataFrame(rows, columns=["score", "offending"])

    return scored(text)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` (1 from a score of one half) and ``offending`` of every row.

    Repeated rows and null ids stay; other columns are ignored.
    """
    return (docs.select("doc_id", toxicity(F.col("text"), model).alias("t"))
            .select("doc_id", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.offending"))


def drop_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    return docs.filter(toxicity(F.col("text"), model)["score"] < threshold)
