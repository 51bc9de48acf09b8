"""Term and proximity search over a text column, without an external index.

``build_postings`` materialises the positional term table for reuse; the one-off counts
and proximity tests below work per row on the token array, so they need no shuffle at
all, and a cheap case-insensitive substring test discards most rows before tokenising.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.text import tokens
from tablelab.operators.relational import top_k


def build_postings(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token occurrence: (id, term, pos) with pos counted from 0."""
    return docs.filter(F.col(text_col).isNotNull()).select(
        F.col(id_col), F.posexplode(tokens(F.col(text_col))).alias("pos", "term")
    ).select(id_col, "term", F.col("pos").cast("int").alias("pos"))


def _may_contain(text: Column, term: str) -> Column:
    # Superset test: a token equal to ``term`` after ASCII folding is also a substring of
    # the lower-cased text.
    return F.lower(text).contains(term.lower())


def has_term(text: Column, term: str) -> Column:
    """True when the text has ``term`` as a whole token (ASCII case folded)."""
    return _may_contain(text, term) & F.array_contains(tokens(text), term.lower())


def count_matching(docs: DataFrame, id_col: str, text_col: str, term: str) -> DataFrame:
    """Number of distinct documents whose text contains ``term`` as a whole token."""
    hits = docs.filter(F.col(text_col).isNotNull() & has_term(F.col(text_col), term))
    return hits.agg(F.count_distinct(id_col).alias("n_films"))


def _positions(toks: Column, term: str) -> Column:
    marked = F.transform(toks, lambda t, i: F.when(t == F.lit(term), i))
    return F.filter(marked, lambda p: p.isNotNull())


def near(text: Column, a: str, b: str, gap: int) -> Column:
    """True when some occurrence of ``a`` and of ``b`` are 1..gap+1 token positions apart,
    in either order (at most ``gap`` tokens between them)."""
    toks = tokens(text)
    pa, pb = _positions(toks, a.lower()), _positions(toks, b.lower())
    close = F.exists(pa, lambda p: F.exists(pb, lambda q: (F.abs(p - q) >= 1) & (F.abs(p - q) <= gap + 1)))
    return _may_contain(text, a) & _may_contain(text, b) & close


def search_near(docs: DataFrame, id_col: str, text_col: str, a: str, b: str, gap: int = 5) -> DataFrame:
    """Distinct ids of documents where ``a`` and ``b`` occur within ``gap`` tokens."""
    return docs.filter(F.col(text_col).isNotNull() & near(F.col(text_col), a, b, gap)) \
        .select(id_col).distinct()


def search_ranked(docs: DataFrame, id_col: str, title_col: str, text_col: str, terms: Sequence[str], k: int,
                  saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """The ``k`` documents most relevant to ``terms`` by BM25 (Robertson and Zaragoza, 2009).

    A document needs at least one of the terms; null texts take no part.  Term counts come from
    each row's own tokens, so only one row of corpus statistics and k rows per task are exchanged.
    Scores are compared to nine decimals, ties go to the lower id.  Columns: rank, id, title, score.
    """
    toks = F.col("_tokens")
    found = [f"_f{i}" for i in range(len(terms))]
    counted = (docs.filter(F.col(text_col).isNotNull()).select(id_col, title_col, tokens(F.col(text_col)).alias("_tokens"))
               .select(id_col, title_col, F.size(toks).alias("_length"),
                       *[F.size(_positions(toks, term.lower())).alias(f) for f, term in zip(found, terms)]))
    corpus = counted.agg(F.count(F.lit(1)).alias("_n"), F.avg("_length").alias("_mean"),
                         *[F.count_if(F.col(f) > 0).alias(f"_d{f}") for f in found])
    norm = 1 - length_share + length_share * F.try_divide(F.col("_length"), F.col("_mean"))

    def part(f: str) -> Column:
        d = F.col(f"_d{f}")
        return (F.log(1 + (F.col("_n") - d + 0.5) / (d + 0.5)) * (saturation + 1) * F.col(f)
                / (F.col(f) + saturation * norm))

    hits = counted.filter(F.greatest(*found, F.lit(0)) > 0).crossJoin(F.broadcast(corpus))
    scored = hits.select(id_col, title_col, sum((part(f) for f in found), F.lit(0.0)).alias("score"))
    best = top_k(scored, [F.round("score", 9).desc(), F.col(id_col).asc()], k)
    return best.select(F.col("rank").cast("int").alias("rank"), id_col, title_col, "score")
