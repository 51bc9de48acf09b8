import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelab.llm import bpe, lengths, queries


@pytest.fixture(scope="module")
def codec():
    return bpe.ByteBpe(bpe.read_ranks())


@given(st.text(alphabet=st.sampled_from(list("ab1'!sté中 \t\n\x1c\x85　😀")) | st.characters(codec="utf-8"), max_size=60),
       st.integers(1, 9))
@settings(max_examples=400, deadline=None)
def test_joined_halves_equal_one_pass(text, leaf):
    codec = bpe.codec_of(bpe.read_ranks())
    ids = codec.encode(text, leaf)
    assert ids.tolist() == codec._plain.encode_ordinary(text)
    assert codec.decode(ids, leaf) == text.encode()


@pytest.mark.parametrize("text", ["x" * 50_000, " " * 50_000, "中文" * 20_000, "it's 2 late!\n" * 5_000])
def test_long_texts(codec, text):
    assert codec.encode(text).tolist() == codec._plain.encode_ordinary(text)


DOCS = "doc_id bigint, text string, ids string, n_tokens int"


def test_digests(spark, codec):
    texts = [None, "", "one two", "one two", "É\n" * 9000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in queries.digests(docs).collect()}
    for i, text in enumerate(texts):
        ids = np.frombuffer(rows[i].ids, dtype="<u4").tolist()
        assert ids == codec._plain.encode_ordinary(text or "") and rows[i].n_tokens == len(ids)
    assert queries.digests(docs.limit(0)).count() == 0


def test_length_profile(spark):
    sizes = [0, 3, 3, 7, 7, 7, 20]
    profile = lengths.length_profile(spark.createDataFrame([(n,) for n in [*sizes, None]], "n_tokens bigint")).cache()
    for r in profile.collect():
        within = [n for n in sizes if n <= r.length]
        assert (r.n_docs, r.docs_within, r.docs_over) == (sizes.count(r.length), len(within), len(sizes) - len(within))
        assert (r.tokens_within, r.tokens_over) == (sum(within), sum(sizes) - sum(within))
        assert r.tokens_cut_at == sum(min(n, r.length) for n in sizes)
    limits = spark.createDataFrame([(n,) for n in (0, 1, 3, 5, 19, 99)], "limit int")
    for r in lengths.tokens_at_limits(profile, limits).collect():
        assert r.tokens == sum(min(n, r.limit) for n in sizes) and r.docs_over == sum(n > r.limit for n in sizes)
    assert lengths.length_profile(spark.createDataFrame([], "n_tokens bigint")).count() == 0


def test_token_count_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id bigint, text string")
    got = docs.select("doc_id", lengths.token_count(F.col("text"), bpe.read_ranks())).collect()
    assert [tuple(r) for r in sorted(got)] == [(1, 0), (2, 0), (3, 2)]
