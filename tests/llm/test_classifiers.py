"""The classifiers on small invented corpora and on the labelled documents, always on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.llm import quality, queries, toxicity
from tablelab.llm.labelled import labelled_sample

DOCS = "doc_id bigint, text string, score double, quality int, toxic string"


def made_up_corpus(n=300, seed=0, toxic_share=0.3):
    """Invented sentences; 'vile' words make a document toxic, marks after words make it poor."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for i in range(n):
        bad, poor = rng.random() < toxic_share, rng.random() < 0.3
        text = [" ".join(f"word{w}" for w in rng.integers(0, 60, 8)) for _ in range(rng.integers(1, 9))]
        if bad:
            text[rng.integers(len(text))] += f" vile{rng.integers(9)}stuff"
        text = ". ".join(text)
        rows.append((i, text.replace(" ", "### ") if poor else text, 0.5, 1, "x"))
        labels.append((i, int(not poor), int(bad)))
    return rows, labels


@pytest.fixture(scope="module")
def corpus(spark):
    rows, labels = made_up_corpus()
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


ODD = [(1000, None), (1001, ""), (1002, "..!?\n"), (1003, "fine " * 200_000), (None, "word1 word2"), (1004, "a"), (1004, "a")]


def test_toxic_sentences_are_found(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs.filter("doc_id < 200"), labels)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs.filter("doc_id >= 200"), model).collect()}
    truth = {r.doc_id: r.toxic for r in labels.filter("doc_id >= 200").collect()}
    assert np.mean([rows[i].predicted == truth[i] for i in truth]) >= 0.95
    texts = {r.doc_id: r.text for r in docs.collect()}
    spans = [texts[i][s.start:s.end] for i, r in rows.items() if truth[i] and r.predicted for s in r.offending]
    assert spans and all("vile" in s for s in spans)


def test_long_clean_texts_are_not_toxic():
    """Length alone is no evidence; one telling sentence still is, wherever it stands."""
    rows, labels = made_up_corpus()
    score = toxicity.fit_sentences([r[1] for r in rows], np.array([r[2] for r in labels])).scorer()
    clean = "word1 word2 word3. " * 50_000
    assert score(clean)[0] < 0.5 <= score(clean + "word1 vile1stuff")[0]


def test_mostly_toxic_labels_still_tell_documents_apart():
    rows, labels = made_up_corpus(n=600, toxic_share=0.7)
    texts, toxic = [r[1] for r in rows], np.array([r[2] for r in labels])
    score = toxicity.fit_sentences(texts[:400], toxic[:400]).scorer()
    assert np.mean([(score(t)[0] >= 0.5) == bad for t, bad in zip(texts[400:], toxic[400:])]) >= 0.95


def test_grades_are_ordered(spark, corpus):
    docs, labels = corpus
    grades = quality.graded(labels)
    model = quality.fit_quality(docs.filter("doc_id < 200"), grades)
    assert list(model.grades) == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    rows = {r.doc_id: r for r in quality.score_quality(docs.filter("doc_id >= 200"), model).collect()}
    truth = {r.doc_id: r.grade for r in grades.filter("doc_id >= 200").collect()}
    assert np.mean([rows[i].keep == (truth[i] > 0) for i in truth]) >= 0.95
    means = [np.mean([rows[i].expected_grade for i in truth if truth[i] == g]) for g in (0, 1, 2)]
    assert means == sorted(means)


def test_whole_tokens_count():
    """Made-up tokens that differ only after 70 characters, and shapes that differ only after 30 runs."""
    ends = ["x" * 70 + e for e in ("good", "poor")]
    forms = ["a-" * 30 + e for e in ("b", "7")]
    for good, poor in (ends, forms):
        texts = [f"word{i % 7} {poor if i % 3 else good}" for i in range(90)]
        tails = quality.fit_grades(texts, np.array([int(i % 3 == 0) for i in range(90)])).scorer()
        assert tails(f"word1 {good}")[0] > 0.5 > tails(f"word1 {poor}")[0]


def test_sample_is_the_same_in_any_partitions(spark, corpus):
    docs, labels = corpus
    twice = labels.unionByName(labels.withColumn("toxic", 1 - F.col("toxic")))
    samples = [labelled_sample(docs.repartition(n), twice.repartition(n), ["quality", "toxic"], 50, 10_000) for n in (1, 7)]
    assert samples[0].equals(samples[1]) and 30 <= len(samples[0]) <= 50 and set(samples[0]["toxic"]) == {1}


def test_odd_texts_get_scores(spark, corpus):
    docs, labels = corpus
    odd = spark.createDataFrame([(i, t, 0.1, 1, "x") for i, t in ODD], DOCS)
    toxic = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(odd, toxic).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in scored if r.doc_id in (1000, 1001)} == {0.0}
    graded = quality.score_quality(odd, quality.fit_quality(docs, quality.graded(labels))).collect()
    assert len(graded) == len(ODD) and all(0 <= r.acceptable <= 1 for r in graded)
    assert toxicity.drop_toxic(odd, toxic).columns == odd.columns


def test_without_labels_or_rows(spark, corpus):
    docs, labels = corpus
    none = labels.limit(0)
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, none)).count() == docs.count()
    assert quality.drop_poor(docs, quality.fit_quality(docs, quality.graded(none))).count() == docs.count()
    empty = docs.limit(0)
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0
    assert quality.score_quality(empty, quality.fit_quality(empty, quality.graded(labels))).count() == 0


def test_accuracy_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = queries.document_toxicity(spark, tables).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0] >= 0.97
