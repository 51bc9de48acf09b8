import os

import numpy as np
import pytest
from tablelab.plans import models
from tests.oracle import assert_same_bag, duck


@pytest.mark.parametrize("name", ["split_train_test", "standardize", "regression_metrics"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert_same_bag(getattr(models, name)(spark, tables), duck(getattr(models, name.upper() + "_SQL"), tables),
                    rel=1e-7, abs_tol=1e-9)


def _eeg(spark, tables):
    return spark.read.parquet(os.path.join(tables, "eeg_readings.parquet")).toPandas()


def test_split_share(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = models.split_train_test(spark, tables).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in rows}
    share = counts["test"] / sum(counts.values())
    assert abs(share - 0.3) <= 0.01


def test_forest_and_importances(spark, sf001):
    rows = {r.split: r for r in models.forest_classifier(spark, sf001).collect()}
    split = models.split_train_test(spark, sf001).toPandas()
    eeg = _eeg(spark, sf001).merge(split, on="sample_id")
    test = eeg[eeg.split == "test"]
    majority = test.y.value_counts().max() / len(test)
    assert 0 <= rows["train"].accuracy <= 1
    assert rows["test"].accuracy > majority
    imp = models.rank_features(spark, sf001).toPandas()
    assert len(imp) == 14 and imp.importance.sum() == pytest.approx(1.0)
    assert sorted(imp["rank"]) == list(range(1, 15))


def test_svms(spark, sf001):
    lin = {r.split: r.accuracy for r in models.linear_svm(spark, sf001).collect()}
    rbf = {r.split: r.accuracy for r in models.rbf_svm(spark, sf001).collect()}
    assert all(0 <= v <= 1 for v in list(lin.values()) + list(rbf.values()))
    assert rbf["test"] >= lin["test"] - 0.02


def test_principal_components_match_svd(spark, sf001):
    eeg = _eeg(spark, sf001)
    x = eeg[[f"x{i}" for i in range(14)]].to_numpy()
    s = np.linalg.svd(x - x.mean(axis=0), compute_uv=False)
    got = models.principal_components(spark, sf001).orderBy("component").toPandas()
    assert np.allclose(got.singular_value, s[:10], rtol=1e-6)
    assert np.allclose(got.variance_ratio, (s ** 2 / (s ** 2).sum())[:10], rtol=1e-6)


def test_county_cv_laws(spark, sf001):
    rows = models.county_income_regression_cv(spark, sf001).collect()
    assert sorted(r.fold for r in rows) == [0, 1, 2, 3]
    for r in rows:
        assert r.r2 == pytest.approx(1 - r.rse) and r.rmse >= r.mae


def test_grid_searches(spark, sf0001):
    f = models.forest_grid_search(spark, sf0001).collect()
    assert len(f) == 16 and sum(r.best for r in f) == 1
    best = [r for r in f if r.best][0]
    assert best.mean_validation_score == max(r.mean_validation_score for r in f)
    s = models.svm_grid_search(spark, sf0001).collect()
    assert len(s) == 8 and sum(r.best for r in s) == 1
    assert all(0 <= r.mean_validation_score <= 1 and r.mean_fit_seconds > 0 for r in s)


def test_classifier_report(spark, sf0001, monkeypatch):
    """Plain and tuned classifiers on both splits; the searches go over few settings here."""
    for name, value in {"FOLDS": 2, "GRID_TREES": (3, 6), "GRID_DEPTHS": (4,), "SVM_GRID": models.SVM_GRID[:2]}.items():
        monkeypatch.setattr(models, name, value)
    rows = models.eeg_classifier_report(spark, sf0001).collect()
    assert {(r.model, r.split) for r in rows} == {(m, s) for m in ("linear", "forest", "svm", "tuned_forest", "tuned_svm")
                                                  for s in ("train", "test")}
    sizes = {r.split: r["count"] for r in models.split_train_test(spark, sf0001).groupBy("split").count().collect()}
    assert all(r.n == sizes[r.split] and 0.3 < r.accuracy <= 1 for r in rows)
    assert next(r.accuracy for r in rows if (r.model, r.split) == ("forest", "train")) > 0.9


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_interaction_components_match_svd(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    x = _eeg(spark, tables)[list(models.FEATURES)].to_numpy()
    x = x - x.mean(axis=0)
    i, j = np.triu_indices(14, 1)
    products = x[:, i] * x[:, j]
    exact = np.linalg.svd(products - products.mean(axis=0), compute_uv=False)
    got = models.sensor_interaction_components(spark, tables).orderBy("component").toPandas()
    assert list(got.component) == list(range(1, 11))
    assert np.allclose(got.singular_value, exact[:10], rtol=1e-3)
    assert np.allclose(got.variance_ratio, exact[:10] ** 2 / (exact ** 2).sum(), rtol=1e-3)


def test_components_of_odd_tables(spark):
    from tablelab.operators.ml.components import leading_components
    # Made-up rows: a null counts as the mean, a constant column has no part.
    rows = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],), ([None, 5.0],)], "v array<double>")
    got = [tuple(r) for r in leading_components(rows, "v").orderBy("component").collect()]
    assert got == [(1, pytest.approx(2 ** 0.5), pytest.approx(1)), (2, pytest.approx(0, abs=1e-6), pytest.approx(0, abs=1e-9))]
    assert leading_components(rows.limit(0), "v").count() == 0
    assert [r.variance_ratio for r in leading_components(rows.limit(1), "v").collect()] == [None, None]


def test_stored_model_scores_again(spark, sf001):
    first = models.sensor_model_scoring(spark, sf001).toPandas().set_index("sample_id").sort_index()
    samples = spark.read.parquet(os.path.join(sf001, "eeg_readings.parquet"))
    again = models.score_samples(samples.drop("y"), "sensor_forest").toPandas().set_index("sample_id").sort_index()
    assert first.equals(again)
    assert ((first.probability > 0.5) == (first.prediction == 1)).all() and first.probability.between(0, 1).all()
    rows = _eeg(spark, sf001).set_index("sample_id").join(first).join(
        models.split_train_test(spark, sf001).toPandas().set_index("sample_id"))
    test = rows[rows.split == "test"]
    assert (test.prediction == test.y).mean() > test.y.value_counts(normalize=True).max()
    with pytest.raises(LookupError):
        models.score_samples(samples, "never stored")
