"""Queries that model the labelled sensor samples (``eeg_readings``) and the county
reports: splits, scaling, classifiers, tuning, components and regression errors."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.hashing import seeded_uniform
from tablelab.operators.ml import components, forest, models, store, svm
from tablelab.operators.ml.sampling import split_train_test as split_rows
from tablelab.operators.ml.sampling import standardize as zscore
from tablelab.operators.ml.sampling import stratified_folds
from tablelab.plans.charts import enrich_counties
from tablelab.session import stored
from tablelab.sources.tables import read_table

FEATURES = tuple(f"x{i}" for i in range(14))
Z = tuple(f"z{i}" for i in range(14))
SPLIT_SEED = 100
TEST_SIZE = 0.3
FOREST_TREES, FOREST_DEPTH = 30, 20
SVM_C = 1.0
RBF_C, RBF_GAMMA = 10.0, 1.0 / 14
FOLDS = 10
GRID_TREES, GRID_DEPTHS = (10, 30, 50, 100), (9, 11, 15, 20)
SVM_GRID = [{"c": c, "kernel": k} for c in (0.01, 0.1, 1.0, 10.0) for k in ("rbf", "linear")]


def _eeg(spark, tables_dir):
    return read_table(spark, tables_dir, "eeg_readings")


def _split(spark, tables_dir):
    return split_rows(_eeg(spark, tables_dir), "sample_id", TEST_SIZE, SPLIT_SEED)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 70/30 split of the sensor samples by a seeded hash of the sample id."""
    return _split(spark, tables_dir).select("sample_id", "split")


SPLIT_TRAIN_TEST_SQL = """
SELECT sample_id, CASE WHEN CAST(('0x' || substr(md5('100:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS UBIGINT)
  / 4294967296.0 < 0.3 THEN 'test' ELSE 'train' END AS split FROM eeg_readings
"""


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor feature z-scored with the mean and population deviation of all rows."""
    rows = _eeg(spark, tables_dir)
    return zscore(rows, rows, FEATURES, keep=("sample_id", "y")).select("sample_id", *Z, "y")


STANDARDIZE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"AVG(x{i}) AS m{i}, CASE WHEN STDDEV_POP(x{i}) > 0 THEN STDDEV_POP(x{i}) ELSE 1 END AS s{i}" for i in range(14)) + \
    " FROM eeg_readings) SELECT sample_id, " + ", ".join(f"(x{i} - m{i}) / s{i} AS z{i}" for i in range(14)) + \
    ", y FROM eeg_readings, s"


def _scored(scored: DataFrame) -> DataFrame:
    return models.accuracy_by_split(scored, "y").select("split", F.col("n").cast("bigint"), "accuracy")


def linear_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares with intercept on the train rows, rounded to a class, scored per split."""
    rows = _split(spark, tables_dir)
    model = models.fit_least_squares(rows.filter("split = 'train'"), FEATURES, "y")
    return _scored(models.linear_classify(model, rows, FEATURES))


def _forest(spark, tables_dir):
    rows = _split(spark, tables_dir)
    model = models.fit_forest(rows.filter("split = 'train'"), FEATURES, "y", FOREST_TREES, FOREST_DEPTH)
    return rows, model


def forest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (30 trees, depth 20, square-root feature subsets) scored per split."""
    rows, model = _forest(spark, tables_dir)
    return _scored(models.classify(model, rows, FEATURES))


def rank_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importances of the sensor forest's features, ranked."""
    _, model = _forest(spark, tables_dir)
    return models.rank_features(model, list(FEATURES), spark)


def _standardized_split(spark, tables_dir):
    """z-scored features by the train rows, with sample_id, split and y."""
    rows = _split(spark, tables_dir)
    return stored(zscore(rows.filter("split = 'train'"), rows, FEATURES, keep=("sample_id", "split", "y")), "samples")


def _svm(spark, tables_dir, model: svm.Svm) -> DataFrame:
    """One support-vector classifier fitted on the train rows and scored per split."""
    z = _standardized_split(spark, tables_dir).withColumn("is_test", (F.col("split") == "test").cast("int"))
    weights, _ = svm.fit_svms(z.filter("is_test = 0"), Z, "y", [model], RBF_GAMMA)
    hits = svm.svm_hits(z, Z, "y", [model], weights, RBF_GAMMA, "is_test")
    return hits.select(F.when(F.col("grp") == 1, "test").otherwise("train").alias("split"), "n",
                       (F.col("hits") / F.col("n")).alias("accuracy"))


def linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear support-vector classifier (C = 1) on standardized features, scored per split."""
    return _svm(spark, tables_dir, svm.Svm(SVM_C, "linear"))


def rbf_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RBF-kernel SVM (gamma 1/14, C = 10) via random Fourier features, scored per split."""
    return _svm(spark, tables_dir, svm.Svm(RBF_C, "rbf"))


def _pick_best(results, order_keys):
    best = max(results, key=lambda r: (round(r["mean_validation_score"], 12),) + tuple(-k(r) for k in order_keys))
    for r in results:
        r["best"] = r is best
    return results


def _forest_grid(spark, tables_dir):
    rows = _split(spark, tables_dir).filter("split = 'train'")
    folded = stored(stratified_folds(rows, "sample_id", "y", FOLDS, SPLIT_SEED), "folds")
    results = models.forest_grid_search(folded, FEATURES, "y", GRID_TREES, GRID_DEPTHS, FOLDS)
    return _pick_best(results, [lambda r: r["num_trees"], lambda r: r["max_depth"]])


def forest_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold search over forest size and depth on the train rows."""
    rows = [(r["num_trees"], r["max_depth"], r["mean_validation_score"], r["mean_train_score"],
             r["mean_fit_seconds"], r["best"]) for r in _forest_grid(spark, tables_dir)]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_validation_score double, "
                                       "mean_train_score double, mean_fit_seconds double, best boolean")


def _svm_grid(spark, tables_dir):
    """Scores of every setting over ten folds; all fits advance together."""
    z = _standardized_split(spark, tables_dir).filter("split = 'train'")
    folded = stored(stratified_folds(z, "sample_id", "y", FOLDS, SPLIT_SEED), "folds")
    fits = [svm.Svm(s["c"], s["kernel"], k) for s in SVM_GRID for k in range(FOLDS)]
    weights, seconds = svm.fit_svms(folded, Z, "y", fits, RBF_GAMMA, fold="fold")
    hits = {(r.model, r.grp): r for r in svm.svm_hits(folded, Z, "y", fits, weights, RBF_GAMMA, "fold").collect()}
    results = []
    for i, setting in enumerate(SVM_GRID):
        valid, train = [], []
        for at in range(i * FOLDS, (i + 1) * FOLDS):
            seen = [r for (m, g), r in hits.items() if m == at and g != fits[at].held_out]
            unseen = [r for (m, g), r in hits.items() if m == at and g == fits[at].held_out]
            train.append(sum(r.hits for r in seen) / sum(r.n for r in seen))
            valid += [r.hits / r.n for r in unseen]
        results.append({**setting, "mean_validation_score": sum(valid) / len(valid),
                        "mean_train_score": sum(train) / len(train),
                        "mean_fit_seconds": sum(seconds[i * FOLDS:(i + 1) * FOLDS]) / FOLDS})
    return _pick_best(results, [lambda r: r["c"], lambda r: 0 if r["kernel"] == "linear" else 1])


def svm_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold search over penalty and kernel for the support-vector classifier."""
    rows = [(r["c"], r["kernel"], r["mean_validation_score"], r["mean_train_score"], r["mean_fit_seconds"],
             r["best"]) for r in _svm_grid(spark, tables_dir)]
    return spark.createDataFrame(rows, "c double, kernel string, mean_validation_score double, "
                                       "mean_train_score double, mean_fit_seconds double, best boolean")


def eeg_classifier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test accuracy of each plain and tuned sensor classifier, with its settings."""
    parts = []

    def add(name, setting, scored):
        parts.append(scored.select(F.lit(name).alias("model"), "split", "n", "accuracy",
                                   F.lit(setting).alias("setting")))

    add("linear", "least squares, intercept, rounded", linear_classifier(spark, tables_dir))
    add("forest", f"num_trees={FOREST_TREES}, max_depth={FOREST_DEPTH}", forest_classifier(spark, tables_dir))
    add("svm", f"kernel=rbf, c={RBF_C}, gamma={RBF_GAMMA:.6f}", rbf_svm(spark, tables_dir))
    with ThreadPoolExecutor(max_workers=2) as pool:  # both searches run many small jobs
        searches = [pool.submit(search, spark, tables_dir) for search in (_forest_grid, _svm_grid)]
        best_f, best_s = ([r for r in search.result() if r["best"]][0] for search in searches)
    rows = _split(spark, tables_dir)
    model = models.fit_forest(rows.filter("split = 'train'"), FEATURES, "y", best_f["num_trees"], best_f["max_depth"])
    add("tuned_forest", f"num_trees={best_f['num_trees']}, max_depth={best_f['max_depth']}",
        _scored(models.classify(model, rows, FEATURES)))
    add("tuned_svm", f"kernel={best_s['kernel']}, c={best_s['c']}",
        _svm(spark, tables_dir, svm.Svm(best_s["c"], best_s["kernel"])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten principal components of the unscaled, centred sensor features."""
    return models.principal_components(_eeg(spark, tables_dir), FEATURES, 10)


def principal_component_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor sample's coordinates on the ten principal components of the unscaled features."""
    return models.component_scores(_eeg(spark, tables_dir), "sample_id", FEATURES, 10)


def sensor_interaction_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten principal components of the products of every two centred sensor features."""
    rows = _eeg(spark, tables_dir)
    means = rows.agg(*[F.avg(f) for f in FEATURES]).first()
    centred = [F.col(f) - F.lit(m) for f, m in zip(FEATURES, means)]
    products = F.array(*[a * b for a, b in combinations(centred, 2)])
    return components.leading_components(rows.select(products.alias("products")), "products", 10)


def sensor_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and probability of every sensor sample by the forest fitted on the train rows, stored and read back."""
    _, fitted = _forest(spark, tables_dir)
    store.save_model(spark, fitted, "sensor_forest")
    return score_samples(_eeg(spark, tables_dir), "sensor_forest")


def score_samples(samples: DataFrame, name: str) -> DataFrame:
    """``sample_id``, ``prediction`` (0 or 1) and ``probability`` of class 1 by the forest stored as ``name``."""
    model = store.load_model(samples.sparkSession, name, forest.Forest)
    probability = F.col("shares")[1]
    return forest.forest_shares(model, samples.select("sample_id", *FEATURES), FEATURES).select(
        "sample_id", (probability > 0.5).cast("int").alias("prediction"), probability.alias("probability"))


# ---------------------------------------------------------------- county regression

def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of predicting each detail report's income by the mean of the county's other reports."""
    d = read_table(spark, tables_dir, "county_detail").filter(F.col("income_per_cap").isNotNull())
    per = d.groupBy("census_id").agg(F.sum("income_per_cap").alias("_s"), F.count(F.lit(1)).alias("_c"))
    rows = d.join(per, "census_id").filter(F.col("_c") > 1).withColumn(
        "prediction", (F.col("_s") - F.col("income_per_cap")) / (F.col("_c") - 1))
    return models.regression_metrics(rows, "income_per_cap", "prediction").select(
        F.col("n").cast("bigint"), "mae", "rmse", "rae", "rse", "r2")


REGRESSION_METRICS_SQL = """
WITH d AS (SELECT * FROM county_detail WHERE income_per_cap IS NOT NULL),
p AS (SELECT census_id, SUM(income_per_cap) s, COUNT(*) c FROM d GROUP BY census_id),
r AS (SELECT d.income_per_cap AS y, (p.s - d.income_per_cap) / (p.c - 1) AS pred FROM d JOIN p USING (census_id)
      WHERE p.c > 1),
m AS (SELECT AVG(y) AS m FROM r)
SELECT COUNT(*) AS n, AVG(abs(y - pred)) AS mae, sqrt(AVG((y - pred) * (y - pred))) AS rmse,
  CASE WHEN SUM(abs(y - m)) <> 0 THEN SUM(abs(y - pred)) / SUM(abs(y - m)) END AS rae,
  CASE WHEN SUM((y - m) * (y - m)) <> 0 THEN SUM((y - pred) * (y - pred)) / SUM((y - m) * (y - m)) END AS rse,
  CASE WHEN SUM((y - m) * (y - m)) <> 0 THEN 1 - SUM((y - pred) * (y - pred)) / SUM((y - m) * (y - m)) END AS r2
FROM r, m
"""

CV_FOLDS = 4
CV_SEED = 5


def county_income_regression_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-fold cross-validated least squares of county income on poverty and log10 population."""
    e = enrich_counties(read_table(spark, tables_dir, "county_poverty"), read_table(spark, tables_dir, "county_detail"))
    rows = e.filter(F.col("income_per_cap").isNotNull() & F.col("poverty").isNotNull()
                    & F.col("total_pop").isNotNull())
    fold = F.floor(seeded_uniform(CV_SEED, F.col("census_id")) * CV_FOLDS).cast("int")
    rows = stored(rows.withColumn("log_pop", F.log10(F.col("total_pop").cast("double"))).withColumn("fold", fold),
                  "counties")
    return (models.cross_validated_regression(rows, ["poverty", "log_pop"], "income_per_cap", "fold", CV_FOLDS)
            .select("fold", F.col("n").cast("bigint"), "mae", "rmse", "rae", "rse", "r2"))
