from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    clean = docs.join(labels.filter("quality = 1 and toxic = 0"), "doc_id", "left_semi")
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert kept.join(clean, "doc_id", "left_semi").count() >= 0.98 * clean.count(), name
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_run_encodes_the_mix(spark, data_root):
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert got.count() > 0 and got.filter(F.octet_length("ids") != 4 * F.col("n_tokens")).count() == 0
