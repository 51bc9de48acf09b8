"""Published tables: what they hold, and how few files a lookup opens."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from tablelab.plans.films import load_film_catalog
from tablelab.sources.catalog import clustered, publish_table


def ranges(path, column):
    """Least and greatest value of a column in every file, nulls left out."""
    found = []
    for file in glob.glob(f"{path}/*.parquet"):
        values = [v for v in pq.read_table(file, columns=[column])[column].to_pylist() if v is not None]
        found.append((min(values), max(values)) if values else None)
    return found


def test_lookup_by_either_column_opens_few_files(spark, data_root, tmp_path):
    films = spark.read.parquet(f"{data_root}/sf0.1/films.parquet")
    clustered(films, ["score", "film_id"], 400).write.parquet(f"{tmp_path}/films")
    assert films.exceptAll(spark.read.parquet(f"{tmp_path}/films")).count() == 0
    for column in ("score", "film_id"):
        files = ranges(f"{tmp_path}/films", column)
        assert len(files) >= 20
        values = [r[0] for r in films.select(column).dropna().distinct().collect()]
        opened = [sum(r is not None and r[0] <= v <= r[1] for r in files) for v in values]
        assert max(opened) <= len(files) / 3


def test_frequent_values_are_split(spark):
    rows = spark.range(40_000).selectExpr("if(id % 3 > 0, 'hot', string(id % 50)) a", "id b", "if(id % 2 = 0, null, id % 7) c")
    sizes = [r[0] for r in clustered(rows, ["a", "b", "c"], 1300).selectExpr("spark_partition_id() p").groupBy("p").count()
             .select("count").collect()]
    assert sum(sizes) == 40_000 and 32 <= len(sizes) < 40 and max(sizes) < 2700


def test_rows_with_equal_keys_are_split(spark):
    rows = spark.range(10_000).selectExpr("if(id < 9000, 1, id) a", "if(id < 9000, 2, id) b", "id")
    sizes = [r[0] for r in clustered(rows, ["a", "b"], 500).selectExpr("spark_partition_id() p").groupBy("p").count()
             .select("count").collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 1300


@pytest.mark.parametrize("n", [0, 1, 5])
def test_small_tables(spark, n):
    assert sorted(r.id for r in clustered(spark.range(n), ["id"], 1).collect()) == list(range(n))


def test_catalog_holds_every_row(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for _ in range(2):  # the second run replaces the tables of the first
        listed = load_film_catalog(spark, tables).collect()
        for name, source in (("catalog_films", "films"), ("catalog_credits", "film_credits")):
            rows = spark.read.parquet(f"{tables}/{source}.parquet")
            assert spark.table(name).schema == rows.schema
            assert spark.table(name).exceptAll(rows).count() == rows.exceptAll(spark.table(name)).count() == 0
            assert [(r.column_name, r.position, r.data_type, r.row_count) for r in listed if r.table_name == name] == \
                [(f.name, i, f.dataType.simpleString(), rows.count()) for i, f in enumerate(rows.schema.fields, 1)]


def test_table_with_new_columns(spark):
    publish_table(spark.range(3), "made_up_ids", ["id"])
    publish_table(spark.range(4).selectExpr("id", "id * 2 twice"), "made_up_ids", ["id"])
    assert spark.table("made_up_ids").columns == ["id", "twice"] and spark.table("made_up_ids").count() == 4
