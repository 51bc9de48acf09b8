import os

import pytest

from tablelab.plans import charts
from tests.oracle import assert_same_bag, duck

NAMES = ["growth_series_flatten", "running_total", "growth_rates", "county_enrichment",
         "county_choropleth", "crime_year_unpivot", "crime_heatmap_bins", "encode_crime_types",
         "product_cleaning"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    query = getattr(charts, name)
    sql = getattr(charts, name.upper() + "_SQL")
    assert_same_bag(query(spark, tables), duck(sql, tables))


def test_series_small_case(spark):
    from pyspark.sql import functions as F

    from tablelab.operators import series
    df = spark.createDataFrame([("A", 100, (10, -22, None, 0, 5))],
                               "k string, base bigint, g struct<year_1:bigint,year_2:bigint,year_3:bigint,"
                               "year_4:bigint,year_5:bigint>")
    rows = series.series_measures(df, "k", "base", "g", (1, 2, 3, 4, 5)).orderBy("period").collect()
    assert [r.total for r in rows] == [110, 88, 88, 88, 93]
    assert [r.rate for r in rows][:2] == [10.0, -20.0]
    assert rows[2].rate is None and rows[0].final_total == 93
    label = series.growth_label(F.lit("Land"), F.lit(2013), F.lit(1234567).cast("bigint"), F.lit(2.345))
    assert spark.range(1).select(label.alias("l")).first().l == "Land 2013: 1,234,567 (2.35%)"


def test_population_chart(spark, sf001):
    rows = charts.population_growth_chart(spark, sf001).collect()
    assert rows
    by_country = {}
    for r in rows:
        by_country.setdefault(r.country_code, []).append(r)
    for rs in by_country.values():
        last = max(rs, key=lambda r: r.period)
        assert all(r.final_total == last.total for r in rs)
        for r in rs:
            if r.total is not None and r.rate is not None:
                assert r.label.startswith(f"{r.country} {r.period}: ")
                assert r.label.endswith("%)")
            else:
                assert r.label is None


def test_number_parsing_and_flags(spark):
    from tablelab.functions.numbers import flag_keywords, flag_threshold, parse_number
    # Made-up raw price and description texts covering the awkward forms.
    rows = [("38.34", "a wholesale lot"), ("", "Discount only"), (" 45 ", None), ("n/a", "presale\nitem"),
            ("1,299.00", "nothing"), ("$19.99", "best offer"), ("1e3", "x"), ("-5", "x"), (None, "x"),
            ("2.20E+07", "x")]
    df = spark.createDataFrame(rows, "price string, description string")
    got = df.select(parse_number("price").alias("v"), flag_threshold(parse_number("price"), 100).alias("h"),
                    flag_keywords("description", ("discount", "offer", "sale")).alias("k")).collect()
    assert [r.v for r in got] == [38.34, None, 45.0, None, None, None, 1000.0, -5.0, None, 22000000.0]
    assert [r.h for r in got] == [0, None, 0, None, None, None, 1, 0, None, 1]
    assert [r.k for r in got] == [1, 0, None, 1, 0, 1, 0, 0, 0, 0]



def test_bins_on_cut_values(spark):
    from pyspark.sql import functions as F

    from tablelab.functions import scales
    cuts = scales.anchor_cuts(F.array(F.lit(0.0), F.lit(8.0), F.lit(74.0)), 9)
    first = spark.range(1).select(cuts.alias("c")).first().c
    assert [round(c, 2) for c in first] == [1.78, 3.56, 5.33, 7.11, 15.33, 30.0, 44.67, 59.33]
    vals = spark.createDataFrame([(0.0,), (30.0,), (100.0,), (-1.0,), (None,)], "x double")
    out = vals.select(scales.bin_index(F.col("x"), cuts).alias("b"),
                      scales.bin_label(scales.bin_index(F.col("x"), cuts), cuts).alias("l")).collect()
    assert [r.b for r in out] == [0, 6, 8, 0, None]
    assert [r.l for r in out] == [0, 30, 59, 0, None]
