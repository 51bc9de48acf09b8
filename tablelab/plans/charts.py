"""Queries that prepare chart inputs: population growth, county choropleth, crime heat map,
and product cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions import scales
from tablelab.functions.numbers import flag_keywords, flag_threshold, parse_number
from tablelab.operators import series
from tablelab.operators.relational import as_of_join, latest_per_key, unpivot_columns
from tablelab.sources.tables import read_table

YEARS = (2013, 2014, 2015, 2016, 2017)


def _growth(spark, tables_dir):
    return read_table(spark, tables_dir, "country_growth")


# ---------------------------------------------------------------- population growth

def growth_series_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's nested yearly population changes as (period, delta) rows."""
    return series.flatten_series(_growth(spark, tables_dir), "country_code", "population_2012", "growth", YEARS)


GROWTH_SERIES_FLATTEN_SQL = " UNION ALL ".join(
    f"SELECT country_code, population_2012 AS base, {y} AS period, growth.year_{y} AS delta "
    f"FROM country_growth WHERE growth IS NOT NULL" for y in YEARS)


def _measures(spark, tables_dir):
    return series.series_measures(_growth(spark, tables_dir), "country_code", "population_2012", "growth",
                                  YEARS, keep=("country",))


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population after each year: the 2012 base plus all changes so far."""
    return _measures(spark, tables_dir).select("country_code", "period", "total")


_SERIES_SQL = f"""
WITH f AS ({GROWTH_SERIES_FLATTEN_SQL}),
m AS (SELECT country_code, base, period, delta,
        base + COALESCE(SUM(COALESCE(delta, 0)) OVER (PARTITION BY country_code ORDER BY period
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS total,
        base + COALESCE(SUM(COALESCE(delta, 0)) OVER (PARTITION BY country_code ORDER BY period
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev
      FROM f)
"""

RUNNING_TOTAL_SQL = _SERIES_SQL + "SELECT country_code, period, CAST(total AS BIGINT) AS total FROM m"


def growth_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each yearly change as a percentage of the previous year's total."""
    return _measures(spark, tables_dir).select("country_code", "period", "rate")


GROWTH_RATES_SQL = _SERIES_SQL + """
SELECT country_code, period, CASE WHEN prev <> 0 THEN 100.0 * delta / prev END::DOUBLE AS rate FROM m
"""


def population_growth_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows per country and year with total, rate, a formatted label and the final total."""
    m = _measures(spark, tables_dir)
    label = series.growth_label(F.col("country"), F.col("period"), F.col("total"), F.col("rate"))
    return m.select("country_code", "country", "period", "total", "rate", label.alias("label"), "final_total")


def growth_line_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly growth rates with each country's smallest and largest one, and the position between them."""
    series_of = Window.partitionBy("country_code")
    rates = _measures(spark, tables_dir).select("country_code", "country", "period", "rate",
                                                F.min("rate").over(series_of).alias("min_rate"),
                                                F.max("rate").over(series_of).alias("max_rate"))
    return rates.withColumn("position", scales.linear(F.col("rate"), F.col("min_rate"), F.col("max_rate")))


GROWTH_LINE_CHART_SQL = f"""
WITH r AS (SELECT country_code, period, rate, MIN(rate) OVER c AS min_rate, MAX(rate) OVER c AS max_rate
           FROM ({GROWTH_RATES_SQL}) WINDOW c AS (PARTITION BY country_code))
SELECT country_code, country, period, rate, min_rate, max_rate,
  CASE WHEN max_rate <> min_rate THEN (rate - min_rate) / (max_rate - min_rate) END AS position
FROM r JOIN country_growth USING (country_code)
"""


# ---------------------------------------------------------------- county choropleth

def enrich_counties(poverty: DataFrame, detail: DataFrame) -> DataFrame:
    """Latest poverty report per county with the latest detail report of the same county.

    Later reports win; ties on time go to the larger poverty (then county and state
    text) and to the larger population (then income).  Nulls rank lowest.  Both sides
    are reduced per key before the join, so the join sees one row per county on each side.
    """
    p = latest_per_key(poverty.select("census_id", "state", "county", "poverty", "reported_at"), ["census_id"],
                       [F.col("reported_at"), F.col("poverty"), F.col("county"), F.col("state")])
    d = latest_per_key(detail.select("census_id", "total_pop", "income_per_cap", "reported_at"), ["census_id"],
                       [F.col("reported_at"), F.col("total_pop"), F.col("income_per_cap")])
    return p.join(d.drop("reported_at"), "census_id", "left") \
        .select("census_id", "state", "county", "poverty", "total_pop", "income_per_cap")


def county_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every county with its latest poverty and detail reports."""
    return enrich_counties(read_table(spark, tables_dir, "county_poverty"),
                           read_table(spark, tables_dir, "county_detail"))


COUNTY_ENRICHMENT_SQL = """
WITH p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY census_id
             ORDER BY reported_at DESC, poverty DESC NULLS LAST, county DESC, state DESC) rn
           FROM county_poverty) WHERE rn = 1),
d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY census_id
             ORDER BY reported_at DESC, total_pop DESC NULLS LAST, income_per_cap DESC NULLS LAST) rn
           FROM county_detail) WHERE rn = 1)
SELECT p.census_id, p.state, p.county, p.poverty, d.total_pop, d.income_per_cap
FROM p LEFT JOIN d ON p.census_id = d.census_id
"""


def county_report_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every poverty report with the county detail that was known when it was made."""
    return as_of_join(read_table(spark, tables_dir, "county_poverty"), read_table(spark, tables_dir, "county_detail"),
                      "census_id", "reported_at", {"reported_at": "detail_reported_at", "total_pop": "total_pop",
                                                   "income_per_cap": "income_per_cap"}, ["total_pop", "income_per_cap"])


COUNTY_REPORT_TIMELINE_SQL = """
SELECT p.census_id, p.state, p.county, p.poverty, p.reported_at, d.reported_at AS detail_reported_at, d.total_pop,
       d.income_per_cap
FROM (SELECT *, ROW_NUMBER() OVER () AS report FROM county_poverty) p
LEFT JOIN county_detail d ON d.census_id = p.census_id AND d.reported_at <= p.reported_at
QUALIFY ROW_NUMBER() OVER (PARTITION BY report ORDER BY d.reported_at DESC NULLS LAST, d.total_pop DESC NULLS LAST,
                           d.income_per_cap DESC NULLS LAST) = 1
"""

# Nine equal colour classes over 0..16 percent.
POVERTY_ANCHORS = (0.0, 16.0)


def county_choropleth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour class of each county's latest poverty rate, with its detail."""
    rows = county_enrichment(spark, tables_dir)
    cuts = scales.anchor_cuts(F.array(*[F.lit(a) for a in POVERTY_ANCHORS]), 9)
    b = scales.bin_index(F.col("poverty"), cuts)
    return rows.select("census_id", "poverty", b.alias("bin"), scales.bin_label(b, cuts).alias("label"),
                       "total_pop", "income_per_cap")


COUNTY_CHOROPLETH_SQL = f"""
WITH e AS ({COUNTY_ENRICHMENT_SQL}),
b AS (SELECT *, CASE WHEN poverty IS NULL THEN NULL ELSE
        CAST((SELECT COUNT(*) FROM range(1, 9) r(i) WHERE 16.0 * i / 9 <= poverty) AS INTEGER) END AS bin FROM e)
SELECT census_id, poverty, bin,
       CAST(CASE WHEN bin = 0 THEN 0 WHEN bin > 0 THEN floor(16.0 * bin / 9 + 0.5) END AS BIGINT) AS label,
       total_pop, income_per_cap FROM b
"""


# ---------------------------------------------------------------- crime heat map

AREAS = ("north_side", "river_ward", "old_town", "harbor_point", "east_hills")
# Fixed codes of the crime types on the chart axis.
CRIME_TYPE_CODES = {"Assault": 0, "Burglary": 1, "Grand Larceny": 2, "Auto Theft": 3, "Robbery": 4, "Fraud": 5}


def unpivot_year(area_counts: DataFrame, year: int) -> DataFrame:
    """Rows of one year, with each area column turned into an (area, crime_count) row."""
    kept = area_counts.filter(F.col("yr") == year).select("city", "crime_type", "yr", *AREAS)
    return unpivot_columns(kept, ["city", "crime_type", "yr"], list(AREAS), "area", "crime_count")


def crime_year_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2011 rows of the crime cross-tab with the five area columns as rows."""
    return unpivot_year(read_table(spark, tables_dir, "area_counts"), 2011)


CRIME_YEAR_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT city, crime_type, yr, '{a}' AS area, {a} AS crime_count FROM area_counts WHERE yr = 2011"
    for a in AREAS)


def crime_heatmap_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2011 area crime counts in nine colour classes from anchors 0, 8 and the year's maximum."""
    rows = crime_year_unpivot(spark, tables_dir)
    top = rows.agg(F.max("crime_count").alias("_m"))
    cuts = scales.anchor_cuts(F.array(F.lit(0.0), F.lit(8.0), F.col("_m").cast("double")), 9)
    codes = F.create_map(*[x for i, a in enumerate(AREAS) for x in (F.lit(a), F.lit(i))])
    withcuts = scales.with_global(rows, top).withColumn("_cuts", cuts)
    b = scales.bin_index(F.col("crime_count"), F.col("_cuts"))
    return withcuts.select("city", "crime_type", "area", F.element_at(codes, F.col("area")).alias("area_code"),
                           "crime_count", b.alias("bin"), scales.bin_label(b, F.col("_cuts")).alias("label"))


def _cut_sql(i: int) -> str:
    lo, rest = divmod(2 * i, 9)
    return f"(a[{lo + 1}] + (a[{min(lo + 2, 3)}] - a[{lo + 1}]) * {rest} / 9)"


CRIME_HEATMAP_BINS_SQL = f"""
WITH r AS ({CRIME_YEAR_UNPIVOT_SQL}),
c AS (SELECT list_sort([0.0, 8.0, CAST(MAX(crime_count) AS DOUBLE)]) AS a FROM r),
k AS (SELECT [{", ".join(_cut_sql(i) for i in range(1, 9))}] AS cuts FROM c),
b AS (SELECT r.*, cuts, CASE WHEN crime_count IS NULL THEN NULL
        ELSE CAST(len(list_filter(cuts, lambda x: x <= crime_count)) AS INTEGER) END AS bin FROM r, k)
SELECT city, crime_type, area,
  CAST(CASE area WHEN 'north_side' THEN 0 WHEN 'river_ward' THEN 1 WHEN 'old_town' THEN 2
       WHEN 'harbor_point' THEN 3 WHEN 'east_hills' THEN 4 END AS INTEGER) AS area_code,
  crime_count, bin,
  CAST(CASE WHEN bin = 0 THEN 0 WHEN bin > 0 THEN floor(cuts[bin] + 0.5) END AS BIGINT) AS label
FROM b
"""


def encode_crime_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (city, crime type, year) with the crime type's fixed axis code."""
    codes = F.create_map(*[x for k, v in CRIME_TYPE_CODES.items() for x in (F.lit(k), F.lit(v))])
    rows = read_table(spark, tables_dir, "area_counts").select("city", "crime_type", "yr").distinct()
    return rows.withColumn("type_code", F.try_element_at(codes, F.col("crime_type")).cast("int"))


ENCODE_CRIME_TYPES_SQL = """
SELECT DISTINCT city, crime_type, yr, CAST(CASE crime_type WHEN 'Assault' THEN 0 WHEN 'Burglary' THEN 1
  WHEN 'Grand Larceny' THEN 2 WHEN 'Auto Theft' THEN 3 WHEN 'Robbery' THEN 4 WHEN 'Fraud' THEN 5 END AS INTEGER)
  AS type_code FROM area_counts
"""


# ---------------------------------------------------------------- product cleaning

# Words that mark a sales listing, matched as case-sensitive substrings.
SALES_WORDS = ("discount", "offer", "sale")


def product_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with missing brands filled, prices parsed and flagged above 100, and sales
    keywords flagged."""
    p = read_table(spark, tables_dir, "product_listings")
    price = parse_number("price")
    return p.select("listing_id", F.coalesce(F.col("brand"), F.lit("Unbranded")).alias("brand"),
                    price.alias("price_value"), flag_threshold(price, 100).alias("high_price"),
                    flag_keywords("description", SALES_WORDS).alias("has_keyword"))


_NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

PRODUCT_CLEANING_SQL = f"""
WITH p AS (SELECT listing_id, brand, description,
  CASE WHEN regexp_full_match(trim(price), '{_NUM_RE}') THEN TRY_CAST(trim(price) AS DOUBLE) END AS price_value
  FROM product_listings)
SELECT listing_id, COALESCE(brand, 'Unbranded') AS brand, price_value,
       CAST(CASE WHEN price_value IS NULL THEN NULL WHEN price_value > 100 THEN 1 ELSE 0 END AS INTEGER) AS high_price,
       CAST(CASE WHEN description IS NULL THEN NULL
            WHEN contains(description, 'discount') OR contains(description, 'offer')
              OR contains(description, 'sale') THEN 1 ELSE 0 END AS INTEGER) AS has_keyword
FROM p
"""
