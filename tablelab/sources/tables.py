"""The project's Parquet tables, one file or folder per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "films", "film_credits", "similar_results", "link_edges", "ngram_shards", "area_counts",
    "county_poverty", "county_detail", "country_growth", "eeg_readings", "mixed_samples",
    "product_listings",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
