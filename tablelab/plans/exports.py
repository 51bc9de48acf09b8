"""Checks of the film and credit exports before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.numbers import parse_number
from tablelab.session import stored
from tablelab.sources.catalog import publish_table
from tablelab.sources.tables import read_table

FILM_PROBLEMS = ("bad_number",)
CREDIT_PROBLEMS = ("repeat", "unknown_film", "no_name")

# Copies of one row are written in blocks, so that no array grows with their number.
_BLOCK = 100_000


def check_films(films: DataFrame) -> DataFrame:
    """``films`` with ``problem``: 'bad_number' where a measure is missing or no number, else 'ok'."""
    numbers = [parse_number(c).isNotNull() for c in ("rating", "wins_noms", "budget", "votes")]
    return films.withColumn("problem", F.when(numbers[0] & numbers[1] & numbers[2] & numbers[3], "ok")
                            .otherwise("bad_number"))


def check_credits(credits: DataFrame, films: DataFrame) -> DataFrame:
    """``credits`` with ``problem``: 'repeat' for every further copy of a row, 'unknown_film' or
    'no_name' for the rest where it applies, else 'ok'.

    Equal rows are counted, within each task first, and written out again from their count; so
    a row that is repeated very often loads no single reducer with its copies.
    """
    columns = credits.columns
    counted = credits.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    known = films.select("film_id").distinct().withColumn("_known", F.lit(True))
    first = (F.when(F.col("_known").isNull(), "unknown_film")
             .when(F.coalesce(F.trim("cast_name"), F.lit("")) == "", "no_name").otherwise("ok"))
    blocks = F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(_BLOCK).cast("bigint"))
    return (counted.join(known, "film_id", "left").withColumn("_first", first)
            .withColumn("_from", F.explode(blocks))
            .withColumn("_i", F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + _BLOCK, "_n") - 1)))
            .select(*columns, F.when(F.col("_i") == 0, F.col("_first")).otherwise("repeat").alias("problem")))


def _set_aside(checked: DataFrame, name: str, problems: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Publish NAME_clean and NAME_quarantine from ``checked`` and count its rows by problem."""
    checked = stored(checked, f"{name}_checked")
    publish_table(checked.filter("problem = 'ok'").drop("problem"), f"{name}_clean", cluster_by)
    publish_table(checked.filter("problem <> 'ok'"), f"{name}_quarantine", ["problem", *cluster_by])
    listed = (*problems, "ok")
    counts = checked.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col("problem") == p).alias(p) for p in listed])
    rows = F.array(*[F.struct(F.lit(p).alias("problem"), F.col(p).alias("n_rows"),
                              F.try_divide(F.col(p), F.col("_all")).alias("share")) for p in listed])
    return counts.select(F.lit(name).alias("table_name"), F.inline(rows))


def film_export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the film and credit exports by problem.

    Faulty rows go to the tables films_quarantine and film_credits_quarantine with their
    problem, the others unchanged to films_clean and film_credits_clean.
    """
    films, credits = read_table(spark, tables_dir, "films"), read_table(spark, tables_dir, "film_credits")
    return _set_aside(check_films(films), "films", FILM_PROBLEMS, ["film_id"]).unionByName(
        _set_aside(check_credits(credits, films), "film_credits", CREDIT_PROBLEMS, ["cast_id", "film_id"]))
