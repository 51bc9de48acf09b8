"""Published tables and clustered storage.

Tables are written with a layout that lets readers skip data: each file holds a range of every
lookup column, so Parquet statistics rule out most files and row groups, whichever is filtered on.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sampled rows per range from which the bounds of a column's ranges are taken.
SAMPLED = 200


def publish_table(df: DataFrame, name: str, cluster_by: Sequence[str], rows_per_file: int = 1_000_000) -> str:
    """Replace the table ``name`` with ``df``; returns the new storage folder.

    Rows are written to a fresh snapshot folder under the warehouse, in files that each hold a
    range of every ``cluster_by`` column, as many as the rows need.  Only when all files are written does the
    catalog entry move to them, so a failed run leaves the old table as it was, and readers of
    the old snapshot aren't cut off.  Old snapshots stay until their folders are removed.
    """
    spark = df.sparkSession
    location = _snapshot(spark, name)
    clustered(df, cluster_by, rows_per_file).write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(name) and spark.table(name).schema == df.schema:
        # One change of the catalog, so that the table is there all the time.
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
    return location


def publish_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> None:
    """Replace the table ``name`` with ``df`` in ``buckets`` sorted buckets of ``key``.

    Tables with equally many buckets of one key join on it without a shuffle, as equal keys lie in buckets of the
    same number.  A bucket is read by one task, so a key that holds much of a table is better joined with a shuffle.
    """
    location = _snapshot(df.sparkSession, name)
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", location).mode("overwrite").saveAsTable(name))


def _snapshot(spark: SparkSession, name: str) -> str:
    """A fresh folder under the warehouse for one version of a table."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{name}/snapshot-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


def clustered(df: DataFrame, by: Sequence[str], rows_per_file: int) -> DataFrame:
    """``df`` in partitions that each hold one range of every column in ``by``, for about ``rows_per_file`` rows.

    Each column is cut into 2, 4, 8, ... ranges of equal size, the earlier columns first, until
    there are enough cells; with 64 cells over two columns, a value of either lies in 8 of them.  The
    bits of a row's ranges are interleaved into the number of its cell (Morton, 1966), so that
    neighbouring partitions hold neighbouring values.  Rows that agree in a column are dealt to its ranges by
    a hash of the others, and a cell that still holds too many different rows has several partitions.
    """
    total = df.count()
    bits = max(0, -(-total // rows_per_file) - 1).bit_length()
    shares = [bits // len(by) + (i < bits % len(by)) for i in range(len(by))]
    # The constant stands for the other columns where there are none.
    keys = [F.struct(c, F.xxhash64(F.lit(i), *[o for o in by if o != c])) for i, c in enumerate(by)]
    if not bits:
        return df.coalesce(1).sortWithinPartitions(*by)
    share = min(1.0, (SAMPLED << max(shares)) / total)
    sample = df.sample(share, seed=1).agg(*[F.array_sort(F.collect_list(key)).alias(f"_k{i}") for i, key in enumerate(keys)])
    bounds = sample.select(*[_evenly(F.col(f"_k{i}"), 1 << n).alias(f"_b{i}") for i, n in enumerate(shares)])
    ranks = [_range_of(key, F.col(f"_b{i}"), n) for i, (key, n) in enumerate(zip(keys, shares))]
    order = sorted((level, i) for i, n in enumerate(shares) for level in range(n))
    cell = F.lit(0)
    for level, i in order:
        cell = cell * 2 + F.shiftright(F.col(f"_r{i}"), shares[i] - 1 - level).bitwiseAND(1)
    placed = (df.crossJoin(F.broadcast(bounds))  # one row
              .select(*df.columns, *[rank.alias(f"_r{i}") for i, rank in enumerate(ranks)])
              .select(*df.columns, cell.alias("_cell")))
    # One row per cell, so as many as there will be files.
    cells = placed.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / (2 * rows_per_file)).alias("_files")).collect()
    files, first = 0, []
    for number, needed in sorted(cells):
        first.append((number, files, needed))
        files += needed
    of_cell = df.sparkSession.createDataFrame(first, "_cell int, _first int, _files int")
    file = F.col("_first") + F.pmod(F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind]), F.col("_files"))
    return (placed.join(F.broadcast(of_cell), "_cell").select(*df.columns, file.cast("int").alias("_file"))
            .repartitionById(files, "_file").drop("_file").sortWithinPartitions(*by))


def _evenly(values: Column, ranges: int) -> Column:
    """The values that cut a sorted array into ``ranges`` equal parts."""
    places = F.array(*[F.floor(F.size(values) * r / ranges).cast("int") for r in range(1, ranges)])
    return F.transform(places, lambda place: F.get(values, place)) if ranges > 1 else F.lit(None)


def _range_of(key: Column, bounds: Column, bits: int) -> Column:
    """Number of sorted ``bounds``, of which there are 2**bits - 1, up to ``key``: one bit after the other."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bits))], F.lit(0))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (step > 0) & (F.get(bounds, at + step - 1) <= key), at + step).otherwise(at)) if bits else F.lit(0)


def describe_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per column of each table: table_name, column_name, position, data_type, row_count.

    Row counts come from one count per table; the listing itself is table metadata.
    """
    rows = []
    for name in names:
        table = spark.table(name)
        n = table.count()
        for i, field in enumerate(table.schema.fields, start=1):
            rows.append((name, field.name, i, field.dataType.simpleString(), n))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, row_count bigint")


def write_clustered(df: DataFrame, path: str, by: str, num_files: int | None = None) -> str:
    """Write Parquet files that each hold a contiguous, non-overlapping range of ``by``,
    sorted within the file, so filters on ``by`` skip most files and row groups."""
    n = num_files or df.sparkSession.sparkContext.defaultParallelism
    (df.repartitionByRange(n, F.col(by)).sortWithinPartitions(by)
       .write.mode("errorifexists").parquet(path))
    return path
