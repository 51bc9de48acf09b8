"""Keyed change tables: Parquet partitioned by micro-batch id, read as latest-per-key.

Under a table's folder, ``changes`` holds the rows of each batch.  Every few batches the current
rows are written to a new folder in ``snapshots``, and a row in ``heads`` names it once it is
complete.  Readers take the newest snapshot and the batches after it, so that the rows to read
follow the size of the table and not its history.  Older snapshots and batches stay in place for
replayed batches and running readers; they can be removed once neither needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, key: Sequence[str], compact_every: int = 16) -> None:
    """Write ``df`` as the rows of ``batch_id``, replacing any earlier attempt of that batch.

    After every ``compact_every`` batches, the latest row of each ``key`` goes to a new snapshot.
    """
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{path}/changes"))
    if (batch_id + 1) % compact_every == 0:
        _compact(df.sparkSession, path, batch_id, key)


def _compact(spark: SparkSession, path: str, batch_id: int, key: Sequence[str]) -> None:
    rows = read_changes(spark, path, before=batch_id + 1)
    if rows is None:
        return
    snapshot = f"{path}/snapshots/{uuid.uuid4().hex}"
    others = [c for c in rows.columns if c not in key]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("_r"))
    newest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in others]).write.parquet(snapshot)
    head = spark.range(1).select(F.lit(int(batch_id)).cast("bigint").alias("upto"), F.lit(snapshot).alias("snapshot"))
    head.write.mode("append").parquet(f"{path}/heads")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder ``path``, or None if nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_changes(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot and all later changes, or None if nothing has been written yet.

    With ``before``, only what batches earlier than that one wrote: what this batch must see,
    also when it is replayed.
    """
    changes, heads = _read(spark, f"{path}/changes"), _read(spark, f"{path}/heads")
    if changes is None:
        return None
    if before is not None:
        changes = changes.filter(F.col(BATCH) < before)
        heads = heads.filter(F.col("upto") < before) if heads is not None else None
    head = heads.agg(F.max(F.struct("upto", "snapshot"))).first()[0] if heads is not None else None
    if head is None:
        return changes
    return spark.read.parquet(head.snapshot).unionByName(changes.filter(F.col(BATCH) > head.upto))


def latest(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row of the highest batch id per key, without the batch column."""
    others = [c for c in changes.columns if c not in key and c != BATCH]
    best = F.max_by(F.struct(*others), F.col(BATCH)).alias("_r")
    return changes.groupBy(*key).agg(best).select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


def read_latest(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame | None:
    changes = read_changes(spark, path)
    return None if changes is None else latest(changes, key)
