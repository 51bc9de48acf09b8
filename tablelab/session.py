"""Session construction and shared scratch space.

Jobs that write intermediate files (exports, round trips, iteration state, streaming
checkpoints) put them under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be a shared file system that every executor can reach.  When it is unset,
a private folder is created only for a local-mode session; on a cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tablelab", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with adaptive execution and skew handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch, configuring one in local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a per-application subfolder; keep scratch beside it.
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tablelab-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared scratch root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/work/{name}-{uuid.uuid4().hex[:12]}"


def state_path(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that later runs of a job find again, to resume from its state."""
    root = checkpoint_root(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{root}/state/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared scratch root and read back.

    Cuts the lineage like a checkpoint but computes the frame only once, and survives lost
    executors because the files lie in the shared folder.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LatestState:
    """The state of a loop, stored round by round; each round's files replace those of the one before."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._path = spark, name, None

    def replace(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back.  The frame returned last time can't be read any more."""
        path = work_path(self._spark, self._name)
        df.write.parquet(path)
        self.clear()
        self._path = path
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the files of the last round, once nothing reads them any more."""
        if self._path:
            old = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
            old.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
            self._path = None
