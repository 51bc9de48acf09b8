"""Fitted models kept by name in the shared folder, for jobs that score without fitting.

Every save writes a new folder and then adds a line to the register, so a job that reads the model
meanwhile gets the earlier one whole, and a failed save leaves it in place.
"""

from __future__ import annotations

import time
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.session import state_path

_REGISTER = "name string, saved_at double, path string"


def save_model(spark: SparkSession, model: Any, name: str) -> str:
    """Store a fitted model, which has a method ``save``, as ``name`` in place of an earlier one; returns its folder."""
    path = state_path(spark, f"models/{name}-{uuid.uuid4().hex[:12]}")
    model.save(path)
    spark.createDataFrame([(name, time.time(), path)], _REGISTER).coalesce(1).write.mode("append").parquet(_register(spark))
    return path


def load_model(spark: SparkSession, name: str, kind: type) -> Any:
    """The model of class ``kind`` last saved as ``name``."""
    saved: DataFrame = spark.read.schema(_REGISTER).parquet(_register(spark)).filter(F.col("name") == name)
    path = saved.agg(F.max_by("path", "saved_at")).first()[0]
    if path is None:
        raise LookupError(f"no model is stored as {name}")
    return kind.load(path)


def _register(spark: SparkSession) -> str:
    return state_path(spark, "models/register")
