"""Leading principal components of tables with very many columns.

The Gram matrix of d columns has d² entries.  A random subspace a little wider than the wanted
components needs d times that width: each pass over the rows multiplies it by the Gram matrix, which turns it
towards the strongest directions (Halko, Martinsson and Tropp, 2011), until the singular values settle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summed(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
    """Sum over all rows of ``work``, which makes a matrix with one row per feature from a block of rows."""
    names = [f"c{i}" for i in range(columns)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = work(np.vstack(batch["x"].to_numpy()))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame(total, columns=names).rename_axis("feature").reset_index()

    parts = rows.mapInPandas(run, "feature bigint, " + ", ".join(f"{c} double" for c in names))
    sums = parts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    return sums.sort_values("feature")[names].to_numpy()


def leading_components(df: DataFrame, features: str, k: int = 10, spare: int = 20, tolerance: float = 1e-5,
                       most_passes: int = 60) -> DataFrame:
    """``component`` (from 1), ``singular_value`` and ``variance_ratio`` of the centred columns in an array.

    ``features`` names an array of numbers, equally long in all rows; a null or NaN counts as its column's mean.
    The subspace has ``k`` + ``spare`` dimensions, and passes end when no squared singular value changes by more
    than ``tolerance`` of itself.  The driver holds a few matrices of that width, with a row per feature.  Ratios
    are null if nothing varies; no rows give no components.
    """
    known = F.transform(features, lambda v: F.coalesce(v.cast("double"), F.lit(float("nan"))))
    rows = df.select(known.alias("x"))
    sums = _summed(rows, lambda x: np.column_stack((np.nansum(x, axis=0), (~np.isnan(x)).sum(axis=0))), 2)
    means = sums[:, 0] / np.maximum(1, sums[:, 1])
    width = min(len(means), k + spare)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(means), width)))[0]
    values, total = np.zeros(width), 0.0
    for _ in range(most_passes if width else 0):
        def turned(x: np.ndarray, basis: np.ndarray = basis) -> np.ndarray:
            x = np.where(np.isnan(x), 0.0, x - means)
            return np.column_stack((x.T @ (x @ basis), (x ** 2).sum(axis=0)))

        found = _summed(rows, turned, width + 1)
        image, total = found[:, :-1], float(found[:, -1].sum())
        before, values = values, np.clip(np.linalg.eigvalsh(basis.T @ image)[::-1], 0.0, None)
        if width == len(means) or np.all(np.abs(values - before)[:k] <= tolerance * values[:k]):
            break
        basis = np.linalg.qr(image)[0]
    result = [(i + 1, float(np.sqrt(v)), float(v / total) if total else None) for i, v in enumerate(values[:k])]
    return df.sparkSession.createDataFrame(result, "component int, singular_value double, variance_ratio double")
