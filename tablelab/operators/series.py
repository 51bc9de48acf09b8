"""Annual series stored as a base value plus a nested record of yearly changes.

Each country's series lives in one row, so running totals and growth rates are computed
inside that row with array functions; no shuffle or window over the table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deltas(nested: str, periods: Sequence[int], prefix: str) -> Column:
    return F.array(*[F.col(f"{nested}.{prefix}{p}") for p in periods])


def _cumulative(base: Column, deltas: Column, inclusive: bool) -> Column:
    """For each position i: base + sum of deltas before i (and at i when inclusive), nulls as 0."""
    zero = F.lit(0).cast("bigint")
    shift = 1 if inclusive else 0

    def upto(i):
        part = F.slice(deltas, 1, i + F.lit(shift))
        return base + F.aggregate(part, zero, lambda acc, x: acc + F.coalesce(x, zero))
    return F.transform(deltas, lambda _x, i: upto(i))


def flatten_series(df: DataFrame, key: str, base: str, nested: str, periods: Sequence[int],
                   prefix: str = "year_", keep: Sequence[str] = ()) -> DataFrame:
    """One row per (key, period) with base and the nested change for that period.

    Rows whose nested record is null give no rows; a null change stays null.
    Columns: key, *keep, base, period, delta.
    """
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in periods]).alias("period"),
                          _deltas(nested, periods, prefix).alias("delta"))
    return (df.filter(F.col(nested).isNotNull())
            .select(key, *keep, F.col(base).alias("base"), F.inline(zipped))
            .select(key, *keep, "base", F.col("period").cast("int").alias("period"), "delta"))


def series_measures(df: DataFrame, key: str, base: str, nested: str, periods: Sequence[int],
                    prefix: str = "year_", keep: Sequence[str] = ()) -> DataFrame:
    """Per (key, period): delta, running total and growth rate, plus the final total.

    total(p) = base + sum of changes up to p (nulls as 0); null base gives null totals.
    rate(p) = 100 * delta(p) / total(p - 1), where total before the first period is the
    base; null delta, null base or a zero previous total give a null rate.
    Columns: key, *keep, base, period, delta, total, rate, final_total.
    """
    deltas = _deltas(nested, periods, prefix)
    b = F.col(base)
    staged = (df.filter(F.col(nested).isNotNull())
              .withColumn("_deltas", deltas)
              .withColumn("_totals", _cumulative(b, F.col("_deltas"), inclusive=True))
              .withColumn("_prev", _cumulative(b, F.col("_deltas"), inclusive=False))
              .withColumn("_base", b))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in periods]).alias("period"), F.col("_deltas").alias("delta"),
                          F.col("_totals").alias("total"), F.col("_prev").alias("prev"))
    out = staged.select(key, *keep, F.col("_base").alias("base"),
                        F.element_at(F.col("_totals"), -1).alias("final_total"), F.inline(zipped))
    rate = F.try_divide(F.col("delta") * F.lit(100.0), F.col("prev").cast("double"))
    return out.select(key, *keep, "base", F.col("period").cast("int").alias("period"), "delta", "total",
                      F.when(F.col("prev") != 0, rate).alias("rate"), "final_total")


def growth_label(name: Column, period: Column, total: Column, rate: Column) -> Column:
    """'<name> <period>: <total with thousands separators> (<rate, two decimals>%)', or null."""
    rate_text = F.format_string("%.2f", F.round(rate, 2))
    text = F.concat(name, F.lit(" "), period.cast("string"), F.lit(": "), F.format_number(total, 0),
                    F.lit(" ("), rate_text, F.lit("%)"))
    return F.when(total.isNotNull() & rate.isNotNull(), text)
