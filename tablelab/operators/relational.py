"""Generic relational building blocks: ordering with ranks, per-key limits, latest-per-key,
canonical pairs, reshaping, and a distributed global row index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of k rows per task,
    so only the k winners ever meet in one place; the rank window then sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def first_n_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key in ``order``, ranked 1..n.

    Spark plans the rank filter as a group limit that also runs before the shuffle, so a
    key with very many rows sends at most ``n`` rows per task to its reducer.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (nulls lowest).

    A single aggregate keeps a running best row per key, partially per task before the
    shuffle, so a key holding a large share of the rows does not load one reducer.
    """
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order))
    return df.groupBy(*key).agg(best.alias("_best")).select(*key, *[F.col(f"_best.{c}").alias(c) for c in others])


def canonical_pairs(df: DataFrame, a: str, b: str, source: str = "source",
                    target: str = "target") -> DataFrame:
    """Undirected pairs stored once as (lower, higher); null ends drop, self-pairs stay."""
    return (df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
            .select(F.least(a, b).alias(source), F.greatest(a, b).alias(target))
            .distinct())


def pair_members(pairs: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Distinct values appearing at either end of a pair."""
    return pairs.select(F.explode(F.array(F.col(a), F.col(b))).alias(out)).distinct()


def unpivot_columns(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str,
                    value: str) -> DataFrame:
    """Turn value columns into (name, value) rows, one per column and input row; nulls kept."""
    return df.unpivot(list(ids), list(values), name, value)


def with_global_index(df: DataFrame, order: Sequence[Column], index_col: str = "index",
                      start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in a total ``order`` without a single-task window.

    The frame is range-sorted and checkpointed (so partition contents stay fixed), each
    partition is counted, and a row's index is its partition's offset plus its position
    within the partition.  Only one count per partition reaches the driver.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()) \
                  .withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select("_pid", "_first", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    joined = sorted_df.join(F.broadcast(offsets), "_pid")
    idx = F.coalesce(F.col("_off"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + F.lit(start)
    return joined.withColumn(index_col, idx.cast("bigint")).drop("_pid", "_mid", "_first", "_off")


def with_running_totals(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add for every value column ``v`` its sum up to this row (``v_upto``) and over the key (``v_all``).

    Rows are spread by ranges of (key, order), so a key of any size is shared by many tasks.
    Each range is summed on its own, and the totals of the ranges before it, a row per range and
    key, are added.  Rows must differ in (key, order), or their order is arbitrary.
    """
    # The checkpoint fixes which rows a range holds, as its sums are taken in separate steps.
    ranged = df.repartitionByRange(*key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    of_key = Window.partitionBy(*key)
    earlier = of_key.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *key).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    offsets = totals.select("_range", *key, *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}_before")
                                              for v in values],
                            *[F.sum(f"_{v}").over(of_key).alias(f"{v}_all") for v in values])
    within = Window.partitionBy("_range", *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("*", *[F.sum(v).over(within).alias(f"_{v}_within") for v in values])
    return summed.join(offsets, ["_range", *key]).select(
        *df.columns, *[(F.col(f"_{v}_before") + F.col(f"_{v}_within")).alias(f"{v}_upto") for v in values],
        *[f"{v}_all" for v in values])


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, take: dict[str, str],
               ties: Sequence[str] = ()) -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` that has its ``key`` and isn't later.

    Both sides have the columns ``key`` and ``time``; ``take`` maps columns of ``right`` to their new names.  An
    equal time counts as not later.  Among rows of equal time the greatest ``ties`` win, nulls lowest.  The
    taken values are null if there is no such row, and all come from one row.

    Rows of both sides are spread by ranges of (key, time), so a key of any size is shared by many tasks.  The
    last row of ``right`` in each range, one per range and key, is carried on to the ranges after it.
    """
    latest = F.struct(time, *ties)
    known = (right.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
             .select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_side"), latest.alias("_order"),
                     F.struct(*[F.col(c).alias(name) for c, name in take.items()]).alias("_taken")))
    asking = left.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    order = ["_time", "_side", "_order"]
    # The checkpoint fixes which rows a range holds, as it is read twice.
    ranged = (known.unionByName(asking, allowMissingColumns=True).repartitionByRange("_key", *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.filter("_key IS NOT NULL").groupBy("_range", "_key").agg(F.max_by("_taken", "_order").alias("_last"))
               .select("_range", "_key", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    within = Window.partitionBy("_range", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = (ranged.withColumn("_taken", F.last("_taken", ignorenulls=True).over(within)).filter("_side = 1")
             .join(carried, ["_range", "_key"], "left").withColumn("_taken", F.coalesce("_taken", "_carried")))
    return found.select("_row.*", *[f"_taken.{name}" for name in take.values()])
