"""Mixing document sources to target weights, to the word.

Every source gets a budget of words from its weight.  Its documents are put in a hash-random
order, running totals of their sizes are taken over that order, and the source is cut where
its budget ends; a budget above the source's size starts further epochs over the same order.

The running totals are distributed: the random keys are cut into ranges, as many per source
as its documents need, sizes are summed per range, and only documents of one range meet in a
task.  So a source that holds most of the corpus is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.session import stored

#: Documents per key range, on average.
RANGE_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """``source``, ``source_size``, ``source_rows`` and ``target`` (in words) of each source.

    Sources in code point order, null last, take the ``weights`` in turn and share the total of
    all sizes.  No target exceeds ``most_epochs`` times its source's size; what is over goes to
    the others by weight.  The sources are sorted by the level at which they fill up: those
    before the common level are full, the rest share what remains.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    # These windows see one row per source.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))).cast("int"))
    most = F.col("source_size") * float(most_epochs)
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level that the sources from here on reach if all earlier ones are full.
    level = (F.col("all_size") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(left)
    first = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(Window.partitionBy())
    return (total.withColumn("weight", weight).withColumn("most", most).withColumn("fills_at", most / F.col("weight"))
            .withColumn("all_size", F.sum("source_size").over(Window.partitionBy()))
            .withColumn("level", level).withColumn("common", first["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))))
            .select("source", "source_size", "source_rows", "target"))


def mix(docs: DataFrame, size: Column, weights: Sequence[float] = (1, 2, 3), most_epochs: float = 3,
        seed: int = 0, keep: Sequence[str] = ("doc_id",), order: Column | None = None) -> DataFrame:
    """What the mix takes of every document, to the word.

    Returns the ``keep`` columns and ``size``, ``source_size``, ``target``, ``before`` (words of
    the source ahead of the document in the order, a hash of ``order`` or else of all that is kept) and ``taken``: its words times the
    full epochs, plus what the last, partial epoch takes of it.  The words taken from a source
    add up to its rounded target.  Reruns agree.  Null sources form a source; documents without
    words give none; repeated rows count as often as they occur.
    """
    names = [f"k{i}" for i in range(len(keep))]
    sizes = stored(docs.select(F.struct(*[F.col(k).alias(n) for k, n in zip(keep, names)]).alias("kept"),
                               F.col("source").alias("source"), size.alias("size"),
                               *([] if order is None else [order.alias("order")])), "sizes")
    targets = source_targets(sizes, weights, most_epochs)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *(["kept"] if order is None else ["order"]), "size"), 1)
    # The bit pattern of the key as a share of its range, times the number of ranges.
    ranges = F.ceil(F.col("source_rows") / RANGE_ROWS)
    placed = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("key", key).withColumn("range", F.floor(F.col("key") / F.lit(2.0 ** 63) * ranges)))
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
               .select(F.col("source").alias("of"), F.col("range").alias("at"),
                       F.coalesce(F.sum("range_size").over(ahead), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source", "range").orderBy("key", "kept", "size") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("bigint")
    full = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - full * F.col("source_size")
    return (placed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
            .withColumn("before", F.col("offset") + F.col("inside"))
            .withColumn("taken", full * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before"))))
            .select(*[F.col(f"kept.{n}").alias(k) for k, n in zip(keep, names)],
                    "size", "source_size", "target", "before", F.col("taken").cast("bigint").alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: float = 3,
                    seed: int = 0) -> DataFrame:
    """The mix itself: whole documents with all their columns, repeated once per epoch that takes them.

    A document that a budget ends in stays whole if at least half of it is within the budget.
    Documents are ordered by a hash of id and text, so that however the rows lie, the same ones are taken.
    """
    held = stored(docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), F.col("text").alias("text"),
                              F.monotonically_increasing_id().alias("row")), "mixing")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = (mix(held, word_count(F.col("text")), weights, most_epochs, seed, keep=["row"], order=F.xxhash64("doc.doc_id", "text"))
             .filter("taken > 0").select("row", copies.alias("copies")).filter("copies > 0"))
    return (held.select("row", "doc").join(taken, "row")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("epoch")).select("doc.*"))
