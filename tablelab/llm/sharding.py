"""Stable placement of documents on shards through a permutation-filled lookup table.

The table has a prime number of slots.  Every shard ranks all slots by its own permutation,
and the shards take turns claiming their best free slot until none is left.  Shares differ
by one slot at most, and when a shard leaves or joins, few other slots change hands.  The
table's size is fixed by its parameter, never by the data, so it is broadcast, and placing a
document is one hash and one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default number of slots: a prime well above a hundred times the usual number of shards.
SLOTS = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the index of the shard that holds it.  Order and names of ``shards`` decide."""
    if not _is_prime(slots) or not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("needs distinct shards, and a prime number of slots that is no smaller")
    walks = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        walks.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table, free = [-1] * slots, slots
    while free:
        for shard, walk in enumerate(walks[:free]):
            while table[walk[0]] >= 0:
                walk[0] = (walk[0] + walk[1]) % slots
            table[walk[0]] = shard
            free -= 1
    return table


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``key``, ``slot`` and ``shard`` of every row.

    Equal keys always share a shard, on every run and cluster.  A null key counts as a value of
    its own; repeated rows stay; other columns are ignored.
    """
    spark = docs.sparkSession
    held = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    names = F.array(*[F.lit(s) for s in shards])
    table = spark.range(1).select(F.posexplode(held).alias("slot", "at")) \
                 .select("slot", F.get(names, F.col("at").cast("int")).alias("shard"))
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    return docs.select(key, slot.alias("slot")).join(F.broadcast(table), "slot").select(key, "slot", "shard")
