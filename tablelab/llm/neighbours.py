"""Approximate nearest neighbours through learned, balanced partitions.

A neighbour graph over a bounded sample is cut into parts of equal size with as few cut
edges as possible, so near vectors share a part.  A small softmax classifier learns the parts
and then files every vector under its likeliest one.  A query visits its most probable parts
and is compared exactly with all vectors there.  How many parts it visits is set by the
recall that the sample's own neighbours reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.vectors import matrix, usable
from tablelab.operators.relational import first_n_per_key

#: Rows of one part that a task holds while queries pass by.
BLOCK_ROWS = 65_536
#: Parts of a small table; larger ones get more, as far as the sample can tell them apart.
LEAST_PARTS = 16


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` nearest ``rows`` of each query, in no set order."""
    squares = (rows ** 2).sum(axis=1)
    parts = [np.argpartition(squares - 2 * q @ rows.T, min(k, len(rows)) - 1, axis=1)[:, :k].copy()
             for q in np.array_split(queries, len(queries) // 256 + 1)]
    return np.concatenate(parts)


def balanced_parts(near: np.ndarray, start: np.ndarray, parts: int, slack: float = 0.05, rounds: int = 12) -> np.ndarray:
    """Move nodes of a neighbour graph to the part of most of their neighbours, within a size limit.

    ``near`` lists each node's neighbours, ``start`` holds a balanced first division.
    """
    n = len(near)
    part = start.copy()
    most = int(np.ceil(n / parts * (1 + slack)))
    sizes = np.bincount(part, minlength=parts)
    source = np.repeat(np.arange(n), near.shape[1])
    for _ in range(rounds):
        ties = np.zeros((n, parts))
        np.add.at(ties, (source, part[near.ravel()]), 1)
        np.add.at(ties, (near.ravel(), part[source]), 1)
        gain = ties - ties[np.arange(n), part][:, None]
        target = gain.argmax(axis=1)
        moved = 0
        for i in np.argsort(-gain[np.arange(n), target], kind="stable"):
            if gain[i, target[i]] <= 0:
                break
            if sizes[target[i]] < most:
                sizes[part[i]] -= 1
                sizes[target[i]] += 1
                part[i] = target[i]
                moved += 1
        if not moved:
            break
    return part


def _halved(rows: np.ndarray, parts: int) -> np.ndarray:
    """A balanced division by repeated cuts at the median along the widest direction."""
    part = np.zeros(len(rows), dtype=np.int64)

    def cut(at: np.ndarray, first: int, count: int) -> None:
        part[at] = first
        if count > 1 and len(at):
            x = rows[at] - rows[at].mean(axis=0)
            direction = np.linalg.eigh(x.T @ x)[1][:, -1]
            order = at[np.argsort(x @ direction, kind="stable")]
            left = count // 2
            middle = len(at) * left // count
            cut(order[:middle], first, left)
            cut(order[middle:], first + left, count - left)

    cut(np.arange(len(rows)), 0, parts)
    return part


@dataclass
class Router:
    """Softmax classifier over parts, and the number of parts that a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int = 1

    def ranked(self, rows: np.ndarray) -> np.ndarray:
        """Parts from the most to the least probable, for each row."""
        length = np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
        return np.argsort(-(rows / length @ self.weights + self.bias), axis=1, kind="stable")


def fit_router(rows: np.ndarray, parts: int = 16, k: int = 10, recall: float = 0.97, steps: int = 300,
               rate: float = 0.05) -> Router:
    """Divide a sample into balanced parts, learn them, and set the number of probes.

    ``recall`` is the share of the sample's true ``k`` nearest neighbours that must lie in the
    parts visited.  Tiny samples get fewer parts.
    """
    parts = max(1, min(parts, len(rows) // (4 * k)))
    if parts == 1:
        return Router(np.zeros((rows.shape[1], 1)), np.zeros(1))
    near = nearest(rows, rows, k + 1)
    part = balanced_parts(near, _halved(rows, parts), parts)
    x = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    goal = np.eye(parts)[part]
    w, b = np.zeros((x.shape[1], parts)), np.zeros(parts)
    m, v = np.zeros((x.shape[1] + 1, parts)), np.zeros((x.shape[1] + 1, parts))
    for t in range(1, steps + 1):
        z = x @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p = (p / p.sum(axis=1, keepdims=True) - goal) / len(x)
        g = np.vstack((x.T @ p + 1e-5 * w, p.sum(axis=0)))
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        step = rate * np.sqrt(1 - 0.99 ** t) / (1 - 0.9 ** t) * m / (np.sqrt(v) + 1e-9)
        w -= step[:-1]
        b -= step[-1]
    router = Router(w, b)
    ranked = router.ranked(rows)
    place = np.empty_like(ranked)
    np.put_along_axis(place, ranked, np.arange(parts)[None, :].repeat(len(rows), axis=0), axis=1)
    needed = place[np.arange(len(rows))[:, None], ranked[:, 0][near]]
    reached = np.cumsum(np.bincount(needed.ravel(), minlength=parts) - np.bincount(needed[near == np.arange(len(rows))[:, None]], minlength=parts))
    router.probes = int(np.searchsorted(reached, recall * reached[-1])) + 1
    return router


class Block:
    """Rows of one part, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.squares = (vectors ** 2).sum(axis=1)
        self.repeats = len(np.unique(ids)) < len(ids)

    def nearest(self, query_id: int, q: np.ndarray, k: int) -> pd.DataFrame:
        """The ``k`` nearest ids but the query's own, each by its nearest vector."""
        rough = self.squares - 2 * self.vectors @ q
        others = self.ids != query_id
        rough[~others] = np.inf
        some = min(k, len(rough)) - 1
        # Rounding may reorder near ties, so all within it are measured exactly.
        limit = np.inf if self.repeats else np.partition(rough, some)[some] + 1e-9 * (1 + self.squares.max() + q @ q)
        close = np.flatnonzero((rough <= limit) & others)
        exact = np.sqrt(((self.vectors[close] - q) ** 2).sum(axis=1))
        order = np.lexsort((self.ids[close], exact))
        ids, exact = self.ids[close][order], exact[order]
        if self.repeats:
            first = np.sort(np.unique(ids, return_index=True)[1])
            ids, exact = ids[first], exact[first]
        return pd.DataFrame({"query_id": query_id, "vec_id": ids[:k], "score": exact[:k]})


def _search(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Task function over blocks that follow each other, the rows of each before its queries."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, ids, vectors, block = None, [], [], None
        for batch in batches:
            for (*key, asks), rows in batch.groupby(["part", "row_block", "asks"]):  # in the order of the rows
                if key != current:
                    current, ids, vectors, block = key, [], [], None
                if not asks:
                    ids.append(rows["vec_id"].to_numpy())
                    vectors.append(matrix(rows["vector"]))
                elif ids:
                    block = block or Block(np.concatenate(ids), np.concatenate(vectors))
                    yield pd.concat([block.nearest(i, q, k) for i, q in zip(rows["vec_id"], matrix(rows["vector"]))])

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, parts: int | None = None, recall: float = 0.97,
                       sample_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest found rows of each query row by Euclidean distance: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries among them.
    The index is fitted on at most ``sample_rows`` rows and files all of them.  A part is cut into
    blocks of rows, so one that holds many copies is spread over tasks.  Rows are sent to their block once,
    and queries pass by in batches.  ``parts`` grows with the rows unless it is given.

    Ties go to the smaller id.  Rows with null, zero, or non-finite vectors, with a null id, or of another length than
    most, take no part.  A repeated id is found once, by its nearest vector, and asks with its smallest one.  A query
    visits further parts if those it would visit hold fewer than ``k`` other rows.
    """
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) \
                  .select("vec_id", F.col("embedding").alias("vector"), is_query.alias("asks"))
    total, size = rows.agg(F.count(F.lit(1)), F.mode(F.size("vector"))).first()
    rows = rows.filter(F.size("vector") == (size or 0))
    share = min(1.0, sample_rows / max(1, total))
    draw = F.pmod(F.xxhash64("vec_id", F.lit("fit")), F.lit(1 << 30))
    sample = (rows.withColumn("draw", draw).filter(F.col("draw") < int(share * (1 << 30)))
              .orderBy("draw", "vec_id", "vector").limit(sample_rows).toPandas().sort_values("vec_id", kind="stable"))
    parts = parts or max(LEAST_PARTS, total // BLOCK_ROWS)
    router = fit_router(matrix(sample["vector"]), parts, k, recall) if len(sample) else Router(np.zeros((size or 1, 1)), np.zeros(1))
    parts = len(router.bias)

    @F.pandas_udf("array<int>")
    def ranked(vector: pd.Series) -> pd.Series:
        return pd.Series(list(router.ranked(matrix(vector)).astype(np.int32)))

    filed = rows.withColumn("ranked", ranked("vector")).withColumn("part", F.col("ranked")[0])
    counts = dict(filed.groupBy("part").count().collect())
    held = [counts.get(p, 0) for p in range(parts)]
    row_blocks = F.array(*[F.lit(n // BLOCK_ROWS + 1) for n in held])

    sizes = F.array(*[F.lit(n) for n in held])
    within = lambda n: F.aggregate(F.slice("ranked", 1, n), F.lit(0).cast("bigint"), lambda s, p: s + F.get(sizes, p))
    enough = F.filter(F.sequence(F.lit(router.probes), F.lit(parts)), lambda n: (within(n) > k) | (n == parts))
    queries = (filed.filter("asks").groupBy("vec_id").agg(F.min(F.struct("vector", "ranked")).alias("q")).select("vec_id", "q.*")
               .select("vec_id", "vector", F.explode(F.slice("ranked", 1, enough[0])).alias("part"))
               .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.get(row_blocks, F.col("part")) - 1))))
    candidates = filed.select("vec_id", "vector", "part",
                              F.pmod(F.xxhash64("vec_id"), F.get(row_blocks, F.col("part"))).cast("int").alias("row_block"))
    blocks = (candidates.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
              .repartition("part", "row_block").sortWithinPartitions("part", "row_block", "asks"))
    found = blocks.mapInPandas(_search(k), "query_id bigint, vec_id bigint, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))  # a repeated id may lie in several parts
    return (first_n_per_key(found, ["query_id"], [F.col("score"), F.col("vec_id")], k)
            .select("query_id", "rank", "vec_id", "score"))
