"""Near-duplicate embeddings: exact cosine links by a dual traversal of cover trees.

On unit vectors, a cosine of at least c is a distance of at most t = sqrt(2 - 2c).  The
vectors of a label are dealt into blocks; each pair of blocks is one unit of work, in which
a cover tree is built over either block: every node covers its members within a radius, and
its children cover them within half of it.  Both trees are walked together.  A pair of nodes
further apart than their radii and t together holds no link and is pruned; a pair that lies
within t altogether is linked whole; the rest is opened, down to single vectors, whose
cosines decide.

Exact copies are merged before the comparison.  Blocks return one row per linked vector, its
number of links and a vector that it is connected with, never the pairs themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.vectors import matrix, usable
from tablelab.operators.graph.components import connected_components
from tablelab.session import stored

#: Distinct vectors of a label that form one block.
BLOCK_ROWS = 2048
#: Nodes of up to this many members are compared vector by vector.
_LEAF = 24
#: Margin for rounding, within which single cosines decide instead of bounds.
_MARGIN = 1e-7


@dataclass
class Node:
    """Members of a cover tree's node; all lie within ``radius`` of the first."""

    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, members: np.ndarray) -> Node:
    """Cover tree over the given rows of ``x`` with halving radii and nested centres."""
    cosines = x[members] @ x[members[0]]
    node = Node(members, float(_distance(cosines.min())))
    if len(members) > _LEAF and node.radius > _MARGIN:
        near = x[members] @ x[members].T >= 1 - node.radius ** 2 / 8  # within half the radius
        np.fill_diagonal(near, True)
        rest = np.ones(len(members), dtype=bool)
        for i in range(len(members)):
            if rest[i]:
                node.children.append(cover_tree(x, members[near[i] & rest]))
                rest &= ~near[i]
    return node


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class Links:
    """Links found so far: weighted counts per vector, and which vectors hang together."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.counts = np.zeros(len(copies), dtype=np.int64)
        self._parent = np.arange(len(copies))

    def root(self, i: int) -> int:
        while self._parent[i] != i:
            self._parent[i] = self._parent[self._parent[i]]
            i = self._parent[i]
        return int(i)

    def _unite(self, i: int, others: np.ndarray) -> None:
        top = self.root(i)
        for j in np.unique(self._parent[others]):
            if (r := self.root(j)) != top:
                self._parent[max(r, top)] = min(r, top)
                top = min(r, top)
        self._parent[others] = top

    def whole(self, a: np.ndarray, b: np.ndarray) -> None:
        """Every vector of ``a`` links with every one of ``b``."""
        self.counts[a] += self.copies[b].sum()
        self.counts[b] += self.copies[a].sum()
        self._unite(int(a[0]), np.concatenate((a, b)))

    def single(self, x: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> None:
        """Link the vectors of ``a`` and ``b`` by their cosines; with ``a`` as ``b``, each pair once."""
        for at in range(0, len(a), 512):
            rows = a[at:at + 512]
            linked = x[rows] @ x[b].T >= least
            if a is b:
                linked &= np.arange(len(b))[None, :] > np.arange(at, at + len(rows))[:, None]
            self.counts[rows] += linked @ self.copies[b]
            self.counts[b] += self.copies[rows] @ linked
            for i in np.flatnonzero(linked.any(axis=1)):
                self._unite(int(rows[i]), b[linked[i]])


def traverse(x: np.ndarray, first: Node, second: Node, least: float, links: Links) -> None:
    """Find all links between two nodes, or within one if both are the same."""
    reach = float(_distance(np.float64(least)))
    todo = [(first, second)]
    while todo:
        a, b = todo.pop()
        if not a.children and not b.children:
            links.single(x, a.members, b.members, least)
            continue
        left, right = a.children or [a], b.children or [b]
        centres, radii, lone = _parts(left)
        others, other_radii, other_lone = _parts(right)
        # Single vectors on both sides: their cosines at once.
        mine = centres[lone]
        links.single(x, mine, mine if a is b else others[other_lone], least)
        apart = _distance(x[centres] @ x[others].T)
        bound = radii[:, None] + other_radii
        near = (apart <= bound + reach + _MARGIN) & ~(lone[:, None] & other_lone)
        if a is b:
            near = np.triu(near, 1)
            todo += [(n, n) for n in left if len(n.members) > 1]
        inside = near & (apart + bound <= reach - _MARGIN)
        for i, j in np.argwhere(inside):
            links.whole(left[i].members, right[j].members)
        todo += [(left[i], right[j]) for i, j in np.argwhere(near & ~inside)]


def _parts(nodes: list[Node]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres and radii of nodes, and which hold a single vector."""
    return (np.array([n.members[0] for n in nodes]), np.array([n.radius for n in nodes]),
            np.array([len(n.members) == 1 for n in nodes]))


def _linked_block(least: float):
    """Links between two blocks of one label, or within one: a row per linked vector."""
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rep", ignore_index=True)
        x = matrix(rows["vector"])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        links = Links(rows["copies"].to_numpy())
        own = rows["own"].to_numpy()
        low, high = rows["low"][0], rows["high"][0]
        trees = [cover_tree(x, np.flatnonzero(own == k)) for k in sorted({low, high}) if (own == k).any()]
        if low == high or len(trees) == 2:
            traverse(x, trees[0], trees[-1], least, links)
        at = np.flatnonzero(links.counts)
        ids = rows["rep"].to_numpy()
        return pd.DataFrame({"rep": ids[at], "links": links.counts[at], "root": ids[[links.root(i) for i in at]]})

    return linked


def linked_vectors(vectors: DataFrame, least: float = 0.93, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links and component of every row: vec_id, n_links, component_id, kept.

    Rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) link if their labels are equal and
    not null and their cosine is at least ``least``.  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest vec_id reachable, and ``kept`` marks it.  Null,
    zero and non-finite vectors link with nothing; vectors of different lengths don't link with
    each other.  Repeated rows count as copies.
    """
    copy = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit("copy"), "embedding").alias("h2")]
    can = F.col("label").isNotNull() & usable(F.col("embedding"))
    rows = vectors.select("vec_id", F.when(can, F.struct(F.col("label"), F.size("embedding").alias("size"), *copy)).alias("code"))
    distinct = stored(vectors.filter(can)
                      .groupBy(F.struct(F.col("label"), F.size("embedding").alias("size"), *copy).alias("code"))
                      .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
                           F.any_value("embedding").alias("vector")), "vectors")
    group = [F.col("code.label").alias("label"), F.col("code.size").alias("size")]
    blocks = distinct.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    dealt = (distinct.select("rep", "copies", "vector", *group).join(blocks, ["label", "size"])
             .withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    found = stored(dealt.groupBy("label", "size", "low", "high")
                   .applyInPandas(_linked_block(least), "rep bigint, links bigint, root bigint"), "links")
    parts = connected_components(found, "rep", "root")
    counted = (distinct.select("code", "rep", "copies")
               .join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
               .join(parts.withColumnRenamed("vertex", "rep"), "rep", "left")
               .select("code", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(counted, "code", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
