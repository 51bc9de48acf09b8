"""Near-duplicate documents by 64-bit SimHash and a byte-position inverted index.

A fingerprint is eight bytes.  Two fingerprints that differ in at most three bits share at
least five bytes at the same positions, and any five of eight positions hold three from the
first half or three from the second.  The index therefore posts every distinct fingerprint
under its eight half-triples of positional bytes; a pair met in a posting list is tallied
over all eight positions, kept from five matches on, and then verified bit by bit.

Equal fingerprints are merged before any comparison, so copies cost one entry.  Posting
lists are dealt out in blocks of bounded size, and a task returns only the links that join
its block into groups, never all pairs of a list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.operators.graph.components import connected_components
from tablelab.session import stored

HASH_SEED = 42
#: Positions of the bytes that form a posting key: three within either half.
TRIPLES = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
_STEP = 1 << 16
#: Bits of every byte value, lowest first, and the place of each position's 256 counters.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACES = np.arange(8) * 256


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of one text; 0 for a null text or one without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words_per_shingle, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], dtype="<u8")
    counts = np.zeros(8 * 256, dtype=np.int64)
    for at in range(0, len(hashes), _STEP):
        part = hashes[at:at + _STEP].view(np.uint8).reshape(-1, 8) + _PLACES
        counts += np.bincount(part.ravel(), minlength=8 * 256)
    ones = (counts.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words_per_shingle: int = 3) -> Column:
    """SimHash of a text column over word shingles, as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; every
    shingle counts as often as it occurs.  A text with fewer words is one shingle.
    """
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return simhash(text)


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _postings(distinct: DataFrame) -> DataFrame:
    """One row (list, code) per half-triple: the triple's number and its three bytes as one key."""
    keys = [F.lit(i << 24) + _byte(F.col("code"), a) * 65536 + _byte(F.col("code"), b) * 256 + _byte(F.col("code"), c)
            for i, (a, b, c) in enumerate(TRIPLES)]
    return distinct.select(F.explode(F.array(*keys)).alias("list"), "code")


def _spanning_links(max_bits: int):
    """For one block pair of a posting list: links that join everything connected inside it."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        left = np.unique(rows["code"].to_numpy())
        out: list[tuple[int, int]] = []
        while len(left):
            root, left = left[0], left[1:]
            frontier = [root]
            while frontier and len(left):
                differing = left ^ frontier.pop()
                near = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
                near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_bits
                out += [(int(root), int(x)) for x in left[near]]
                frontier += list(left[near])
                left = left[~near]
        return pd.DataFrame(out, columns=["source", "target"], dtype="int64")

    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, block_rows: int = 2048, pair_rows: int = 32) -> DataFrame:
    """Links ``(source, target)`` that connect all fingerprints (column ``code``) within ``max_bits``.

    The guaranteed number of shared positional bytes is ``8 - max_bits``, so ``max_bits`` may
    be at most 3.  Lists up to ``pair_rows`` are compared pair by pair in a join; longer ones,
    as groups of near copies make them, are cut into blocks of about ``block_rows``, and each pair
    of blocks returns a spanning set of links, fewer than it has rows.  Either way no link is
    lost between components.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    postings = _postings(distinct)
    lists = postings.groupBy("list").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(postings.join(lists, "list"), "postings")

    short = shared.filter(F.col("n") <= pair_rows)
    differing = F.col("a.code").bitwiseXOR(F.col("b.code"))
    matches = sum((_byte(differing, p) == 0).cast("int") for p in range(8))
    pairs = (short.alias("a").join(short.alias("b"), (F.col("a.list") == F.col("b.list"))
                                   & (F.col("a.code") < F.col("b.code"))
                                   & (matches >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
             .select(F.col("a.code").alias("source"), F.col("b.code").alias("target")))

    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("code"), blocks).cast("int")
    long = (shared.filter(F.col("n") > pair_rows)
            .select("list", "code", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .select("list", "code", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .groupBy("list", "low", "high").applyInPandas(_spanning_links(max_bits), "source bigint, target bigint"))
    return pairs.unionByName(long)


def _grouped(codes: DataFrame, max_bits: int) -> DataFrame:
    """(code, group) for every distinct fingerprint; the group is its component's smallest code."""
    distinct = codes.select("code").distinct()
    parts = connected_components(fingerprint_links(distinct, max_bits))
    return (distinct.join(parts, distinct["code"] == parts["vertex"], "left")
            .select("code", F.coalesce("component", "code").alias("group")))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    doc_id reachable over links.  Null, empty and blank texts share fingerprint zero and link
    like any other; repeated rows stay; other columns are ignored; no rows give no rows.
    """
    codes = stored(docs.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("code")), "fingerprints")
    groups = _grouped(codes, max_bits)
    lowest = codes.groupBy("code").agg(F.min("doc_id").alias("low"))
    members = lowest.join(groups, "code")
    firsts = members.groupBy("group").agg(F.min("low").alias("component_id"))
    named = members.join(firsts, "group").select("code", "component_id")
    return codes.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the smallest doc_id.

    Of several rows with that doc_id exactly one stays.
    """
    held = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                              fingerprints(F.col("text"), words_per_shingle).alias("code")), "fingerprinted")
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row"))
    best = held.groupBy("code").agg(F.min(order).alias("best"))
    keep = (best.join(_grouped(held, max_bits), "code").groupBy("group").agg(F.min("best").alias("best"))
            .select(F.col("best.row").alias("row")))
    return held.join(keep, "row", "left_semi").select("doc.*")
