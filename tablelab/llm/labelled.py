"""Bounded samples of labelled documents, on which the text classifiers are fitted."""

from __future__ import annotations

import zlib
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed features live in this many weights (a power of two); a model is one such array.
SLOTS = 1 << 18


#: Longer features aren't remembered, so that what is takes little memory.
REMEMBERED = 64


def slot(feature: str) -> int:
    """Place of a text feature in the weight array; equal on every machine and run."""
    return _slot(feature) if len(feature) <= REMEMBERED else _slot.__wrapped__(feature)


@lru_cache(maxsize=1 << 18)
def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) & (SLOTS - 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, targets: list[str], max_rows: int,
                    max_chars: int) -> pd.DataFrame:
    """Texts and ``targets`` of about ``max_rows`` labelled documents, on the Spark driver.

    Rows are chosen by a hash of doc_id, so reruns agree.  At most ``max_rows`` label rows are
    chosen before the texts are read, and documents over ``max_chars`` characters don't serve
    for fitting, which bounds the sample's size at any corpus size.  Rows with a null id,
    target or text are left out.  An id with several labels has the greatest of them.
    """
    known = (labels.select("doc_id", *targets).dropna().groupBy("doc_id").agg(F.max(F.struct(*targets)).alias("label"))
             .select("doc_id", "label.*"))
    share = min(1.0, max_rows / max(1, known.count()))
    lot = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30))
    draw = lot < int(share * (1 << 30))
    chosen = F.broadcast(known.filter(draw).orderBy(lot, "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").filter(draw & F.col("text").isNotNull() & (F.length("text") <= max_chars))
    # Only repeated documents can exceed the number of rows here.
    return (texts.join(chosen, "doc_id").select("doc_id", "text", *targets)
            .orderBy(lot, "doc_id", F.xxhash64("text")).limit(max_rows).toPandas()
            .sort_values(["doc_id", "text"], ignore_index=True))
