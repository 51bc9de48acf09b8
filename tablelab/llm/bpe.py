"""Byte-level BPE: exact encoding and decoding of texts of any length by tree reduction.

Encodings of neighbouring text segments form a monoid.  A text is halved until the pieces
are short, each piece is encoded by itself, and neighbours are joined: the tokens around
the boundary are replaced by those of a window that grows until both of its edges lie where
white space follows other text.  The split pattern never matches across such a place, and
never looks behind it, so the tokens outside the window are those of the whole text.
Decoding concatenates the bytes of halves in the same way.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary column, the
form in which training jobs store and map them.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
LEAF_TOKENS = 1 << 16
_FIRST_WINDOW = 64
#: White space after another character: no match of the pattern reaches across.
_CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")


class ByteBpe:
    """Encoder and decoder over one file of token ranks."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._plain = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
        for token, rank in table.items():
            self._sizes[rank] = len(token)

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self._plain.encode_ordinary(text), dtype="<u4")

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
        """Token ids of the whole text; the empty text has none."""
        if len(text) <= max(1, leaf_chars):
            return self._leaf(text)
        middle = len(text) // 2
        left, right = self.encode(text[:middle], leaf_chars), self.encode(text[middle:], leaf_chars)
        return self._join(text, middle, left, right)

    def _join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        start, end = _cut_before(text, middle), _cut_after(text, middle)
        keep = len(left) - self._tokens_within(left[::-1], len(text[start:middle].encode()))
        skip = self._tokens_within(right, len(text[middle:end].encode()))
        return np.concatenate((left[:keep], self._leaf(text[start:end]), right[skip:]))

    def _tokens_within(self, ids: np.ndarray, size: int) -> int:
        """How many of the first tokens make up ``size`` bytes."""
        step, taken = _FIRST_WINDOW, 0
        while size and (total := int(self._sizes[ids[:step]].sum())) < size:
            step *= 2
        if size:
            taken = int(np.searchsorted(np.cumsum(self._sizes[ids[:step]]), size)) + 1
        return taken

    def decode(self, ids: np.ndarray, leaf_tokens: int = LEAF_TOKENS) -> bytes:
        """The bytes that the tokens stand for."""
        if len(ids) <= max(1, leaf_tokens):
            return self._plain.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle], leaf_tokens) + self.decode(ids[middle:], leaf_tokens)


def _cut_before(text: str, at: int) -> int:
    """The last cut at or before ``at``, sought in growing windows; 0 if there is none."""
    size = _FIRST_WINDOW
    while at > size:
        if cuts := [m.start() for m in _CUT.finditer(text, at - size, at + 1) if m.start() <= at]:
            return cuts[-1]
        size *= 4
    return max((m.start() for m in _CUT.finditer(text, 0, at + 1) if m.start() <= at), default=0)


def _cut_after(text: str, at: int) -> int:
    """The first cut after ``at``; the text's end if there is none."""
    found = _CUT.search(text, at + 1)
    return found.start() if found else len(text)


@lru_cache(maxsize=2)
def codec_of(ranks: bytes) -> ByteBpe:
    """The codec of a rank file's contents, built once per process."""
    return ByteBpe(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """Contents of a rank file; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoded(text: Column, ranks: bytes) -> Column:
    """Packed token ids of a text column; null counts as empty, and empty texts have no tokens."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = codec_of(ranks)
        return pd.Series([codec.encode(t or "").tobytes() for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes behind a column of packed token ids; null counts as no tokens."""
    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        codec = codec_of(ranks)
        return pd.Series([codec.decode(np.frombuffer(p or b"", dtype="<u4")) for p in packed], dtype=object)

    return decode(ids)
