"""Tokens for search: runs of ASCII letters and digits or of non-ASCII characters.

Only ASCII letters are folded to lower case; nothing is stemmed or normalised, and
punctuation, blanks, underscores and ASCII dashes separate tokens.  This is the default
full-text tokenizer behaviour of SQLite's FTS3, which the search operators follow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
TOKEN_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def fold_ascii(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters are kept as they are."""
    return F.translate(c, UPPER, LOWER)


def tokens(c: Column) -> Column:
    """Array of tokens of a text column, in order; null text gives null."""
    return F.regexp_extract_all(fold_ascii(c), F.lit(TOKEN_PATTERN), 0)
