"""Parsing raw text numbers and deriving 0/1 flags from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or signed decimal with an optional exponent, e.g. "38.34", "-5", ".5", "2.20E+07".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text to double after trimming blanks; empty, blank or malformed text gives null, never 0.

    Thousands separators, currency signs, "N/A" and the like are rejected rather than guessed.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def flag_threshold(c: str | Column, above: float) -> Column:
    """1 when the value is strictly above ``above``, 0 when not, null when the value is null."""
    return (_col(c) > F.lit(above)).cast("int")


def flag_keywords(c: str | Column, words) -> Column:
    """1 when the text contains any of ``words`` as a case-sensitive substring on any line.

    Substrings count: "sale" matches "wholesale".  Null text gives a null flag.
    """
    import re
    pattern = "|".join(re.escape(w) for w in words)
    return _col(c).rlike(pattern).cast("int")
