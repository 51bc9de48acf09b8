"""Chart scales and colour bins as column expressions.

A domain that depends on the data comes from one global aggregate (a single row), which
is cross-joined back to the rows; that side is one row by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear(x: Column, low: Column, high: Column, out=(0.0, 1.0)) -> Column:
    """Affine map of [low, high] onto ``out``, unclamped; null when the domain is empty."""
    span = high - low
    return F.when(span != 0, F.lit(out[0]) + (x - low) / span * (out[1] - out[0]))


def sqrt_ratio(x: Column, top: Column) -> Column:
    """sqrt(x) / sqrt(top); null for negative x or a non-positive top."""
    return F.when((x >= 0) & (top > 0), F.sqrt(x) / F.sqrt(top))


def scaled_magnitude(x: Column, y: Column, low: Column, high: Column, out=(0.0, 1.0)) -> Column:
    """Length of the vector of ``x`` and ``y`` after both are mapped from [low, high] onto ``out``."""
    return F.hypot(linear(x, low, high, out), linear(y, low, high, out))


def log_widened(x: Column, lo_exp: Column, hi_exp: Column, floor: float = 0.1) -> Column:
    """Clamped log10 scale over the domain [10^lo_exp, 10^hi_exp] onto [0, 1].

    Values are first raised to ``floor``; the domain ends are whole powers of ten around
    the smallest and largest raised value, so a floored 0 maps to the low end.
    """
    c = F.greatest(x, F.lit(floor))
    width = hi_exp - lo_exp
    pos = (F.log10(c) - lo_exp) / width
    clamped = F.least(F.greatest(pos, F.lit(0.0)), F.lit(1.0))
    return F.when(x.isNull(), F.lit(None)).when(width == 0, F.lit(0.0)).otherwise(clamped)


def anchor_cuts(anchors: Column, bins: int = 9) -> Column:
    """The ``bins - 1`` interior cuts of a quantile scale over a sorted array of anchor values.

    Cut i is the linearly interpolated quantile at p = i / bins of the anchors, so anchors
    [0, 16] give equal widths and [0, 8, 74] give 1.78, 3.56, 5.33, 7.11, 15.33, ...
    """
    a = F.array_sort(anchors)
    n = F.size(a)

    def cut(i: int) -> Column:
        steps = (n - 1) * i
        lo = F.floor(steps / bins).cast("int")
        a_lo = F.element_at(a, lo + 1)
        a_hi = F.element_at(a, F.least(lo + 2, n))
        # Whole numbers are multiplied before the division, so that a cut on one is met exactly.
        return a_lo + (a_hi - a_lo) * (steps % bins) / bins

    return F.array(*[cut(i) for i in range(1, bins)])


def bin_index(x: Column, cuts: Column) -> Column:
    """Number of cuts at or below x (a value on a cut goes up); null x gives a null bin."""
    return F.when(x.isNotNull(), F.size(F.filter(cuts, lambda c: c <= x)))


def bin_label(bin_col: Column, cuts: Column) -> Column:
    """Legend label of a bin: its lower cut rounded half up, 0 for the first bin."""
    lower = F.element_at(cuts, F.greatest(bin_col, F.lit(1)))
    return (F.when(bin_col == 0, F.lit(0))
            .when(bin_col > 0, F.floor(lower + F.lit(0.5)))).cast("bigint")


def with_global(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (a broadcast of exactly one row)."""
    return df.crossJoin(F.broadcast(stats))
