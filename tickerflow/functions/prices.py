"""Price arithmetic as column expressions.

Band tests are decided exactly.  A moving average is ``s / c`` (sum and
count of the closes in its frame), so ``ma >= (1 + band) * prev`` is
rewritten as ``q * s >= (q + p) * c * prev`` with ``band = p / q`` taken
from the decimal text of the band.  Comparing doubles instead would miss an
exact breach such as ``1062.6 >= 1.05 * 1012``.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(band: float | str | Decimal) -> tuple[int, int]:
    """``band`` as an exact fraction ``(p, q)``, read from its decimal text."""
    frac = Fraction(Decimal(str(band)))
    return frac.numerator, frac.denominator


def breach_up(total: Column, count: Column, prev: Column, band=0.05) -> Column:
    """``total / count >= (1 + band) * prev``, exactly; NULL when undecidable."""
    p, q = ratio(band)
    return F.when(count > 0, total * q >= prev * count * (q + p))


def breach_down(total: Column, count: Column, prev: Column, band=0.05) -> Column:
    """``total / count <= (1 - band) * prev``, exactly; NULL when undecidable."""
    p, q = ratio(band)
    return F.when(count > 0, total * q <= prev * count * (q - p))


def in_band(total: Column, count: Column, prev: Column, band=0.05) -> Column:
    """``|total / count - prev| / |prev| <= band``, exactly; false on a zero or NULL divisor."""
    p, q = ratio(band)
    decided = (count > 0) & (prev != 0)
    return F.coalesce(decided & (F.abs(total - prev * count) * q <= F.abs(prev) * count * p), F.lit(False))


def deviation(ma: Column, prev: Column) -> Column:
    """``|ma - prev| / prev`` as a double; NULL on a zero or NULL divisor."""
    return F.abs(F.try_divide(ma - prev, prev))


def pct_drop(price: Column, expected: Column) -> Column:
    """Percentage below the expected price, ``(expected - price) / expected * 100``.

    Evaluated in that order, in doubles, so values match a plain
    ``((e - p) / e) * 100``; negative above the expected price.
    """
    return F.try_divide((expected - price).cast("double"), expected.cast("double")) * F.lit(100.0)


def two_decimals(value: Column) -> Column:
    """Two decimals, half-even on the exact binary value (15.625 -> 15.62), no commas."""
    return F.call_function("format_number", value, F.lit("0.00"))


def alert_message(ticker: Column, drop: Column) -> Column:
    """Alert text such as ``SSI is now dropping 10.00%!``."""
    return F.concat(ticker, F.lit(" is now dropping "), two_decimals(drop), F.lit("%!"))
