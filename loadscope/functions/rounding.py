"""Exact decimal rounding done in integer arithmetic.

The procedure rates are exact ratios rounded half-up to two places and then to
a whole number (the stored type is DECIMAL(18,0)), so 2.495 gives 2.50 and then
3.  Rounding a float or a six-place decimal quotient first would move values
such as 2.4949996 across the boundary, so the rounding is done on integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _whole(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative ``a``: without its remainder the quotient is exact, however large ``b`` is."""
    return F.round((a - a % b) / b, 0).cast(_WIDE)


def rate(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-up to 2 places, then half-up to an integer.

    For non-negative ``a`` and positive ``b``: ``((200a + b) div 2b + 50) div 100``.
    Returns DECIMAL(18,0); null when the denominator is not positive.
    """
    a = numerator.cast(_WIDE)
    b = denominator.cast(_WIDE)
    wide = F.when(b > 0, b)
    hundredths = _whole((a * 200 + wide).cast(_WIDE), (wide * 2).cast(_WIDE))
    return F.floor((hundredths + 50) / 100).cast("decimal(18,0)")


def scaled_term(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)`` rounded half-up to 6 places as DECIMAL(10,6); 0 when ``hi = lo``."""
    num = (x - lo).cast(_WIDE)
    den = (hi - lo).cast(_WIDE)
    wide = F.when(den != 0, den)
    millionths = _whole((num * 2000000 + wide).cast(_WIDE), (wide * 2).cast(_WIDE))
    return F.when(den == 0, F.lit(0).cast("decimal(10,6)")).otherwise(
        (millionths.cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(10,6)"))


def percent_count(n: Column, percent: int | float) -> Column:
    """``ceil(n * percent / 100)`` in integers; ``percent`` may have up to four decimals, such as 12.5."""
    return F.floor((n.cast("long") * F.lit(round(percent * 10_000)) + 999_999) / 1_000_000).cast("long")
