"""Exact decimal arithmetic for report figures.

Reports round quotients to a fixed number of places, halves away from zero, on
the exact value. Spark's decimal division rounds the quotient to a working scale
first, which can round twice; doubles lose digits. ``ratio`` uses integral
division of exact decimals instead, so the result is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def ratio(num: Column | str, den: Column | str | int, places: int, result_type: str | None = None) -> Column:
    """``round(num / den, places)``, halves away from zero, exactly.

    ``num`` and ``den`` are integer or decimal columns. The result is NULL when
    either is NULL or ``den`` is zero. The rounded quotient times ``10**places``
    must fit in a long. The result is a decimal with ``places`` digits after the
    point, cast to ``result_type`` when given.
    """
    n = _col(num)
    d = _col(den)
    a = F.abs(n)
    b = F.abs(d)
    scale = Decimal(2 * 10**places)
    # floor((2 * |n| * 10^p + |d|) / (2 * |d|)) is |n / d| * 10^p rounded half up.
    q = F.call_function("div", a * F.lit(scale) + b, b * F.lit(Decimal(2)))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("decimal(20,0)")
    if places:
        value = value * F.lit(Decimal(1).scaleb(-places))
    result = F.when(d != 0, value)
    if result_type:
        result = result.cast(result_type)
    return result


def mean(sum_col: Column | str, count_col: Column | str, places: int, result_type: str | None = None) -> Column:
    """Mean as the exact rounded ratio of a sum to a count; NULL when the count is 0."""
    return ratio(sum_col, count_col, places, result_type)
