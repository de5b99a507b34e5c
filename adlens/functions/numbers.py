"""Money, rounding and ratio expressions.

Spark casts a double to a decimal through the double's shortest decimal text and rounds half
away from zero, so ``1.005`` becomes ``1.01``; that is the rounding every staged amount uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.sources.schemas import FRACTION, MONEY

# A plain decimal number as text: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.lit(0))


def money(c: str | Column) -> Column:
    """Amount rounded half away from zero to 2 places, as ``DECIMAL(18,2)``."""
    return col_(c).cast(MONEY)


def fraction(c: str | Column) -> Column:
    """Unrounded measure held at 6 places (half away from zero), as ``DECIMAL(22,6)``."""
    return col_(c).cast(FRACTION)


def scaled_money(c: str | Column, divisor: int) -> Column:
    """An integer count of minor units (micros, hundredths) as money, exact before rounding."""
    exact = col_(c).cast(T.DecimalType(20, 0)) / F.lit(divisor).cast(T.DecimalType(10, 0))
    return F.round(exact, 2).cast(MONEY)


def is_plain_number(c: str | Column) -> Column:
    return F.coalesce(col_(c).rlike(PLAIN_NUMBER), F.lit(False))


def parse_number_2dp(c: str | Column) -> Column:
    """Decimal text rounded half away from zero to 2 places, as a double; NULL unless plain.

    Rounding to 2 places depends only on the third fraction digit, so the text is cut after
    it before the cast; the result is exact for any length of fraction. A number too long for a
    decimal has no two places left as a double and is cast directly.
    """
    text = col_(c)
    cut = F.regexp_replace(text, r"(\.[0-9]{3})[0-9]+$", "$1")
    value = F.round(cut.try_cast(T.DecimalType(38, 3)), 2).cast(T.DoubleType())
    return F.when(is_plain_number(text), F.coalesce(value, text.try_cast(T.DoubleType())))


def ratio(numerator: str | Column, denominator: str | Column, scale: float = 1.0) -> Column:
    """Quotient of two totals as a double; NULL when the denominator is 0 or NULL."""
    num = col_(numerator).cast(T.DoubleType())
    if scale != 1.0:
        num = num * F.lit(scale)
    return F.try_divide(num, col_(denominator).cast(T.DoubleType()))


def change(current: str | Column, previous: str | Column) -> Column:
    """``current / previous - 1`` as a double; NULL when the previous value is 0 or NULL."""
    return ratio(current, previous) - F.lit(1.0)


def decimal_sum(c: str | Column, scale: int) -> Column:
    """Sum held at ``DECIMAL(38, scale)``; NULL over no rows or only NULLs."""
    return F.sum(col_(c)).cast(T.DecimalType(38, scale))
