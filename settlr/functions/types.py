"""Decimal types used across the engine.

Published columns are ``decimal(38,9)``.  Spark drops places when an operation on such
operands could need more than 38 digits, so intermediate values are ``decimal(34,9)``:
sums of up to five terms keep all nine places.  Products are put together from whole and
fractional parts, each of which fits, so they are exact before they are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

OUT = DecimalType(38, 9)
MONEY = DecimalType(34, 9)
RATIO = MONEY
#: Operands of a quotient or of several products in a row that keep more than nine places.
NARROW = DecimalType(21, 9)
WHOLE, FRACTION = DecimalType(28, 0), DecimalType(9, 9)


def money(c: Column) -> Column:
    """Narrow a value to the working money type."""
    return c.cast(MONEY)


def ratio(c: Column) -> Column:
    """Narrow a value to the working ratio type."""
    return c.cast(RATIO)


def out(c: Column) -> Column:
    """Widen a value to the published ``decimal(38,9)`` type."""
    return c.cast(OUT)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def nz(c: Column) -> Column:
    """NULL taken as zero, in the working money type."""
    return F.coalesce(money(c), zero())


def _parts(c: Column) -> tuple[Column, Column]:
    """Whole and fractional part, both with the value's sign."""
    whole = F.when(c < 0, F.ceil(c)).otherwise(F.floor(c)).cast(WHOLE)
    return whole, (c - whole).cast(FRACTION)


def mul(a: Column, b: Column) -> Column:
    """Product rounded half up to 9 places, exact for operands of any size whose product fits."""
    (whole_a, part_a), (whole_b, part_b) = _parts(money(a)), _parts(money(b))
    return money(money(whole_a * whole_b) + money(whole_a * part_b) + money(part_a * whole_b)
                 + money(F.round(part_a * part_b, 9)))


def div(a: Column, b: Column) -> Column:
    """Quotient rounded half up to 9 places, for operands of any size; NULL on a zero or NULL divisor.

    Spark keeps six places of a quotient of such operands.  So this is long division: the
    first two places come with the whole part, of which nothing is rounded, and the
    remainder gives one more place and the six that follow.
    """
    a, b = a.try_cast(MONEY), F.nullif(b.try_cast(MONEY), zero())
    hundredfold = (a * F.lit(100).cast("decimal(3,0)")).cast("decimal(37,9)")
    rest = (hundredfold % b).cast(MONEY)
    first = F.try_divide(hundredfold - rest, b).try_cast("decimal(27,0)")
    last = (F.try_divide(rest * F.lit(10).cast("decimal(2,0)"), b)).cast("decimal(8,6)")
    return money(money(first * F.lit("0.01").cast("decimal(2,2)")) + last * F.lit("0.001").cast("decimal(3,3)"))


div_money = div


def least_strict(a: Column, b: Column) -> Column:
    """``least`` that is NULL when either input is NULL (Spark's skips NULLs)."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.least(a, b))


def greatest_strict(a: Column, b: Column) -> Column:
    """``greatest`` that is NULL when either input is NULL."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.greatest(a, b))
