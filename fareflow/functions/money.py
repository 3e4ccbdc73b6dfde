"""Exact money arithmetic.

Money and distances are two-place decimals, so sums are exact and do not depend
on how rows are partitioned or in which order partial sums combine. Results are
returned as doubles; a mean is the exact sum, as a double, over the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(c: str | Column) -> Column:
    """Exact sum of a decimal column, as a double; NULL when no value is present."""
    return F.sum(_col(c)).cast("double")


def mean(c: str | Column) -> Column:
    """Exact sum over the number of present values, as a double; NULL when none."""
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integers, exactly at any size.

    ``a - a % b`` is a multiple of ``b``, so the decimal division is exact; a
    plain division would round its quotient first, which can carry it across
    an integer when the operands are large.
    """
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - a % b) / b).cast("decimal(38,0)")


def rounded_mean_2(c: str | Column) -> Column:
    """Mean of a two-place decimal rounded to two places, halves away from zero, exactly.

    The sum is taken in cents; the rounded mean in cents is
    sign(s) * floor((2|s| + n) / 2n), computed with integer arithmetic.
    """
    c = _col(c)
    cents = (F.sum(c) * 100).cast("decimal(38,0)")
    n = F.count(c)
    magnitude = floor_div(F.abs(cents) * 2 + n, n * 2)
    rounded_cents = F.when(n > 0, F.signum(cents).cast("decimal(38,0)") * magnitude)
    return (rounded_cents / 100).cast("double")


def rounded_percent_2(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to two places, halves up, for non-negative counts, exactly."""
    hundredths = floor_div(part.cast("decimal(38,0)") * 20000 + whole, whole.cast("decimal(38,0)") * 2)
    return F.when(whole > 0, (hundredths / 100).cast("double"))
