"""Money arithmetic: amounts are doubles or floats; sums are exact in cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(c: Column | str) -> Column:
    """The amount rounded to cents (half away from zero) as decimal(18,2).

    NaN and values beyond the decimal range become NULL instead of failing the
    job under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of the amounts rounded to cents, as decimal(18,2)."""
    return F.sum(cents(c)).cast(MONEY)


def money_sum_or_zero(c: Column | str) -> Column:
    """As money_sum, with NULL amounts counting as zero."""
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY))
