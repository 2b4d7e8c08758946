"""Numeric conversions that are safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_int(c: str | Column, to: str = "int") -> Column:
    """Floor a double to an integer type; NULL and NaN give NULL, overflow gives NULL."""
    c = _col(c)
    return F.floor(F.nanvl(c, F.lit(None).cast("double"))).try_cast(to)


def floor_long(c: str | Column) -> Column:
    return floor_int(c, "bigint")


def is_nan_or_null(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | F.isnan(c)


def text_to_int(c: str | Column) -> Column:
    """Text to int: an integer without a fraction part, blanks around it allowed; else NULL."""
    return F.trim(_col(c)).try_cast("int")


def text_to_decimal(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Text to a decimal, rounded half up to ``scale``; text that is not a number gives NULL."""
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def text_to_exact_decimal(c: str | Column) -> Column:
    """Text to a wide decimal without loss, for exact sums and means."""
    return F.trim(_col(c)).try_cast("decimal(38,18)")


def exact_mean_2dp(total: Column, n: Column) -> Column:
    """Mean of exact decimals rounded half up to 2 places, as decimal(10,2).

    ``avg`` on decimals keeps only 4 more digits than its input, which can
    round a mean just under a half-cent up; dividing the exact sum by the count
    keeps 18 digits, enough for any realistic count.
    """
    return F.round(total / n.cast("decimal(20,0)"), 2).try_cast("decimal(10,2)")
