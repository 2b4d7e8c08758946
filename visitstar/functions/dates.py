"""Day numbers and calendar parts.

Arrival and departure dates are stored as day numbers counted from 1960-01-01;
day 0 is 1960-01-01 itself.  Everything here is a native expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitstar.functions.numbers import floor_int

EPOCH = datetime.date(1960, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_number(c: str | Column) -> Column:
    """Floor of a day-number double as int; NULL and NaN give NULL."""
    return floor_int(c)


def days_to_date(day: str | Column) -> Column:
    """1960-01-01 plus an integer number of days."""
    return F.date_add(F.lit(EPOCH), _col(day))


def epoch_days_to_date(c: str | Column) -> Column:
    """A raw day-number double to a date; fractions are floored, NaN gives NULL."""
    return days_to_date(day_number(c))


def date_to_days(d: str | Column) -> Column:
    return F.datediff(_col(d), F.lit(EPOCH))


def calendar_parts(date_col: str | Column) -> dict[str, Column]:
    """Day of month, month, year, ISO-8601 week and full English weekday name."""
    d = _col(date_col)
    return {
        "arr_day": F.dayofmonth(d),
        "arr_month": F.month(d),
        "arr_year": F.year(d),
        "arr_week": F.weekofyear(d),
        "arr_weekday": F.date_format(d, "EEEE"),
    }


def parse_mmddyyyy(c: str | Column) -> Column:
    """Text in ``mmddyyyy`` form to a date; anything else (``D/S``, ``99999999``) is NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "MMddyyyy"))


def parse_iso_date(c: str | Column) -> Column:
    """Text in ``yyyy-MM-dd`` form, blanks around it allowed, to a date; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
