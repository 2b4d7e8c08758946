"""Labels and bands for report columns: CASE expressions with no ``otherwise``,
so anything not listed is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_values(c: str | Column, mapping: dict) -> Column:
    """Equality lookup; unlisted values give NULL."""
    c = _col(c)
    out = None
    for key, label in mapping.items():
        out = F.when(c == F.lit(key), F.lit(label)) if out is None else out.when(c == F.lit(key), F.lit(label))
    return out


# Gender codes with a label; case matters, so 'm' has none.
GENDER_LABELS = {"M": "Male", "F": "Female"}

# Visa categories, as the arrival code list describes them.
VISA_CATEGORIES = {1.0: "Business", 2.0: "Pleasure", 3.0: "Student"}


def gender_label(c: str | Column = "gender") -> Column:
    return map_values(c, GENDER_LABELS)


def visa_category(c: str | Column = "i94visa") -> Column:
    return map_values(c, VISA_CATEGORIES)


def age_band(age: str | Column = "age_of_respondent") -> Column:
    """Children 0-12, Youngster 13-60, Elder over 60; negative or NULL age gives NULL."""
    a = _col(age)
    return (F.when((a >= 0) & (a <= 12), "Children")
            .when((a > 12) & (a <= 60), "Youngster")
            .when(a > 60, "Elder"))


def stay_band(stay_days: str | Column) -> Column:
    """Length-of-stay band of a stay in whole days; NULL stays NULL."""
    s = _col(stay_days)
    return (F.when(s < 0, "negative")
            .when(s == 0, "same day")
            .when(s <= 7, "1-7")
            .when(s <= 30, "8-30")
            .when(s <= 90, "31-90")
            .when(s <= 180, "91-180")
            .when(s > 180, "over 180"))


def nulls_last_key(c: str | Column) -> list[Column]:
    """Sort key parts that order a column ascending with NULLs after every value."""
    c = _col(c)
    return [c.isNull(), c]
