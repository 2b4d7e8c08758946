"""Row filters and deduplication.

Deduplication keeps the first row of each key in an explicit order, written
as a ranked window filtered to rank 1; Spark applies the limit on the map
side too, so a key that holds a third of all rows is reduced to one row per
task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def require_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every listed column is not NULL (NaN and '' count as present)."""
    return df.filter(all_of([F.col(c).isNotNull() for c in cols]))


def missing_any(cols: list[str]) -> Column:
    return any_of([F.col(c).isNull() for c in cols])


def drop_empty(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows where every listed column (default: all) is NULL."""
    cols = cols or df.columns
    return df.filter(any_of([F.col(c).isNotNull() for c in cols]))


def require_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Keep rows whose text has exactly ``n`` characters, counted as is; NULL is dropped."""
    return df.filter(F.length(F.col(col)) == n)


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  nulls_last: bool = False) -> DataFrame:
    """One whole row per key: the first in ascending order of ``order``.

    Rows equal in every ordering column are told apart by the remaining
    columns (ascending, NULLs first), so the choice is deterministic.
    ``nulls_last`` puts NULLs after every value in each ordering column (by
    default they come first).  NULL keys form one group.

    Written as ``row_number() == 1``: Spark sorts each map partition and keeps
    only the first row per key there (a partial group limit) before the
    shuffle, so a key holding a third of all rows reaches the reducers as one
    row per map task, never as one huge group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    sort = [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in order]
    sort += [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return (df.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1).drop("__rank"))
