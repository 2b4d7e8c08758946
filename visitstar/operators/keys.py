"""Dense, stable surrogate keys.

Ids are numbered 1, 2, ... in the ascending order of a natural key, after an
offset (the largest id already stored).  Keys are range-partitioned, sorted
within partitions and stored in the checkpoint folder, then numbered from
per-partition counts, so no task sees more than its range of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitstar.operators.cleaning import any_of
from visitstar.session import cut_lineage

# Keys per range; the number of ranges follows from the number of keys.
KEYS_PER_RANGE = 200_000


def number_in_order(keys_df: DataFrame, order: list[str], id_col: str,
                    offset: int | Column = 0,
                    keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """Add ``id_col`` = offset + 1, 2, ... in ascending ``order`` (code-point order for text).

    ``keys_df`` must hold distinct, non-null keys.
    """
    offset_col = offset if isinstance(offset, Column) else F.lit(offset).cast("bigint")
    # built once: counting, range sampling and sorting each read the keys
    keys_df = cut_lineage(keys_df)
    parts = keys_df.count() // keys_per_range + 1
    ranged = cut_lineage(keys_df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    # monotonically_increasing_id is (partition << 33) + position within the
    # partition, and positions follow the sort order kept by the checkpoint.
    tagged = ranged.select("*", F.spark_partition_id().alias("__pid"),
                           F.monotonically_increasing_id().alias("__mid"))
    counts = tagged.groupBy("__pid").agg(F.count("*").alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"))
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    # offsets has one row per partition, so broadcasting it is bounded.
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(id_col, (F.col("__base") + position + 1 + offset_col).cast("bigint"))
            .drop("__pid", "__mid", "__base"))


def assign_stable_ids(new_keys: DataFrame, stored: DataFrame | None, key: list[str],
                      id_col: str) -> DataFrame:
    """Ids for keys not yet stored, numbered after the stored maximum.

    Returns only the new rows (key columns plus ``id_col``); stored ids are
    never touched.
    """
    candidates = new_keys.select(*key).dropna().distinct()
    if stored is None:
        return number_in_order(candidates, key, id_col, 0)
    unseen = candidates.join(stored.select(*key), key, "left_anti")
    top = stored.agg(F.max(id_col)).first()[0] or 0
    return number_in_order(unseen, key, id_col, int(top))


# Whole-number keys in a range, and the most ranges that a filter lists one by one.
RANGE_IDS = 1_000_000
MOST_RANGES = 200


def id_range(key: Column) -> Column:
    """The number of the range that a whole-number key lies in."""
    return F.floor(key / RANGE_IDS)


def possibly_stored(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The stored rows whose key lies in a range that the batch touches; others can't match it.

    Keys are given out in the order of arrival, so a batch touches few ranges.  Parquet keeps
    the least and largest key of every row group, and those outside the ranges are not read.
    """
    touched = sorted(row[0] for row in batch.select(id_range(F.col(key))).distinct().collect() if row[0] is not None)
    starts = [r for r, before in zip(touched, [None, *touched], strict=False) if before is None or r - before > 1]
    ends = [r for r, after in zip(touched, [*touched[1:], None], strict=False) if after is None or after - r > 1]
    if len(starts) > MOST_RANGES:
        starts, ends = starts[:1], ends[-1:]
    return stored.where(any_of([F.col(key).between(a * RANGE_IDS, (b + 1) * RANGE_IDS - 1)
                                for a, b in zip(starts, ends, strict=True)]))
