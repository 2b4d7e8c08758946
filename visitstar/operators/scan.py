"""Ordered scans over rows that carry state from one row to the next.

A window ordered over a whole table runs in one task.  Here the order column
is cut into chunks of ``chunk_rows`` consecutive values: each chunk is scanned
by its own window partition, and the state entering a chunk comes from a table
with one row per chunk, which is small enough to scan in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 16


def carry_forward(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` among rows with a smaller
    ``order_col`` (NULL when there is none).  ``order_col`` must be unique and non-null."""
    tagged = df.withColumn("__chunk", F.floor(F.col(order_col) / F.lit(chunk_rows)))
    in_chunk = Window.partitionBy("__chunk").orderBy(order_col)
    # One pass per chunk gives both the value carried within the chunk and the
    # value the chunk hands on (the same on every row of the chunk).
    scanned = tagged.select(
        "*",
        F.last(value_col, ignorenulls=True)
        .over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("__within"),
        F.last(value_col, ignorenulls=True)
        .over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("__hands_on"))
    # Already partitioned by chunk, so this aggregation needs no further shuffle.
    chunks = scanned.groupBy("__chunk").agg(F.max("__hands_on").alias("__last"))
    # One row per chunk, so ordering all chunks in one window stays cheap.
    before_chunk = Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    entering = chunks.select("__chunk", F.last("__last", ignorenulls=True)
                             .over(before_chunk).alias("__entering"))
    return (scanned.join(entering, "__chunk", "left")
            .withColumn(out_col, F.coalesce("__within", "__entering"))
            .drop("__chunk", "__within", "__hands_on", "__entering"))
