"""Arrival records and visitors per arrival day and port, kept current from a stream.

The counts are a streaming aggregation whose state holds one row per (day,
port).  There is no watermark: a late record is added to its own arrival day
however late it comes.  Each micro-batch emits the days and ports it changed
(update mode) with their new totals, and those rows replace the stored ones,
rewriting only the day partitions they touch.  Totals are absolute, so a
micro-batch replayed after a failure writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitstar.functions.dates import epoch_days_to_date
from visitstar.functions.numbers import floor_int
from visitstar.streaming.upsert import upsert_partitions

KEY = ["arr_date", "port_cd"]


def daily_port_counts(arrivals: DataFrame) -> DataFrame:
    """Per (arrival date, port): records and visitors; rows without a day or port are ignored."""
    rows = arrivals.filter(F.col("arrdate").isNotNull() & ~F.isnan("arrdate")
                           & F.col("i94port").isNotNull())
    return rows.groupBy(epoch_days_to_date("arrdate").alias("arr_date"),
                        F.col("i94port").alias("port_cd")).agg(
        F.count("*").alias("records"),
        F.sum(F.coalesce(floor_int("count", "bigint"), F.lit(0))).cast("bigint").alias("visitors"))


def start_daily_port_traffic(arrivals_stream: DataFrame, target: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``target`` (partitioned by arr_date) current."""
    counts = daily_port_counts(arrivals_stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, target, KEY, ["arr_date"])

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
