"""Keep the arrivals fact current from arrival files read as a stream.

Each micro-batch is reduced to the first complete record per record id, in the
fact's order, and stored in a folder of its own, in one part per range of ids.  A
record replaces the stored fact row only if it comes before every earlier record of
its id.  Those are looked up in earlier batches, so the stream keeps no state, and a
batch that is run again after a stop overwrites its folder and decides the same.

Ids are given out in the order of arrival, so a batch touches few ranges.  It reads
only their parts of earlier batches, and of the fact only the row groups that may hold
their ids: what a batch reads does not grow with the number of batches before it.
New visa types are added to the stored visa dimension.  Once all files are read,
the stored fact equals a batch load of the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitstar.functions.numbers import floor_long
from visitstar.operators.cleaning import first_per_key
from visitstar.operators.keys import id_range, possibly_stored
from visitstar.plans import loads
from visitstar.plans import warehouse as wh
from visitstar.plans.compaction import finish_compaction
from visitstar.plans.loads import Warehouse
from visitstar.session import cut_lineage
from visitstar.sources.schemas import ARRIVALS_SCHEMA, FACT, FACT_REQUIRED, VISA
from visitstar.streaming.upsert import upsert_partitions

# The records each micro-batch brought, one folder per batch.
STREAMED = "streamed_arrivals"

def id_ranges(batch: DataFrame) -> list[int | None]:
    """The ranges that a stored batch touches, read from the names of its parts."""
    return [row["id_range"] for row in batch.select("id_range").distinct().collect()]


def winning_records(batch: DataFrame, batch_id: int, store: Warehouse) -> DataFrame:
    """Store the batch's records and return those that come first of all records of their id so far."""
    spark, folder = store.spark, store.path(STREAMED)
    (wh.kept_fact_records(batch).withColumn("id_range", id_range(floor_long("cicid")))
     .hint("rebalance", "id_range").write.mode("overwrite").partitionBy("id_range").parquet(f"{folder}/batch={batch_id}"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ARRIVALS_SCHEMA if f.name in FACT_REQUIRED)
    records = spark.read.schema(f"{columns}, batch bigint, id_range bigint").parquet(folder)
    new = records.where(F.col("batch") == batch_id)
    earlier = records.where((F.col("batch") < batch_id) & F.col("id_range").isin(id_ranges(new))).join(
        new.select("cicid"), "cicid", "left_semi")
    # of equal records the earliest batch wins, so a repeated record changes nothing
    first = first_per_key(earlier.unionByName(new).drop("id_range"), ["cicid"], [*FACT_REQUIRED[1:], "batch"])
    return first.where(F.col("batch") == batch_id).drop("batch")


def merge_fact_batch(batch: DataFrame, batch_id: int, store: Warehouse) -> None:
    """Upsert one micro-batch of arrival rows into the stored fact."""
    kept = cut_lineage(winning_records(batch, batch_id, store))
    if kept.isEmpty():
        return
    loads.load_visa_dimension(kept, store, allow_empty=True)
    facts = wh.attach_visa_ids(wh.fact_columns(kept), store.read(VISA.name))
    finish_compaction(store, FACT)
    stored = store.read(FACT.name)
    moved = None
    if stored is not None:
        moved = possibly_stored(stored, facts, "cic_id").select("cic_id", *FACT.partition_by).join(
            facts.select("cic_id"), "cic_id", "left_semi")
    upsert_partitions(facts, store.path(FACT.name), FACT.key, FACT.partition_by, moved)


def start_fact_stream(arrivals_stream: DataFrame, store: Warehouse, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_fact_batch(batch, batch_id, store)

    writer = (arrivals_stream.select(*FACT_REQUIRED).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
