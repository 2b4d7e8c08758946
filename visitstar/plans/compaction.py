"""Merge the small files that repeated appends leave in a partitioned table.

Parquet folders have no transactions, so a partition is never rewritten from itself:

1. the rows of partitions with too many files are copied to a folder of their own
   and compared with the stored ones;
2. the compaction log notes the finished copy;
3. the partitions are overwritten from the copy, and the log notes the end.

A run stopped before step 2 has changed nothing.  After step 2 the next load,
stream batch or compaction first repeats step 3, so no row is lost or doubled.
"""

from __future__ import annotations

import uuid
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.operators.quality import DataQualityError
from visitstar.sources.schemas import TableSpec
from visitstar.streaming.upsert import empty_partitions

if TYPE_CHECKING:
    from visitstar.plans.loads import Warehouse

TARGET_BYTES = 128 << 20

# One row per copy when it is complete, and another one when it is in place.
COMPACTION_LOG = "compaction_log"
# What is added to a copy's name for the list of partitions that have no rows left.
EMPTIED = "-emptied"
COMPACTION_LOG_SCHEMA = "table_name string, copy string, in_place boolean"


def partition_files(store: Warehouse, spec: TableSpec) -> DataFrame:
    """Data files and their bytes for each stored partition; only file footers are read."""
    files = store.spark.read.parquet(store.path(spec.name)).select(
        *spec.partition_by, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    return files.distinct().groupBy(*spec.partition_by).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def note_copies(store: Warehouse, copies: dict[str, str], in_place: bool) -> None:
    """Note the copy of each table in one file, so that either all of them count or none."""
    rows = [(table, copy, in_place) for table, copy in copies.items()]
    store.spark.createDataFrame(rows, COMPACTION_LOG_SCHEMA).coalesce(1).write.mode(
        "append").parquet(store.path(COMPACTION_LOG))


def put_in_place(store: Warehouse, spec: TableSpec, copy: str) -> None:
    """Overwrite the partitions that a copy holds, and empty those noted beside it."""
    rows = store.spark.read.parquet(store.path(copy))
    if "file_no" in rows.columns:
        # all rows of a new file meet in one task; a file holds about TARGET_BYTES
        rows = rows.repartition(*spec.partition_by, "file_no").drop("file_no")
    else:
        rows = rows.hint("rebalance", *spec.partition_by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*spec.partition_by).parquet(store.path(spec.name)))
    if store.exists(copy + EMPTIED):
        emptied = store.spark.read.parquet(store.path(copy + EMPTIED)).collect()
        empty_partitions(emptied, rows, store.path(spec.name), spec.partition_by)
    note_copies(store, {spec.name: copy}, in_place=True)


def remove_copy(store: Warehouse, copy: str) -> None:
    """Delete the copy that this run made, once its rows are in place."""
    context = store.spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(store.path(copy))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def finish_compaction(store: Warehouse, spec: TableSpec) -> None:
    """Put a complete copy in place that a stopped run left behind.

    Whatever writes to the table calls this first.  The stopped run's copy is kept.
    """
    if not store.exists(COMPACTION_LOG):
        return
    log = store.spark.read.schema(COMPACTION_LOG_SCHEMA).parquet(store.path(COMPACTION_LOG))
    open_copies = log.where(F.col("table_name") == spec.name).groupBy("copy").agg(
        F.bool_or("in_place").alias("in_place")).where("not in_place")
    for row in open_copies.collect():
        put_in_place(store, spec, row["copy"])


def _digest(rows: DataFrame, columns: list[str]) -> tuple:
    """Row count and an order-free digest of all columns."""
    mark = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(mark.cast("decimal(20,0)"))).first())


def compact_partitions(store: Warehouse, spec: TableSpec, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite partitions that hold several small files; returns how many were rewritten.

    A partition smaller than ``target_bytes`` becomes one file.  A larger one is
    rewritten when it has over twice the files it needs.  A repeated run therefore
    finds nothing to do.
    """
    finish_compaction(store, spec)
    needed = F.ceil(F.col("bytes") / target_bytes)
    # one row per partition to rewrite
    chosen = [tuple(row) for row in partition_files(store, spec).withColumn("needed", needed).where(
        F.col("files") > F.when(F.col("needed") > 1, 2 * F.col("needed")).otherwise(1)).select(
        *spec.partition_by, "needed").collect()]
    if not chosen:
        return 0
    stored = store.spark.read.parquet(store.path(spec.name))
    names = [f"chosen_{c}" for c in spec.partition_by]
    types = [stored.schema[c].dataType.simpleString() for c in spec.partition_by]
    wanted = store.spark.createDataFrame(
        chosen, ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True)) + ", needed bigint")
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(spec.partition_by, names, strict=True)]
    rows = stored.join(F.broadcast(wanted), same)

    copy = f"compaction/{spec.name}-{uuid.uuid4().hex[:12]}"
    rows.withColumn("file_no", F.pmod(F.xxhash64(*spec.key), F.col("needed"))).select(
        *stored.columns, "file_no").write.parquet(store.path(copy))
    before = _digest(rows, stored.columns)
    if _digest(store.spark.read.parquet(store.path(copy)), stored.columns) != before:
        raise DataQualityError(f"{spec.name}: the copy differs from the stored rows; nothing rewritten")
    note_copies(store, {spec.name: copy}, in_place=False)
    put_in_place(store, spec, copy)
    after = store.spark.read.parquet(store.path(spec.name)).join(F.broadcast(wanted), same)
    if _digest(after, stored.columns) != before:
        raise DataQualityError(f"{spec.name}: rows changed while files were merged; {copy} holds them all")
    remove_copy(store, copy)
    return len(chosen)


def compaction_report(store: Warehouse, spec: TableSpec, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the arrivals fact: rows, visitors and data files of each partition, before and after."""
    finish_compaction(store, spec)
    before = partition_files(store, spec).collect()
    compact_partitions(store, spec, target_bytes)
    stored = store.spark.read.parquet(store.path(spec.name))
    types = ", ".join(f"b_{c} {stored.schema[c].dataType.simpleString()}" for c in spec.partition_by)
    earlier = store.spark.createDataFrame([tuple(row)[:-1] for row in before], f"{types}, files_before bigint")
    later = partition_files(store, spec).drop("bytes").toDF(*[f"a_{c}" for c in spec.partition_by], "files_after")
    totals = stored.groupBy(*spec.partition_by).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce("count", F.lit(0))).cast("bigint").alias("number_of_visitors"))
    for other, mark in ((earlier, "b"), (later, "a")):
        totals = totals.join(other, [F.col(c).eqNullSafe(F.col(f"{mark}_{c}")) for c in spec.partition_by])
    return totals.select(*spec.partition_by, "records", "number_of_visitors", "files_before", "files_after")
