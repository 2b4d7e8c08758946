"""Replace rows by key in a partitioned Parquet table, one micro-batch at a time.

Parquet has no MERGE; instead the partitions a batch touches are rebuilt
(stored rows of those partitions whose key is not in the batch, plus the batch
rows) and written back with dynamic partition overwrite, which leaves every
other partition untouched.  The rebuilt partitions are materialized in the
checkpoint folder first, because Spark cannot overwrite files it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from visitstar.session import cut_lineage

# Rows of one partition that a task writes, about.
ROWS_PER_FILE = 1_000_000


def path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def dealt_to_partitions(rows: DataFrame, key: list[str], partition_by: list[str]) -> DataFrame:
    """Bring the rows of a partition together, so that it gets few files; a large one is dealt to several tasks.

    The session of a stream plans without adaptive execution and ignores a rebalance hint.
    ``rows`` are read twice.
    """
    largest = rows.groupBy(*partition_by).count().agg(F.max("count")).first()[0] or 0
    return rows.repartition(*partition_by, F.pmod(F.hash(*key), F.lit(largest // ROWS_PER_FILE + 1)))


def upsert_partitions(batch: DataFrame, target: str, key: list[str], partition_by: list[str],
                      moved_from: DataFrame | None = None) -> None:
    """Write ``batch`` into ``target``, replacing stored rows with the same key.

    ``moved_from`` lists (key + partition columns) of stored rows that the
    batch replaces from other partitions, so that those partitions are rebuilt
    too.  When keys never change partition it can be left out.
    """
    spark = batch.sparkSession
    columns = batch.columns
    # a batch may be the result of a whole aggregation, and is read several times
    batch = cut_lineage(batch)
    if batch.isEmpty():
        return
    if not path_exists(spark, target):
        (dealt_to_partitions(batch, key, partition_by).write.mode("overwrite")
         .partitionBy(*partition_by).parquet(target))
        return
    stored = spark.read.parquet(target).select(*columns)
    touched = batch.select(*partition_by)
    if moved_from is not None:
        touched = touched.unionByName(moved_from.select(*partition_by))
    # One row per touched partition: a set bounded by the partition count.
    touched = touched.distinct().select(*[F.col(c).alias(f"__touched_{c}") for c in partition_by])
    same_partition = [stored[c].eqNullSafe(F.col(f"__touched_{c}")) for c in partition_by]
    kept = (stored.join(F.broadcast(touched), same_partition, "left_semi")
            .join(batch.select(*key), key, "left_anti"))
    merged = cut_lineage(kept.unionByName(batch))
    # found before the write, which replaces the files that the touched rows are read from
    emptied = _emptied(touched.toDF(*partition_by), merged, partition_by) if moved_from is not None else []
    (dealt_to_partitions(merged, key, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(target))
    empty_partitions(emptied, merged, target, partition_by)


def _emptied(touched: DataFrame, merged: DataFrame, partition_by: list[str]) -> list[Row]:
    """Touched partitions that have no rows left; at most one row per partition."""
    left = merged.select(*partition_by).distinct().toDF(*[f"__left_{c}" for c in partition_by])
    same = [touched[c].eqNullSafe(F.col(f"__left_{c}")) for c in partition_by]
    return touched.join(left, same, "left_anti").collect()


def empty_partitions(emptied: list[Row], merged: DataFrame, target: str, partition_by: list[str]) -> None:
    """Overwrite partitions whose last row moved away with a file of no rows.

    Dynamic overwrite leaves a partition alone when no row is written to it.
    """
    nothing = merged.drop(*partition_by).limit(0)
    for row in emptied:
        folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in partition_by)
        nothing.write.mode("overwrite").parquet(f"{target}/{folder}")
