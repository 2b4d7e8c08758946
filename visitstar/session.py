"""Session helpers: the shared folder used for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "visitstar.warehouse.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "visitstar", driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Master, shuffle partitions and memory stay as ``spark-submit`` or the cluster sets them,
    unless they are given here.  Adaptive execution re-plans joins and coalesces or splits
    shuffle partitions at run time; ANSI mode stays on, so conversions use ``try_cast``.
    Spark deletes a checkpoint once no plan refers to it.
    """
    given = {"spark.master": master, "spark.sql.shuffle.partitions": shuffle_partitions,
             "spark.driver.memory": driver_memory}
    return (
        SparkSession.builder.appName(app_name)
        .config(map={name: str(value) for name, value in given.items() if value is not None})
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session.  Only a local session without one gets a
    fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitstar-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run's written tables.

    It lies under ``visitstar.warehouse.dir`` when that is set, else under the
    checkpoint folder.  Each call returns a folder no other run uses.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or os.path.join(checkpoint_root(spark), "tables")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of queries made inside as soon as each has ended.

    Otherwise they stay until the driver happens to collect its garbage, and the steps of
    a long job pile up on the disks.  It suits queries whose result is stored.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def stored_copy(df, purpose: str):
    """Write ``df`` to a new shared folder and return a plan that reads it.

    Spark knows the size of a written table before it plans a join, so a table
    that proves small is broadcast and the large side is not shuffled.
    """
    path = shared_folder(df.sparkSession, purpose)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df):
    """Materialize ``df`` in the checkpoint folder and return a plan that reads it.

    Used where a result is read more than once (a check and then a write) or
    where its plan would otherwise grow from batch to batch.
    """
    checkpoint_root(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        # the setting holds for plans made under it
        return df.select("*").checkpoint(eager=True)
