"""Tables that are replaced as a whole, kept as numbered versions.

A new version is written beside the current one, checked as stored, and only then
published by an empty marker file in its folder.  The current version is the last one
published, so whatever a stopped run leaves behind is never read, and a reader that began
on the old version goes on reading it.  Earlier versions stay until somebody deletes them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spark's readers skip files whose names begin with an underscore.
MARKER = "_PUBLISHED"


def _hadoop_path(spark: SparkSession, *parts: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of all versions begun, the last first."""
    path, files = _hadoop_path(spark, folder)
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return sorted((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), reverse=True)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of the version last published, or None before the first one."""
    for number in _numbers(spark, folder):
        path, files = _hadoop_path(spark, folder, f"version={number}", MARKER)
        if files.exists(path):
            return f"{folder}/version={number}"
    return None


def next_version(spark: SparkSession, folder: str) -> str:
    """A folder for a new version; it has none of the numbers begun before."""
    return f"{folder}/version={max(_numbers(spark, folder), default=0) + 1}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a version that is written and checked the current one."""
    path, files = _hadoop_path(spark, version, MARKER)
    files.create(path, True).close()
