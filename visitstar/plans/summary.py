"""A small stored summary of the arrivals fact, for dashboards that needn't read the fact.

Loads only ever add files to the fact, so an update reads the files that the stored summary
has not counted yet.  The sums and the list of counted files form one version and are
published together: a run stopped anywhere leaves the earlier version, and the next update
counts the same files.  No record is missed or counted twice.

Corrections and merges of small files replace the files of whole partitions, and such
partitions are summed anew.  A new port dimension may change every label, so after it the
whole fact is.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.functions.labels import age_band, gender_label
from visitstar.plans.compaction import finish_compaction
from visitstar.plans.loads import Warehouse
from visitstar.plans.reports import VISITORS
from visitstar.plans.versions import current_version, next_version, publish
from visitstar.sources.schemas import FACT, PORT, VISA

SUMMARY = "visitor_summary"
SUMMARY_KEY = ["arr_year", "arr_month", "gender", "type_visitor", "port_type", "visa_type"]
SUMMARY_SCHEMA = ("arr_year int, arr_month int, gender string, type_visitor string, port_type string, "
                  "visa_type string, records bigint, number_of_visitors bigint")
COUNTED_FILES = "file string, ports string"


def _add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("records").alias("records"), F.sum(VISITORS).alias(VISITORS))


def summarize(fact: DataFrame, ports: DataFrame, visa: DataFrame) -> DataFrame:
    """Records and visitors per arrival month, gender, age band, port type and visa type.

    NULL is a value like any other, and a NULL count adds 0.  The fact is summed by its
    codes first, so that few rows meet the dimensions.
    """
    codes = ["arr_year", "arr_month", "gender", "type_visitor", "port_cd", "visa_type_id"]
    per_code = _add_up(fact.select(
        "arr_year", "arr_month", gender_label("gender").alias("gender"),
        age_band("age_of_respondent").alias("type_visitor"), "port_cd", "visa_type_id",
        F.lit(1).cast("bigint").alias("records"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias(VISITORS)), codes)
    labelled = per_code.join(ports.select(F.col("iata_cd").alias("port_cd"), "port_type"), "port_cd", "left").join(
        visa.select("visa_type_id", "visa_type"), "visa_type_id", "left")
    return _add_up(labelled, SUMMARY_KEY)


def read_summary(store: Warehouse) -> DataFrame:
    """The stored summary; it has no rows before its first update."""
    version = current_version(store.spark, store.path(SUMMARY))
    if version is None:
        return store.spark.createDataFrame([], SUMMARY_SCHEMA)
    return store.spark.read.schema(SUMMARY_SCHEMA).parquet(f"{version}/totals")


def _folder(file: str) -> str:
    """The partition that a file of the fact belongs to, as in ``arr_year=2016/arr_month=4``."""
    return "/".join(file.split("/")[-3:-1])


def _folder_of_row():
    return F.concat_ws("/", *[
        F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        for c in FACT.partition_by])


def update_summary(store: Warehouse) -> int:
    """Bring the stored summary up to date with the fact; returns how many files were read.

    The lists of files hold one name per file of the fact, as Spark's own listing does.
    """
    spark = store.spark
    finish_compaction(store, FACT)
    if not store.exists(FACT.name):
        return 0
    fact, ports = spark.read.parquet(store.path(FACT.name)), store.location(PORT.name)
    files = {unquote(f) for f in fact.inputFiles()}
    version = current_version(spark, store.path(SUMMARY))
    counted = set() if version is None else {
        row["file"] for row in spark.read.parquet(f"{version}/files").where(F.col("ports") == ports).collect()}
    replaced = {_folder(f) for f in counted - files}
    new = sorted(f for f in files if f not in counted or _folder(f) in replaced)
    if not new and not replaced:
        return 0
    added = fact if len(new) == len(files) else spark.read.schema(fact.schema).option(
        "basePath", store.path(FACT.name)).parquet(*new) if new else fact.limit(0)
    totals = summarize(added, store.read(PORT.name), store.read(VISA.name))
    if counted:
        earlier = spark.read.parquet(f"{version}/totals")
        if replaced:
            earlier = earlier.where(~_folder_of_row().isin(sorted(replaced)))
        totals = _add_up(earlier.unionByName(totals), SUMMARY_KEY)
    version = next_version(spark, store.path(SUMMARY))
    # at most one row per month and combination of labels
    totals.coalesce(1).write.parquet(f"{version}/totals")
    spark.createDataFrame([(f, ports) for f in sorted(files)], COUNTED_FILES).coalesce(1).write.parquet(
        f"{version}/files")
    publish(spark, version)
    return len(new)
