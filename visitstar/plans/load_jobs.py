"""Load jobs with a ``(spark, source_dir)`` signature.

Each job loads into a new, empty warehouse folder under the session's shared
folder (``visitstar.warehouse.dir``, else the checkpoint folder) and returns
what it stored, read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from visitstar.plans import audits, loads
from visitstar.plans.compaction import compaction_report
from visitstar.plans.loads import Warehouse
from visitstar.plans.summary import read_summary, update_summary
from visitstar.session import shared_folder
from visitstar.sources import sas
from visitstar.sources.readers import SourceFolder
from visitstar.sources.schemas import (ARRIVAL_NAMES, CALENDAR, COUNTRY, DEMOGRAPHICS, FACT,
                                       PORT, TRAVEL_MODE, VISA)

log = logging.getLogger(__name__)


def _fresh(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, shared_folder(spark, "warehouse"))


def load_demographics_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics dimension: one row per city and group, typed, cleaned, stable ids."""
    store = _fresh(spark)
    loads.load_demographics_dimension(SourceFolder(spark, source_dir), store)
    return store.read(DEMOGRAPHICS.name)


def load_country_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country dimension: every listed code with its name and mean city temperature."""
    store = _fresh(spark)
    loads.load_country_dimension(SourceFolder(spark, source_dir), store)
    return store.read(COUNTRY.name)


def load_travel_mode_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh(spark)
    loads.load_travel_mode_dimension(SourceFolder(spark, source_dir), store)
    return store.read(TRAVEL_MODE.name)


def load_port_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh(spark)
    loads.load_port_dimension(SourceFolder(spark, source_dir), store)
    return store.read(PORT.name)


def load_arrival_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh(spark)
    loads.load_arrival_calendar(SourceFolder(spark, source_dir).arrivals(), store)
    return store.read(CALENDAR.name)


def load_visa_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh(spark)
    loads.load_visa_dimension(SourceFolder(spark, source_dir).arrivals(), store)
    return store.read(VISA.name)


def load_arrivals_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of complete records, keyed by record id, with visa ids from the stored dimension."""
    store = _fresh(spark)
    arrivals = SourceFolder(spark, source_dir).arrivals()
    loads.load_visa_dimension(arrivals, store)
    loads.load_arrivals_fact(arrivals, store)
    return store.read(FACT.name)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all seven tables into an empty warehouse; one summary row per table."""
    results = loads.load_all(SourceFolder(spark, source_dir), _fresh(spark))
    return loads.load_summary(spark, results)


def load_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse twice into an empty folder and return its load log.

    Each run appends one row per table: rows built, dropped by cleaning,
    skipped as already stored, appended, and stored after the run.  The
    repeat run adds nothing: every fact and calendar row is counted as
    skipped, and the visa dimension, which only numbers types not yet
    stored, builds no row.
    """
    store = _fresh(spark)
    sources = SourceFolder(spark, source_dir)
    loads.load_all(sources, store)
    loads.load_all(sources, store)
    return store.read_log()


def register_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then expose its seven tables by name for SQL."""
    store = _fresh(spark)
    loads.load_all(SourceFolder(spark, source_dir), store)
    return loads.register_tables(spark, store)


def stored_table_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and register the warehouse in a database of its own, then report from it in SQL."""
    store = _fresh(spark)
    loads.load_all(SourceFolder(spark, source_dir), store)
    database = "visitors_" + store.root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    loads.register_tables(spark, store, database)
    return loads.stored_table_reports(spark, database)


def replay_monthly_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the arrivals month by month into an empty warehouse; what each batch adds."""
    rows = loads.replay_months(SourceFolder(spark, source_dir).arrivals(), _fresh(spark))
    return spark.createDataFrame(
        rows, "month int, fact_added bigint, fact_skipped bigint, visa_added bigint, dates_added bigint")


def compact_stored_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact in monthly batches, then merge the small files they leave in each partition."""
    store = _fresh(spark)
    loads.replay_months(SourceFolder(spark, source_dir).arrivals(), store)
    return compaction_report(store, FACT)


def maintain_visitor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact in monthly batches and keep a stored summary of it current with each."""
    store, sources = _fresh(spark), SourceFolder(spark, source_dir)
    loads.load_port_dimension(sources, store)
    loads.replay_months(sources.arrivals(), store, after_batch=update_summary)
    return read_summary(store)


def stage_arrival_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the arrival extract with its declared schema, partitioned by year and month."""
    target = shared_folder(spark, "staged_arrivals")
    staged = loads.stage_extracts(spark, SourceFolder(spark, source_dir).path("arrivals"), target)
    return staged.select(*ARRIVAL_NAMES, "year", "month")


def ingest_sas_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the monthly extracts, delivered as SAS files, as one arrivals table."""
    files = SourceFolder(spark, source_dir).table("sas_extracts")
    staged = sas.ingest_sas_extracts(files, shared_folder(spark, "staged_sas"))
    return staged.select(*ARRIVAL_NAMES, "year", "month")


def quarantine_bad_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside every arrivals row the fact does not keep, with the reason, in its own table."""
    target = shared_folder(spark, "quarantine")
    quarantined = audits.quarantine(SourceFolder(spark, source_dir).arrivals())
    counts = loads.write_quarantine(quarantined, target)
    log.info("quarantined rows by reason: %s", {r["reason"]: r["rows"] for r in counts.collect()})
    return spark.read.parquet(target).select(*ARRIVAL_NAMES, "reason", "missing")


