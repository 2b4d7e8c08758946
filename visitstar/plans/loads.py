"""Load jobs: build each warehouse table, check it, then store it.

A table is checked before it is written and nothing is written when a check
fails.  Dimensions that come from code lists or side files are replaced on
each load by a new version, while reports go on reading the old one; the visa dimension, the calendar and the fact only ever gain rows
whose key is not stored yet, so loading the same input twice adds nothing and
a load stopped part-way can simply be run again.  Dimensions are stored before
the fact, which looks its visa ids up in the stored visa dimension.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from visitstar.functions.numbers import floor_int
from visitstar.operators.keys import possibly_stored
from visitstar.operators.quality import DataQualityError, check_keys, require_valid
from visitstar.plans import warehouse as wh
from visitstar.plans.compaction import finish_compaction
from visitstar.plans.versions import current_version, next_version, publish
from visitstar.session import cut_lineage, shared_folder
from visitstar.sources.readers import SourceFolder
from visitstar.sources.schemas import (CALENDAR, COUNTRY, DELIVERED, DEMOGRAPHICS, FACT, FACT_REQUIRED,
                                       PORT, TRAVEL_MODE, VISA, TableSpec)

log = logging.getLogger(__name__)

# Ids given to demographic keys so far; append-only.
DEMOGRAPHIC_IDS = "demographic_ids"

TABLE_COLUMNS = {
    DEMOGRAPHIC_IDS: ["id", *wh.DEMOGRAPHIC_DIM_KEY],
    FACT.name: wh.FACT_COLUMNS,
    DELIVERED.name: [*FACT_REQUIRED, *DELIVERED.partition_by],
    DEMOGRAPHICS.name: wh.DEMOGRAPHIC_COLUMNS_OUT,
    CALENDAR.name: wh.CALENDAR_COLUMNS,
    COUNTRY.name: ["country_cd", "country_nm", "avg_temperature"],
    VISA.name: ["visa_type_id", "visa_type"],
    PORT.name: ["iata_cd", "port_type", "port_name", "elevation", "continent", "iso_country",
                "iso_region", "municipality", "coordinates"],
    TRAVEL_MODE.name: ["mode_id", "mode_type"],
}

# The load log: one row per table and load run, appended by every run.
LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = ("run_no bigint, run_id string, loaded_at timestamp, table_name string, "
                   "rows_built bigint, rows_dropped bigint, rows_skipped bigint, "
                   "added_rows bigint, stored_rows bigint")


@dataclass
class LoadResult:
    """What one load did to one table."""

    table_name: str
    rows_built: int
    rows_dropped: int
    rows_skipped: int
    added_rows: int
    stored_rows: int


# Tables that a load replaces as a whole.
REPLACED = (DEMOGRAPHICS, COUNTRY, TRAVEL_MODE, PORT)


class Warehouse:
    """The stored star schema: one folder per table under ``root``.

    Replaced tables hold a Parquet folder per version (:mod:`visitstar.plans.versions`),
    the others are one Parquet folder each.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def location(self, table: str) -> str | None:
        """The folder that holds the table's current rows, or None before its first load."""
        if table in {spec.name for spec in REPLACED}:
            return current_version(self.spark, self.path(table))
        return self.path(table) if self.exists(table) else None

    def exists(self, table: str) -> bool:
        """Whether the table has been stored, asked of the Hadoop file system the path names."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def read(self, table: str) -> DataFrame | None:
        """The stored table in its declared column order, or None before its first load."""
        location = self.location(table)
        if location is None:
            return None
        try:
            df = self.spark.read.parquet(location)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise  # stored but unreadable: loading it again would double its rows
            return None  # a folder without data files
        return df.select(*TABLE_COLUMNS[table])

    def read_log(self) -> DataFrame | None:
        """Every load run's counts per table, or None before the first run."""
        if not self.exists(LOAD_LOG):
            return None
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.path(LOAD_LOG))

    def stored_rows(self, table: str) -> int:
        df = self.read(table)
        return 0 if df is None else df.count()


# --- writers ---------------------------------------------------------------------

def _validate(df: DataFrame, spec: TableSpec, key: list[str] | None = None,
              unique: list[list[str]] | None = None) -> int:
    key = key or spec.key
    result = require_valid(df, key, spec.name, not_null=spec.not_null or None, unique=unique)
    return result.rows


def write_version(df: DataFrame, store: Warehouse, spec: TableSpec,
                  unique: list[list[str]] | None = None) -> tuple[str, int]:
    """Write a new version of a table and check it as stored; it is not published yet."""
    version = next_version(store.spark, store.path(spec.name))
    df.select(*TABLE_COLUMNS[spec.name]).write.parquet(version)
    return version, _validate(store.spark.read.parquet(version), spec, unique=unique)


def replace_table(df: DataFrame, store: Warehouse, spec: TableSpec, rows_in: int | None = None) -> LoadResult:
    """Replace a whole table by a checked version; a failed check leaves the stored one as it was."""
    version, built = write_version(df, store, spec)
    publish(store.spark, version)
    return _replaced(spec, built, rows_in)


def _replaced(spec: TableSpec, built: int, rows_in: int | None) -> LoadResult:
    dropped = (rows_in - built) if rows_in is not None else 0
    result = LoadResult(spec.name, built, dropped, 0, built, built)
    log.info("load %s", asdict(result))
    return result


def append_unseen(df: DataFrame, store: Warehouse, spec: TableSpec, key: list[str],
                  rows_in: int | None = None, validate_whole: DataFrame | None = None,
                  allow_empty: bool = False, unique: list[list[str]] | None = None) -> LoadResult:
    """Check the batch, then append only rows whose key is not stored yet.

    The batch is checked before the stored keys are removed, so a repeated
    load passes its checks and then adds nothing.  Partitioned tables are
    rebalanced on their partition columns before the write, which splits
    large partitions across tasks and keeps files few and large.
    """
    df = cut_lineage(df)
    target = validate_whole if validate_whole is not None else df
    if allow_empty:
        check = check_keys(target, key, spec.name, spec.not_null or None, unique)
        if check.rows == 0 or (validate_whole is not None and df.isEmpty()):
            return LoadResult(spec.name, 0, rows_in or 0, 0, 0, -1)
        if not check.passed:
            raise DataQualityError(f"{spec.name}: {check}; nothing written")
        built = check.rows
    else:
        built = _validate(target, spec, key, unique)
    finish_compaction(store, spec)
    stored = store.read(spec.name)
    if stored is not None and dict(stored.dtypes)[key[0]] in ("int", "bigint"):
        stored = possibly_stored(stored, df, key[0])
    new = df if stored is None else df.join(stored.select(*key), key, "left_anti")
    new = new.select(*TABLE_COLUMNS[spec.name])
    if spec.partition_by:
        new = new.hint("rebalance", *spec.partition_by)
    added = Observation(f"added_{spec.name}")
    writer = new.observe(added, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(store.path(spec.name))
    n_added = added.get.get("rows", 0)
    batch_rows = n_added if validate_whole is not None else built
    result = LoadResult(spec.name, batch_rows,
                        (rows_in - batch_rows) if rows_in is not None else 0,
                        batch_rows - n_added, n_added, n_added if stored is None else -1)
    log.info("load %s", asdict(result))
    return result


# --- the seven table loads ------------------------------------------------------

def load_demographics_dimension(sources: SourceFolder, store: Warehouse) -> LoadResult:
    """Replace the demographics dimension; a key keeps its id for ever.

    Ids live in a table of their own that only ever grows and is stored before the
    dimension is published.  A load stopped in between finds every id again, and the
    id of a key that left the source is not given to another one.
    """
    raw = sources.demographics()
    ids = store.read(DEMOGRAPHIC_IDS)
    version, built = write_version(wh.demographics_dimension(raw, ids), store, DEMOGRAPHICS,
                                   unique=[wh.DEMOGRAPHIC_DIM_KEY])
    new = store.spark.read.parquet(version).select(*TABLE_COLUMNS[DEMOGRAPHIC_IDS])
    if ids is not None:
        new = new.join(ids.select("id"), "id", "left_anti")
    new.write.mode("append").parquet(store.path(DEMOGRAPHIC_IDS))
    publish(store.spark, version)
    return _replaced(DEMOGRAPHICS, built, raw.count())


def load_country_dimension(sources: SourceFolder, store: Warehouse) -> LoadResult:
    """Replace the country dimension.

    The per-country means (one row per country, with the number of cleaned
    readings each averages) are materialized once in the checkpoint folder;
    the table, its check and the count of readings dropped by cleaning all
    read that small result, so the readings are cleaned in a single pass.
    """
    raw = sources.temperatures()
    means = cut_lineage(wh.country_means(wh.clean_readings(raw)))
    table = wh.country_dimension_of_means(sources.country_codes(), means)
    result = replace_table(table, store, COUNTRY)
    kept = means.agg(F.sum("readings")).first()[0] or 0
    result.rows_dropped = raw.count() - kept
    return result


def load_side_dimensions(sources: SourceFolder, store: Warehouse) -> list[LoadResult]:
    """Replace the four dimensions that are loaded from side files."""
    return [load_demographics_dimension(sources, store), load_country_dimension(sources, store),
            load_travel_mode_dimension(sources, store), load_port_dimension(sources, store)]


def refresh_side_dimensions(sources: SourceFolder, store: Warehouse) -> DataFrame:
    """Replace the side dimensions by a newer delivery and count what changed.

    One row per table: rows_before and rows_after, and by the table's natural key the
    keys added, removed, and changed in any column but a surrogate id.  Each table is
    checked before it replaces the stored one, which readers keep until they start anew.
    """
    keys = {DEMOGRAPHICS.name: wh.DEMOGRAPHIC_DIM_KEY} | {
        spec.name: spec.key for spec in (COUNTRY, PORT, TRAVEL_MODE)}
    before = {name: store.read(name) for name in keys}
    load_side_dimensions(sources, store)
    counts = [changed_keys(before[name], store.read(name), key).select(F.lit(name).alias("table_name"), "*")
              for name, key in keys.items()]
    return reduce(DataFrame.unionByName, counts)


def changed_keys(before: DataFrame | None, after: DataFrame, key: list[str]) -> DataFrame:
    """One row that compares two versions of a table by key."""
    other = [c for c in after.columns if c not in key and c != "id"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, F.struct(F.lit(True), *other).alias(name))

    both = side(after, "after").join(side(after.limit(0) if before is None else before, "before"), key, "full")
    old, new = F.col("before").isNotNull(), F.col("after").isNotNull()
    return both.agg(F.count_if(old).alias("rows_before"), F.count_if(new & ~old).alias("added"),
                    F.count_if(old & ~new).alias("removed"),
                    F.count_if(old & new & ~F.col("before").eqNullSafe(F.col("after"))).alias("changed"),
                    F.count_if(new).alias("rows_after"))


def load_travel_mode_dimension(sources: SourceFolder, store: Warehouse) -> LoadResult:
    return replace_table(wh.travel_mode_dimension(sources.travel_modes()), store, TRAVEL_MODE)


def load_port_dimension(sources: SourceFolder, store: Warehouse) -> LoadResult:
    raw = sources.airports()
    return replace_table(wh.port_dimension(raw), store, PORT, rows_in=raw.count())


def load_arrival_calendar(arrivals: DataFrame, store: Warehouse, allow_empty: bool = False,
                          rows_in: int | None = None) -> LoadResult:
    return append_unseen(wh.calendar_rows(arrivals), store, CALENDAR, ["arr_dt_cd"],
                         rows_in=arrivals.count() if rows_in is None else rows_in, allow_empty=allow_empty)


def load_visa_dimension(arrivals: DataFrame, store: Warehouse, allow_empty: bool = False,
                        rows_in: int | None = None) -> LoadResult:
    """Append the visa types not stored yet; the arrivals' types are gathered in one pass."""
    types = cut_lineage(wh.visa_types(arrivals))
    seen = types.count()
    stored = store.read(VISA.name)
    new = wh.number_visa_types(types, stored)
    whole = new if stored is None else stored.unionByName(new)
    result = append_unseen(new, store, VISA, ["visa_type"], validate_whole=whole,
                           allow_empty=allow_empty,
                           unique=[["visa_type"]])
    rows_in = arrivals.count() if rows_in is None else rows_in
    return replace(result, rows_built=seen, rows_dropped=rows_in - seen,
                   rows_skipped=seen - result.added_rows)


def load_arrivals_fact(arrivals: DataFrame, store: Warehouse, allow_empty: bool = False,
                       rows_in: int | None = None) -> LoadResult:
    visa = store.read(VISA.name)
    if visa is None:
        raise DataQualityError("lu_visa is not stored yet; load the visa dimension before the fact")
    facts = wh.arrival_facts(arrivals, visa)
    return append_unseen(facts, store, FACT, ["cic_id"], rows_in=arrivals.count() if rows_in is None else rows_in,
                         allow_empty=allow_empty)


def load_all(sources: SourceFolder, store: Warehouse) -> list[LoadResult]:
    """Load the seven tables in order: dimensions first, the visa dimension
    before the fact.  The arrivals are counted once for all loads, and stored rows are
    counted as they are written or, where a table held rows before, read back after the run."""
    arrivals = sources.arrivals()
    rows_in = arrivals.count()
    results = [
        *load_side_dimensions(sources, store),
        load_arrival_calendar(arrivals, store, rows_in=rows_in),
        load_visa_dimension(arrivals, store, rows_in=rows_in),
        load_arrivals_fact(arrivals, store, rows_in=rows_in),
    ]
    for r in results:
        if r.stored_rows < 0:
            r.stored_rows = store.stored_rows(r.table_name)
    append_load_log(store, results)
    return results


def append_load_log(store: Warehouse, results: list[LoadResult]) -> int:
    """Append one row per table of this run to the load log; returns the run number.

    The log holds seven rows per run, so numbering the run after the stored
    maximum reads only the log itself.
    """
    spark = store.spark
    stored = store.read_log()
    last = 0 if stored is None else (stored.agg(F.max("run_no")).first()[0] or 0)
    run_no, run_id = last + 1, uuid.uuid4().hex
    now = datetime.now(timezone.utc)
    rows = [(run_no, run_id, now, r.table_name, r.rows_built, r.rows_dropped, r.rows_skipped,
             r.added_rows, r.stored_rows) for r in results]
    spark.createDataFrame(rows, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(store.path(LOAD_LOG))
    return run_no


def load_summary(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.stored_rows, r.added_rows) for r in results],
        "table_name string, stored_rows bigint, added_rows bigint")


# --- replaying monthly batches ------------------------------------------------------

def replay_months(arrivals: DataFrame, store: Warehouse, months: range = range(1, 13),
                  after_batch: Callable[[Warehouse], object] | None = None) -> list[tuple]:
    """Load the arrivals one extract month at a time and record what each batch adds.

    The columns that the loads need are stored by month first, so that a batch reads its own rows only.
    ``after_batch`` is called with the warehouse after each month.
    """
    out = []
    rows = arrivals.select(*FACT_REQUIRED, floor_int("i94mon").alias("month")).where(F.col("month").isin(list(months)))
    folder = shared_folder(store.spark, "monthly-batches")
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    stored = store.spark.read.schema(rows.schema).parquet(folder)
    for month in months:
        batch = stored.where(F.col("month") == month)
        rows_in = batch.count()
        visa = load_visa_dimension(batch, store, allow_empty=True, rows_in=rows_in)
        dates = load_arrival_calendar(batch, store, allow_empty=True, rows_in=rows_in)
        fact = load_arrivals_fact(batch, store, allow_empty=True, rows_in=rows_in)
        out.append((month, fact.added_rows, fact.rows_skipped, visa.added_rows, dates.added_rows))
        if after_batch:
            after_batch(store)
    return out


# --- staging, quarantine and catalog ----------------------------------------------------

def stage_frame(df: DataFrame, target: str) -> DataFrame:
    """Store arrival rows as one table partitioned by extract year and month.

    Nothing is dropped or changed.  Only partitions present in the batch are
    replaced (dynamic partition overwrite), so staging the same files twice
    equals staging them once and other months stay untouched.
    """
    staged = df.withColumns({"year": floor_int("i94yr"), "month": floor_int("i94mon")})
    (staged.hint("rebalance", "year", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(target))
    return df.sparkSession.read.parquet(target)


def stage_extracts(spark: SparkSession, paths: str | list[str], target: str) -> DataFrame:
    """Stage Parquet arrival extracts (files, folders or globs) read with the declared schema."""
    from visitstar.sources.readers import read_arrivals
    return stage_frame(read_arrivals(spark, paths), target)


def write_quarantine(quarantined: DataFrame, target: str) -> DataFrame:
    """Store set-aside rows in their own table and return the count per reason."""
    quarantined.write.mode("append").partitionBy("reason").parquet(target)
    stored = quarantined.sparkSession.read.parquet(target)
    return stored.groupBy("reason").agg(F.count("*").alias("rows"))


def register_tables(spark: SparkSession, store: Warehouse, database: str | None = None) -> DataFrame:
    """Register every stored table in the catalog and make its partitions visible.

    Registering again makes partitions appended since and new versions visible; a name pointing at another location is re-pointed.
    """
    rows = []
    for spec in [FACT, DEMOGRAPHICS, CALENDAR, COUNTRY, VISA, PORT, TRAVEL_MODE]:
        name = f"{database}.{spec.name}" if database else spec.name
        location = store.location(spec.name)
        if spark.catalog.tableExists(name):
            about = dict(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
                "col_name in ('Location', 'Type')").select("col_name", "data_type").collect())
            if about.get("Location", "").rstrip("/") != _qualified(location):
                if about.get("Type") != "EXTERNAL":
                    raise ValueError(f"{name} is a managed table with data of its own; "
                                     "register the warehouse in another database")
                spark.sql(f"DROP TABLE {name}")  # an external table keeps its files
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=location, source="parquet")
        if spec.partition_by:
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
        count = spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"]
        rows.append((spec.name, ",".join(spec.partition_by), count))
    return spark.createDataFrame(rows, "table_name string, partition_columns string, row_count bigint")


STORED_REPORTS = """
SELECT 'visitors_by_gender' AS report, label, sum(count) AS number_of_visitors
FROM (SELECT CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS label, count
      FROM {fact_usa_immigration}) GROUP BY label
UNION ALL
SELECT 'visitors_by_port_type', port_type, sum(count)
FROM {fact_usa_immigration} JOIN {lu_port} ON port_cd = iata_cd GROUP BY port_type
UNION ALL
SELECT 'visitors_by_age_band', label, sum(count)
FROM (SELECT CASE WHEN age_of_respondent BETWEEN 0 AND 12 THEN 'Children'
                  WHEN age_of_respondent BETWEEN 13 AND 60 THEN 'Youngster'
                  WHEN age_of_respondent > 60 THEN 'Elder' END AS label, count
      FROM {fact_usa_immigration}) GROUP BY label
UNION ALL
SELECT * FROM (
    SELECT 'top_visa_types', visa_type, sum(count) AS visitors
    FROM {fact_usa_immigration} JOIN {lu_visa} USING (visa_type_id)
    GROUP BY visa_type ORDER BY visitors DESC, visa_type LIMIT 5)
"""


def stored_table_reports(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The four visitor reports in SQL over the registered tables."""
    names = {spec.name: f"{database}.{spec.name}" if database else spec.name for spec in (FACT, PORT, VISA)}
    return spark.sql(STORED_REPORTS.format(**names))


def control_totals(store: Warehouse) -> DataFrame:
    """Per stored table: rows, non-NULL values and characters of text, to compare two loads."""
    totals = []
    for spec in [FACT, DEMOGRAPHICS, CALENDAR, COUNTRY, VISA, PORT, TRAVEL_MODE]:
        table = store.read(spec.name)
        text = [F.coalesce(F.char_length(c), F.lit(0)) for c, kind in table.dtypes if kind == "string"]
        filled = [F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in table.columns]
        zero = F.lit(0).cast("bigint")
        totals.append(table.agg(
            F.count(F.lit(1)).alias("stored_rows"), F.coalesce(F.sum(sum(filled, zero)), zero).alias("filled_values"),
            F.coalesce(F.sum(sum(text, zero)), zero).alias("text_characters"),
        ).select(F.lit(spec.name).alias("table_name"), "*"))
    out = totals[0]
    for other in totals[1:]:
        out = out.unionByName(other)
    return out


def _qualified(path: str) -> str:
    path = path.rstrip("/")
    return path if ":" in path.split("/")[0] else f"file:{path}"
