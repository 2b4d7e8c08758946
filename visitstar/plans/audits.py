"""Audits of the raw sources and of the load: profiles, key checks, conform
failures, dropped rows, duplicates, quarantine and code decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.functions.dates import calendar_parts, day_number, days_to_date, parse_iso_date
from visitstar.functions.labels import visa_category
from visitstar.functions.numbers import floor_int, text_to_exact_decimal, text_to_int
from visitstar.operators.cleaning import all_of, missing_any
from visitstar.operators.quality import key_check_report, profile_many, rows_dropped
from visitstar.plans import warehouse as wh
from visitstar.session import stored_copy
from visitstar.sources.readers import SourceFolder
from visitstar.sources.schemas import (ARRIVAL_NAMES, DECLARED_TEXT_TYPES, FACT_REQUIRED,
                                       RAW_TABLES, SOURCE_KEYS)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- profiles and checks of the raw sources --------------------------------------

def profile_sources(tables: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    """Type, rows, NULLs and (approximate) distinct values of every raw column."""
    out = profile_many({name: tables[name] for name in RAW_TABLES if name in tables}, approximate)
    name = "approx_distinct" if approximate else "distinct_values"
    cast = "double" if approximate else "bigint"
    return out.select("table_name", "column_name", "data_type", "rows", "nulls",
                      F.col("distinct").cast(cast).alias(name))


def source_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows present, keys non-null and not repeated, for each raw source."""
    return key_check_report({name: (tables[name], key) for name, key in SOURCE_KEYS.items()})


def _conforms(c, target: str):
    if target == "date":
        return parse_iso_date(c).isNotNull()
    if target == "decimal":
        return text_to_exact_decimal(c).isNotNull()
    return text_to_int(c).isNotNull()


def conform_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared column: present values and those that do not convert to the declared type."""
    parts = []
    for name, cols in DECLARED_TEXT_TYPES.items():
        df = tables[name]
        aggs = []
        for i, (c, target) in enumerate(cols):
            col = F.col(c)
            aggs += [F.count(col).alias(f"p{i}"),
                     F.count_if(col.isNotNull() & ~_conforms(col, target)).alias(f"f{i}")]
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target_type"),
                            F.col(f"p{i}").cast("bigint").alias("present"),
                            F.col(f"f{i}").cast("bigint").alias("failed"))
                   for i, (c, t) in enumerate(cols)]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries)))
                     .select(F.lit(name).alias("table_name"), "*"))
    return _union_all(parts)


def audit_dropped_rows(sources: SourceFolder) -> DataFrame:
    """Rows in, rows out and rows dropped by each cleaning step of the load.

    The three steps over the arrivals keep one row per day, visa type and complete
    record id, so one aggregate counts them all.
    """
    steps = [
        ("demographics", sources.demographics(), wh.clean_demographics(sources.demographics())),
        ("temperatures", sources.temperatures(), wh.clean_readings(sources.temperatures())),
        ("airports", sources.airports(), wh.port_candidates(sources.airports())),
    ]
    side_sources = [rows_dropped(before, after, name) for name, before, after in steps]
    complete = all_of([F.col(c).isNotNull() for c in FACT_REQUIRED])
    counts = sources.arrivals().agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(day_number("arrdate")).alias("arrival_dates"),
        F.count_distinct("visatype").alias("visa_types"),
        F.count_distinct(F.when(complete, F.col("cicid"))).alias("facts"))
    kept = F.array(*[F.struct(F.lit(name).alias("cleaner"), F.col(name).alias("rows_after"))
                     for name in ("arrival_dates", "visa_types", "facts")])
    of_arrivals = counts.select("rows_before", F.inline(kept)).select(
        "cleaner", "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"))
    return _union_all([*side_sources, of_arrivals])


# --- arrivals audits -------------------------------------------------------------

def duplicate_record_ids(arrivals: DataFrame) -> DataFrame:
    """Record ids in more than one row: rows, distinct whole rows, complete rows.

    Ids are counted first, so only rows whose id repeats are compared as a whole.
    They are compared as one struct (NULL equal to NULL, NaN equal to NaN); Spark first
    collapses exact repeats per (id, row), so a hot id is spread over many tasks.
    """
    complete = all_of([F.col(c).isNotNull() for c in FACT_REQUIRED])
    known = arrivals.filter(F.col("cicid").isNotNull())
    repeated = stored_copy(known.groupBy("cicid").agg(
        F.count("*").alias("rows"), F.count_if(complete).alias("complete_rows")).filter("rows > 1"), "repeated-ids")
    versions = known.join(repeated.select("cicid"), "cicid", "left_semi").groupBy("cicid").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in ARRIVAL_NAMES])).alias("distinct_rows"))
    return repeated.join(versions, "cicid").select(
        floor_int("cicid", "bigint").alias("cicid"), "rows",
        F.col("distinct_rows").cast("bigint"), F.col("complete_rows").cast("bigint"))


def full_calendar(arrivals: DataFrame) -> DataFrame:
    """Every day from the first to the last arrival, flagging days with arrivals.

    The day range is generated by ``spark.range`` (distributed), and joined to
    the distinct observed day numbers.
    """
    spark = arrivals.sparkSession
    observed = arrivals.select(floor_int("arrdate").alias("arr_dt_cd")).dropna().distinct()
    lo, hi = observed.agg(F.min("arr_dt_cd"), F.max("arr_dt_cd")).first()
    if lo is None:
        days = spark.range(0).select(F.col("id").cast("int").alias("arr_dt_cd"))
    else:
        days = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("arr_dt_cd"))
    flagged = days.join(observed.withColumn("has_arrivals", F.lit(True)), "arr_dt_cd", "left")
    d = days_to_date(F.col("arr_dt_cd"))
    return flagged.select("arr_dt_cd", d.alias("arr_date"),
                          *[e.alias(n) for n, e in calendar_parts(d).items()],
                          F.coalesce("has_arrivals", F.lit(False)).alias("has_arrivals"))


def preview(arrivals: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the lowest record ids, ties broken by every other column.

    Planned as a per-partition top-n and a final merge (TakeOrderedAndProject).
    """
    order = [F.col(c).asc_nulls_last() for c in ARRIVAL_NAMES]
    return arrivals.select(*ARRIVAL_NAMES).orderBy(*order).limit(n)


# --- quarantine ------------------------------------------------------------------------

QUARANTINE_CHUNK = 100_000


def quarantine(arrivals: DataFrame, chunk: int = QUARANTINE_CHUNK) -> DataFrame:
    """Every arrivals row the fact load does not keep, unchanged, with a reason.

    'empty' rows are null in all 28 columns; 'incomplete' rows miss a required
    column (``missing`` lists which); 'duplicate' rows are complete rows other
    than the one kept for their record id.  Complete rows are counted per whole
    row (exact repeats collapse map-side), the kept row's group gives up one
    copy, and the rest are re-expanded in bounded chunks spread over tasks, so
    even one record id holding a third of all rows never lands in one task.
    """
    raw = arrivals.select(*ARRIVAL_NAMES)
    empty = all_of([F.col(c).isNull() for c in ARRIVAL_NAMES])
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in FACT_REQUIRED])
    incomplete = (raw.filter(missing_any(FACT_REQUIRED))
                  .withColumn("reason", F.when(empty, "empty").otherwise("incomplete"))
                  .withColumn("missing", F.when(~empty, missing)))

    complete = wh.complete_records(raw)
    groups = complete.groupBy(*ARRIVAL_NAMES).agg(F.count("*").alias("__n"))
    kept = wh.kept_arrivals(raw).select(F.struct(*ARRIVAL_NAMES).alias("__kept"), F.col("cicid"))
    marked = groups.join(kept, "cicid", "left").withColumn(
        "__copies", F.col("__n") - F.when(F.struct(*ARRIVAL_NAMES).eqNullSafe(F.col("__kept")), 1).otherwise(0))
    chunks = (marked.filter(F.col("__copies") > 0)
              .withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / chunk))))
              .withColumn("__size", F.least(F.lit(chunk),
                                            F.col("__copies") - F.col("__chunk") * chunk))
              # dealt out in turn: one record id may hold most of the chunks
              .repartition(int(arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    duplicates = (chunks.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__size"))))
                  .select(*ARRIVAL_NAMES, F.lit("duplicate").alias("reason"),
                          F.lit(None).cast("string").alias("missing")))
    return incomplete.unionByName(duplicates)


# --- code decoding -------------------------------------------------------------------

def decode_arrival_codes(kept: DataFrame, country_codes: DataFrame, port_labels: DataFrame,
                         travel_modes: DataFrame, states: DataFrame,
                         other_label: str = "All Other Codes") -> DataFrame:
    """Label the coded columns of each fact row.

    All four lookups are fixed code lists, broadcast to every task, so the
    fact rows stream through without a shuffle.
    """
    facts = kept.select(floor_int("cicid", "bigint").alias("cic_id"),
                        floor_int("i94res").alias("__country"), F.col("i94port").alias("__port"),
                        floor_int("i94mode").alias("__mode"), F.col("i94addr").alias("__state"),
                        visa_category("i94visa").alias("visa_category"))
    countries = F.broadcast(country_codes.select(text_to_int("code").alias("__country"),
                                                 F.col("Name").alias("country_nm")))
    ports = F.broadcast(port_labels.select(F.col("code").alias("__port"), F.col("place").alias("port_place")))
    modes = F.broadcast(travel_modes.select(text_to_int("mode_id").alias("__mode"), "mode_type"))
    st = F.broadcast(states.select(F.col("code").alias("__state"), F.col("label").alias("__label")))
    j = (facts.join(countries, "__country", "left").join(ports, "__port", "left")
         .join(modes, "__mode", "left").join(st, "__state", "left"))
    state_name = (F.when(F.col("__label").isNotNull(), F.col("__label"))
                  .when(F.col("__state").isNotNull(), F.lit(other_label)))
    return j.select("cic_id", "country_nm", "port_place", "mode_type",
                    state_name.alias("state_name"), "visa_category")


# --- side sources ------------------------------------------------------------------------

def country_monthly_climate(temperatures: DataFrame) -> DataFrame:
    """Mean temperature per country and calendar month, with the years covered."""
    r = wh.clean_readings(temperatures)
    d = parse_iso_date(F.col("dt"))
    return r.groupBy(F.col("country"), F.month(d).alias("month")).agg(
        F.count("*").alias("readings"),
        (F.sum("temperature") / F.count("temperature")).cast("double").alias("mean_temperature"),
        F.min(F.year(d)).alias("first_year"), F.max(F.year(d)).alias("last_year"))


def unmatched_country_names(country_codes: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Names that fail the lower-case match, on either side."""
    t = temperatures.groupBy(F.lower("Country").alias("__name")).agg(F.count("*").alias("readings"))
    codes = country_codes.select(F.col("Name"), text_to_int("code").alias("code"),
                                 F.lower("Name").alias("__name"))
    code_side = (codes.join(t.select("__name"), "__name", "left_anti")
                 .select(F.lit("code_list").alias("side"), F.col("Name").alias("name"), "code",
                         F.lit(0).cast("bigint").alias("readings")))
    temp_side = (t.join(codes.select("__name"), "__name", "left_anti")
                 .select(F.lit("temperatures").alias("side"), F.col("__name").alias("name"),
                         F.lit(None).cast("int").alias("code"), F.col("readings").cast("bigint")))
    return code_side.unionByName(temp_side)


AIRFIELD_SIZES = ["large_airport", "medium_airport", "small_airport"]


def port_airfield_crosswalk(port_labels: DataFrame, airports: DataFrame) -> DataFrame:
    """The airfield of each port of entry, found by place and state, else by code.

    Port codes and IATA codes are different lists that agree only in part.  An
    open airfield in the port's town and state comes first, the largest kind
    before smaller ones; failing that, the airfield that the port dimension keeps
    for the same code.  The port labels are a fixed code list, so they are
    broadcast and the airfields are not shuffled before they match.
    """
    ports = port_labels.select("code", F.concat(F.lit("US-"), "state_cd").alias("region"),
                               F.lower(F.trim("place")).alias("town")).distinct()
    kind = F.col("type")
    size = F.coalesce(*[F.when(kind == name, rank) for rank, name in enumerate(AIRFIELD_SIZES)],
                      F.lit(len(AIRFIELD_SIZES)))
    fields = airports.filter(F.coalesce(kind, F.lit("")) != "closed").select(
        F.col("iso_region").alias("region"), F.lower(F.trim("municipality")).alias("town"),
        F.struct(size.alias("size"), F.col("ident").isNull().alias("unnamed"), "ident",
                 kind.alias("port_type")).alias("field"))
    by_place = (fields.join(F.broadcast(ports), ["region", "town"])
                .groupBy("code").agg(F.min("field").alias("near")))
    by_code = wh.port_candidates(airports).select(
        F.col("iata_code").alias("code"),
        F.struct("ident", F.col("type").alias("port_type"), "iso_region").alias("same"))
    found = ports.join(by_place, "code", "left").join(by_code, "code", "left")
    near, same = F.col("near").isNotNull(), F.col("same").isNotNull()
    return found.select(
        "code", F.when(near, "place").when(same, "code").alias("matched_by"),
        F.when(near, F.col("near.ident")).otherwise(F.col("same.ident")).alias("ident"),
        F.when(near, F.col("near.port_type")).otherwise(F.col("same.port_type")).alias("port_type"),
        F.when(near, True).otherwise(F.col("same.iso_region") == F.col("region")).alias("same_state"))


def port_code_conflicts(airports: DataFrame) -> DataFrame:
    """IATA codes held by several airfields, with the one the port dimension keeps."""
    three = airports.filter(F.length("iata_code") == 3)
    stats = three.groupBy("iata_code").agg(F.count("*").alias("airfields"),
                                           F.count_distinct("type").alias("types"))
    kept = wh.port_candidates(airports).select("iata_code", F.col("ident").alias("kept_ident"),
                                               F.col("type").alias("kept_type"))
    return (stats.filter(F.col("airfields") > 1).join(kept, "iata_code")
            .select("iata_code", "airfields", F.col("types").cast("bigint"), "kept_ident", "kept_type"))

