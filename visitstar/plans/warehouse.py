"""The arrivals star schema: how each table is built from the raw sources.

Every builder takes and returns DataFrames and starts no job, except where a
stable key needs the size of its key set.  Storing the tables (with checks
before each write) is in :mod:`visitstar.plans.loads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.functions.dates import calendar_parts, day_number, days_to_date
from visitstar.functions.numbers import (exact_mean_2dp, floor_int, floor_long,
                                         text_to_decimal, text_to_exact_decimal, text_to_int)
from visitstar.operators.cleaning import (drop_empty, first_per_key, require_length,
                                          require_values)
from visitstar.operators.keys import assign_stable_ids
from visitstar.sources.schemas import (ARRIVAL_NAMES, DEMOGRAPHIC_KEY, DEMOGRAPHIC_MEASURES,
                                       FACT_REQUIRED)

FACT_COLUMNS = ["cic_id", "visa_type_id", "country_cd", "port_cd", "arr_dt_cd", "mode_id",
                "state_cd", "depdate", "age_of_respondent", "count", "birth_year", "gender",
                "airline", "fltno", "arr_date", "arr_month", "arr_year"]
CALENDAR_COLUMNS = ["arr_dt_cd", "arr_date", "arr_day", "arr_month", "arr_year", "arr_week",
                    "arr_weekday"]
PORT_SOURCE_ORDER = ["type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
                     "municipality", "coordinates"]
DEMOGRAPHIC_COLUMNS_OUT = ["id", "city", "state", "state_cd", "race", "median_age",
                           "male_population", "female_population", "total_population",
                           "number_of_veterans", "foreign_born", "avg_household_size", "count"]


# --- arrivals fact ---------------------------------------------------------

def complete_records(arrivals: DataFrame) -> DataFrame:
    """Arrival rows with all 14 columns the fact needs (NaN counts as present)."""
    return require_values(arrivals, FACT_REQUIRED)


def kept_arrivals(arrivals: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The raw row the fact keeps for each record id.

    Incomplete rows are dropped first, so an incomplete twin cannot displace a
    complete row; of several complete rows with one ``cicid`` the first in
    ascending order of the other 13 fact columns is kept (the remaining columns
    break exact ties).

    ``columns`` names those needed besides the fact's.  Columns that break ties only
    after the last of them can't change its value, and are neither read nor sorted.
    """
    rest = [c for c in ARRIVAL_NAMES if c not in FACT_REQUIRED]
    if columns is not None:
        rest = rest[:max((rest.index(c) + 1 for c in columns), default=0)]
    complete = complete_records(arrivals.select(*[c for c in ARRIVAL_NAMES if c in FACT_REQUIRED or c in rest]))
    return first_per_key(complete, ["cicid"], FACT_REQUIRED[1:])


def kept_arrivals_as_written(arrivals: DataFrame) -> DataFrame:
    """The fact cleaning in its original order: one row per ``cicid`` first, then
    incomplete rows dropped, so a complete record can be lost to an incomplete
    twin.  Which row a ``cicid`` keeps is otherwise open; this keeps the first in
    ascending order of all other columns."""
    first = first_per_key(arrivals.select(*ARRIVAL_NAMES), ["cicid"],
                          [c for c in ARRIVAL_NAMES if c != "cicid"])
    return complete_records(first)


def kept_fact_records(arrivals: DataFrame) -> DataFrame:
    """The 14 fact columns of the row the fact keeps for each record id.

    The same choice as :func:`kept_arrivals`, but only the columns the fact
    needs travel through the shuffle: rows equal in all 13 ordering columns
    give the same fact row, so no further tie-break is needed.
    """
    complete = complete_records(arrivals.select(*FACT_REQUIRED))
    return first_per_key(complete, ["cicid"], FACT_REQUIRED[1:])


def fact_columns(kept: DataFrame) -> DataFrame:
    """Fact columns of kept rows, before the visa lookup (``visatype`` is carried)."""
    arr_dt_cd = day_number("arrdate")
    arr_date = days_to_date(arr_dt_cd)
    return kept.select(
        floor_long("cicid").alias("cic_id"),
        F.col("visatype"),
        floor_int("i94res").alias("country_cd"),
        F.col("i94port").alias("port_cd"),
        arr_dt_cd.alias("arr_dt_cd"),
        floor_int("i94mode").alias("mode_id"),
        F.col("i94addr").alias("state_cd"),
        floor_int("depdate").alias("depdate"),
        floor_int("i94bir").alias("age_of_respondent"),
        floor_int("count").alias("count"),
        floor_int("biryear").alias("birth_year"),
        F.col("gender"), F.col("airline"), F.col("fltno"),
        arr_date.alias("arr_date"),
        F.month(arr_date).alias("arr_month"),
        F.year(arr_date).alias("arr_year"),
    )


def attach_visa_ids(facts: DataFrame, visa: DataFrame) -> DataFrame:
    """Swap ``visatype`` for the stored ``visa_type_id`` (exact text match).

    The visa dimension is small but derived, so no broadcast is forced:
    adaptive execution switches to a broadcast join once its real size is known.
    """
    v = visa.select(F.col("visa_type").alias("visatype"), "visa_type_id")
    return facts.join(v, "visatype", "left").select(*FACT_COLUMNS)


def arrival_facts(arrivals: DataFrame, visa: DataFrame) -> DataFrame:
    """The fact rows: one per record id among complete records, typed, with visa ids."""
    return attach_visa_ids(fact_columns(kept_fact_records(arrivals)), visa)


# --- visa and calendar dimensions -------------------------------------------

def visa_types(arrivals: DataFrame) -> DataFrame:
    """Distinct non-null visa types, compared exactly (case and blanks matter)."""
    return arrivals.select(F.col("visatype").alias("visa_type")).dropna().distinct()


def visa_dimension(arrivals: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Visa types not yet stored, with dense ids after the stored maximum.

    Into an empty store this is the whole dimension, numbered 1, 2, ... in
    code-point order.  Stored rows are not returned and never renumbered.
    """
    return number_visa_types(visa_types(arrivals), stored)


def number_visa_types(types: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """:func:`visa_dimension` of distinct visa types that were already gathered."""
    return assign_stable_ids(types, stored, ["visa_type"], "visa_type_id") \
        .select("visa_type_id", "visa_type")


def calendar_rows(arrivals: DataFrame) -> DataFrame:
    """One row per observed arrival day number (NULL and NaN skipped), with date parts."""
    days = arrivals.select(day_number("arrdate").alias("arr_dt_cd")).dropna().distinct()
    return with_calendar_parts(days)


def with_calendar_parts(days: DataFrame) -> DataFrame:
    d = days_to_date(F.col("arr_dt_cd"))
    parts = calendar_parts(d)
    return days.select("arr_dt_cd", d.alias("arr_date"),
                       *[expr.alias(name) for name, expr in parts.items()])


# --- country dimension -------------------------------------------------------

def clean_readings(temperatures: DataFrame) -> DataFrame:
    """Numeric readings, one per (dt, City, lower-case Country): the smallest."""
    t = temperatures.select("dt", "City", F.lower("Country").alias("country"),
                            text_to_exact_decimal("AverageTemperature").alias("temperature"))
    return (t.filter(F.col("temperature").isNotNull())
            .groupBy("dt", "City", "country").agg(F.min("temperature").alias("temperature")))


def raw_readings(temperatures: DataFrame) -> DataFrame:
    """Every numeric reading, repeats included."""
    return temperatures.select(
        "dt", "City", F.lower("Country").alias("country"),
        text_to_exact_decimal("AverageTemperature").alias("temperature")
    ).filter(F.col("temperature").isNotNull())


def country_dimension(country_codes: DataFrame, temperatures: DataFrame,
                      as_written: bool = False) -> DataFrame:
    """Every listed country code with its name and mean city temperature.

    Names match after lower-casing only.  The mean is exact and rounded half
    up to 2 places; ``as_written`` averages the raw readings, repeats included.
    """
    readings = raw_readings(temperatures) if as_written else clean_readings(temperatures)
    return country_dimension_of_means(country_codes, country_means(readings))


def country_means(readings: DataFrame) -> DataFrame:
    """One row per lower-case country name: the exact mean rounded half up to 2
    places, and the number of readings it averages."""
    return readings.groupBy("country").agg(
        exact_mean_2dp(F.sum("temperature"), F.count("temperature")).alias("avg_temperature"),
        F.count("temperature").alias("readings"))


def country_dimension_of_means(country_codes: DataFrame, means: DataFrame) -> DataFrame:
    """Every listed code with its name and the mean of the country whose name
    matches after lower-casing (NULL when none does)."""
    codes = country_codes.select(text_to_int("code").alias("country_cd"),
                                 F.col("Name").alias("country_nm"),
                                 F.lower("Name").alias("__name"))
    return (codes.join(means, codes["__name"] == means["country"], "left")
            .select("country_cd", "country_nm", "avg_temperature"))


# --- travel modes and ports ------------------------------------------------

def travel_mode_dimension(travel_modes: DataFrame) -> DataFrame:
    return travel_modes.select(text_to_int("mode_id").alias("mode_id"), F.col("mode_type"))


def port_candidates(airports: DataFrame) -> DataFrame:
    """Airfields with a 3-character IATA code (counted as is), one kept per code."""
    cols = ["iata_code"] + PORT_SOURCE_ORDER + ["ident"]
    three = require_length(airports.select(*cols), "iata_code", 3)
    return first_per_key(three, ["iata_code"], PORT_SOURCE_ORDER, nulls_last=True)


def port_dimension(airports: DataFrame) -> DataFrame:
    """One airfield per IATA code; closed and foreign airfields stay."""
    kept = port_candidates(airports)
    return kept.select(
        F.col("iata_code").alias("iata_cd"), F.col("type").alias("port_type"),
        F.col("name").alias("port_name"), text_to_int("elevation_ft").alias("elevation"),
        "continent", "iso_country", "iso_region", "municipality", "coordinates")


# --- demographics -------------------------------------------------------------

def clean_demographics(demographics: DataFrame) -> DataFrame:
    """Drop rows with all eight measures empty, then one row per city, state,
    state code and race: the first in ascending text order of the measures,
    NULLs last."""
    present = drop_empty(demographics, DEMOGRAPHIC_MEASURES)
    return first_per_key(present.select(*DEMOGRAPHIC_KEY, *DEMOGRAPHIC_MEASURES),
                         DEMOGRAPHIC_KEY, DEMOGRAPHIC_MEASURES, nulls_last=True)


def typed_demographics(rows: DataFrame) -> DataFrame:
    """Conform the text columns: decimals (10,2) and ints; text that is not a number is NULL."""
    return rows.select(
        "city", "state", F.col("state_code").alias("state_cd"), "race",
        text_to_decimal("median_age").alias("median_age"),
        text_to_int("male_population").alias("male_population"),
        text_to_int("female_population").alias("female_population"),
        text_to_int("total_population").alias("total_population"),
        text_to_int("number_of_veterans").alias("number_of_veterans"),
        text_to_int("foreign_born").alias("foreign_born"),
        text_to_decimal("average_household_size").alias("avg_household_size"),
        text_to_int("count").alias("count"),
    )


DEMOGRAPHIC_DIM_KEY = ["city", "state", "state_cd", "race"]


def demographics_dimension(demographics: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per city and population group with stable ids.

    Stored keys keep their ids; new keys are numbered after the stored maximum
    in ascending (city, state, state_cd, race) order.
    """
    rows = typed_demographics(clean_demographics(demographics))
    new_ids = assign_stable_ids(rows, stored, DEMOGRAPHIC_DIM_KEY, "id")
    if stored is None:
        ids = new_ids
    else:
        ids = stored.select("id", *DEMOGRAPHIC_DIM_KEY).unionByName(new_ids)
    return rows.join(ids, DEMOGRAPHIC_DIM_KEY, "left").select(*DEMOGRAPHIC_COLUMNS_OUT)


def demographics_dimension_as_written(demographics: DataFrame) -> DataFrame:
    """Every source row kept (the original cleaning had no effect), with a distinct id each."""
    return typed_demographics(demographics).withColumn(
        "id", F.monotonically_increasing_id()).select(*DEMOGRAPHIC_COLUMNS_OUT)


def demographics_state_rollup(dimension: DataFrame) -> DataFrame:
    """One row per state: each city counted once, since city measures repeat on
    every group row of the city."""
    cities = dimension.groupBy("state_cd", "city").agg(
        F.min("state").alias("state"),
        F.max("total_population").alias("total_population"),
        F.max("foreign_born").alias("foreign_born"),
        F.max("number_of_veterans").alias("number_of_veterans"))
    return cities.groupBy("state_cd").agg(
        F.min("state").alias("state"),
        F.count("*").alias("cities"),
        F.sum("total_population").cast("bigint").alias("total_population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        F.sum("number_of_veterans").cast("bigint").alias("number_of_veterans"))
