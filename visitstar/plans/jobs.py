"""Report and audit jobs: each reads the raw sources in a folder and returns a DataFrame.

Every function takes ``(spark, source_dir)``; ``source_dir`` holds the raw
tables as ``<name>.parquet``.  The fact and dimensions are built inside each
job's plan, as a first load into an empty warehouse would store them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar.operators import codelists
from visitstar.plans import audits, forecast, reports
from visitstar.plans import warehouse as wh
from visitstar.plans.model import ArrivalModel
from visitstar.session import cut_lineage, stored_copy
from visitstar.sources.readers import SourceFolder
from visitstar.sources.schemas import FACT_REQUIRED

log = logging.getLogger(__name__)


def _m(spark: SparkSession, source_dir: str) -> ArrivalModel:
    return ArrivalModel(spark, source_dir)


# --- the four warehouse reports ------------------------------------------------

def top_visa_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five visa types with the most visitors."""
    return reports.top_visa_types_of_rows(_m(spark, source_dir).fact_rows)


def visitors_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors by gender label: Male, Female, and one NULL row for the rest."""
    return reports.visitors_by_gender(_m(spark, source_dir).fact_rows)


def visitors_by_gender_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gender report grouped by raw code, one NULL row per unlabelled code."""
    return reports.visitors_by_gender_as_written(_m(spark, source_dir).fact_rows)


def visitors_by_port_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors by port type; visitors whose port matches no airfield drop out."""
    m = _m(spark, source_dir)
    return reports.visitors_by_port_type(m.fact_rows, m.ports)


def visitors_by_port_type_all_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors by port type, unmatched ports under a NULL type."""
    m = _m(spark, source_dir)
    return reports.visitors_by_port_type(m.fact_rows, m.ports, keep_unmatched=True)


def visitors_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors by age band: Children, Youngster, Elder, NULL for unknown ages."""
    return reports.visitors_by_age_band(_m(spark, source_dir).fact_rows)


# --- further reports over the fact ------------------------------------------------

def visitors_by_age_band_and_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.visitors_by_age_band_and_gender(_m(spark, source_dir).fact_rows)


def visitors_by_stay_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.visitors_by_stay_band(_m(spark, source_dir).fact_rows)


def visitors_by_residence_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors by world region of their country of residence."""
    m = _m(spark, source_dir)
    return reports.visitors_by_region(m.fact_rows, m.sources.table("country_regions"))


def visitors_present_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors in the country on each day, per destination state."""
    return reports.visitors_present_by_day(_m(spark, source_dir).fact_rows)


def daily_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_arrivals(_m(spark, source_dir).fact_rows)


def airline_traffic_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_traffic_by_month(_m(spark, source_dir).fact_rows)


def approx_distinct_flights_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_flights_by_airline(_m(spark, source_dir).fact_rows)


def approx_age_quantiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_age_quantiles_by_country(_m(spark, source_dir).fact_rows)


def busiest_ports_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.busiest_ports_by_month(_m(spark, source_dir).fact_rows)


def top_countries_per_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_countries_per_port(_m(spark, source_dir).fact_rows)


def monthly_visitors_by_country_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_visitors_by_country_change(_m(spark, source_dir).fact_rows)


def stay_length_by_visa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stay_length_by_visa_type_of_rows(_m(spark, source_dir).fact_rows)


def visitors_by_month_and_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return reports.visitors_by_month_and_mode(m.fact_rows, m.modes)


def visitors_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return reports.visitors_by_weekday(m.fact_rows, m.calendar)


def visitors_by_country_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return reports.visitors_by_country_climate(m.fact_rows, m.countries)


def visitors_by_destination_state(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return reports.visitors_by_destination_state(m.fact_rows, m.states)


def visitors_by_port_state(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return reports.visitors_by_port_state(m.fact_rows, m.port_labels)


def visitors_by_airline_and_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which carriers serve which ports: flights and visitors per month, carrier and port."""
    m = _m(spark, source_dir)
    return reports.visitors_by_airline_and_port(m.fact_rows, m.port_labels)


def visitors_by_state_population(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return reports.visitors_by_state_population(m.fact_rows, m.state_rollup)


def departure_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.departure_dates(_m(spark, source_dir).fact_rows)


def port_join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return reports.port_join_coverage(m.fact_rows, m.sources.port_codes(), m.ports)


def enriched_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return reports.enriched_arrivals(m.fact_rows, stored_copy(m.countries, "countries"), m.modes,
                                     stored_copy(m.ports, "ports"), stored_copy(m.state_rollup, "states"))


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    relations = {"visa": "visatype", "calendar": "arr_dt_cd", "country": "country_cd", "mode": "mode_id",
                 "port": "port_cd", "state": "state_cd"}
    return reports.referential_integrity_report(m.fact_rows, relations, m.dimension_keys)


def decode_arrival_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return audits.decode_arrival_codes(m.kept, m.sources.country_codes(), m.port_labels,
                                       m.sources.travel_modes(), m.states)


# --- reports over the kept raw rows ------------------------------------------------

def visitors_by_visa_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.visitors_by_visa_category(_m(spark, source_dir).kept_with("i94visa"))


def citizenship_residence_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.citizenship_residence_mismatch(_m(spark, source_dir).kept_with("i94cit"))


def overstay_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overstay_candidates(_m(spark, source_dir).kept)


def birth_year_age_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.birth_year_age_mismatch(_m(spark, source_dir).kept_with("i94yr"))


def clean_arrival_facts_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact cleaning in its original order: one row per record id first, then
    incomplete rows dropped; returns the 14 fact columns of the surviving rows."""
    kept = wh.kept_arrivals_as_written(SourceFolder(spark, source_dir).arrivals())
    return kept.select(*FACT_REQUIRED)


# --- reports over raw rows -------------------------------------------------------------

def missing_departure_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.missing_departure_share(SourceFolder(spark, source_dir).arrivals())


def late_arrival_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrival_records(SourceFolder(spark, source_dir).arrivals())


def duplicate_record_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_record_ids(SourceFolder(spark, source_dir).arrivals())


def full_calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.full_calendar(SourceFolder(spark, source_dir).arrivals())


def preview_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.preview(SourceFolder(spark, source_dir).arrivals(), 5)


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.profile_sources(SourceFolder(spark, source_dir).all_raw(), approximate=False)


def approx_profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.profile_sources(SourceFolder(spark, source_dir).all_raw(), approximate=True)


def source_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.source_key_checks(SourceFolder(spark, source_dir).all_raw())


def conform_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.conform_failures(SourceFolder(spark, source_dir).all_raw())


def audit_dropped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_dropped_rows(SourceFolder(spark, source_dir))


def forecast_port_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily visitors per port expected for the next four weeks, and for the last four as a test."""
    result = cut_lineage(forecast.forecast_port_visitors(_m(spark, source_dir).fact_rows))
    log.info("mean squared error of the last four weeks: %s", forecast.forecast_error(result))
    return result


# --- dimensions and code lists ------------------------------------------------------------

def demographics_dimension_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.demographics_dimension_as_written(SourceFolder(spark, source_dir).demographics())


def country_dimension_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceFolder(spark, source_dir)
    return wh.country_dimension(s.country_codes(), s.temperatures(), as_written=True)


def demographics_state_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).state_rollup


def country_monthly_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.country_monthly_climate(SourceFolder(spark, source_dir).temperatures())


def unmatched_country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceFolder(spark, source_dir)
    return audits.unmatched_country_names(s.country_codes(), s.temperatures())


def port_airfield_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airfield of each port of entry, by place and state, else by code."""
    m = _m(spark, source_dir)
    return audits.port_airfield_crosswalk(m.port_labels, m.sources.airports())


def port_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.port_code_conflicts(SourceFolder(spark, source_dir).airports())


def parse_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return codelists.parse_code_lists(SourceFolder(spark, source_dir).label_lines())


def split_port_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return _m(spark, source_dir).port_labels


def classify_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return codelists.classify_codes(SourceFolder(spark, source_dir).country_codes())
