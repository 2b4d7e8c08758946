"""Exact results of the cleaners, builders and reports on small made-up tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import (AIRPORTS_CSV, COUNTRIES_CSV, DEMOGRAPHICS_CSV, TEMPERATURES_CSV,
                            arrivals_frame, text_frame)
from visitstar.plans import reports
from visitstar.plans import warehouse as wh


def _facts(spark):
    arrivals = arrivals_frame(spark)
    visa = wh.visa_dimension(arrivals)
    return arrivals, visa, wh.arrival_facts(arrivals, visa)


def test_fact_keeps_complete_records_first(spark):
    arrivals, _, fact = _facts(spark)
    rows = {r["cic_id"]: r for r in fact.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[1]["fltno"] == "10"          # first in order among complete twins
    assert rows[3]["depdate"] == 20580       # the incomplete twin does not displace it
    assert sum(r["count"] for r in rows.values()) == 9
    assert rows[7]["arr_date"].isoformat() == "1960-01-01"   # day 0 is the epoch


def test_as_written_cleaning_loses_the_complete_twin(spark):
    kept = wh.kept_arrivals_as_written(arrivals_frame(spark))
    ids = sorted(int(r["cicid"]) for r in kept.collect())
    assert 3 not in ids and 1 in ids


def test_visa_ids_are_dense_in_code_point_order(spark):
    _, visa, _ = _facts(spark)
    assert {r["visa_type"]: r["visa_type_id"] for r in visa.collect()} == {
        "B1": 1, "B2": 2, "CP": 3, "E2": 4, "F1": 5, "WB": 6, "WT": 7}


def test_reports_on_fixture(spark):
    _, visa, fact = _facts(spark)
    gender = {r["gender"]: r["number_of_visitors"] for r in reports.visitors_by_gender(fact).collect()}
    assert gender == {"Male": 5, "Female": 2, None: 2}
    as_written = sorted((r["gender"] or "", r["number_of_visitors"])
                        for r in reports.visitors_by_gender_as_written(fact).collect())
    assert as_written == [("", 1), ("", 1), ("Female", 2), ("Male", 5)]
    bands = {r["type_visitor"]: r["number_of_visitors"] for r in reports.visitors_by_age_band(fact).collect()}
    assert bands == {"Children": 2, "Youngster": 3, "Elder": 3, None: 1}
    top = [(r["visa_type"], r["number_of_visitors"]) for r in reports.top_visa_types(fact, visa).collect()]
    assert top == [("B1", 3), ("WT", 2), ("B2", 1), ("E2", 1), ("F1", 1)]
    ports = wh.port_dimension(text_frame(spark, AIRPORTS_CSV))
    by_type = {r["port_type"]: r["number_of_visitors"]
               for r in reports.visitors_by_port_type(fact, ports).collect()}
    assert by_type == {"large_airport": 3, "small_airport": 2, "closed": 1}


def test_calendar_has_observed_days_only(spark):
    cal = {r["arr_dt_cd"]: r for r in wh.calendar_rows(arrivals_frame(spark)).collect()}
    assert sorted(cal) == [0, 20454, 20513, 20545, 20574, 20575]
    assert (cal[0]["arr_week"], cal[0]["arr_weekday"]) == (53, "Friday")
    assert (cal[20454]["arr_year"], cal[20454]["arr_week"]) == (2016, 53)
    assert cal[20513]["arr_date"].isoformat() == "2016-02-29"


def test_country_dimension_means(spark):
    codes = text_frame(spark, COUNTRIES_CSV)
    temps = text_frame(spark, TEMPERATURES_CSV)
    dim = {r["country_cd"]: r["avg_temperature"] for r in wh.country_dimension(codes, temps).collect()}
    assert dim == {901: Decimal("15.00"), 902: None, 903: None}
    raw = {r["country_cd"]: r["avg_temperature"]
           for r in wh.country_dimension(codes, temps, as_written=True).collect()}
    assert raw[901] == Decimal("13.33")


def test_demographics_cleaning_and_rollup(spark):
    demo = text_frame(spark, DEMOGRAPHICS_CSV, sep=";")
    dim = wh.demographics_dimension(demo)
    rows = dim.orderBy("id").collect()
    assert [(r["id"], r["city"], r["race"]) for r in rows] == [
        (1, "Alder", "R1"), (2, "Alder", "R2"), (3, "Birch", "R1")]
    assert rows[0]["median_age"] == Decimal("33.80")
    assert wh.demographics_dimension_as_written(demo).count() == 5
    rollup = {r["state_cd"]: r for r in wh.demographics_state_rollup(dim).collect()}
    assert rollup["AA"]["total_population"] == 150 and rollup["AA"]["cities"] == 2


def test_port_dimension_keeps_one_airfield_per_code(spark):
    ports = {r["iata_cd"]: r for r in wh.port_dimension(text_frame(spark, AIRPORTS_CSV)).collect()}
    assert sorted(ports) == ["AAA", "BBB", "CCC"]
    assert ports["AAA"]["port_name"] == "Alder Intl"
    assert ports["CCC"]["continent"] == "EU" and ports["AAA"]["continent"] == "NA"
    assert ports["CCC"]["elevation"] == -5 and ports["BBB"]["elevation"] is None


def test_results_do_not_depend_on_partitioning(spark):
    arrivals = arrivals_frame(spark)
    one = wh.arrival_facts(arrivals.coalesce(1), wh.visa_dimension(arrivals))
    many = wh.arrival_facts(arrivals.repartition(7), wh.visa_dimension(arrivals))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_dimension_left_joins_keep_the_fact_total(spark):
    _, visa, fact = _facts(spark)
    ports = wh.port_dimension(text_frame(spark, AIRPORTS_CSV))
    total = fact.agg(F.sum("count")).first()[0]
    all_ports = reports.visitors_by_port_type(fact, ports, keep_unmatched=True)
    assert all_ports.agg(F.sum("number_of_visitors")).first()[0] == total
