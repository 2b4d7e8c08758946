"""Forecasts of daily visitors per port; all records are made up for the tests."""

import datetime
from collections import Counter

import pytest

from tests.conftest import data
from visitstar.plans import jobs
from visitstar.plans.forecast import PERIOD_DAYS, VISITORS, forecast_error, forecast_port_visitors

SCHEMA = "port_cd string, arr_date date, count int"
START = datetime.date(2016, 1, 3)  # a Sunday


def day(n):
    return START + datetime.timedelta(n)


def test_a_weekly_pattern_is_found_and_the_tested_weeks_are_not_used(spark):
    # AAA has visitors on Sundays only; BBB stops early; CCC begins in the tested weeks
    rows = [("AAA", day(n), 70 if n % 7 == 0 else 0) for n in range(140)]
    rows += [("BBB", day(3), 5), ("CCC", day(130), 1), ("AAA", None, 1000), ("AAA", day(7), None)]
    got = {(r.port_cd, r.day): r for r in forecast_port_visitors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(p, day(n)) for p in ("AAA", "BBB") for n in range(112, 168)}
    for (port, when), r in got.items():
        sunday = (when - START).days % 7 == 0
        assert r.expected_visitors == pytest.approx(70 if port == "AAA" and sunday else 0, abs=1)
        if when > day(139):
            assert r[VISITORS] is None
        else:
            assert r[VISITORS] == (70 if port == "AAA" and sunday else 0)
    changed = [(p, d, 9999 if d and d >= day(112) else c) for p, d, c in rows]
    again = forecast_port_visitors(spark.createDataFrame(changed, SCHEMA)).where(f"{VISITORS} IS NOT NULL")
    assert all(r.expected_visitors == got[r.port_cd, r.day].expected_visitors for r in again.collect())


def test_no_records(spark):
    empty = forecast_port_visitors(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == [] and forecast_error(empty) is None


def test_error_is_at_most_that_of_the_recent_mean(spark):
    rows = jobs.forecast_port_visitors(spark, data("sf0.01"))
    fact = jobs._m(spark, data("sf0.01")).fact_rows.select("port_cd", "arr_date", "count").collect()
    tested = [r for r in rows.collect() if r[VISITORS] is not None]
    first = min(r.day for r in tested)
    recent = Counter()
    for r in fact:
        if r.arr_date and first - datetime.timedelta(PERIOD_DAYS) <= r.arr_date < first:
            recent[r.port_cd] += r["count"] or 0
    plain = sum((recent[r.port_cd] / PERIOD_DAYS - r[VISITORS]) ** 2 for r in tested) / len(tested)
    error = forecast_error(rows)
    print("errors", error, plain)
    assert error <= 1.05 * plain
