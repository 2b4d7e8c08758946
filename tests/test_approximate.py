"""Approximate queries stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from tests.conftest import data
from visitstar.plans import jobs
from visitstar.plans.model import ArrivalModel


def test_distinct_flights_within_five_percent(spark):
    folder = data("odd")
    approx = {r["airline"]: (r["trips"], r["distinct_flights"])
              for r in jobs.approx_distinct_flights_by_airline(spark, folder).collect()}
    fact = ArrivalModel(spark, folder).fact_rows
    exact = {r["airline"]: (r["trips"], r["n"]) for r in
             fact.groupBy("airline").agg(F.count("*").alias("trips"),
                                         F.count_distinct("fltno").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for airline, (trips, n) in exact.items():
        assert approx[airline][0] == trips
        assert abs(approx[airline][1] - n) <= 0.05 * n


def test_age_quantiles_within_one_percent_of_rank(spark):
    folder = data("odd")
    got = {r["country_cd"]: r for r in jobs.approx_age_quantiles_by_country(spark, folder).collect()}
    fact = ArrivalModel(spark, folder).fact_rows.filter(F.col("age_of_respondent").isNotNull())
    ages = {}
    for r in fact.select("country_cd", "age_of_respondent").collect():
        ages.setdefault(r["country_cd"], []).append(r["age_of_respondent"])
    assert got.keys() == ages.keys()
    for country, values in ages.items():
        values.sort()
        n = len(values)
        assert got[country]["rows"] == n
        slack = max(1, int(0.01 * n))
        for q, name in ((0.5, "median_age"), (0.9, "p90_age")):
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            ranks = [i for i, v in enumerate(values) if v == got[country][name]]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= slack, (country, name)


def test_approx_profile_within_five_percent(spark):
    folder = data("sf0.001")
    exact = {(r["table_name"], r["column_name"]): r for r in jobs.profile_tables(spark, folder).collect()}
    approx = {(r["table_name"], r["column_name"]): r
              for r in jobs.approx_profile_tables(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert (approx[key]["rows"], approx[key]["nulls"]) == (row["rows"], row["nulls"])
        assert abs(approx[key]["approx_distinct"] - row["distinct_values"]) <= 0.05 * row["distinct_values"]
