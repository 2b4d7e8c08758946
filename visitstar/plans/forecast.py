"""Forecast daily visitors per port of entry.

A port's daily visitors are expected to be its mean over the last four weeks, moved towards
the weekday pattern of all ports.  How far is fitted on the four weeks before those: the
pattern counts only as much as it would have helped there.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.plans.reports import VISITORS
from visitstar.session import cut_lineage

PERIOD_DAYS = 28


def _levels(daily: DataFrame, start: datetime.date) -> DataFrame:
    """Mean daily visitors of each port over the period before ``start``; days without records add 0."""
    before = daily.where(F.col("day").between(start - datetime.timedelta(PERIOD_DAYS), start - datetime.timedelta(1)))
    return before.groupBy("port_cd").agg((F.sum(VISITORS) / PERIOD_DAYS).alias("level"))


def _weekday_shape(daily: DataFrame, start: datetime.date) -> list[float]:
    """How far each weekday, Sunday first, lay above the mean in the period before ``start``, as a share of it."""
    before = daily.where(F.col("day").between(start - datetime.timedelta(PERIOD_DAYS), start - datetime.timedelta(1)))
    sums = dict(before.groupBy(F.dayofweek("day")).agg(F.sum(VISITORS)).collect())
    total = sum(sums.values())
    return [7 * sums.get(k, 0) / total - 1 if total > 0 else 0.0 for k in range(1, 8)]


def _shape_of(day, shape: list[float]):
    return F.array(*map(F.lit, shape))[F.dayofweek(day) - 1]


def _grid(daily: DataFrame, ports: DataFrame, start: datetime.date) -> DataFrame:
    """Every port on every day of the period from ``start``: its visitors, and its level before."""
    last = start + datetime.timedelta(PERIOD_DAYS - 1)
    days = ports.select("port_cd", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day"))
    return days.join(daily, ["port_cd", "day"], "left").join(_levels(daily, start), "port_cd", "left").select(
        "port_cd", "day", F.coalesce(VISITORS, F.lit(0)).cast("bigint").alias(VISITORS),
        F.coalesce("level", F.lit(0.0)).alias("level"))


def _expected(daily: DataFrame, ports: DataFrame, start: datetime.date) -> DataFrame:
    """The grid from ``start`` with ``expected_visitors``, which rests on earlier days only."""
    earlier = start - datetime.timedelta(PERIOD_DAYS)
    move = F.col("level") * _shape_of("day", _weekday_shape(daily, earlier))
    # least squares of what the level alone misses, on the move by weekday
    fit = _grid(daily, ports, earlier).agg(F.sum((F.col(VISITORS) - F.col("level")) * move), F.sum(move * move)).first()
    weight = min(max(fit[0] / fit[1], 0.0), 1.0) if fit[1] else 0.0
    shape = _shape_of("day", [weight * s for s in _weekday_shape(daily, start)])
    return _grid(daily, ports, start).withColumn(
        "expected_visitors", F.greatest(F.col("level") * (1 + shape), F.lit(0.0)))


def forecast_port_visitors(fact: DataFrame) -> DataFrame:
    """Expected daily visitors per port for the last four weeks of the fact and the four after it.

    One row per day and port with records before these four weeks: port_cd, day,
    number_of_visitors (NULL in the future) and expected_visitors.  The forecast of the last
    four weeks uses nothing of theirs, so that :func:`forecast_error` can test it.  Records
    without a date are left out, a NULL count adds 0, and without records there are no rows.
    """
    daily = cut_lineage(fact.where("arr_date IS NOT NULL").groupBy("port_cd", F.col("arr_date").alias("day")).agg(
        F.sum(F.coalesce("count", F.lit(0))).cast("bigint").alias(VISITORS)))
    last = daily.agg(F.max("day")).first()[0] or datetime.date(1970, 1, 1)
    future = last + datetime.timedelta(1)
    tested = future - datetime.timedelta(PERIOD_DAYS)
    ports = daily.where(F.col("day") < tested).select("port_cd").distinct()
    both = _expected(daily, ports, tested).unionByName(
        _expected(daily, ports, future).withColumn(VISITORS, F.lit(None).cast("bigint")))
    return both.select("port_cd", "day", VISITORS, "expected_visitors")


def forecast_error(forecast: DataFrame) -> float | None:
    """Mean squared difference between expected and counted visitors, where they were counted."""
    return forecast.agg(F.avg(F.pow(F.col("expected_visitors") - F.col(VISITORS), F.lit(2.0)))).first()[0]
