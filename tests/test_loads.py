"""Stored tables: checks before writes, repeatable loads, stable keys, restarts."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from tests.fixtures import arrivals_frame
from visitstar.operators.quality import DataQualityError, check_keys
from visitstar.plans import loads
from visitstar.plans import warehouse as wh
from visitstar.plans.loads import Warehouse
from visitstar.sources.readers import SourceFolder
from visitstar.sources.schemas import CALENDAR, FACT, VISA


def _snapshot(store):
    out = {}
    for table in loads.TABLE_COLUMNS:
        df = store.read(table)
        out[table] = sorted(map(tuple, df.collect()), key=repr) if df is not None else None
    return out


def test_second_load_changes_nothing(spark, scratch):
    sources = SourceFolder(spark, data("sf0.001"))
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    first = loads.load_all(sources, store)
    before = _snapshot(store)
    second = loads.load_all(sources, store)
    assert _snapshot(store) == before
    added = {r.table_name: r.added_rows for r in second}
    assert added[FACT.name] == 0 and added[CALENDAR.name] == 0 and added[VISA.name] == 0
    assert [r.stored_rows for r in first] == [r.stored_rows for r in second]


def test_restart_after_a_stop_matches_one_run(spark, scratch):
    sources = SourceFolder(spark, data("sf0.001"))
    whole = Warehouse(spark, os.path.join(scratch, "whole"))
    loads.load_all(sources, whole)
    stopped = Warehouse(spark, os.path.join(scratch, "stopped"))
    arrivals = sources.arrivals()
    # A run that stopped after the visa dimension and calendar were stored.
    loads.load_visa_dimension(arrivals, stopped)
    loads.load_arrival_calendar(arrivals, stopped)
    loads.load_all(sources, stopped)
    assert _snapshot(stopped) == _snapshot(whole)


def test_new_batch_keeps_stored_ids_and_dates(spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    arrivals = arrivals_frame(spark)
    early = arrivals.filter(F.col("visatype").isin("WT", "F1"))
    loads.load_visa_dimension(early, store)
    loads.load_arrival_calendar(early, store)
    ids_before = {r["visa_type"]: r["visa_type_id"] for r in store.read(VISA.name).collect()}
    days_before = {r["arr_dt_cd"] for r in store.read(CALENDAR.name).collect()}
    assert ids_before == {"F1": 1, "WT": 2}
    loads.load_visa_dimension(arrivals, store)
    loads.load_arrival_calendar(arrivals, store)
    ids_after = {r["visa_type"]: r["visa_type_id"] for r in store.read(VISA.name).collect()}
    assert {k: ids_after[k] for k in ids_before} == ids_before
    assert ids_after == {"F1": 1, "WT": 2, "B1": 3, "B2": 4, "CP": 5, "E2": 6, "WB": 7}
    assert days_before <= {r["arr_dt_cd"] for r in store.read(CALENDAR.name).collect()}


def test_failed_check_writes_nothing(spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    dup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "mode_id int, mode_type string")
    with pytest.raises(DataQualityError):
        loads.replace_table(dup, store, loads.TRAVEL_MODE)
    assert store.read("lu_travel_mode") is None
    empty = spark.createDataFrame([], "mode_id int, mode_type string")
    with pytest.raises(DataQualityError):
        loads.replace_table(empty, store, loads.TRAVEL_MODE)
    assert store.read("lu_travel_mode") is None


def test_key_check_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k int")
    result = check_keys(df, ["k"])
    assert (result.rows, result.null_keys, result.repeated_keys, result.extra_rows) == (6, 2, 1, 2)
    assert not result.passed


def test_fact_is_partitioned_by_arrival_month(spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    arrivals = SourceFolder(spark, data("sf0.001")).arrivals()
    loads.load_visa_dimension(arrivals, store)
    loads.load_arrivals_fact(arrivals, store)
    folders = os.listdir(store.path(FACT.name))
    assert any(f.startswith("arr_year=") for f in folders)
    month = os.listdir(os.path.join(store.path(FACT.name), sorted(f for f in folders if f.startswith("arr_year="))[0]))
    assert all(m.startswith("arr_month=") for m in month if not m.startswith("."))


def test_replay_matches_one_load(spark, scratch):
    arrivals = SourceFolder(spark, data("sf0.001")).arrivals()
    replayed = Warehouse(spark, os.path.join(scratch, "replay"))
    loads.replay_months(arrivals, replayed)
    once = Warehouse(spark, os.path.join(scratch, "once"))
    loads.load_visa_dimension(arrivals, once)
    loads.load_arrivals_fact(arrivals, once)
    cols = [c for c in wh.FACT_COLUMNS if c != "visa_type_id"]
    # Record ids may span months; the replay keeps the earliest month's row,
    # so compare only ids that occur in a single month.
    single = (arrivals.groupBy("cicid").agg(F.countDistinct("i94mon").alias("n"))
              .filter("n = 1").select(F.floor("cicid").cast("bigint").alias("cic_id")))
    a = replayed.read(FACT.name).join(single, "cic_id", "left_semi").select(*cols)
    b = once.read(FACT.name).join(single, "cic_id", "left_semi").select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_log_keeps_every_run(spark, scratch):
    sources = SourceFolder(spark, data("sf0.001"))
    store = Warehouse(spark, os.path.join(scratch, "logged"))
    assert store.read_log() is None
    first = loads.load_all(sources, store)
    second = loads.load_all(sources, store)
    log = {(r["run_no"], r["table_name"]): r for r in store.read_log().collect()}
    assert len(log) == 14 and len({r["run_id"] for r in log.values()}) == 2
    for run_no, results in [(1, first), (2, second)]:
        for r in results:
            row = log[(run_no, r.table_name)]
            assert (row["rows_built"], row["rows_dropped"], row["rows_skipped"], row["added_rows"],
                    row["stored_rows"]) == (r.rows_built, r.rows_dropped, r.rows_skipped,
                                            r.added_rows, r.stored_rows)
    fact_first, fact_second = log[(1, FACT.name)], log[(2, FACT.name)]
    assert fact_first["rows_skipped"] == 0 and fact_first["added_rows"] > 0
    assert fact_second["added_rows"] == 0
    assert fact_second["rows_skipped"] == fact_first["added_rows"]
    assert fact_second["stored_rows"] == fact_first["stored_rows"]
    calendar_second = log[(2, CALENDAR.name)]
    assert calendar_second["added_rows"] == 0
    assert calendar_second["rows_skipped"] == log[(1, CALENDAR.name)]["added_rows"]
    visa_second = log[(2, VISA.name)]
    visa_first = log[(1, VISA.name)]
    assert (visa_second["added_rows"], visa_second["rows_skipped"]) == (0, visa_first["added_rows"])
    assert visa_second["rows_dropped"] == visa_first["rows_dropped"] > 0
    assert visa_second["stored_rows"] == log[(1, VISA.name)]["stored_rows"]


def test_a_monthly_batch_reads_its_own_month_only(spark, scratch, monkeypatch):
    plans, load = [], loads.load_arrivals_fact

    def noted(batch, *args, **kwargs):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        return load(batch, *args, **kwargs)

    monkeypatch.setattr(loads, "load_arrivals_fact", noted)
    arrivals = SourceFolder(spark, data("sf0.001")).arrivals()
    loads.replay_months(arrivals, Warehouse(spark, scratch), range(4, 6))
    for month, plan in zip((4, 5), plans, strict=True):
        assert "(month#" in plan.split("PartitionFilters: [")[1] and f" = {month})" in plan
