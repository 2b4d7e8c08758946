"""Loads and streams after interruptions, empty batches and records that move."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from visitstar.operators import codelists
from visitstar.operators.keys import number_in_order
from visitstar.operators.quality import profile_many
from visitstar.plans import audits, loads, reports
from visitstar.plans import warehouse as wh
from visitstar.plans.loads import Warehouse
from visitstar.sources.readers import SourceFolder, read_arrival_stream
from visitstar.sources.schemas import DEMOGRAPHICS, FACT, TRAVEL_MODE
from visitstar.streaming import jobs as stream_jobs
from visitstar.streaming.fact_stream import start_fact_stream


def _complete(spark, rows=1):
    """Complete arrival rows of one made-up record."""
    arrivals = SourceFolder(spark, data("sf0.001")).arrivals()
    return wh.complete_records(arrivals).orderBy("cicid").limit(rows)


def test_streams_read_arrivals_stored_as_a_folder(spark, scratch):
    arrivals = SourceFolder(spark, data("sf0.001")).arrivals()
    arrivals.repartition(3).write.parquet(os.path.join(scratch, "arrivals.parquet"))
    got = stream_jobs.stream_daily_port_traffic(spark, scratch)
    expected = stream_jobs.stream_daily_port_traffic(spark, data("sf0.001"))
    assert got.count() > 0 and got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streams_survive_a_first_batch_without_usable_rows(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    row = _complete(spark)
    row.withColumns({"cicid": F.lit(None).cast("double"), "arrdate": F.lit(None).cast("double")}).write.parquet(
        os.path.join(incoming, "arrivals_0.parquet"))
    assert stream_jobs.stream_daily_port_traffic(spark, incoming).count() == 0
    store, state = Warehouse(spark, os.path.join(scratch, "wh")), os.path.join(scratch, "state")
    start_fact_stream(read_arrival_stream(spark, incoming), store, state).awaitTermination()
    row.write.parquet(os.path.join(incoming, "arrivals_1.parquet"))
    start_fact_stream(read_arrival_stream(spark, incoming), store, state).awaitTermination()
    assert store.read(FACT.name).count() == 1


def test_a_record_that_leaves_its_month_is_not_kept_twice(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    store, state = Warehouse(spark, os.path.join(scratch, "wh")), os.path.join(scratch, "state")
    late = _complete(spark).withColumn("arrdate", F.lit(20600.0))
    for number, arrival in enumerate((20600.0, 20500.0)):  # the earlier date wins
        late.withColumn("arrdate", F.lit(arrival)).write.parquet(os.path.join(incoming, f"arrivals_{number}.parquet"))
        start_fact_stream(read_arrival_stream(spark, incoming), store, state).awaitTermination()
    assert [r.arr_dt_cd for r in store.read(FACT.name).collect()] == [20500]


def test_a_stopped_replacement_leaves_the_old_table_and_every_id(spark, scratch, monkeypatch):
    store, sources = Warehouse(spark, scratch), SourceFolder(spark, data("sf0.001"))
    loads.load_demographics_dimension(sources, store)
    before = sorted(map(tuple, store.read(DEMOGRAPHICS.name).collect()), key=repr)

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loads, "publish", stop)
        loads.load_demographics_dimension(sources, store)
    assert sorted(map(tuple, store.read(DEMOGRAPHICS.name).collect()), key=repr) == before
    loads.load_demographics_dimension(sources, store)
    assert sorted(map(tuple, store.read(DEMOGRAPHICS.name).collect()), key=repr) == before


@pytest.mark.parametrize("per_range", [3, 1000])
def test_ids_are_dense_and_ordered_at_any_range_size(spark, per_range):
    keys = spark.range(100).select(F.format_string("k%03d", "id").alias("k")).repartition(5)
    rows = number_in_order(keys, ["k"], "no", 10, keys_per_range=per_range).orderBy("k").collect()
    assert [r.no for r in rows] == list(range(11, 111))


def test_managed_tables_are_never_dropped(spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    loads.load_all(SourceFolder(spark, data("sf0.001")), store)
    spark.sql(f"CREATE DATABASE held LOCATION '{scratch}/held'")
    spark.range(3).write.saveAsTable(f"held.{TRAVEL_MODE.name}")
    with pytest.raises(ValueError, match="managed"):
        loads.register_tables(spark, store, "held")
    assert spark.table(f"held.{TRAVEL_MODE.name}").count() == 3
    spark.sql(f"CREATE DATABASE shown LOCATION '{scratch}/shown'")
    loads.register_tables(spark, store, "shown")
    got = {(r.report, r.label): r.number_of_visitors for r in loads.stored_table_reports(spark, "shown").collect()}
    fact, ports = store.read(FACT.name), store.read("lu_port")
    expected = {("visitors_by_gender", r[0]): r[1] for r in reports.visitors_by_gender(fact).collect()}
    expected |= {("visitors_by_port_type", r[0]): r[1] for r in reports.visitors_by_port_type(fact, ports).collect()}
    expected |= {("visitors_by_age_band", r[0]): r[1] for r in reports.visitors_by_age_band(fact).collect()}
    expected |= {("top_visa_types", r[0]): r[1] for r in reports.top_visa_types(fact, store.read("lu_visa")).collect()}
    assert got == expected


def test_the_word_value_inside_a_label_starts_no_list(spark):
    lines = ["value $prt", "'AAA' = 'BEST VALUE INN, AA'", "'BBB' = 'OTHER, BB' ;"]
    frame = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    got = {(r.code, r.label) for r in codelists.parse_code_lists(frame).collect()}
    assert got == {("AAA", "BEST VALUE INN, AA"), ("BBB", "OTHER, BB")}


def test_profiles_of_an_empty_table_are_zeros(spark):
    empty = spark.createDataFrame([], "a int, b string")
    for approximate in (False, True):
        rows = profile_many({"t": empty}, approximate).collect()
        assert [(r["rows"], r["nulls"], r["distinct"]) for r in rows] == [(0, 0, 0)] * 2


def test_duplicates_of_one_record_spread_over_tasks(spark):
    row = _complete(spark)
    many = row.drop("fltno").crossJoin(spark.range(3000).select(F.col("id").cast("string").alias("fltno")))
    aside = audits.quarantine(many).where("reason = 'duplicate'")
    parts = aside.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 2999 and len(parts) > 3
