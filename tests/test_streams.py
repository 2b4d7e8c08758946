"""Streams end equal to the batch result, whatever the file order and split."""

import os

from pyspark.sql import functions as F

from tests.conftest import data
from visitstar.operators import keys
from visitstar.plans import warehouse as wh
from visitstar.plans.loads import Warehouse
from visitstar.sources.readers import SourceFolder, read_arrival_stream
from visitstar.sources.schemas import FACT, FACT_REQUIRED, VISA
from visitstar.streaming import fact_stream
from visitstar.streaming.fact_stream import merge_fact_batch, start_fact_stream
from visitstar.streaming.port_traffic import daily_port_counts, start_daily_port_traffic


def _split_into_files(spark, folder, parts):
    """Write the arrivals as several files, later months first, so late rows
    and replaced records arrive in later micro-batches."""
    arrivals = SourceFolder(spark, data("sf0.001")).arrivals()
    month = F.coalesce(F.floor("i94mon"), F.lit(0))
    for i in range(parts):
        chunk = arrivals.filter((F.lit(parts - 1) - month % parts) == i)
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i}", src), os.path.join(folder, f"arrivals_{i}.parquet"))
    return arrivals


def test_daily_port_traffic_equals_batch_aggregate(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    arrivals = _split_into_files(spark, incoming, 3)
    target, checkpoint = os.path.join(scratch, "traffic"), os.path.join(scratch, "ckpt")
    stream = read_arrival_stream(spark, incoming, max_files_per_trigger=1)
    start_daily_port_traffic(stream, target, checkpoint).awaitTermination()
    stored = spark.read.parquet(target).select("arr_date", "port_cd", "records", "visitors")
    expected = daily_port_counts(arrivals)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    # A restart over the same checkpoint reads nothing twice.
    start_daily_port_traffic(read_arrival_stream(spark, incoming), target, checkpoint).awaitTermination()
    again = spark.read.parquet(target).select("arr_date", "port_cd", "records", "visitors")
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_fact_stream_equals_batch_load(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    arrivals = _split_into_files(spark, incoming, 3)
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    stream = read_arrival_stream(spark, incoming, max_files_per_trigger=1)
    start_fact_stream(stream, store, os.path.join(scratch, "ckpt")).awaitTermination()
    stored = store.read(FACT.name)
    cols = [c for c in wh.FACT_COLUMNS if c != "visa_type_id"]
    batch = wh.fact_columns(wh.kept_fact_records(arrivals)).select(*cols)
    got = stored.select(*cols)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    visa = store.read(VISA.name)
    joined = stored.join(visa, "visa_type_id", "left")
    kept = wh.kept_fact_records(arrivals).select(F.floor("cicid").cast("bigint").alias("cic_id"),
                                                 F.col("visatype").alias("expected"))
    mismatched = joined.join(kept, "cic_id").filter(~F.col("visa_type").eqNullSafe(F.col("expected")))
    assert mismatched.count() == 0


def test_fact_stream_moves_a_record_and_repeats_a_batch(spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    one = wh.kept_arrivals(SourceFolder(spark, data("sf0.001")).arrivals()).select(*FACT_REQUIRED).limit(1)
    april = spark.createDataFrame(one.collect(), one.schema).withColumn("arrdate", F.lit(20560.0))
    # made-up correction: a month later, and first in the fact's order
    may = april.withColumns({"arrdate": F.lit(20590.0), "i94res": F.col("i94res") - 1})
    merge_fact_batch(april.withColumn("visatype", F.lit(None).cast("string")), 0, store)
    assert store.read(FACT.name) is None
    merge_fact_batch(april, 1, store)
    for _ in range(2):  # the second time as after a stop
        merge_fact_batch(may, 2, store)
        assert [r["arr_month"] for r in store.read(FACT.name).collect()] == [5]
    merge_fact_batch(april, 3, store)
    assert [r["arr_month"] for r in store.read(FACT.name).collect()] == [5]


def test_a_batch_reads_only_its_own_ranges_of_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(keys, "RANGE_IDS", 100)
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    complete = wh.complete_records(SourceFolder(spark, data("sf0.001")).arrivals()).select(*FACT_REQUIRED)
    some = complete.orderBy("cicid").limit(60).withColumn("cicid", F.monotonically_increasing_id() % 60 + 1.0)
    for number, shift in enumerate((0, 300, 310, 0)):
        merge_fact_batch(some.withColumn("cicid", F.col("cicid") + shift), number, store)
    assert store.read(FACT.name).count() == 60 + 70
    records = fact_stream.winning_records(some.withColumn("cicid", F.col("cicid") + 300), 4, store)
    read = {path.split("/batch=")[1].split("/part")[0] for path in records.inputFiles()}
    assert {"1/id_range=3", "2/id_range=3", "4/id_range=3"} <= read
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "id_range" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert fact_stream.id_ranges(spark.read.parquet(f"{store.path(fact_stream.STREAMED)}/batch=4")) == [3]


def test_a_stream_writes_one_file_per_day(spark, scratch):
    incoming, target = os.path.join(scratch, "incoming"), os.path.join(scratch, "traffic")
    _split_into_files(spark, incoming, 2)
    stream = read_arrival_stream(spark, incoming, max_files_per_trigger=1)
    start_daily_port_traffic(stream, target, os.path.join(scratch, "ckpt")).awaitTermination()
    files = spark.read.parquet(target).select("arr_date", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("arr_date").distinct().count() > 100
