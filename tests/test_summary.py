"""The stored summary always equals one made afresh from the stored fact; all records are made up for the tests."""

import pytest

from tests.compare import normalized
from tests.fixtures import AIRPORTS_CSV, text_frame
from tests.test_corrections import corrected_april, first_delivery, month
from visitstar.plans import loads, summary
from visitstar.plans import warehouse as wh
from visitstar.plans.compaction import compact_partitions
from visitstar.plans.corrections import apply_delivery
from visitstar.plans.loads import Warehouse
from visitstar.plans.summary import SUMMARY_KEY, VISITORS, read_summary, summarize, update_summary
from visitstar.sources.schemas import FACT, PORT, VISA


@pytest.fixture()
def store(spark, scratch):
    store = Warehouse(spark, f"{scratch}/ware house")
    loads.replace_table(wh.port_dimension(text_frame(spark, AIRPORTS_CSV)), store, PORT)
    return store


def load(arrivals, store):
    loads.load_visa_dimension(arrivals, store)
    loads.load_arrivals_fact(arrivals, store)


def rows(df):
    return normalized(map(tuple, df.select(*SUMMARY_KEY, "records", VISITORS).collect()))


def assert_current(store):
    afresh = rows(summarize(store.read(FACT.name), store.read(PORT.name), store.read(VISA.name)))
    assert rows(read_summary(store)) == afresh and afresh


def test_only_files_not_counted_yet_are_read(spark, store):
    assert update_summary(store) == 0 and read_summary(store).count() == 0
    load(month(spark, 4, (1, 20545, 20550, "WT"), (2, 20546, 20551, "WT")), store)
    first = update_summary(store)
    assert_current(store)
    # a late arrival of April, a known record and a new month
    load(month(spark, 5, (1, 20545, 20550, "WT"), (3, 20547, 20590, "B2"), (4, 20580, 20591, "F1")), store)
    files = len(spark.read.parquet(store.path(FACT.name)).inputFiles())
    assert update_summary(store) == files - first
    assert_current(store)
    assert update_summary(store) == 0


def test_a_stopped_update_counts_no_record_twice(spark, store, monkeypatch):
    load(month(spark, 4, (1, 20545, 20550, "WT")), store)
    update_summary(store)
    before = rows(read_summary(store))
    load(month(spark, 5, (2, 20546, 20590, "B2")), store)

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(summary, "publish", stop)
        update_summary(store)
    assert rows(read_summary(store)) == before
    update_summary(store)
    assert_current(store)


def test_replaced_files_and_ports_are_counted_anew(spark, store):
    first, _ = first_delivery(spark)
    apply_delivery(first, store)
    update_summary(store)
    apply_delivery(corrected_april(spark), store)
    update_summary(store)
    assert_current(store)
    load(month(spark, 6, (7, 20545, 20590, "B2")), store)
    assert compact_partitions(store, FACT) > 0
    update_summary(store)
    assert_current(store)
    moved = text_frame(spark, AIRPORTS_CSV.replace("large_airport", "seaplane_base"))
    loads.replace_table(wh.port_dimension(moved), store, PORT)
    update_summary(store)
    assert_current(store)
    assert "seaplane_base" in {r.port_type for r in read_summary(store).collect()}
