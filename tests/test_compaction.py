"""Merging small files changes no row, and a stopped run is finished by the next one."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from visitstar.plans import compaction, load_jobs, loads
from visitstar.plans import warehouse as wh
from visitstar.plans.loads import Warehouse
from visitstar.sources.readers import SourceFolder
from visitstar.sources.schemas import FACT


def _rows(store):
    return sorted(map(tuple, store.read(FACT.name).collect()), key=repr)


def _files(store):
    return {tuple(r)[:2]: r["files"] for r in compaction.partition_files(store, FACT).collect()}


@pytest.fixture()
def store(spark, scratch):
    """A fact appended in three batches, so that its partitions hold several files."""
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    arrivals = SourceFolder(spark, data("sf0.001")).arrivals()
    loads.load_visa_dimension(arrivals, store)
    for part in range(3):
        loads.load_arrivals_fact(arrivals.where(F.floor("cicid") % 3 == part), store)
    return store


def test_partitions_become_one_file_and_keep_their_rows(store):
    before, files = _rows(store), _files(store)
    assert max(files.values()) > 1
    assert compaction.compact_partitions(store, FACT) == sum(n > 1 for n in files.values())
    assert _rows(store) == before
    assert _files(store) == dict.fromkeys(files, 1)
    assert compaction.compact_partitions(store, FACT) == 0
    assert os.listdir(store.path("compaction")) == []


def test_the_next_load_finishes_a_stopped_compaction(spark, store, monkeypatch):
    before = _rows(store)

    def stop(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction, "put_in_place", stop)
        compaction.compact_partitions(store, FACT)
    # the stop came after a partition's files were gone
    year, month = next(key for key, n in _files(store).items() if n > 1)
    store.read(FACT.name).limit(0).drop(*FACT.partition_by).write.mode("overwrite").parquet(
        f"{store.path(FACT.name)}/arr_year={year}/arr_month={month}")
    assert len(_rows(store)) < len(before)
    loads.load_arrivals_fact(SourceFolder(spark, data("sf0.001")).arrivals(), store)
    assert _rows(store) == before


def test_report_counts_every_record_of_the_monthly_batches(spark):
    rows = load_jobs.compact_stored_fact(spark, data("odd")).collect()
    batches = SourceFolder(spark, data("odd")).arrivals().where("i94mon >= 1 and i94mon < 13")
    assert sum(r.records for r in rows) == wh.kept_fact_records(batches).count()
    assert all(r.files_after == 1 <= r.files_before for r in rows)
    assert any(r.files_before > 1 for r in rows)
