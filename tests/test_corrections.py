"""A corrected extract month replaces the stored one; all records are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import ARRIVALS_CSV, arrivals_frame
from visitstar.operators.quality import DataQualityError
from visitstar.plans import corrections, loads
from visitstar.plans import warehouse as wh
from visitstar.plans.corrections import apply_delivery
from visitstar.plans.loads import Warehouse
from visitstar.sources.schemas import FACT, VISA

HEADER = ARRIVALS_CSV.splitlines()[0]


def month(spark, number, *lines):
    """Records of one extract month; each is an id, an arrival day and a departure day."""
    text = [f"{i},{visa},901,AAA,{a},1,AA,{d},12,1,2004,M,ZZ,10" for i, a, d, visa in lines]
    return arrivals_frame(spark, "\n".join([HEADER, *text]) + "\n").withColumns(
        {"i94yr": F.lit(2016.0), "i94mon": F.lit(float(number))})


def first_delivery(spark):
    # 1 is in both months and the fact keeps April's version; 6 arrived in another month
    april = month(spark, 4, (1, 20545, 20550, "WT"), (2, 20545, 20551, "WT"), (3, 20546, 20552, "B2"), (6, 20490, 20553, "B2"))
    may = month(spark, 5, (1, 20580, 20590, "WT"), (4, 20580, 20591, "F1"))
    return april.unionByName(may), may


def corrected_april(spark):
    return month(spark, 4, (2, 20545, 20560, "WT"), (3, 20546, 20552, "B2"), (5, 20547, 20555, "B1"))


CHANGES = {(1, "changed", 20550, 20590), (2, "changed", 20551, 20560), (5, "added", None, 20555), (6, "removed", 20553, None)}


def fact_rows(store):
    visa = store.read(VISA.name)
    rows = store.read(FACT.name).join(visa, "visa_type_id", "left").drop("visa_type_id")
    return sorted(map(tuple, rows.select(sorted(rows.columns)).collect()), key=repr)


def expected_rows(spark, arrivals, folder):
    store = Warehouse(spark, folder)
    loads.load_visa_dimension(arrivals, store)
    loads.load_arrivals_fact(arrivals, store)
    return fact_rows(store)


def test_a_corrected_month_reaches_the_fact(spark, scratch):
    store = Warehouse(spark, f"{scratch}/wh")
    first, may = first_delivery(spark)
    assert {r.change for r in apply_delivery(first, store).collect()} == {"added"}
    assert fact_rows(store) == expected_rows(spark, first, f"{scratch}/plain")
    ids = {r.visa_type: r.visa_type_id for r in store.read(VISA.name).collect()}
    corrected = corrected_april(spark)
    assert set(map(tuple, apply_delivery(corrected, store).collect())) == CHANGES
    wanted = expected_rows(spark, may.unionByName(corrected), f"{scratch}/again")
    assert fact_rows(store) == wanted
    after = {r.visa_type: r.visa_type_id for r in store.read(VISA.name).collect()}
    assert {k: after[k] for k in ids} == ids
    assert apply_delivery(corrected, store).count() == 0 and fact_rows(store) == wanted


@pytest.mark.parametrize("stop_at", ["note_copies", "put_in_place", "remove_copy"])
def test_a_stopped_correction_ends_with_the_same_fact(spark, scratch, monkeypatch, stop_at):
    store = Warehouse(spark, f"{scratch}/wh")
    first, may = first_delivery(spark)
    apply_delivery(first, store)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(corrections, stop_at, stop)
        apply_delivery(corrected_april(spark), store)
    apply_delivery(corrected_april(spark), store)
    assert fact_rows(store) == expected_rows(spark, may.unionByName(corrected_april(spark)), f"{scratch}/plain")


def test_a_withdrawn_month_and_rows_of_other_months(spark, scratch):
    store = Warehouse(spark, f"{scratch}/wh")
    first, may = first_delivery(spark)
    apply_delivery(first, store)
    with pytest.raises(DataQualityError, match="other months"):
        apply_delivery(may, store, months=[(2016, 4)])
    apply_delivery(may.limit(0), store, months=[(2016, 4)])
    assert fact_rows(store) == expected_rows(spark, may, f"{scratch}/plain")
    assert wh.FACT_COLUMNS == store.read(FACT.name).columns


def test_a_first_delivery_is_not_compared_with_anything(spark, scratch, monkeypatch):
    stored, cut = [], corrections.cut_lineage
    monkeypatch.setattr(corrections, "cut_lineage", lambda rows: stored.append(rows) or cut(rows))
    changes = apply_delivery(first_delivery(spark)[0], Warehouse(spark, scratch))
    assert {r["change"] for r in changes.collect()} == {"added"}
    # the complete records and the fact rows
    assert len(stored) == 2
