"""Dimensions replaced while readers go on; all rows are made up for the tests."""

import pytest

from tests.fixtures import AIRPORTS_CSV, COUNTRIES_CSV, DEMOGRAPHICS_CSV, TEMPERATURES_CSV, text_frame
from visitstar.operators.quality import DataQualityError
from visitstar.plans import loads
from visitstar.plans.loads import Warehouse
from visitstar.sources.readers import SourceFolder
from visitstar.sources.schemas import DEMOGRAPHICS, PORT


class MadeUpSources(SourceFolder):
    def __init__(self, spark, **changed):
        super().__init__(spark, "unused")
        texts = {"airport_codes": AIRPORTS_CSV, "country_codes": COUNTRIES_CSV, "city_demographics": DEMOGRAPHICS_CSV,
                 "city_temperatures": TEMPERATURES_CSV, "travel_modes": "mode_id,mode_type\n1,Air\n2,Sea\n"} | changed
        self.texts = texts

    def table(self, name):
        return text_frame(self.spark, self.texts[name], ";" if name == "city_demographics" else ",")


def refreshed(sources, store):
    return {r.table_name: tuple(r)[1:] for r in loads.refresh_side_dimensions(sources, store).collect()}


def test_refresh_counts_changes_and_keeps_ids(spark, scratch):
    store = Warehouse(spark, scratch)
    loads.load_side_dimensions(MadeUpSources(spark), store)
    ids = {r.city + r.race: r.id for r in store.read(DEMOGRAPHICS.name).collect()}
    old_reader = store.read(PORT.name)
    old_ports = old_reader.count()
    newer = MadeUpSources(
        spark, city_demographics=DEMOGRAPHICS_CSV.replace("Birch", "Aspen").replace("R2;30", "R2;31"),
        airport_codes=AIRPORTS_CSV.replace("BBB", "EEE"), travel_modes="mode_id,mode_type\n1,Air\n2,Sea\n3,Land\n")
    assert refreshed(newer, store) == {
        "lu_usa_demographics": (3, 1, 1, 1, 3), "lu_country": (3, 0, 0, 0, 3), "lu_port": (3, 1, 1, 0, 3),
        "lu_travel_mode": (2, 1, 0, 0, 3)}
    after = {r.city + r.race: r.id for r in store.read(DEMOGRAPHICS.name).collect()}
    assert {k: after[k] for k in ids if k in after} == {k: v for k, v in ids.items() if k in after}
    assert after["AspenR1"] not in ids.values()
    assert old_reader.count() == old_ports and {r.iata_cd for r in old_reader.collect()} == {"AAA", "BBB", "CCC"}
    assert {row[1:4] for row in refreshed(newer, store).values()} == {(0, 0, 0)}


def test_a_failed_check_and_a_stop_leave_the_stored_table(spark, scratch, monkeypatch):
    store = Warehouse(spark, scratch)
    loads.load_port_dimension(MadeUpSources(spark), store)
    header = AIRPORTS_CSV.splitlines()[0] + "\n"
    with pytest.raises(DataQualityError):
        loads.load_port_dimension(MadeUpSources(spark, airport_codes=header), store)
    assert store.read(PORT.name).count() == 3

    def stop(*args):
        raise KeyboardInterrupt
    newer = MadeUpSources(spark, airport_codes=AIRPORTS_CSV.replace("CCC", ""))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loads, "publish", stop)
        loads.load_port_dimension(newer, store)
    assert store.read(PORT.name).count() == 3
    loads.load_port_dimension(newer, store)
    assert store.read(PORT.name).count() == 2
