"""The warehouse as one set of DataFrame plans over a folder of raw sources.

Reports need "the fact rows of the load" and the dimensions next to it; this
builds them from the raw sources inside the report's own plan, exactly as a
first load into an empty warehouse would store them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar.functions.dates import day_number
from visitstar.operators import codelists
from visitstar.plans import warehouse as wh
from visitstar.sources.readers import SourceFolder


class ArrivalModel:
    """Lazily built tables of the arrivals star schema for one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.sources = SourceFolder(spark, source_dir)

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.sources.arrivals()

    @cached_property
    def kept(self) -> DataFrame:
        """The raw arrival row the fact keeps for each record id."""
        return wh.kept_arrivals(self.arrivals)

    def kept_with(self, *columns: str) -> DataFrame:
        """The same rows with only the fact's columns and at least these others."""
        return wh.kept_arrivals(self.arrivals, list(columns))

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact columns without the visa lookup (``visatype`` instead of its id)."""
        return wh.fact_columns(wh.kept_fact_records(self.arrivals))

    @cached_property
    def visa(self) -> DataFrame:
        return wh.visa_dimension(self.arrivals)

    @cached_property
    def fact(self) -> DataFrame:
        return wh.attach_visa_ids(self.fact_rows, self.visa)

    @cached_property
    def calendar(self) -> DataFrame:
        return wh.calendar_rows(self.arrivals)

    @cached_property
    def countries(self) -> DataFrame:
        return wh.country_dimension(self.sources.country_codes(), self.sources.temperatures())

    @cached_property
    def modes(self) -> DataFrame:
        return wh.travel_mode_dimension(self.sources.travel_modes())

    @cached_property
    def ports(self) -> DataFrame:
        return wh.port_dimension(self.sources.airports())

    @cached_property
    def demographics(self) -> DataFrame:
        return wh.demographics_dimension(self.sources.demographics())

    @cached_property
    def state_rollup(self) -> DataFrame:
        # The rollup needs no ids, so it starts from the typed, cleaned rows.
        rows = wh.typed_demographics(wh.clean_demographics(self.sources.demographics()))
        return wh.demographics_state_rollup(rows)

    @cached_property
    def dimension_keys(self) -> DataFrame:
        """(relation, key as text) of every dimension row.  The visa types and days
        of the arrivals come from one scan; the visa type stands for its id."""
        observed = F.array(
            F.struct(F.lit("visa").alias("relation"), F.col("visatype").alias("key")),
            F.struct(F.lit("calendar").alias("relation"), day_number("arrdate").cast("string").alias("key")))
        keys = self.arrivals.select(F.inline(observed)).distinct()
        states = wh.clean_demographics(self.sources.demographics())
        for relation, table, column in [("country", self.countries, "country_cd"), ("mode", self.modes, "mode_id"),
                                        ("port", self.ports, "iata_cd"), ("state", states, "state_code")]:
            keys = keys.unionByName(table.select(F.lit(relation).alias("relation"),
                                                 F.col(column).cast("string").alias("key")))
        return keys

    @cached_property
    def code_lists(self) -> DataFrame:
        return codelists.parse_code_lists(self.sources.label_lines())

    @cached_property
    def states(self) -> DataFrame:
        """The (code, label) pairs of the destination-state list."""
        return codelists.code_list(self.code_lists, "addrl")

    @cached_property
    def port_labels(self) -> DataFrame:
        return codelists.split_port_labels(self.sources.port_codes(),
                                           codelists.valid_states(self.code_lists))
