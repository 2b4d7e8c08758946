"""Deliveries that replace whole extract months of the arrivals fact.

A record may appear in several months, and the fact keeps the first of its versions.
Withdrawing one can bring another back, so complete records are stored by the month that
delivered them.  A corrected month is compared with the stored one:

1. the fact rows of all ids in either are built anew from every month's records;
2. where they differ from the stored rows, the partitions concerned are written to a
   copy, and so is the corrected month;
3. the log notes both copies in one file, and they take the place of what is stored.

A run stopped before step 3 has changed nothing that is read.  After that the next delivery
or load puts the copies in place first, so that no run ends between two deliveries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.functions.numbers import floor_int, floor_long
from visitstar.operators.cleaning import any_of, first_per_key
from visitstar.operators.quality import DataQualityError, check_keys
from visitstar.plans import loads
from visitstar.plans import warehouse as wh
from visitstar.plans.compaction import EMPTIED, finish_compaction, note_copies, put_in_place, remove_copy
from visitstar.plans.loads import Warehouse
from visitstar.session import cut_lineage
from visitstar.sources.schemas import DELIVERED, FACT, FACT_REQUIRED, VISA, TableSpec

Month = tuple[int | None, int | None]


def _extract_month() -> dict:
    return {"extract_year": floor_int("i94yr"), "extract_month": floor_int("i94mon")}


def _same_partition(rows: DataFrame, partitions: DataFrame, spec: TableSpec, how: str) -> DataFrame:
    """Rows of the partitions listed, or of all others; one row per partition is broadcast."""
    listed = partitions.toDF(*[f"listed_{c}" for c in spec.partition_by])
    same = [rows[c].eqNullSafe(listed[f"listed_{c}"]) for c in spec.partition_by]
    return rows.join(F.broadcast(listed), same, how)


def _prepared(store: Warehouse, spec: TableSpec, rows: DataFrame, touched: DataFrame) -> str:
    """Write what the touched partitions shall hold to a copy; list those that end up empty."""
    copy = f"corrections/{spec.name}-{uuid.uuid4().hex[:12]}"
    rows.select(*loads.TABLE_COLUMNS[spec.name]).write.parquet(store.path(copy))
    left = store.spark.read.parquet(store.path(copy)).select(*spec.partition_by).distinct()
    emptied = _same_partition(touched, left, spec, "left_anti").collect()
    if emptied:
        store.spark.createDataFrame(emptied, touched.schema).coalesce(1).write.parquet(store.path(copy + EMPTIED))
    return copy


def _fact_changes(records: DataFrame, ids: DataFrame | None, store: Warehouse) -> DataFrame:
    """(cic_id, old, new): stored and newly built fact rows of some record ids, where they differ.

    Without ids no fact is stored yet, and every row is new.
    """
    kept = first_per_key(records, ["cicid"], FACT_REQUIRED[1:])
    facts = cut_lineage(wh.attach_visa_ids(wh.fact_columns(kept), store.read(VISA.name)))
    check = check_keys(facts, FACT.key, FACT.name)
    if check.rows and not check.passed:
        raise DataQualityError(f"{FACT.name}: {check}; nothing written")
    new = facts.select("cic_id", F.struct(*wh.FACT_COLUMNS).alias("new"))
    if ids is None:
        return new.select("cic_id", F.lit(None).cast(new.schema["new"].dataType).alias("old"), "new")
    stored = store.read(FACT.name)
    stored = facts.limit(0) if stored is None else stored.join(
        ids.select(floor_long("cicid").alias("cic_id")), "cic_id", "left_semi")
    old = stored.select("cic_id", F.struct(*wh.FACT_COLUMNS).alias("old"))
    return cut_lineage(old.join(new, "cic_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))))


def apply_delivery(arrivals: DataFrame, store: Warehouse, months: list[Month] | None = None) -> DataFrame:
    """Let a delivery replace whole extract months, and return what that changes in the fact.

    ``months`` names the (year, month) pairs that the delivery covers; records of theirs
    that it lacks are withdrawn.  Without it these are the months that occur in the delivery.
    Rows of other months are an error.  Into an empty warehouse this is a plain load.  New
    visa types are added, stored ones keep their ids.

    Returns one row per changed fact row: cic_id, change ('added', 'removed' or 'changed'),
    and depdate before and after.  Applying a delivery again changes nothing.
    """
    for spec in (FACT, DELIVERED):
        finish_compaction(store, spec)
    arrivals = arrivals.withColumns(_extract_month())
    found = {tuple(row) for row in arrivals.select(*DELIVERED.partition_by).distinct().collect()}
    months = sorted(found, key=repr) if months is None else months
    if found - set(months):
        raise DataQualityError(f"rows of other months than {months}: {sorted(found - set(months), key=repr)}")
    if not months:
        months = [(None, None)]
    covered = any_of([F.col("extract_year").eqNullSafe(F.lit(y)) & F.col("extract_month").eqNullSafe(F.lit(m))
                      for y, m in months])

    loads.load_visa_dimension(arrivals, store, allow_empty=True)
    new = cut_lineage(wh.complete_records(arrivals.select(*loads.TABLE_COLUMNS[DELIVERED.name])))
    stored = store.read(DELIVERED.name)
    if stored is None and store.read(FACT.name) is None:
        ids, records = None, new.select(*FACT_REQUIRED)
    else:
        stored = new.limit(0) if stored is None else stored
        ids = cut_lineage(stored.where(covered).select("cicid").unionByName(new.select("cicid")).distinct())
        records = stored.where(~covered).join(ids, "cicid", "left_semi").unionByName(new).select(*FACT_REQUIRED)
    changes = _fact_changes(records, ids, store)

    replaced = store.spark.createDataFrame(months, "extract_year int, extract_month int")
    copies = [(DELIVERED, _prepared(store, DELIVERED, new, replaced))]
    if not changes.isEmpty():
        touched = changes.select("old.*").unionByName(changes.select("new.*")).where("cic_id IS NOT NULL").select(
            *FACT.partition_by).distinct()
        rows, fact = changes.where("new IS NOT NULL").select("new.*"), store.read(FACT.name)
        if fact is not None:
            rows = rows.unionByName(_same_partition(fact, touched, FACT, "left_semi").join(changes, "cic_id", "left_anti"))
        copies.append((FACT, _prepared(store, FACT, rows, touched)))
    note_copies(store, {spec.name: copy for spec, copy in copies}, in_place=False)
    for spec, copy in copies:
        put_in_place(store, spec, copy)
        remove_copy(store, copy)
    return changes.select(
        "cic_id", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise(
            "changed").alias("change"),
        F.col("old.depdate").alias("old_depdate"), F.col("new.depdate").alias("new_depdate"))
