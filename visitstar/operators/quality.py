"""Data-quality checks that run before a write, and table profiles.

Each check is one aggregation over the table (a partial count per key, then a
one-row summary), so only the summary reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.operators.cleaning import all_of, any_of


class DataQualityError(RuntimeError):
    """A table failed its checks; nothing was written."""


@dataclass(frozen=True)
class KeyCheck:
    table_name: str
    key_columns: list[str]
    rows: int
    null_keys: int
    repeated_keys: int
    extra_rows: int

    @property
    def passed(self) -> bool:
        return self.rows > 0 and self.null_keys == 0 and self.repeated_keys == 0


def key_summary(df: DataFrame, key: list[str]) -> DataFrame:
    """One row: rows, rows with a NULL key part, repeated non-null keys, surplus rows.

    ``extra_rows`` is rows with a complete key minus distinct complete keys.
    """
    per_key = df.groupBy(*key).agg(F.count("*").alias("__n"))
    has_null = any_of([F.col(c).isNull() for c in key])
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(has_null, F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~has_null & (F.col("__n") > 1)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(~has_null, F.col("__n") - 1)), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def check_keys(df: DataFrame, key: list[str], table_name: str = "",
               not_null: list[str] | None = None, unique: list[list[str]] | None = None) -> KeyCheck:
    """Run the key check as one action and return its summary.

    ``not_null`` adds columns that must not be NULL; ``unique`` adds further
    column sets that must not repeat.  Their failures count as NULL keys and
    repeated keys.  All summaries are one-row aggregates unioned into a
    single result, so the whole check is one Spark action.
    """
    extra_cols = [c for c in (not_null or []) if c not in key]
    main = key_summary(df, key)
    if extra_cols:
        missing = df.agg(F.count_if(any_of([F.col(c).isNull() for c in extra_cols])).alias("n"))
        main = main.withColumn("__slot", F.lit(0)).unionByName(
            missing.select(F.lit(0).cast("bigint").alias("rows"), F.col("n").cast("bigint").alias("null_keys"),
                           F.lit(0).cast("bigint").alias("repeated_keys"),
                           F.lit(0).cast("bigint").alias("extra_rows"), F.lit(1).alias("__slot")))
    else:
        main = main.withColumn("__slot", F.lit(0))
    for i, other in enumerate(unique or []):
        main = main.unionByName(key_summary(df, other).select(
            F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("null_keys"),
            "repeated_keys", F.lit(0).cast("bigint").alias("extra_rows"), F.lit(2 + i).alias("__slot")))
    rows = main.collect()
    base = next(r for r in rows if r["__slot"] == 0)
    return KeyCheck(table_name, key, base["rows"], sum(r["null_keys"] for r in rows),
                    sum(r["repeated_keys"] for r in rows), base["extra_rows"])


def require_valid(df: DataFrame, key: list[str], table_name: str,
                  not_null: list[str] | None = None,
                  unique: list[list[str]] | None = None) -> KeyCheck:
    """Raise :class:`DataQualityError` unless the table has rows and a unique, non-null key."""
    result = check_keys(df, key, table_name, not_null, unique)
    if not result.passed:
        raise DataQualityError(
            f"{table_name}: rows={result.rows} null_keys={result.null_keys} "
            f"repeated_keys={result.repeated_keys}; nothing written")
    return result


def key_check_report(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row per source: its key, rows, NULL keys, repeated keys, surplus rows, pass flag."""
    parts = []
    for name, (df, key) in tables.items():
        parts.append(key_summary(df, key).select(
            F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "passed", (F.col("rows") > 0) & (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


# Whole numbers below this size are exact in a double.
EXACT_WHOLE = float(1 << 53)


def _exact_cell(c, kind: str) -> dict:
    """A cell's value in the one of three columns that fits its type."""
    own = "whole" if kind in ("tinyint", "smallint", "int", "bigint") else \
        "number" if kind in ("double", "float") else "text"
    types = {"whole": "bigint", "number": "double", "text": "string"}
    return {name: (c if name == own else F.lit(None)).cast(type_) for name, type_ in types.items()}


def _in_blocks(cells: DataFrame) -> DataFrame:
    """Values as (``block``, ``bits``) if they are whole numbers, else as ``text``.

    64 neighbouring numbers form a block and each has a bit in it.  NaN is one text.
    """
    number = F.col("number")
    exact = (F.abs(number) < EXACT_WHOLE) & (number == F.floor(number))
    whole = F.coalesce("whole", F.when(exact, F.floor(number)))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("whole").bitwiseAND(F.lit(63)).cast("int"))
    return cells.select("column", "present", whole.alias("whole"), F.coalesce(
        "text", F.when(~exact, number.cast("string"))).alias("text")).select(
        "column", "present", F.shiftright("whole", 6).alias("block"), "text",
        F.coalesce(bit, F.lit(0).cast("bigint")).alias("bits"))


def _hashed_cell(c, kind: str) -> dict:
    """A cell's value as a 64-bit hash: NaN is one value, -0.0 equals 0.0."""
    if kind in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return {"value": F.when(c.isNotNull(), F.xxhash64(c))}


def profile_many(tables: dict[str, DataFrame], approximate: bool = False,
                 lg_k: int = 14) -> DataFrame:
    """Per table and column: type as read, rows, NULLs and distinct non-null values.

    All tables are turned into one long form, a (column, value) row per cell, so the
    whole profile is two aggregations whatever the number of tables and columns, and the
    work spreads over (column, value) pairs.  Exact counts mark whole numbers in bitmaps
    of 64 neighbours, so dense ids and codes shuffle up to 64 times fewer rows and
    scattered ones no more than before; other values are compared by their text form (NaN
    is one value, text exactly as stored).  ``approximate`` counts 64-bit hashes with HLL
    sketches (exact for few values, about 0.8% standard error at ``lg_k`` 14 beyond), which
    merge map-side, so it needs a single small shuffle.
    """
    spark = next(iter(tables.values())).sparkSession
    longs, columns = [], []
    for name, df in tables.items():
        cells = []
        for c, kind in df.dtypes:
            col = F.col(f"`{c}`")
            value = _hashed_cell(col, kind) if approximate else _exact_cell(col, kind)
            cells.append(F.struct(F.lit(len(columns)).alias("column"), col.isNotNull().alias("present"),
                                  *[part.alias(key) for key, part in value.items()]))
            columns.append((len(columns), name, c, kind))
        longs.append(df.select(F.inline(F.array(*cells))))
    cells = longs[0]
    for other in longs[1:]:
        cells = cells.unionByName(other)
    counts = [F.count(F.lit(1)).alias("rows"), F.count_if("present").alias("filled")]
    if approximate:
        per_col = cells.groupBy("column").agg(
            *counts, F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k)), F.lit(0)).alias("distinct"))
    else:
        per_block = _in_blocks(cells).groupBy("column", "block", "text").agg(*counts, F.bit_or("bits").alias("bits"))
        per_col = per_block.groupBy("column").agg(
            F.sum("rows").alias("rows"), F.sum("filled").alias("filled"),
            F.sum(F.bit_count("bits") + F.when(F.col("text").isNotNull(), 1).otherwise(0)).alias("distinct"))
    # One row per column of the inputs: a list bounded by their schemas.
    listed = spark.createDataFrame(columns, "column int, table_name string, column_name string, data_type string")
    return F.broadcast(listed).join(per_col, "column", "left").select(
        "table_name", "column_name", "data_type",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") - F.col("filled"), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct", F.lit(0)).alias("distinct"))


def rows_dropped(before: DataFrame, after: DataFrame, step: str) -> DataFrame:
    """Rows in, rows out and rows dropped by one cleaning step, as one row."""
    counts = (before.agg(F.count("*").alias("n")).select(F.lit(True).alias("before"), "n")
              .unionByName(after.agg(F.count("*").alias("n")).select(F.lit(False).alias("before"), "n")))
    return counts.agg(
        F.sum(F.when(F.col("before"), F.col("n"))).cast("bigint").alias("rows_before"),
        F.sum(F.when(~F.col("before"), F.col("n"))).cast("bigint").alias("rows_after"),
    ).select(F.lit(step).alias("cleaner"), "rows_before", "rows_after",
             (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"))


__all__ = ["DataQualityError", "KeyCheck", "check_keys", "require_valid", "key_summary",
           "key_check_report", "profile_many", "rows_dropped", "all_of"]
