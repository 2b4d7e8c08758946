"""SAS7BDAT arrival extracts as a Spark table.

Files come as rows of a path and the file's bytes: from a folder in any store that
Spark reads, or from a table that holds them.  No local path is ever opened.  Each file
is decoded by one task, in chunks of rows, so a task holds one file and one chunk.

Extracts differ: headings may be in upper case or in another order, columns may be
missing or added, and text is in the encoding that the file's header names.  Rows are
brought to the declared 28 columns, whatever the file's own.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitstar.sources.schemas import ARRIVAL_COLUMNS, ARRIVALS_SCHEMA

CHUNK_ROWS = 100_000
NUMERIC = {name for name, kind in ARRIVAL_COLUMNS if kind.typeName() == "double"}
FIRST_DAY = pd.Timestamp("1960-01-01")


class SasReadError(RuntimeError):
    """A file could not be decoded; the message names it."""


def sas_files(spark: SparkSession, folder: str, pattern: str = "*.sas7bdat") -> DataFrame:
    """(path, content) of the SAS files in ``folder`` and below; a file may have up to 2 GB."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))


def _conformed(chunk: pd.DataFrame) -> pd.DataFrame:
    """A chunk's rows with the declared columns, numbers as doubles and blank text as NULL."""
    by_name = {str(column).strip().lower(): column for column in chunk.columns}
    out = {}
    for name, _ in ARRIVAL_COLUMNS:
        values = chunk[by_name[name]] if name in by_name else pd.Series([None] * len(chunk), index=chunk.index)
        if name not in NUMERIC:
            # codes stored as numbers are written without a fraction
            if pd.api.types.is_numeric_dtype(values):
                values = values.map(lambda v: None if pd.isna(v) else f"{v:.15g}")
            out[name] = values.astype(object).where(values.notna() & (values != ""), None)
        elif pd.api.types.is_datetime64_any_dtype(values):
            # a column with a date format comes as dates; extracts count days
            out[name] = ((values - FIRST_DAY) / pd.Timedelta(days=1)).astype("Float64")
        else:
            out[name] = pd.to_numeric(values, errors="coerce").astype("Float64")
    return pd.DataFrame(out)


def decode_sas_file(path: str, content: bytes, chunk_rows: int = CHUNK_ROWS) -> Iterator[pd.DataFrame]:
    """The rows of one SAS file, chunk by chunk; a file without records gives none."""
    try:
        with pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer", chunksize=chunk_rows) as reader:
            if reader.row_count:
                yield from map(_conformed, reader)
    except (ValueError, KeyError, IndexError, LookupError, OverflowError, EOFError) as error:
        raise SasReadError(f"{path} is no readable SAS file: {error}") from error


def read_sas_extracts(files: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The arrival rows of SAS files given as (path, content), with the path they came from.

    Each file gets a task of its own.  The paths, one for each file, pass through the
    Spark driver; contents don't.  A file without bytes has no rows.
    """
    paths = sorted({row["path"] for row in files.select("path").collect()})
    if not paths:
        return files.sparkSession.createDataFrame([], T.StructType([*ARRIVALS_SCHEMA, T.StructField("path", T.StringType())]))

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"], strict=True):
                for rows in decode_sas_file(path, content, chunk_rows) if content else ():
                    yield rows.assign(path=path)

    place = F.array_position(F.lit(paths), F.col("path")).cast("int") - 1
    return files.select("path", "content").where("content IS NOT NULL").repartitionById(len(paths), place).mapInPandas(
        decode, T.StructType([*ARRIVALS_SCHEMA, T.StructField("path", T.StringType())]))


def ingest_sas_extracts(files: DataFrame, target: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Stage the records of all SAS files as one table partitioned by extract year and month."""
    from visitstar.plans.loads import stage_frame

    return stage_frame(read_sas_extracts(files, chunk_rows).drop("path"), target)
