"""Readers for the raw sources: CSV as text, Parquet and the arrival extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar.sources.schemas import ARRIVALS_SCHEMA, DEMOGRAPHIC_HEADER_NAMES, RAW_TABLES


# Values survive a CSV file unchanged: NULL is an empty field and empty text a pair
# of quotes; quotes are doubled, blanks kept, and values may span lines.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": True, "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str | list[str], sep: str = ",",
             rename: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV file with a header, every column as text, selected by header name.

    No schema is inferred: ``NA`` stays a string and numbers keep their text,
    so that conform checks can count what fails to convert.
    """
    df = spark.read.options(**CSV_OPTIONS, sep=sep, header=True, inferSchema=False).csv(path)
    if rename:
        df = df.select([F.col(f"`{c}`").alias(rename.get(c, c)) for c in df.columns])
    return df


def read_arrivals(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read arrival extracts (files, folders or globs) with the declared 28-column schema.

    Columns are matched by name, so files whose columns come in another order
    still read correctly; columns a file lacks read as null.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(*paths)


class SourceFolder:
    """The raw sources of one load, each stored as ``<folder>/<name>.parquet``.

    The jobs take their inputs from here; a deployment that receives CSV
    files stages them once with :func:`read_csv` and the sinks, so that later
    reads are columnar and get column pruning and filter pushdown.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name == "arrivals":
            return read_arrivals(self.spark, self.path(name))
        return self.spark.read.parquet(self.path(name))

    def arrivals(self) -> DataFrame:
        return self.table("arrivals")

    def temperatures(self) -> DataFrame:
        return self.table("city_temperatures")

    def demographics(self) -> DataFrame:
        return self.table("city_demographics")

    def airports(self) -> DataFrame:
        return self.table("airport_codes")

    def country_codes(self) -> DataFrame:
        return self.table("country_codes")

    def travel_modes(self) -> DataFrame:
        return self.table("travel_modes")

    def port_codes(self) -> DataFrame:
        return self.table("port_codes")

    def label_lines(self) -> DataFrame:
        return self.table("label_lines")

    def all_raw(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_TABLES}


class CsvSourceFolder(SourceFolder):
    """The same sources with the side tables as published: ``<folder>/<name>.csv``.

    Columns are found by their headings, whatever their order.  The arrivals stay
    Parquet; ``arrivals_folder`` names the folder that holds them.
    """

    SEPARATORS = {"city_demographics": ";"}
    HEADINGS = {"city_demographics": DEMOGRAPHIC_HEADER_NAMES}

    def __init__(self, spark: SparkSession, folder: str, arrivals_folder: str | None = None):
        super().__init__(spark, folder)
        self.arrivals_source = SourceFolder(spark, arrivals_folder or folder)

    def table(self, name: str) -> DataFrame:
        if name == "arrivals":
            return self.arrivals_source.arrivals()
        return read_csv(self.spark, f"{self.folder}/{name}.csv", self.SEPARATORS.get(name, ","),
                        self.HEADINGS.get(name))


def read_arrival_stream(spark: SparkSession, folder: str, pattern: str = "arrivals*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrival extract files arriving in ``folder`` as a stream, with the declared schema.

    ``pattern`` matches files, and folders of part files as Spark writes them; each micro-batch takes at most
    ``max_files_per_trigger`` new files when it is set.
    """
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")
