"""SAS extracts: every record of every file arrives, whatever the file's columns and encoding."""

import io
import math
import os

import pandas as pd
import pytest
from pyspark.errors import PythonException

from tests.conftest import data
from visitstar.plans.load_jobs import ingest_sas_extracts
from visitstar.sources.sas import _conformed, read_sas_extracts, sas_files
from visitstar.sources.schemas import ARRIVAL_NAMES


def _rows(frame):
    def value(v):
        return None if v is None or v == "" or (isinstance(v, float) and math.isnan(v)) else v
    return sorted((tuple(map(value, row)) for row in frame.itertuples(index=False)), key=repr)


def _expected(folder):
    files = pd.read_parquet(f"{folder}/sas_extracts.parquet")
    out = []
    for content in files["content"]:
        frame = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer")
        frame.columns = [c.lower() for c in frame.columns]
        out += _rows(frame.reindex(columns=ARRIVAL_NAMES).astype(object))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_every_record_is_staged(spark, scale):
    staged = ingest_sas_extracts(spark, data(scale))
    assert _rows(staged.select(*ARRIVAL_NAMES).toPandas().astype(object)) == _expected(data(scale))
    assert staged.where("year <> floor(i94yr) OR month <> floor(i94mon)").count() == 0


def test_files_of_a_folder_get_a_task_each(spark, scratch):
    files = pd.read_parquet(f"{data('odd')}/sas_extracts.parquet").head(5)
    for path, content in files.itertuples(index=False):
        os.makedirs(os.path.join(scratch, os.path.dirname(path)), exist_ok=True)
        with open(os.path.join(scratch, path), "wb") as out:
            out.write(content)
    read = read_sas_extracts(sas_files(spark, scratch), chunk_rows=50)
    table = spark.read.parquet(f"{data('odd')}/sas_extracts.parquet").where(
        "path IN ({})".format(", ".join(f"'{p}'" for p in files["path"])))
    tasks = read.selectExpr("path", "spark_partition_id() AS task").distinct().toPandas()
    assert len(tasks) == tasks["path"].nunique() == tasks["task"].nunique() == 4  # the fifth has no records
    assert read.drop("path").exceptAll(read_sas_extracts(table).drop("path")).count() == 0
    assert read.count() == read_sas_extracts(table).count() > 0


def test_missing_empty_and_broken_files(spark):
    schema = "path string, content binary"
    assert read_sas_extracts(spark.createDataFrame([], schema)).count() == 0
    assert read_sas_extracts(spark.createDataFrame([("a", None), ("b", b"")], schema)).count() == 0
    with pytest.raises(PythonException, match="broken.sas7bdat is no readable SAS file"):
        read_sas_extracts(spark.createDataFrame([("broken.sas7bdat", b"no SAS file" * 100)], schema)).count()


def test_columns_are_brought_to_the_declared_types():
    # made-up rows: a day number with a date format, a code stored as a number
    frame = pd.DataFrame({"ARRDATE": pd.to_datetime(["2016-04-01", None]), "FLTNO": [93.0, None], "extra": [1, 2]})
    rows = _conformed(frame)
    assert list(rows.columns) == ARRIVAL_NAMES
    assert rows["arrdate"][0] == 20545 and pd.isna(rows["arrdate"][1]) and rows["fltno"].tolist() == ["93", None]
