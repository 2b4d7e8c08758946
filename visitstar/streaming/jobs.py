"""Streaming jobs with a ``(spark, source_dir)`` signature.

Each reads the arrival files of ``source_dir`` as a stream until every file is
processed (an available-now trigger), keeping its table in a new folder under
the session's shared folder, and returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitstar.plans.loads import Warehouse
from visitstar.session import shared_folder
from visitstar.sources.readers import read_arrival_stream
from visitstar.sources.schemas import FACT
from visitstar.streaming.fact_stream import start_fact_stream
from visitstar.streaming.port_traffic import start_daily_port_traffic
from visitstar.streaming.upsert import path_exists

TRAFFIC_SCHEMA = "arr_date date, port_cd string, records bigint, visitors bigint"


def stream_daily_port_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records and visitors per arrival day and port, late rows included."""
    target = shared_folder(spark, "daily_port_traffic")
    checkpoint = shared_folder(spark, "daily_port_traffic_checkpoint")
    query = start_daily_port_traffic(read_arrival_stream(spark, source_dir), target, checkpoint)
    query.awaitTermination()
    # without a dated row nothing was ever written
    if not path_exists(spark, target):
        return spark.createDataFrame([], TRAFFIC_SCHEMA)
    return spark.read.parquet(target).select("arr_date", "port_cd", "records", "visitors")


def stream_arrivals_into_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrivals fact upserted by record id from arrival files read as a stream."""
    store = Warehouse(spark, shared_folder(spark, "warehouse"))
    checkpoint = shared_folder(spark, "fact_stream_checkpoint")
    query = start_fact_stream(read_arrival_stream(spark, source_dir), store, checkpoint)
    query.awaitTermination()
    return store.read(FACT.name)
