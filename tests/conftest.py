"""Shared Spark session and input builders for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from hailyard.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA


def data_dir(sf: str) -> str:
    """A scale folder under TEST_DATA_DIR, such as sf0.001."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("hailyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


BASE_TRIP = {
    "hvfhs_license_num": "HV0003",
    "dispatching_base_num": "B00001",
    "originating_base_num": "B00001",
    "request_datetime": datetime(2026, 1, 5, 8, 0, 0),
    "on_scene_datetime": datetime(2026, 1, 5, 8, 4, 0),
    "pickup_datetime": datetime(2026, 1, 5, 8, 5, 30),
    "dropoff_datetime": datetime(2026, 1, 5, 8, 25, 30),
    "PULocationID": 132,
    "DOLocationID": 10,
    "trip_miles": 5.0,
    "trip_time": 1200,
    "base_passenger_fare": 20.0,
    "tolls": None,
    "bcf": 0.55,
    "sales_tax": 1.78,
    "congestion_surcharge": 2.75,
    "airport_fee": 2.5,
    "tips": 3.0,
    "driver_pay": 15.0,
    "shared_request_flag": "N",
    "shared_match_flag": "N",
    "access_a_ride_flag": "N",
    "wav_request_flag": "N",
    "wav_match_flag": "N",
    "cbd_congestion_fee": 1.5,
}


def trip(**changes) -> tuple:
    """The base trip with some columns changed, as a row tuple in schema order."""
    row = dict(BASE_TRIP, **changes)
    return tuple(row[c] for c in RAW_TRIP_COLUMNS)


def trips(spark: SparkSession, rows: list[tuple], partitions: int = 2):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA).repartition(partitions)


def write_trips(spark: SparkSession, rows: list[tuple], folder: str, name: str = "trip_records") -> str:
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, RAW_TRIP_SCHEMA).coalesce(1).write.parquet(path)
    return path


@pytest.fixture()
def scratch() -> str:
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-")


def plan_of(df) -> str:
    """The formatted physical plan of a DataFrame, as text."""
    df.createOrReplaceTempView("plan_probe")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").first()[0]
