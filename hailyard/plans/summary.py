"""A stored summary of the trip fact from which all nine reports are answered.

Each delivery adds its own part, made from its trips alone: counts and sums per date, hour
and zone pair, and counts per hour and wait for the exact medians. A part counts from the
moment a row in a small table names it for its delivery, so a delivery that is summarised
again, after a stop or by mistake, replaces its part and is never counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.operators.reports import REPORT_VIEWS, over_summary
from hailyard.sources.warehouse import table_exists

KEYS = ["date_id", "time_id", "pu_location_id", "do_location_id"]
# Summary column, the fact column it sums up, and its places.
SUMS = [
    ("total_miles", "trip_miles", 3),
    ("total_base_fare", "base_passenger_fare", 2),
    ("total_tips", "tips", 2),
    ("total_revenue", "total_fare", 2),
    ("total_driver_pay", "driver_pay", 2),
    ("total_tolls", "tolls", 2),
    ("total_congestion", "congestion_surcharge", 2),
    ("total_cbd_fee", "cbd_congestion_fee", 2),
]


def summarised(fact: DataFrame) -> DataFrame:
    """One row per date, hour and zone pair, with all that reports on counts, money and speed need."""
    moving = (F.col("trip_time_seconds") > 0) & (F.col("trip_miles") > 0)
    speed = F.col("trip_miles").cast("double") * 3600 / F.col("trip_time_seconds")
    return fact.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("total_trips"),
        *(F.sum(column).cast(f"decimal(20,{places})").alias(name) for name, column, places in SUMS),
        F.count_if(moving).alias("moving_trips"),
        F.sum(F.when(moving, speed)).alias("speed_sum"),
        F.count_if(moving & (F.col("trip_miles") * 36 >= F.col("trip_time_seconds"))).alias("fast_trips"),
        F.sum(F.when(moving, F.col("trip_miles"))).cast("decimal(20,3)").alias("moving_miles"),
        F.sum(F.when(moving, F.col("trip_duration_minutes"))).cast("decimal(20,2)").alias("moving_minutes"),
    )


def wait_counts(fact: DataFrame) -> DataFrame:
    """Trips per hour and wait, of which two hours with two places allow 12,001."""
    return fact.groupBy("time_id", "wait_time_minutes").agg(F.count(F.lit(1)).alias("total_trips"))


def add_delivery(fact: DataFrame, path: str, delivery: str) -> None:
    """Add a delivery's fact rows to the summary at `path`, in place of what it added before."""
    spark, part = fact.sparkSession, uuid.uuid4().hex[:12]
    summarised(fact).write.parquet(f"{path}/trips/part={part}")
    wait_counts(fact).coalesce(1).write.parquet(f"{path}/waits/part={part}")
    number = 1 + (spark.read.parquet(f"{path}/deliveries").count() if table_exists(spark, f"{path}/deliveries") else 0)
    row = spark.createDataFrame([(number, delivery, part)], "number long, delivery string, part string")
    row.coalesce(1).write.mode("append").parquet(f"{path}/deliveries")


def _parts(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of each delivery's newest part."""
    newest = spark.read.parquet(f"{path}/deliveries").groupBy("delivery").agg(F.max_by("part", "number").alias("part"))
    return spark.read.parquet(*[f"{path}/{table}/part={row.part}" for row in newest.collect()])


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary over all deliveries, one row per date, hour and zone pair."""
    parts = _parts(spark, path, "trips")
    return parts.groupBy(*KEYS).agg(*(F.sum(c).cast(kind).alias(c) for c, kind in parts.dtypes if c not in KEYS))


def reports_from_summary(spark: SparkSession, path: str, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine published reports, answered from the stored summary and the dimensions alone."""
    trips, waits = _parts(spark, path, "trips"), _parts(spark, path, "waits")
    return {
        view: spark.sql(over_summary(view), fact=waits if view == "v_service_responsiveness" else trips, **{name: dims[name] for name in needed})
        for view, (_, needed) in REPORT_VIEWS.items()
    }
