"""A copy of the trip fact laid out for lookups by zone and hour.

Each trip is stored under both of its zones, in a folder for its hour and in order of the
zone. A lookup reads one of 24 folders, and there only the row groups whose range of zones
holds the one asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.schemas import FACT_FIELDS
from hailyard.sources.warehouse import write_clustered


def write_zone_trips(fact: DataFrame, path: str) -> None:
    """Store the fact's trips by hour and zone; one that stays within a zone is stored once."""
    ends = F.explode(F.array_distinct(F.array("pu_location_id", "do_location_id")))
    write_clustered(fact.withColumn("zone", ends), path, ["time_id", "zone", "trip_id"], partition_by=["time_id"])


def trips_at_zone(spark: SparkSession, path: str, zone: int, hour: int) -> DataFrame:
    """The fact rows of trips that start or end in a zone and begin in an hour of the day, each once."""
    found = spark.read.parquet(path).where((F.col("time_id") == hour) & (F.col("zone") == F.lit(zone).cast("smallint")))
    return found.select(*[F.col(n).cast(t).alias(n) for n, t in FACT_FIELDS])
