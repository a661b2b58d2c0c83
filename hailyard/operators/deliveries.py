"""Comparing deliveries of the same month."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.operators.clean import passes_clean
from hailyard.operators.star import pickup_date
from hailyard.schemas import RAW_TRIP_COLUMNS


def late_delivery_impact(first_staged: DataFrame, late_staged: DataFrame) -> DataFrame:
    """Clean trips per pickup date before and after adding a later delivery.

    Cleaning is row-wise, so the build over both deliveries holds exactly the
    clean rows of each; one pass over both tags each row with its delivery
    and one grouped aggregate counts both builds.
    """
    tagged = (
        first_staged.where(passes_clean()).select(pickup_date().alias("full_date"), F.lit(False).alias("late"))
    ).unionByName(
        late_staged.where(passes_clean()).select(pickup_date().alias("full_date"), F.lit(True).alias("late"))
    )
    per_day = tagged.groupBy("full_date").agg(
        F.count_if(~F.col("late")).alias("trips_first"),
        F.count(F.lit(1)).alias("trips_with_late"),
        F.count_if(F.col("late")).alias("added_trips"),
    )
    return per_day.select(
        "full_date",
        F.col("trips_first").cast("bigint"),
        F.col("trips_with_late").cast("bigint"),
        F.col("added_trips").cast("bigint"),
    ).orderBy("full_date")


# Columns that a later delivery may correct.
CORRECTED_COLUMNS = ("dropoff_datetime", "tips", "driver_pay")


def match_late_rows(earlier: DataFrame, late: DataFrame) -> DataFrame:
    """Each late row with the earlier trips equal to it in all columns (same_rows) and in those
    that no delivery corrects (same_trips), and what it is: resent, corrected or new.

    NULL equals NULL and NaN equals NaN. Equal earlier rows are counted before the join.
    """
    fixed = [c for c in RAW_TRIP_COLUMNS if c not in CORRECTED_COLUMNS]
    rows = earlier.groupBy(*RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("same_rows"))
    trips = earlier.groupBy(*fixed).agg(F.count(F.lit(1)).alias("same_trips"))

    def counted(left: DataFrame, right: DataFrame, keys: list[str], count: str) -> DataFrame:
        equal = reduce(and_, (F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in keys))
        return left.alias("l").join(right.alias("r"), equal, "left").select("l.*", F.coalesce(f"r.{count}", F.lit(0)).alias(count))

    matched = counted(counted(late.select(*RAW_TRIP_COLUMNS), rows, RAW_TRIP_COLUMNS, "same_rows"), trips, fixed, "same_trips")
    status = F.when(F.col("same_rows") > 0, "resent").when(F.col("same_trips") > 0, "corrected").otherwise("new")
    return matched.withColumn("status", status)
