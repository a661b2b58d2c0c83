"""Staged trips to the typed clean trip table.

A staged trip is kept when its times, zones, base fare and driver pay are
present, miles and seconds are not negative, dropoff is not before pickup,
and the wait from request to pickup is at most exactly two hours (a missing
request passes, and negative waits pass). Amounts are rounded from 15
significant digits, half away from zero; durations and waits are exact.

Cleaning is row-wise, so it runs as one narrow stage fused into the scan.
The only extra work is `with_row_ids`, which numbers rows 1..N without any
shuffle of the trips.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailyard.functions.flags import yes_flag
from hailyard.functions.numeric import micros_between, minutes_from_micros, minutes_from_seconds, round_double
from hailyard.schemas import AMOUNT_COLUMNS, CLEAN_FIELDS, FLAG_COLUMNS, OPTIONAL_AMOUNTS, TOTAL_FARE_PARTS

# Longest accepted wait from request to pickup, in microseconds (two hours).
MAX_WAIT_MICROS = 2 * 60 * 60 * 1_000_000

# Cleaning rules reported by `rejection_counts`, in report order.
CLEAN_RULES = [
    "missing_pu_zone",
    "missing_do_zone",
    "missing_base_fare",
    "missing_driver_pay",
    "dropoff_before_pickup",
    "wait_over_two_hours",
]

# Broadcast the per-partition row counts of `with_row_ids` up to this many input partitions.
MAX_BROADCAST_PARTITIONS = 2_000_000


def _wait_micros() -> Column:
    return micros_between(F.col("pickup_datetime"), F.col("request_datetime"))


def required_fields() -> Column:
    """Both times, both zone ids, base fare and driver pay present."""
    return (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
        & F.col("base_passenger_fare").isNotNull()
        & F.col("driver_pay").isNotNull()
    )


def non_negative() -> Column:
    """Miles and seconds at least 0; zero passes."""
    return (F.col("trip_miles") >= 0) & (F.col("trip_time") >= 0)


def chronological() -> Column:
    """Dropoff not before pickup; equal passes."""
    return F.col("dropoff_datetime") >= F.col("pickup_datetime")


def wait_cap() -> Column:
    """No request time, or pickup at most exactly two hours after it."""
    return F.col("request_datetime").isNull() | (_wait_micros() <= MAX_WAIT_MICROS)


def passes_clean() -> Column:
    """All cleaning rules; NULL counts as failing."""
    return F.coalesce(required_fields() & non_negative() & chronological() & wait_cap(), F.lit(False))


def rule_failures() -> dict[str, Column]:
    """Per cleaning rule, whether a staged row breaks it (never NULL)."""
    return {
        "missing_pu_zone": F.col("PULocationID").isNull(),
        "missing_do_zone": F.col("DOLocationID").isNull(),
        "missing_base_fare": F.col("base_passenger_fare").isNull(),
        "missing_driver_pay": F.col("driver_pay").isNull(),
        "dropoff_before_pickup": F.coalesce(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit(False)),
        "wait_over_two_hours": F.coalesce(
            F.col("request_datetime").isNotNull() & (_wait_micros() > MAX_WAIT_MICROS), F.lit(False)
        ),
    }


def rejection_counts(staged: DataFrame) -> DataFrame:
    """Per cleaning rule, the staged rows that break it (one aggregation pass)."""
    fails = rule_failures()
    counts = staged.agg(*[F.count_if(fails[r]).alias(r) for r in CLEAN_RULES])
    pairs = ", ".join(f"'{r}', `{r}`" for r in CLEAN_RULES)
    return counts.select(F.expr(f"stack({len(CLEAN_RULES)}, {pairs}) AS (rule, failing_rows)")).select(
        "rule", F.col("failing_rows").cast("bigint")
    )


def total_fare() -> Column:
    """Sum of the fare parts as doubles, NULL as 0, added in order and rounded once."""
    acc = None
    for part in TOTAL_FARE_PARTS:
        term = F.coalesce(F.col(part), F.lit(0.0))
        acc = term if acc is None else acc + term
    return round_double(acc, 2)


def clean_columns() -> list[Column]:
    """The clean-table columns, except trip_id, in wide types.

    Zone ids stay int, seconds stay bigint and decimals have 18 digits, so
    out-of-range values survive until the domain checks report them; the
    stored table narrows them with `narrow_clean`.
    """
    wait = F.when(F.col("request_datetime").isNotNull(), minutes_from_micros(_wait_micros(), 2))
    amounts = []
    for c in AMOUNT_COLUMNS:
        src = F.coalesce(F.col(c), F.lit(0.0)) if c in OPTIONAL_AMOUNTS else F.col(c)
        amounts.append(round_double(src, 2).alias(c))
    return [
        F.col("hvfhs_license_num"),
        F.col("dispatching_base_num"),
        F.col("originating_base_num"),
        F.col("request_datetime"),
        F.col("on_scene_datetime"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        round_double(F.col("trip_miles"), 3).alias("trip_miles"),
        F.col("trip_time").alias("trip_time_seconds"),
        minutes_from_seconds(F.col("trip_time"), 2).alias("trip_duration_minutes"),
        wait.alias("wait_time_minutes"),
        *amounts,
        total_fare().alias("total_fare"),
        *[yes_flag(F.col(c)).alias(c) for c in FLAG_COLUMNS],
    ]


def clean_rows(staged: DataFrame) -> DataFrame:
    """Kept staged rows, typed and rounded, in wide types and without trip_id."""
    return staged.where(passes_clean()).select(*clean_columns())


def clean_projection(kept: DataFrame) -> DataFrame:
    """The clean columns of already-kept rows, carrying trip_id through when present."""
    extra = [F.col("trip_id")] if "trip_id" in kept.columns else []
    return kept.select(*clean_columns(), *extra)


def raw_domain_errors(kept: DataFrame) -> dict[str, int]:
    """Kept staged rows whose rounded values would not fit the clean table's types.

    Tested on the raw doubles and integers, so the check costs one cheap
    aggregation and no rounding.
    """
    money_limit = 100_000_000 - 0.005
    checks = {
        "pu_location_id": ~F.col("PULocationID").between(-32768, 32767),
        "do_location_id": ~F.col("DOLocationID").between(-32768, 32767),
        "trip_time_seconds": ~F.col("trip_time").between(-(2**31), 2**31 - 1),
        "trip_miles": F.abs(F.col("trip_miles")) >= 10_000_000 - 0.0005,
        "wait_time_minutes": F.abs(_wait_micros()) >= 6_000_000_000_000_000 - 300_000,
    }
    for c in AMOUNT_COLUMNS:
        checks[c] = F.abs(F.col(c)) >= money_limit
    fare = None
    for part in TOTAL_FARE_PARTS:
        term = F.coalesce(F.col(part), F.lit(0.0))
        fare = term if fare is None else fare + term
    checks["total_fare"] = F.abs(fare) >= money_limit
    row = kept.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in checks.items()]).first()
    return {k: int(v) for k, v in row.asDict().items() if v}


def _has_shuffle(df: DataFrame) -> bool:
    """Whether the physical plan of `df` reads a shuffle, whose partitions a recomputation may fill differently."""
    view = f"row_id_input_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        plan = df.sparkSession.sql(f"EXPLAIN SELECT * FROM {view}").first()[0]
    finally:
        df.sparkSession.catalog.dropTempView(view)
    return re.search(r"\bExchange\b", plan) is not None


def with_row_ids(df: DataFrame, name: str = "trip_id") -> DataFrame:
    """Append a unique id running 1..N, without shuffling the rows.

    Each row's id is the number of rows in the input partitions before its own
    plus its position within its partition. Only one row per input partition
    (its size) is aggregated and broadcast. Both passes must see the same rows
    in the same partitions, which a file scan followed by row-wise operations
    guarantees, also when a lost task is recomputed. An input that reads a
    shuffle is first checkpointed to the cluster's checkpoint folder to make it
    so.
    """
    if _has_shuffle(df):
        df = df.checkpoint()
    tagged = df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("bigint").alias("_offset"))
    if df.rdd.getNumPartitions() <= MAX_BROADCAST_PARTITIONS:
        offsets = F.broadcast(offsets)
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.join(offsets, "_part").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_offset") + position + 1).cast("bigint").alias(name)
    )


def narrow_clean(df: DataFrame) -> DataFrame:
    """Cast a wide clean frame to the stored clean-table types (ANSI casts fail on overflow)."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in CLEAN_FIELDS])


def clean_trips(staged: DataFrame) -> DataFrame:
    """The clean trip table for staged rows: kept, typed, rounded and numbered."""
    return narrow_clean(with_row_ids(clean_rows(staged)))
