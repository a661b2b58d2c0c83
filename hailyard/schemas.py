"""Fixed table schemas of the trip warehouse.

Every layer has one explicit schema. Raw trips are read by column name and
cast to these types; the clean, dimension and fact tables are produced in
exactly this column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 columns of a raw trip export, in file order.
RAW_TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("hvfhs_license_num", T.StringType()),
    ("dispatching_base_num", T.StringType()),
    ("originating_base_num", T.StringType()),
    ("request_datetime", T.TimestampNTZType()),
    ("on_scene_datetime", T.TimestampNTZType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("trip_miles", T.DoubleType()),
    ("trip_time", T.LongType()),
    ("base_passenger_fare", T.DoubleType()),
    ("tolls", T.DoubleType()),
    ("bcf", T.DoubleType()),
    ("sales_tax", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("tips", T.DoubleType()),
    ("driver_pay", T.DoubleType()),
    ("shared_request_flag", T.StringType()),
    ("shared_match_flag", T.StringType()),
    ("access_a_ride_flag", T.StringType()),
    ("wav_request_flag", T.StringType()),
    ("wav_match_flag", T.StringType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])
RAW_TRIP_COLUMNS = [n for n, _ in RAW_TRIP_FIELDS]
RAW_DOUBLE_COLUMNS = [n for n, t in RAW_TRIP_FIELDS if isinstance(t, T.DoubleType)]

# The five Y/N flag columns, in schema order.
FLAG_COLUMNS = [
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
]

# Amounts of the clean table. The first is required, the rest default to 0,
# except driver_pay, which is required as well.
AMOUNT_COLUMNS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
    "cbd_congestion_fee",
]
OPTIONAL_AMOUNTS = [c for c in AMOUNT_COLUMNS if c not in ("base_passenger_fare", "driver_pay")]

# The parts of total_fare, in the order they are added.
TOTAL_FARE_PARTS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "cbd_congestion_fee",
]

MONEY = T.DecimalType(10, 2)
MILES = T.DecimalType(10, 3)

CLEAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("hvfhs_license_num", T.StringType()),
    ("dispatching_base_num", T.StringType()),
    ("originating_base_num", T.StringType()),
    ("request_datetime", T.TimestampNTZType()),
    ("on_scene_datetime", T.TimestampNTZType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("pu_location_id", T.ShortType()),
    ("do_location_id", T.ShortType()),
    ("trip_miles", MILES),
    ("trip_time_seconds", T.IntegerType()),
    ("trip_duration_minutes", MONEY),
    ("wait_time_minutes", MONEY),
    *[(c, MONEY) for c in AMOUNT_COLUMNS],
    ("total_fare", MONEY),
    *[(c, T.BooleanType()) for c in FLAG_COLUMNS],
    ("trip_id", T.LongType()),
]
CLEAN_COLUMNS = [n for n, _ in CLEAN_FIELDS]

FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_id", T.LongType()),
    ("date_id", T.IntegerType()),
    ("time_id", T.ShortType()),
    ("pu_location_id", T.ShortType()),
    ("do_location_id", T.ShortType()),
    ("provider_id", T.ShortType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("request_datetime", T.TimestampNTZType()),
    ("wait_time_minutes", MONEY),
    ("trip_miles", MILES),
    ("trip_time_seconds", T.IntegerType()),
    ("trip_duration_minutes", MONEY),
    *[(c, MONEY) for c in AMOUNT_COLUMNS],
    ("total_fare", MONEY),
    ("shared_request_flag", T.BooleanType()),
    ("shared_match_flag", T.BooleanType()),
    ("is_airport_trip", T.BooleanType()),
]
FACT_COLUMNS = [n for n, _ in FACT_FIELDS]

DIM_DATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("date_id", T.IntegerType()),
    ("full_date", T.DateType()),
    ("year", T.ShortType()),
    ("month", T.ShortType()),
    ("month_name", T.StringType()),
    ("day", T.ShortType()),
    ("day_of_week", T.ShortType()),
    ("day_name", T.StringType()),
    ("is_weekend", T.BooleanType()),
    ("week_of_year", T.ShortType()),
]
DIM_TIME_FIELDS: list[tuple[str, T.DataType]] = [
    ("time_id", T.ShortType()),
    ("hour", T.ShortType()),
    ("time_label", T.StringType()),
    ("period_of_day", T.StringType()),
    ("is_peak_hour", T.BooleanType()),
]
DIM_ZONE_FIELDS: list[tuple[str, T.DataType]] = [
    ("location_id", T.ShortType()),
    ("zone_code", T.StringType()),
    ("zone_name", T.StringType()),
    ("borough", T.StringType()),
]
DIM_PROVIDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("provider_id", T.ShortType()),
    ("hvfhs_license_num", T.StringType()),
    ("provider_name", T.StringType()),
]

RUN_LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("run_id", T.LongType()),
    ("dataset", T.StringType()),
    ("start_ts", T.TimestampNTZType()),
    ("end_ts", T.TimestampNTZType()),
    ("rows_read", T.LongType()),
    ("rows_loaded", T.LongType()),
    ("rejected_rows", T.LongType()),
    ("status", T.StringType()),
    ("error_message", T.StringType()),
]
RUN_LOG_COLUMNS = [n for n, _ in RUN_LOG_FIELDS]


def struct(fields: list[tuple[str, T.DataType]], nullable: bool = True) -> T.StructType:
    """A StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


def ddl(fields: list[tuple[str, T.DataType]]) -> str:
    """A DDL string such as 'a int, b string' for (name, type) pairs."""
    return ", ".join(f"`{n}` {t.simpleString()}" for n, t in fields)
