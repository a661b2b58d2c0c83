"""The jobs' results restated as DuckDB SQL, used by the tests as an independent check.

Each constant computes, from the raw tables registered as views
(`trip_records`, `trip_records_late`, `zone_lookup`, `ingest_runs`), what the
Spark job of the same name returns. They share no code with the Spark plans:
rounding, means, medians and percentages are done here in integer arithmetic
(DuckDB divides decimals in doubles), so a mistake in either engine shows up
as a difference. Trip numbering (any order) and wall-clock columns are not
restated.
"""

from __future__ import annotations

from hailyard.functions.numeric import DOUBLE_DIGITS
from hailyard.schemas import RAW_DOUBLE_COLUMNS, RAW_TRIP_COLUMNS, TOTAL_FARE_PARTS

def duck_round_double(expr: str, scale: int) -> str:
    """The same rounding as `round_double`, as a DuckDB SQL expression."""
    return (
        f"round(try_cast({expr} AS DECIMAL(36,18)) + sign({expr}) * "
        f"CASE WHEN {expr} = 0 THEN 0::DECIMAL(36,18) ELSE "
        f"try_cast(5 * pow(10, floor(log10(abs({expr}))) - {DOUBLE_DIGITS}) AS DECIMAL(36,18)) END, {scale})"
    )


_RAW = ", ".join(RAW_TRIP_COLUMNS)


def _is_nan(c: str) -> str:
    """NaN test by text form: this DuckDB build answers isnan() on Parquet doubles inconsistently."""
    return f"(lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"


def _nan_null(c: str) -> str:
    return f"CASE WHEN {_is_nan(c)} THEN NULL ELSE {c} END"


def _read(table: str) -> str:
    cols = ", ".join(f"{_nan_null(c)} AS {c}" if c in RAW_DOUBLE_COLUMNS else c for c in RAW_TRIP_COLUMNS)
    return f"(SELECT {cols} FROM {table})"


_INGEST_OK = (
    "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL "
    f"AND trip_miles IS NOT NULL AND NOT {_is_nan('trip_miles')} AND trip_miles >= 0 "
    "AND trip_time IS NOT NULL AND trip_time >= 0"
)
_WAIT_US = "(epoch_us(pickup_datetime) - epoch_us(request_datetime))"
_CLEAN_OK = (
    "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND base_passenger_fare IS NOT NULL "
    f"AND NOT {_is_nan('base_passenger_fare')} AND driver_pay IS NOT NULL AND NOT {_is_nan('driver_pay')} "
    "AND dropoff_datetime >= pickup_datetime "
    f"AND (request_datetime IS NULL OR {_WAIT_US} <= 7200000000)"
)


def _staged(table: str) -> str:
    return f"(SELECT * FROM {_read(table)} WHERE {_INGEST_OK})"


def _half_away(numer: str, denom: str) -> str:
    """round(numer / denom) half away from zero, for integer numer and positive integer denom."""
    return f"(sign({numer}) * ((2 * abs({numer}) + {denom}) // (2 * {denom})))"


def _money(expr: str) -> str:
    return f"CAST({duck_round_double(expr, 2)} AS DECIMAL(10,2))"


def _clean_select() -> str:
    optional = {"tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "cbd_congestion_fee"}
    amounts = []
    for c in ["base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips",
              "driver_pay", "cbd_congestion_fee"]:
        src = f"coalesce({c}, 0.0)" if c in optional else c
        amounts.append(f"{_money(src)} AS {c}")
    total = " + ".join(f"coalesce({c}, 0.0)" for c in TOTAL_FARE_PARTS)
    wait = (
        f"CASE WHEN request_datetime IS NULL THEN NULL ELSE "
        f"CAST(CAST({_half_away(_WAIT_US, '600000')} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END"
    )
    duration = f"CAST(CAST({_half_away('CAST(trip_time AS HUGEINT) * 10', '6')} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))"
    flags = ", ".join(
        f"({c} = 'Y') AS {c}"
        for c in ["shared_request_flag", "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag"]
    )
    return (
        "hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime, "
        "pickup_datetime, dropoff_datetime, CAST(PULocationID AS SMALLINT) AS pu_location_id, "
        "CAST(DOLocationID AS SMALLINT) AS do_location_id, "
        f"CAST({duck_round_double('trip_miles', 3)} AS DECIMAL(10,3)) AS trip_miles, "
        f"CAST(trip_time AS INTEGER) AS trip_time_seconds, {duration} AS trip_duration_minutes, "
        f"{wait} AS wait_time_minutes, {', '.join(amounts)}, {_money(total)} AS total_fare, {flags}"
    )


def _clean(table: str) -> str:
    return f"(SELECT {_clean_select()} FROM {_staged(table)} WHERE {_CLEAN_OK})"


_FACT_COLS = (
    "CAST(year(pickup_datetime) * 10000 + month(pickup_datetime) * 100 + day(pickup_datetime) AS INTEGER) AS date_id, "
    "CAST(hour(pickup_datetime) AS SMALLINT) AS time_id, pu_location_id, do_location_id, pickup_datetime, "
    "dropoff_datetime, request_datetime, wait_time_minutes, trip_miles, trip_time_seconds, trip_duration_minutes, "
    "base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay, "
    "cbd_congestion_fee, total_fare, shared_request_flag, shared_match_flag, "
    "(pu_location_id IN (1, 132, 138) OR do_location_id IN (1, 132, 138)) AS is_airport_trip"
)

_MISSING = "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"


def _unknown(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_MISSING}) THEN 'Unknown' ELSE {c} END"


DIM_ZONE_DUCKDB = (
    f"SELECT CAST(LocationID AS SMALLINT) AS location_id, CAST(NULL AS VARCHAR) AS zone_code, "
    f"{_unknown('Zone')} AS zone_name, {_unknown('Borough')} AS borough FROM zone_lookup"
)

_DAY_ATTRS = (
    "CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date, "
    "CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month, rpad(monthname(d), 9, ' ') AS month_name, "
    "CAST(day(d) AS SMALLINT) AS day, CAST(dayofweek(d) AS SMALLINT) AS day_of_week, "
    "rpad(dayname(d), 9, ' ') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend, "
    "CAST(weekofyear(d) AS SMALLINT) AS week_of_year"
)

_HOURS = (
    "SELECT CAST(h AS SMALLINT) AS time_id, CAST(h AS SMALLINT) AS hour, lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS time_label, "
    "CASE WHEN h BETWEEN 5 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon' "
    "WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS period_of_day, "
    "(h BETWEEN 7 AND 9 OR h BETWEEN 16 AND 19) AS is_peak_hour FROM range(0, 24) AS r(h)"
)


def _with(table: str = "trip_records") -> str:
    return (
        f"WITH clean AS {_clean(table)}, "
        f"fact AS (SELECT {_FACT_COLS} FROM clean), "
        f"dim_date AS (SELECT {_DAY_ATTRS} FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS d FROM clean)), "
        f"dim_time AS ({_HOURS}), "
        f"dim_zone AS ({DIM_ZONE_DUCKDB}) "
    )


def _exact_mean(sum_expr: str, n_expr: str, in_scale: int, out_scale: int) -> str:
    """Exact mean of a decimal sum over a count, rounded half away from zero, as DECIMAL(38,out_scale)."""
    s = f"(CAST(({sum_expr}) * {10 ** in_scale} AS HUGEINT) * {10 ** out_scale})"
    d = f"(CAST({n_expr} AS HUGEINT) * {10 ** in_scale})"
    unit = "0." + "0" * (out_scale - 1) + "1"
    return f"(CAST({_half_away(s, d)} AS DECIMAL(38,0)) * {unit})"


INGEST_TRIPS_DUCKDB = f"SELECT {_RAW} FROM {_staged('trip_records')}"

INGEST_LATE_DELIVERY_DUCKDB = (
    f"SELECT {_RAW} FROM {_staged('trip_records')} UNION ALL SELECT {_RAW} FROM {_staged('trip_records_late')}"
)

_REJECT_REASON = (
    "CASE WHEN pickup_datetime IS NULL THEN 'missing_pickup' "
    "WHEN dropoff_datetime IS NULL THEN 'missing_dropoff' "
    f"WHEN trip_miles IS NULL OR {_is_nan('trip_miles')} OR trip_miles < 0 THEN 'bad_miles' "
    "WHEN trip_time IS NULL OR trip_time < 0 THEN 'bad_seconds' END"
)

INGEST_REJECTS_DUCKDB = (
    "SELECT " + ", ".join(f"{_nan_null(c)} AS {c}" if c in RAW_DOUBLE_COLUMNS else c for c in RAW_TRIP_COLUMNS)
    + f", {_REJECT_REASON} AS reject_reason FROM trip_records WHERE {_REJECT_REASON} IS NOT NULL"
)

CLEAN_REJECTION_COUNTS_DUCKDB = (
    "WITH s AS " + _staged("trip_records") + ", c AS (SELECT "
    "count(*) FILTER (WHERE PULocationID IS NULL) AS missing_pu_zone, "
    "count(*) FILTER (WHERE DOLocationID IS NULL) AS missing_do_zone, "
    f"count(*) FILTER (WHERE base_passenger_fare IS NULL OR {_is_nan('base_passenger_fare')}) AS missing_base_fare, "
    f"count(*) FILTER (WHERE driver_pay IS NULL OR {_is_nan('driver_pay')}) AS missing_driver_pay, "
    "count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup, "
    f"count(*) FILTER (WHERE request_datetime IS NOT NULL AND {_WAIT_US} > 7200000000) AS wait_over_two_hours FROM s) "
    "SELECT rule, CAST(failing_rows AS BIGINT) AS failing_rows FROM c UNPIVOT (failing_rows FOR rule IN "
    "(missing_pu_zone, missing_do_zone, missing_base_fare, missing_driver_pay, dropoff_before_pickup, wait_over_two_hours))"
)

REPEATED_TRIP_ROWS_DUCKDB = (
    f"SELECT {_RAW}, CAST(count(*) AS BIGINT) AS occurrences FROM trip_records GROUP BY ALL HAVING count(*) > 1"
)

_PROFILE_TYPES = {
    "hvfhs_license_num": "string", "dispatching_base_num": "string", "originating_base_num": "string",
    "request_datetime": "timestamp_ntz", "on_scene_datetime": "timestamp_ntz", "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz", "PULocationID": "int", "DOLocationID": "int", "trip_time": "bigint",
    "shared_request_flag": "string", "shared_match_flag": "string", "access_a_ride_flag": "string",
    "wav_request_flag": "string", "wav_match_flag": "string",
}

PROFILE_SOURCE_DUCKDB = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_PROFILE_TYPES.get(c, 'double')}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count(*) FILTER (WHERE {_is_nan(c)}) AS BIGINT)" if c in RAW_DOUBLE_COLUMNS else "CAST(0 AS BIGINT)")
    + " AS nan_count FROM trip_records"
    for c in RAW_TRIP_COLUMNS
)

LATEST_RUN_DUCKDB = (
    "SELECT run_id, status, rows_read, rows_loaded, rejected_rows FROM ingest_runs ORDER BY run_id DESC LIMIT 1"
)

LOAD_ZONES_DUCKDB = DIM_ZONE_DUCKDB

DIM_DATE_DUCKDB = _with() + "SELECT * FROM dim_date ORDER BY date_id"

DIM_PROVIDER_DUCKDB = _with() + (
    "SELECT CAST(row_number() OVER (ORDER BY hvfhs_license_num) AS SMALLINT) AS provider_id, hvfhs_license_num, "
    "CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber' WHEN 'HV0004' THEN 'Via' "
    "WHEN 'HV0005' THEN 'Lyft' ELSE 'Unknown' END AS provider_name "
    "FROM (SELECT DISTINCT hvfhs_license_num FROM clean) ORDER BY provider_id"
)

_PER_DAY = "(SELECT date_id, count(*) AS total_trips FROM fact GROUP BY date_id)"

DAILY_DEMAND_DUCKDB = _with() + (
    "SELECT d.full_date, d.day_name, d.is_weekend, CAST(n.total_trips AS BIGINT) AS total_trips, "
    "CAST(rank() OVER (ORDER BY n.total_trips DESC) AS INTEGER) AS demand_rank "
    f"FROM {_PER_DAY} n JOIN dim_date d USING (date_id) ORDER BY d.full_date"
)

TOP5_BUSIEST_DAYS_DUCKDB = _with() + (
    "SELECT d.full_date, d.day_name, d.is_weekend, CAST(n.total_trips AS BIGINT) AS total_trips "
    f"FROM {_PER_DAY} n JOIN dim_date d USING (date_id) ORDER BY n.total_trips DESC, d.full_date LIMIT 5"
)

DAILY_TRIP_COUNTS_DUCKDB = _with() + (
    f"SELECT d.full_date, CAST(n.total_trips AS BIGINT) AS total_trips FROM {_PER_DAY} n "
    "JOIN dim_date d USING (date_id) ORDER BY d.full_date"
)

DAILY_DEMAND_BETWEEN_DUCKDB = _with() + (
    "SELECT d.full_date, d.day_name, d.is_weekend, CAST(n.total_trips AS BIGINT) AS total_trips, "
    "CAST(rank() OVER (ORDER BY n.total_trips DESC) AS INTEGER) AS demand_rank "
    "FROM (SELECT date_id, count(*) AS total_trips FROM fact "
    "WHERE pickup_datetime >= TIMESTAMP '2026-01-10 00:00:00' AND pickup_datetime < TIMESTAMP '2026-01-17 00:00:00' "
    "GROUP BY date_id) n JOIN dim_date d USING (date_id) ORDER BY d.full_date"
)

PEAK_HOURS_DUCKDB = _with() + (
    "SELECT t.hour, t.time_label, t.period_of_day, t.is_peak_hour, "
    "CAST(count(*) FILTER (WHERE NOT d.is_weekend) AS BIGINT) AS weekday_trips, "
    "CAST(count(*) FILTER (WHERE d.is_weekend) AS BIGINT) AS weekend_trips, CAST(count(*) AS BIGINT) AS total_trips "
    "FROM fact f JOIN dim_time t ON t.time_id = f.time_id JOIN dim_date d ON d.date_id = f.date_id "
    "GROUP BY ALL ORDER BY t.hour"
)

SERVICE_RESPONSIVENESS_DUCKDB = _with() + (
    ", w AS (SELECT time_id, wait_time_minutes AS wait, "
    "row_number() OVER (PARTITION BY time_id ORDER BY wait_time_minutes) AS rn, count(*) OVER (PARTITION BY time_id) AS n "
    "FROM fact WHERE wait_time_minutes IS NOT NULL AND wait_time_minutes >= 0), "
    "s AS (SELECT time_id, max(n) AS total_trips, sum(wait) AS wait_sum, min(wait) AS min_wait, max(wait) AS max_wait, "
    "CAST(sum(CASE WHEN rn = (n + 1) // 2 THEN wait ELSE 0 END) * 100 + "
    "sum(CASE WHEN rn = n // 2 + 1 THEN wait ELSE 0 END) * 100 AS HUGEINT) AS mid2 FROM w GROUP BY time_id) "
    "SELECT t.hour, t.time_label, t.period_of_day, t.is_peak_hour, CAST(s.total_trips AS BIGINT) AS total_trips, "
    f"CAST({_exact_mean('s.wait_sum', 's.total_trips', 2, 2)} AS DECIMAL(10,2)) AS avg_wait_minutes, "
    "CAST(s.min_wait AS DECIMAL(10,2)) AS min_wait_minutes, CAST(s.max_wait AS DECIMAL(10,2)) AS max_wait_minutes, "
    f"CAST(CAST({_half_away('s.mid2', '2')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS median_wait_minutes "
    "FROM s JOIN dim_time t ON t.time_id = s.time_id ORDER BY t.hour"
)

TRIP_EFFICIENCY_DUCKDB = _with() + (
    ", m AS (SELECT * FROM fact WHERE trip_time_seconds > 0 AND trip_miles > 0), "
    "p AS (SELECT time_id, count(*) AS total_trips, avg(CAST(trip_miles AS DOUBLE) * 3600 / trip_time_seconds) AS speed, "
    "count(*) FILTER (WHERE trip_miles * 36 >= trip_time_seconds) AS fast, sum(trip_miles) AS miles_sum, "
    "sum(trip_duration_minutes) AS minutes_sum FROM m GROUP BY time_id) "
    "SELECT t.hour, t.time_label, t.period_of_day, t.is_peak_hour, CAST(p.total_trips AS BIGINT) AS total_trips, "
    "CAST(round(p.speed, 2) AS DECIMAL(10,2)) AS avg_speed_mph, CAST(p.fast AS BIGINT) AS unrealistic_speed_count, "
    f"CAST({_exact_mean('p.miles_sum', 'p.total_trips', 3, 3)} AS DECIMAL(10,3)) AS avg_trip_miles, "
    f"CAST({_exact_mean('p.minutes_sum', 'p.total_trips', 2, 2)} AS DECIMAL(10,2)) AS avg_duration_minutes "
    "FROM p JOIN dim_time t ON t.time_id = p.time_id ORDER BY t.hour"
)

_PCT_TIPS = (
    "CASE WHEN p.total_base_fare = 0 THEN NULL ELSE "
    f"CAST({_half_away('CAST(p.total_tips * 100 AS HUGEINT) * 10000 * sign(CAST(p.total_base_fare * 100 AS HUGEINT))', 'abs(CAST(p.total_base_fare * 100 AS HUGEINT))')} AS DECIMAL(38,0)) * 0.01 END"
)

REVENUE_COMPONENTS_DUCKDB = _with() + (
    ", p AS (SELECT date_id, count(*) AS total_trips, sum(base_passenger_fare) AS total_base_fare, sum(tips) AS total_tips, "
    "sum(total_fare) AS total_revenue, sum(driver_pay) AS total_driver_pay, sum(tolls) AS total_tolls, "
    "sum(congestion_surcharge) AS total_congestion, sum(cbd_congestion_fee) AS total_cbd_fee FROM fact GROUP BY date_id) "
    "SELECT d.full_date, d.day_name, d.is_weekend, CAST(p.total_trips AS BIGINT) AS total_trips, "
    "CAST(p.total_base_fare AS DECIMAL(20,2)) AS total_base_fare, CAST(p.total_tips AS DECIMAL(20,2)) AS total_tips, "
    "CAST(p.total_revenue AS DECIMAL(20,2)) AS total_revenue, CAST(p.total_driver_pay AS DECIMAL(20,2)) AS total_driver_pay, "
    "CAST(p.total_tolls AS DECIMAL(20,2)) AS total_tolls, CAST(p.total_congestion AS DECIMAL(20,2)) AS total_congestion, "
    f"CAST(p.total_cbd_fee AS DECIMAL(20,2)) AS total_cbd_fee, CAST({_PCT_TIPS} AS DECIMAL(20,2)) AS tips_pct_of_fare "
    "FROM p JOIN dim_date d USING (date_id) ORDER BY d.full_date"
)


def _top_zones(col: str, role: str) -> str:
    return _with() + (
        f", p AS (SELECT {col} AS location_id, count(*) AS total_trips, sum(trip_miles) AS miles_sum, "
        f"sum(base_passenger_fare) AS fare_sum FROM fact GROUP BY {col}) "
        f"SELECT CAST(z.location_id AS SMALLINT) AS location_id, z.zone_name AS {role}_zone, z.borough AS {role}_borough, "
        "CAST(p.total_trips AS BIGINT) AS total_trips, "
        f"CAST({_exact_mean('p.miles_sum', 'p.total_trips', 3, 2)} AS DECIMAL(10,2)) AS avg_trip_miles, "
        f"CAST({_exact_mean('p.fare_sum', 'p.total_trips', 2, 2)} AS DECIMAL(10,2)) AS avg_fare, "
        f"CAST(rank() OVER (ORDER BY p.total_trips DESC) AS INTEGER) AS {role}_rank "
        "FROM p JOIN dim_zone z ON z.location_id = p.location_id "
        "ORDER BY p.total_trips DESC, z.location_id LIMIT 10"
    )


TOP_PICKUP_ZONES_DUCKDB = _top_zones("pu_location_id", "pickup")
TOP_DROPOFF_ZONES_DUCKDB = _top_zones("do_location_id", "dropoff")

LOCATION_HOTSPOTS_DUCKDB = _with() + (
    ", g AS (SELECT pz.zone_name AS pickup_zone, pz.borough AS pickup_borough, dz.zone_name AS dropoff_zone, "
    "dz.borough AS dropoff_borough, count(*) AS trip_count, sum(f.trip_miles) AS miles_sum FROM fact f "
    "JOIN dim_zone pz ON pz.location_id = f.pu_location_id JOIN dim_zone dz ON dz.location_id = f.do_location_id "
    "GROUP BY ALL) "
    "SELECT pickup_zone, pickup_borough, dropoff_zone, dropoff_borough, CAST(trip_count AS BIGINT) AS trip_count, "
    f"CAST({_exact_mean('miles_sum', 'trip_count', 3, 2)} AS DECIMAL(10,2)) AS avg_miles FROM g "
    "ORDER BY trip_count DESC, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough LIMIT 10"
)

TOP_PICKUP_ZONE_NAMES_DUCKDB = _with() + (
    "SELECT z.zone_name, z.borough, CAST(count(*) AS BIGINT) AS trip_count FROM fact f "
    "JOIN dim_zone z ON z.location_id = f.pu_location_id GROUP BY ALL "
    "ORDER BY trip_count DESC, z.zone_name, z.borough LIMIT 10"
)

AIRPORT_TRIPS_BY_DAY_DUCKDB = _with() + (
    ", p AS (SELECT date_id, count(*) AS total_trips, count(*) FILTER (WHERE is_airport_trip) AS airport_trips "
    "FROM fact GROUP BY date_id) "
    "SELECT d.full_date, CAST(p.total_trips AS BIGINT) AS total_trips, CAST(p.airport_trips AS BIGINT) AS airport_trips, "
    f"CAST(CAST({_half_away('CAST(p.airport_trips AS HUGEINT) * 10000', 'CAST(p.total_trips AS HUGEINT)')} "
    "AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS airport_share_pct "
    "FROM p JOIN dim_date d USING (date_id) ORDER BY d.full_date"
)

LATE_DELIVERY_IMPACT_DUCKDB = (
    f"WITH a AS (SELECT CAST(pickup_datetime AS DATE) AS full_date, false AS late FROM {_staged('trip_records')} "
    f"WHERE {_CLEAN_OK} UNION ALL SELECT CAST(pickup_datetime AS DATE), true FROM {_staged('trip_records_late')} "
    f"WHERE {_CLEAN_OK}) "
    "SELECT full_date, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS trips_first, "
    "CAST(count(*) AS BIGINT) AS trips_with_late, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS added_trips "
    "FROM a GROUP BY full_date ORDER BY full_date"
)

_BOTH_CLEAN = (
    f"WITH clean AS (SELECT * FROM {_clean('trip_records')} UNION ALL SELECT * FROM {_clean('trip_records_late')}) "
)

STREAM_DAILY_DEMAND_DUCKDB = _BOTH_CLEAN + (
    "SELECT CAST(pickup_datetime AS DATE) AS full_date, CAST(count(*) AS BIGINT) AS total_trips "
    "FROM clean GROUP BY 1 ORDER BY 1"
)

STREAM_DAILY_REVENUE_DUCKDB = _BOTH_CLEAN + (
    "SELECT CAST(pickup_datetime AS DATE) AS full_date, CAST(count(*) AS BIGINT) AS total_trips, "
    "CAST(sum(base_passenger_fare) AS DECIMAL(20,2)) AS total_base_fare, CAST(sum(tips) AS DECIMAL(20,2)) AS total_tips, "
    "CAST(sum(total_fare) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(driver_pay) AS DECIMAL(20,2)) AS total_driver_pay "
    "FROM clean GROUP BY 1 ORDER BY 1"
)

STREAM_INGEST_TRIPS_DUCKDB = INGEST_LATE_DELIVERY_DUCKDB

_STAR_COUNTS = (
    "SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date "
    "UNION ALL SELECT 'dim_time', CAST(count(*) AS BIGINT) FROM dim_time "
    "UNION ALL SELECT 'dim_zone', CAST(count(*) AS BIGINT) FROM dim_zone "
    "UNION ALL SELECT 'dim_provider', CAST(count(DISTINCT hvfhs_license_num) AS BIGINT) FROM clean "
    "UNION ALL SELECT 'fact_trip', CAST(count(*) AS BIGINT) FROM clean"
)

BUILD_STAR_DUCKDB = _with() + _STAR_COUNTS

MONTHLY_BUILD_DUCKDB = _with() + (
    f"SELECT 'staging' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {_staged('trip_records')} "
    "UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT) FROM clean UNION ALL " + _STAR_COUNTS +
    " UNION ALL SELECT 'run_log', CAST(count(*) + 1 AS BIGINT) FROM ingest_runs"
)


REGISTER_VIEWS_DUCKDB = _with() + (
    "SELECT 'v_daily_demand' AS view_name, CAST(count(DISTINCT date_id) AS BIGINT) AS row_count FROM fact "
    "UNION ALL SELECT 'v_top5_busiest_days', CAST(least(count(DISTINCT date_id), 5) AS BIGINT) FROM fact "
    "UNION ALL SELECT 'v_peak_hours', CAST(count(DISTINCT time_id) AS BIGINT) FROM fact "
    "UNION ALL SELECT 'v_service_responsiveness', CAST(count(DISTINCT time_id) AS BIGINT) FROM fact "
    "WHERE wait_time_minutes >= 0 "
    "UNION ALL SELECT 'v_trip_efficiency', CAST(count(DISTINCT time_id) AS BIGINT) FROM fact "
    "WHERE trip_time_seconds > 0 AND trip_miles > 0 "
    "UNION ALL SELECT 'v_revenue_components', CAST(count(DISTINCT date_id) AS BIGINT) FROM fact "
    "UNION ALL SELECT 'v_top_pickup_zones', CAST(least(count(DISTINCT pu_location_id), 10) AS BIGINT) FROM fact "
    "UNION ALL SELECT 'v_top_dropoff_zones', CAST(least(count(DISTINCT do_location_id), 10) AS BIGINT) FROM fact "
    "UNION ALL SELECT 'v_location_hotspots', CAST(least(count(*), 10) AS BIGINT) FROM "
    "(SELECT DISTINCT pz.zone_name, pz.borough, dz.zone_name, dz.borough FROM fact f "
    "JOIN dim_zone pz ON pz.location_id = f.pu_location_id JOIN dim_zone dz ON dz.location_id = f.do_location_id)"
)

# Integrity checks: each lists violations, so a sound star gives no rows.
CHECK_NOT_NULL_DUCKDB = _with() + (
    "SELECT 'dim_provider' AS table_name, 'hvfhs_license_num' AS column_name, "
    "CAST(count(*) AS BIGINT) AS null_count FROM (SELECT DISTINCT hvfhs_license_num FROM clean) "
    "WHERE hvfhs_license_num IS NULL HAVING count(*) > 0 "
    "UNION ALL SELECT 'dim_zone', 'zone_name', CAST(count(*) AS BIGINT) FROM dim_zone WHERE zone_name IS NULL "
    "HAVING count(*) > 0 "
    "UNION ALL SELECT 'fact_trip', 'total_fare', CAST(count(*) AS BIGINT) FROM fact WHERE total_fare IS NULL "
    "HAVING count(*) > 0"
)

CHECK_UNIQUE_DUCKDB = _with() + (
    "SELECT 'dim_zone' AS table_name, 'location_id' AS column_name, CAST(location_id AS VARCHAR) AS key_value, "
    "CAST(count(*) AS BIGINT) AS occurrences FROM dim_zone GROUP BY location_id HAVING count(*) > 1 "
    "UNION ALL SELECT 'run_log', 'run_id', CAST(run_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM ingest_runs "
    "GROUP BY run_id HAVING count(*) > 1"
)

CHECK_REFERENCES_DUCKDB = _with() + (
    "SELECT 'pu_location_id' AS fk_column, CAST(pu_location_id AS VARCHAR) AS key_value, "
    "CAST(count(*) AS BIGINT) AS trip_count FROM fact WHERE pu_location_id NOT IN (SELECT location_id FROM dim_zone) "
    "GROUP BY pu_location_id "
    "UNION ALL SELECT 'do_location_id', CAST(do_location_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM fact "
    "WHERE do_location_id NOT IN (SELECT location_id FROM dim_zone) GROUP BY do_location_id"
)

CHECK_DOMAIN_DUCKDB = _with() + (
    "SELECT 'dim_zone' AS table_name, 'zone_name' AS column_name, CAST(count(*) AS BIGINT) AS violation_count "
    "FROM dim_zone WHERE length(zone_name) > 100 HAVING count(*) > 0 "
    "UNION ALL SELECT 'dim_zone', 'borough', CAST(count(*) AS BIGINT) FROM dim_zone WHERE length(borough) > 50 "
    "HAVING count(*) > 0 "
    "UNION ALL SELECT 'fact_trip', 'total_fare', CAST(count(*) AS BIGINT) FROM fact WHERE abs(total_fare) >= 100000000 "
    "HAVING count(*) > 0"
)
