"""Reports on how vehicles are used: trips under way, zone balance and accessible service."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Starts and ends are added up per licence and moment first, so a busy day has at most one row
# for each moment. What runs on from earlier days is carried into the day as one number.
TRIPS_IN_PROGRESS_SQL = """
WITH changes AS (
  SELECT hvfhs_license_num, moment, SUM(step) AS step
  FROM (SELECT hvfhs_license_num, STACK(2, pickup_datetime, 1, dropoff_datetime, -1) AS (moment, step) FROM {trips})
  GROUP BY hvfhs_license_num, moment
), days AS (
  SELECT hvfhs_license_num, TO_DATE(moment) AS full_date, SUM(step) AS step FROM changes GROUP BY ALL
), carried AS (
  SELECT hvfhs_license_num, full_date,
         COALESCE(SUM(step) OVER (PARTITION BY hvfhs_license_num ORDER BY full_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS step
  FROM days
), moments AS (
  SELECT hvfhs_license_num, full_date, moment, SUM(step) AS step
  FROM (SELECT hvfhs_license_num, TO_DATE(moment) AS full_date, moment, step FROM changes
        UNION ALL SELECT hvfhs_license_num, full_date, CAST(full_date AS TIMESTAMP_NTZ), step FROM carried)
  GROUP BY hvfhs_license_num, full_date, moment
), running AS (
  SELECT hvfhs_license_num, full_date, moment,
         SUM(step) OVER (PARTITION BY hvfhs_license_num, full_date ORDER BY moment ROWS UNBOUNDED PRECEDING) AS trips
  FROM moments
), peaks AS (
  SELECT hvfhs_license_num, full_date, MAX(trips) AS peak_trips, MIN_BY(moment, STRUCT(-trips, moment)) AS peak_at
  FROM running GROUP BY hvfhs_license_num, full_date
), picked_up AS (
  SELECT DISTINCT hvfhs_license_num AS licence, TO_DATE(pickup_datetime) AS day FROM {trips}
)
SELECT hvfhs_license_num, full_date, CAST(peak_trips AS BIGINT) AS peak_trips, peak_at
FROM peaks JOIN picked_up ON hvfhs_license_num <=> licence AND full_date = day
"""

VEHICLE_BALANCE_SQL = """
WITH moves AS (
  SELECT location_id, CAST(TO_DATE(moment) AS TIMESTAMP_NTZ) + MAKE_DT_INTERVAL(0, HOUR(moment)) AS hour_start,
         SUM(departures) AS departures, SUM(arrivals) AS arrivals
  FROM (SELECT STACK(2, pu_location_id, pickup_datetime, 1, 0, do_location_id, dropoff_datetime, 0, 1)
                 AS (location_id, moment, departures, arrivals) FROM {trips})
  GROUP BY location_id, hour_start
)
SELECT CAST(location_id AS SMALLINT) AS location_id, hour_start, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(SUM(arrivals - departures) OVER (PARTITION BY location_id, TO_DATE(hour_start) ORDER BY hour_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS day_balance
FROM moves
"""

# Medians come from counts per wait, of which two-hour waits with two places allow 12,001.
ACCESSIBLE_SERVICE_SQL = """
WITH waits AS (
  SELECT hvfhs_license_num, COALESCE(wav_request_flag, FALSE) AS requested,
         CASE WHEN wait_time_minutes >= 0 THEN wait_time_minutes END AS wait,
         COUNT(*) AS n, COUNT_IF(wav_match_flag) AS matched
  FROM {trips} GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, SUM(n) OVER (PARTITION BY hvfhs_license_num, requested, wait IS NULL ORDER BY wait ROWS UNBOUNDED PRECEDING) AS upto,
         SUM(n) OVER (PARTITION BY hvfhs_license_num, requested, wait IS NULL) AS total
  FROM waits
), medians AS (
  SELECT hvfhs_license_num, requested, SUM(n) AS trips, SUM(matched) AS matched,
         CAST(ROUND((MIN(CASE WHEN upto >= (total + 1) DIV 2 THEN wait END) + MIN(CASE WHEN upto >= total DIV 2 + 1 THEN wait END)) / 2, 2) AS DECIMAL(10,2)) AS median_wait
  FROM ranked GROUP BY hvfhs_license_num, requested
), licences AS (
  SELECT hvfhs_license_num, SUM(trips) AS total_trips,
         COALESCE(SUM(CASE WHEN requested THEN trips END), 0) AS wav_requests,
         COALESCE(SUM(CASE WHEN requested THEN matched END), 0) AS wav_served,
         MAX(CASE WHEN requested THEN median_wait END) AS wav_median_wait_minutes,
         MAX(CASE WHEN NOT requested THEN median_wait END) AS other_median_wait_minutes
  FROM medians GROUP BY hvfhs_license_num
)
SELECT hvfhs_license_num, total_trips, wav_requests, wav_served,
       CAST(ROUND(CAST(wav_served AS DECIMAL(20,0)) * 100 / NULLIF(wav_requests, 0), 2) AS DECIMAL(10,2)) AS wav_served_pct,
       wav_median_wait_minutes, other_median_wait_minutes
FROM licences
"""


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per licence and pickup date, the most clean trips under way at once and the first such moment."""
    return trips.sparkSession.sql(TRIPS_IN_PROGRESS_SQL, trips=trips)


def vehicle_balance(trips: DataFrame) -> DataFrame:
    """Clean trips that leave and reach each zone, hour by hour, with the day's balance so far."""
    return trips.sparkSession.sql(VEHICLE_BALANCE_SQL, trips=trips)


def accessible_service(trips: DataFrame) -> DataFrame:
    """Per licence, wheelchair requests, how many were served, and median waits next to other trips."""
    return trips.sparkSession.sql(ACCESSIBLE_SERVICE_SQL, trips=trips)
