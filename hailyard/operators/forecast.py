"""Forecast of hourly pickups per zone.

A zone's forecast is its mean hourly pickups, scaled by how busy the clock hour and
the weekday are over all zones. Most zones have too few trips for a daily course of
their own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

FORECAST_ZONE_DEMAND_SQL = """
WITH pickups AS (
  SELECT pu_location_id, COUNT(*) AS trips,
         MAKE_TIMESTAMP_NTZ(YEAR(pickup_datetime), MONTH(pickup_datetime), DAY(pickup_datetime), HOUR(pickup_datetime), 0, 0) AS hour_start
  FROM {trips}
  WHERE pickup_datetime >= CAST({start} AS TIMESTAMP_NTZ) AND pickup_datetime < CAST({end} AS TIMESTAMP_NTZ)
  GROUP BY ALL
), past_hours AS (
  SELECT EXPLODE(SEQUENCE(CAST({start} AS TIMESTAMP_NTZ), CAST({cut} AS TIMESTAMP_NTZ) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start
), past AS (
  SELECT h.hour_start, COALESCE(SUM(p.trips), 0) AS trips
  FROM past_hours AS h LEFT JOIN pickups AS p ON p.hour_start = h.hour_start
  GROUP BY h.hour_start
), by_hour AS (
  SELECT HOUR(hour_start) AS hour, AVG(trips) / (SELECT AVG(trips) FROM past) AS factor FROM past GROUP BY ALL
), by_weekday AS (
  SELECT DAYOFWEEK(hour_start) AS weekday, AVG(trips) / (SELECT AVG(trips) FROM past) AS factor FROM past GROUP BY ALL
), zones AS (
  SELECT pu_location_id, SUM(trips) / (SELECT COUNT(*) FROM past_hours) AS hourly_trips
  FROM pickups WHERE hour_start < CAST({cut} AS TIMESTAMP_NTZ)
  GROUP BY pu_location_id
), coming AS (
  SELECT pu_location_id, hourly_trips,
         EXPLODE(SEQUENCE(CAST({cut} AS TIMESTAMP_NTZ), CAST({end} AS TIMESTAMP_NTZ) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start
  FROM zones
)
SELECT CAST(c.pu_location_id AS SMALLINT) AS pu_location_id, c.hour_start,
       CAST(c.hourly_trips * COALESCE(h.factor, 1) * COALESCE(d.factor, 1) AS DOUBLE) AS forecast_trips,
       COALESCE(p.trips, 0) AS actual_trips
FROM coming AS c
LEFT JOIN by_hour AS h ON h.hour = HOUR(c.hour_start)
LEFT JOIN by_weekday AS d ON d.weekday = DAYOFWEEK(c.hour_start)
LEFT JOIN pickups AS p ON p.pu_location_id = c.pu_location_id AND p.hour_start = c.hour_start
"""


def forecast_zone_demand(trips: DataFrame, start: datetime, cut: datetime, end: datetime) -> DataFrame:
    """Expected and real pickups per zone and clock hour from `cut` until `end`.

    Only clean trips with start <= pickup_datetime < cut shape the forecast, and only
    their zones have rows. All three bounds are full hours. An hour or weekday that the
    past lacks counts as an average one.
    """
    bounds = {name: value.isoformat(sep=" ") for name, value in (("start", start), ("cut", cut), ("end", end))}
    return trips.sparkSession.sql(FORECAST_ZONE_DEMAND_SQL.format(trips="{trips}", **{k: f"'{v}'" for k, v in bounds.items()}), trips=trips)
