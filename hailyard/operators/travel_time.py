"""Travel times estimated before a trip starts, from the distance and the hour.

Earlier trips of about the same distance give a median duration. It is scaled by how
much longer than that trips take at the pickup's hour of day. Medians keep the export's
impossible speeds from counting.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

# A distance band spans about a twelfth of its distance, so even 10 million miles have
# fewer than 200 bands. Bands and hours are small enough to send to every task.
ESTIMATE_TRIP_TIME_SQL = """
WITH banded AS (
  SELECT *, FLOOR(12 * LN(1 + trip_miles)) AS band, HOUR(pickup_datetime) AS hour FROM {trips}
), taught AS (
  SELECT band, hour, trip_miles, trip_time_seconds FROM banded WHERE dropoff_datetime < CAST({cut} AS TIMESTAMP_NTZ)
), bands AS (
  SELECT band, CAST(PERCENTILE_APPROX(trip_time_seconds, 0.5) AS DOUBLE) AS seconds
  FROM taught GROUP BY band HAVING COUNT(*) >= {least_trips}
), hours AS (
  SELECT /*+ BROADCAST(bands) */ hour, PERCENTILE_APPROX(trip_time_seconds / seconds, 0.5) AS factor
  FROM taught JOIN bands USING (band) WHERE seconds > 0 GROUP BY hour
), pace AS (
  SELECT PERCENTILE_APPROX(trip_time_seconds / CAST(trip_miles AS DOUBLE), 0.5) AS seconds_a_mile FROM taught WHERE trip_miles > 0
)
SELECT /*+ BROADCAST(bands), BROADCAST(hours) */
       hvfhs_license_num, pickup_datetime, CAST(pu_location_id AS SMALLINT) AS pu_location_id, CAST(do_location_id AS SMALLINT) AS do_location_id,
       CAST(trip_miles AS DECIMAL(10,3)) AS trip_miles, CAST(trip_time_seconds AS INT) AS trip_time_seconds,
       COALESCE(bands.seconds, trip_miles * COALESCE((SELECT seconds_a_mile FROM pace), {default_pace})) * COALESCE(hours.factor, 1) AS estimated_seconds
FROM banded LEFT JOIN bands USING (band) LEFT JOIN hours USING (hour)
WHERE pickup_datetime >= CAST({cut} AS TIMESTAMP_NTZ) AND pickup_datetime < CAST({end} AS TIMESTAMP_NTZ)
"""


def estimate_trip_time(trips: DataFrame, cut: datetime, end: datetime, least_trips: int = 20, default_pace: float = 300.0) -> DataFrame:
    """Estimated and real seconds of the clean trips picked up from `cut` until `end`.

    Only trips that ended before `cut` teach the estimate. A distance that fewer than
    `least_trips` of them had takes their median pace, and `default_pace` seconds a mile
    if there are none. An hour that they lack counts as an average one.
    """
    values = {"cut": f"'{cut.isoformat(sep=' ')}'", "end": f"'{end.isoformat(sep=' ')}'", "least_trips": least_trips, "default_pace": f"{default_pace}D"}
    return trips.sparkSession.sql(ESTIMATE_TRIP_TIME_SQL.format(trips="{trips}", **values), trips=trips)
