"""Reports over the trip star, written once as Spark SQL.

Each report is a SQL template over `{fact}` and the dimensions it needs. The
functions here fill the template with DataFrames (PySpark registers them as
views for the query), and `hailyard.plans.views` fills the same text with the
names of SQL views over the stored star, so a published report view always
reads the current tables.

Every report aggregates the fact on its foreign keys first (a partial
aggregate per task, then a small shuffle) and only then joins the few
resulting rows to the dimensions; re-grouping by names re-adds counts and
sums, never averages. Means are exact decimal sums over counts, rounded once
half away from zero (the mean speed alone is taken in doubles, see
TRIP_EFFICIENCY_SQL), and every sum is cast to a modest precision before the
division so that Spark keeps at least 14 decimal places in the quotient.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailyard.operators.star import provider_name

# Day columns of the daily reports.
_DAY_COLS = "d.full_date, d.day_name, d.is_weekend"
# Hour columns of the hourly reports.
_HOUR_COLS = "t.hour, t.time_label, t.period_of_day, t.is_peak_hour"
_TRIPS_PER_DAY = "SELECT date_id, COUNT(*) AS total_trips FROM {fact} GROUP BY date_id"

DAILY_DEMAND_SQL = f"""
SELECT {_DAY_COLS},
       CAST(n.total_trips AS BIGINT) AS total_trips,
       CAST(RANK() OVER (ORDER BY n.total_trips DESC) AS INT) AS demand_rank
FROM ({_TRIPS_PER_DAY}) AS n
JOIN {{dim_date}} AS d ON d.date_id = n.date_id
ORDER BY d.full_date
"""

TOP5_BUSIEST_DAYS_SQL = f"""
SELECT {_DAY_COLS}, CAST(n.total_trips AS BIGINT) AS total_trips
FROM ({_TRIPS_PER_DAY}) AS n
JOIN {{dim_date}} AS d ON d.date_id = n.date_id
ORDER BY n.total_trips DESC, d.full_date
LIMIT 5
"""

DAILY_TRIP_COUNTS_SQL = f"""
SELECT d.full_date, CAST(n.total_trips AS BIGINT) AS total_trips
FROM ({_TRIPS_PER_DAY}) AS n
JOIN {{dim_date}} AS d ON d.date_id = n.date_id
ORDER BY d.full_date
"""

PEAK_HOURS_SQL = f"""
WITH per_hour_day AS (
  SELECT time_id, date_id, COUNT(*) AS trips FROM {{fact}} GROUP BY time_id, date_id
), split AS (
  SELECT h.time_id,
         SUM(CASE WHEN NOT d.is_weekend THEN h.trips ELSE 0 END) AS weekday_trips,
         SUM(CASE WHEN d.is_weekend THEN h.trips ELSE 0 END) AS weekend_trips,
         SUM(h.trips) AS total_trips
  FROM per_hour_day AS h JOIN {{dim_date}} AS d ON d.date_id = h.date_id
  GROUP BY h.time_id
)
SELECT {_HOUR_COLS},
       CAST(s.weekday_trips AS BIGINT) AS weekday_trips,
       CAST(s.weekend_trips AS BIGINT) AS weekend_trips,
       CAST(s.total_trips AS BIGINT) AS total_trips
FROM split AS s JOIN {{dim_time}} AS t ON t.time_id = s.time_id
ORDER BY t.hour
"""

# The exact median comes from per-(hour, wait) counts: stored waits have two
# places and the cleaning rules cap them at two hours, so an hour holds at most
# 12,001 distinct waits however many trips it has, and a hot hour costs no
# more than a quiet one.
SERVICE_RESPONSIVENESS_SQL = f"""
WITH waits AS (
  SELECT time_id, wait_time_minutes AS wait, COUNT(*) AS n
  FROM {{fact}}
  WHERE wait_time_minutes IS NOT NULL AND wait_time_minutes >= 0
  GROUP BY time_id, wait_time_minutes
), ranked AS (
  SELECT time_id, wait, n,
         SUM(n) OVER (PARTITION BY time_id ORDER BY wait
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
         SUM(n) OVER (PARTITION BY time_id) AS total
  FROM waits
), stats AS (
  SELECT time_id,
         MAX(total) AS total_trips,
         CAST(SUM(wait * n) AS DECIMAL(24,2)) AS wait_sum,
         MIN(wait) AS min_wait,
         MAX(wait) AS max_wait,
         MIN(CASE WHEN upto >= (total + 1) DIV 2 THEN wait END) AS lower_mid,
         MIN(CASE WHEN upto >= total DIV 2 + 1 THEN wait END) AS upper_mid
  FROM ranked GROUP BY time_id
)
SELECT {_HOUR_COLS},
       CAST(s.total_trips AS BIGINT) AS total_trips,
       CAST(ROUND(s.wait_sum / s.total_trips, 2) AS DECIMAL(10,2)) AS avg_wait_minutes,
       CAST(s.min_wait AS DECIMAL(10,2)) AS min_wait_minutes,
       CAST(s.max_wait AS DECIMAL(10,2)) AS max_wait_minutes,
       CAST(ROUND((s.lower_mid + s.upper_mid) / 2, 2) AS DECIMAL(10,2)) AS median_wait_minutes
FROM stats AS s JOIN {{dim_time}} AS t ON t.time_id = s.time_id
ORDER BY t.hour
"""

_EFFICIENCY_PER_HOUR = f"""
SELECT {_HOUR_COLS},
       CAST(p.total_trips AS BIGINT) AS total_trips,
       CAST(ROUND(p.speed_sum / p.total_trips, 2) AS DECIMAL(10,2)) AS avg_speed_mph,
       CAST(p.fast_trips AS BIGINT) AS unrealistic_speed_count,
       CAST(ROUND(p.miles_sum / p.total_trips, 3) AS DECIMAL(10,3)) AS avg_trip_miles,
       CAST(ROUND(p.minutes_sum / p.total_trips, 2) AS DECIMAL(10,2)) AS avg_duration_minutes
FROM per_hour AS p JOIN {{dim_time}} AS t ON t.time_id = p.time_id
ORDER BY t.hour"""

# A trip is implausibly fast at 100 mph or more: miles / seconds * 3600 >= 100,
# which is exactly miles * 36 >= seconds, so the count is exact. Per-trip
# speeds are averaged in doubles: their error (about 1e-12 mph) only matters
# for a mean within 1e-9 of a half-cent tie, and it avoids a wide-decimal
# division per trip, which costs several times the whole report.
TRIP_EFFICIENCY_SQL = f"""
WITH moving AS (
  SELECT time_id, trip_miles, trip_time_seconds, trip_duration_minutes,
         CAST(trip_miles AS DOUBLE) * 3600 / trip_time_seconds AS speed
  FROM {{fact}}
  WHERE trip_time_seconds > 0 AND trip_miles > 0
), per_hour AS (
  SELECT time_id,
         COUNT(*) AS total_trips,
         SUM(speed) AS speed_sum,
         COUNT_IF(trip_miles * 36 >= trip_time_seconds) AS fast_trips,
         SUM(trip_miles) AS miles_sum,
         SUM(trip_duration_minutes) AS minutes_sum
  FROM moving GROUP BY time_id
)
{_EFFICIENCY_PER_HOUR}
"""

REVENUE_COMPONENTS_SQL = f"""
WITH per_day AS (
  SELECT date_id,
         COUNT(*) AS total_trips,
         SUM(base_passenger_fare) AS total_base_fare,
         SUM(tips) AS total_tips,
         SUM(total_fare) AS total_revenue,
         SUM(driver_pay) AS total_driver_pay,
         SUM(tolls) AS total_tolls,
         SUM(congestion_surcharge) AS total_congestion,
         SUM(cbd_congestion_fee) AS total_cbd_fee
  FROM {{fact}} GROUP BY date_id
)
SELECT {_DAY_COLS},
       CAST(p.total_trips AS BIGINT) AS total_trips,
       CAST(p.total_base_fare AS DECIMAL(20,2)) AS total_base_fare,
       CAST(p.total_tips AS DECIMAL(20,2)) AS total_tips,
       CAST(p.total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(p.total_driver_pay AS DECIMAL(20,2)) AS total_driver_pay,
       CAST(p.total_tolls AS DECIMAL(20,2)) AS total_tolls,
       CAST(p.total_congestion AS DECIMAL(20,2)) AS total_congestion,
       CAST(p.total_cbd_fee AS DECIMAL(20,2)) AS total_cbd_fee,
       CAST(ROUND(CASE WHEN p.total_base_fare <> 0
                       THEN p.total_tips * 100 / p.total_base_fare END, 2) AS DECIMAL(20,2)) AS tips_pct_of_fare
FROM per_day AS p JOIN {{dim_date}} AS d ON d.date_id = p.date_id
ORDER BY d.full_date
"""


def _top_zones_sql(zone_column: str, role: str) -> str:
    return f"""
WITH per_zone AS (
  SELECT {zone_column} AS location_id, COUNT(*) AS total_trips,
         SUM(trip_miles) AS miles_sum, SUM(base_passenger_fare) AS fare_sum
  FROM {{fact}} GROUP BY {zone_column}
), ranked AS (
  SELECT z.location_id, z.zone_name AS {role}_zone, z.borough AS {role}_borough, p.total_trips,
         ROUND(p.miles_sum / p.total_trips, 2) AS avg_trip_miles,
         ROUND(p.fare_sum / p.total_trips, 2) AS avg_fare,
         RANK() OVER (ORDER BY p.total_trips DESC) AS {role}_rank
  FROM per_zone AS p JOIN {{dim_zone}} AS z ON z.location_id = p.location_id
)
SELECT CAST(location_id AS SMALLINT) AS location_id, {role}_zone, {role}_borough,
       CAST(total_trips AS BIGINT) AS total_trips,
       CAST(avg_trip_miles AS DECIMAL(10,2)) AS avg_trip_miles,
       CAST(avg_fare AS DECIMAL(10,2)) AS avg_fare,
       CAST({role}_rank AS INT) AS {role}_rank
FROM ranked
ORDER BY total_trips DESC, location_id
LIMIT 10
"""


TOP_PICKUP_ZONES_SQL = _top_zones_sql("pu_location_id", "pickup")
TOP_DROPOFF_ZONES_SQL = _top_zones_sql("do_location_id", "dropoff")

LOCATION_HOTSPOTS_SQL = """
WITH pairs AS (
  SELECT pu_location_id, do_location_id, COUNT(*) AS trips, SUM(trip_miles) AS miles_sum
  FROM {fact} GROUP BY pu_location_id, do_location_id
), named AS (
  SELECT pz.zone_name AS pickup_zone, pz.borough AS pickup_borough,
         dz.zone_name AS dropoff_zone, dz.borough AS dropoff_borough,
         SUM(p.trips) AS trip_count, CAST(SUM(p.miles_sum) AS DECIMAL(24,3)) AS miles_sum
  FROM pairs AS p
  JOIN {dim_zone} AS pz ON pz.location_id = p.pu_location_id
  JOIN {dim_zone} AS dz ON dz.location_id = p.do_location_id
  GROUP BY pz.zone_name, pz.borough, dz.zone_name, dz.borough
)
SELECT pickup_zone, pickup_borough, dropoff_zone, dropoff_borough,
       CAST(trip_count AS BIGINT) AS trip_count,
       CAST(ROUND(miles_sum / trip_count, 2) AS DECIMAL(10,2)) AS avg_miles
FROM named
ORDER BY trip_count DESC, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough
LIMIT 10
"""

TOP_PICKUP_ZONE_NAMES_SQL = """
WITH per_zone AS (
  SELECT pu_location_id, COUNT(*) AS trips FROM {fact} GROUP BY pu_location_id
)
SELECT z.zone_name, z.borough, CAST(SUM(p.trips) AS BIGINT) AS trip_count
FROM per_zone AS p JOIN {dim_zone} AS z ON z.location_id = p.pu_location_id
GROUP BY z.zone_name, z.borough
ORDER BY trip_count DESC, z.zone_name, z.borough
LIMIT 10
"""

AIRPORT_TRIPS_BY_DAY_SQL = """
WITH per_day AS (
  SELECT date_id, COUNT(*) AS total_trips, COUNT_IF(is_airport_trip) AS airport_trips
  FROM {fact} GROUP BY date_id
)
SELECT d.full_date,
       CAST(p.total_trips AS BIGINT) AS total_trips,
       CAST(p.airport_trips AS BIGINT) AS airport_trips,
       CAST(ROUND(CAST(p.airport_trips AS DECIMAL(20,0)) * 100 / p.total_trips, 2) AS DECIMAL(10,2))
         AS airport_share_pct
FROM per_day AS p JOIN {dim_date} AS d ON d.date_id = p.date_id
ORDER BY d.full_date
"""

# percentile_approx keeps a bounded quantile summary per hour and merges the
# partial summaries of all tasks; its rank error is at most total / accuracy.
APPROX_MEDIAN_WAIT_BY_HOUR_SQL = """
WITH per_hour AS (
  SELECT time_id, COUNT(*) AS total_trips,
         percentile_approx(wait_time_minutes, 0.5, {accuracy}) AS approx_median
  FROM {fact}
  WHERE wait_time_minutes IS NOT NULL AND wait_time_minutes >= 0
  GROUP BY time_id
)
SELECT t.hour, CAST(p.total_trips AS BIGINT) AS total_trips,
       CAST(p.approx_median AS DECIMAL(10,2)) AS approx_median_wait_minutes
FROM per_hour AS p JOIN {dim_time} AS t ON t.time_id = p.time_id
ORDER BY t.hour
"""

# Percentile p of n ordered waits lies at place 1 + p * (n - 1), between two waits if that
# is no whole number. Both come from the same bounded counts as the median.
_PERCENTILES = (50, 90, 99)


def _between(p: int) -> str:
    place = f"({p} * (total - 1))"
    low = f"MIN(CASE WHEN upto >= 1 + {place} DIV 100 THEN wait END)"
    high = f"MIN(CASE WHEN upto >= LEAST(total, 2 + {place} DIV 100) THEN wait END)"
    share = f"CAST(MAX({place} % 100) AS DECIMAL(3,0))"
    return f"CAST(ROUND({low} + ({high} - {low}) * {share} / 100, 2) AS DECIMAL(10,2)) AS p{p}_wait_minutes"


HOURLY_WAIT_PERCENTILES_SQL = f"""
WITH waits AS (
  SELECT time_id, wait_time_minutes AS wait, COUNT(*) AS n
  FROM {{fact}}
  WHERE wait_time_minutes IS NOT NULL AND wait_time_minutes >= 0
  GROUP BY time_id, wait_time_minutes
), ranked AS (
  SELECT time_id, wait,
         SUM(n) OVER (PARTITION BY time_id ORDER BY wait
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
         SUM(n) OVER (PARTITION BY time_id) AS total
  FROM waits
)
SELECT CAST(time_id AS SMALLINT) AS hour, CAST(MAX(total) AS BIGINT) AS total_trips,
       {", ".join(map(_between, _PERCENTILES))}
FROM ranked GROUP BY time_id ORDER BY hour
"""

ZONE_PAIR_SHARE_SQL = """
WITH pairs AS (
  SELECT pu_location_id, do_location_id, COUNT(*) AS trip_count FROM {fact} GROUP BY pu_location_id, do_location_id
), shared AS (
  SELECT *, SUM(trip_count) OVER (PARTITION BY pu_location_id) AS pickup_trips FROM pairs
)
SELECT CAST(pu_location_id AS SMALLINT) AS pu_location_id, CAST(do_location_id AS SMALLINT) AS do_location_id,
       trip_count, pickup_trips, CAST(trip_count AS DOUBLE) / pickup_trips AS pair_share
FROM shared
"""

PROVIDER_DAILY_DEMAND_SQL = """
SELECT TO_DATE(pickup_datetime) AS full_date, hvfhs_license_num, COUNT(*) AS total_trips,
       CAST(SUM(CAST(total_fare AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_revenue
FROM {fact} GROUP BY TO_DATE(pickup_datetime), hvfhs_license_num
"""

BASE_DISPATCH_SHARE_SQL = """
WITH bases AS (
  SELECT hvfhs_license_num, UPPER(RTRIM(' ', dispatching_base_num)) AS base_num, COUNT(*) AS trip_count
  FROM {fact} GROUP BY hvfhs_license_num, UPPER(RTRIM(' ', dispatching_base_num))
), shared AS (
  SELECT *, SUM(trip_count) OVER (PARTITION BY hvfhs_license_num) AS licence_trips FROM bases
)
SELECT *, CAST(trip_count AS DOUBLE) / licence_trips AS licence_share FROM shared
"""

# Default accuracy of the approximate median: rank error at most 1/1000 of an hour's trips.
APPROX_MEDIAN_ACCURACY = 1000


def _run(template: str, fact: DataFrame, **dims: DataFrame) -> DataFrame:
    return fact.sparkSession.sql(template, fact=fact, **dims)


def daily_demand(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trips per pickup day with a demand rank (ties share a rank and leave a gap)."""
    return _run(DAILY_DEMAND_SQL, fact, dim_date=dim_date)


def top5_busiest_days(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The five days with most trips; ties at the cut go to the earlier date."""
    return _run(TOP5_BUSIEST_DAYS_SQL, fact, dim_date=dim_date)


def daily_trip_counts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trip count per pickup date, ordered by date."""
    return _run(DAILY_TRIP_COUNTS_SQL, fact, dim_date=dim_date)


def peak_hours(fact: DataFrame, dim_time: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trips per hour of day, split into weekday and weekend counts."""
    return _run(PEAK_HOURS_SQL, fact, dim_time=dim_time, dim_date=dim_date)


def service_responsiveness(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Count, mean, minimum, maximum and exact median wait per pickup hour."""
    return _run(SERVICE_RESPONSIVENESS_SQL, fact, dim_time=dim_time)


def trip_efficiency(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Mean speed, implausibly fast trips, mean miles and minutes per pickup hour."""
    return _run(TRIP_EFFICIENCY_SQL, fact, dim_time=dim_time)


def revenue_components(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily revenue breakdown and tips as a percentage of base fare."""
    return _run(REVENUE_COMPONENTS_SQL, fact, dim_date=dim_date)


def top_pickup_zones(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """The ten pickup zone ids with most trips, ranked among all zones."""
    return _run(TOP_PICKUP_ZONES_SQL, fact, dim_zone=dim_zone)


def top_dropoff_zones(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """The ten dropoff zone ids with most trips, ranked among all zones."""
    return _run(TOP_DROPOFF_ZONES_SQL, fact, dim_zone=dim_zone)


def location_hotspots(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """The ten directed zone pairs with most trips, grouped by zone name and borough."""
    return _run(LOCATION_HOTSPOTS_SQL, fact, dim_zone=dim_zone)


def top_pickup_zone_names(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """The ten pickup zone names with most trips; ids sharing name and borough merge."""
    return _run(TOP_PICKUP_ZONE_NAMES_SQL, fact, dim_zone=dim_zone)


def airport_trips_by_day(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per pickup day, trips touching an airport zone and their share of all trips."""
    return _run(AIRPORT_TRIPS_BY_DAY_SQL, fact, dim_date=dim_date)


def approx_median_wait_by_hour(
    fact: DataFrame, dim_time: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY
) -> DataFrame:
    """Approximate median wait per pickup hour from mergeable quantile summaries."""
    return fact.sparkSession.sql(APPROX_MEDIAN_WAIT_BY_HOUR_SQL, fact=fact, dim_time=dim_time, accuracy=int(accuracy))


def hourly_wait_percentiles(fact: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile wait per pickup hour."""
    return _run(HOURLY_WAIT_PERCENTILES_SQL, fact)


def zone_pair_share(fact: DataFrame) -> DataFrame:
    """Trips of each directed zone pair and their share of the pickup zone's trips."""
    return _run(ZONE_PAIR_SHARE_SQL, fact)


def provider_daily_demand(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and licence of clean trips, with the provider's name."""
    days = _run(PROVIDER_DAILY_DEMAND_SQL, trips)
    name = provider_name(F.col("hvfhs_license_num")).alias("provider_name")
    return days.select("full_date", "hvfhs_license_num", name, "total_trips", "total_revenue")


def base_dispatch_share(trips: DataFrame) -> DataFrame:
    """Clean trips per licence and dispatching base, with spellings of a base code merged."""
    return _run(BASE_DISPATCH_SHARE_SQL, trips)


def _ntz(value: str | datetime) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))


def trips_between(fact: DataFrame, start: str | datetime, end: str | datetime) -> DataFrame:
    """Fact rows with start <= pickup_datetime < end (zoneless bounds).

    Bounds on date_id are added so a fact stored partitioned by date_id reads
    only the partitions in range; the pickup-time bounds reach the Parquet scan
    as pushed filters for row-group skipping.
    """
    lo, hi = _ntz(start), _ntz(end)
    last = hi - timedelta(microseconds=1)
    lo_key = lo.year * 10000 + lo.month * 100 + lo.day
    hi_key = last.year * 10000 + last.month * 100 + last.day
    lo_lit = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_lit = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return fact.where(
        F.col("date_id").between(lo_key, hi_key)
        & (F.col("pickup_datetime") >= lo_lit)
        & (F.col("pickup_datetime") < hi_lit)
    )


def daily_demand_between(
    fact: DataFrame, dim_date: DataFrame, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Daily demand and ranks over the trips of a pickup-time range only."""
    return daily_demand(trips_between(fact, start, end), dim_date)


# Report name -> (template, the dimensions it reads), for publishing as views.
REPORT_VIEWS = {
    "v_daily_demand": (DAILY_DEMAND_SQL, ("dim_date",)),
    "v_top5_busiest_days": (TOP5_BUSIEST_DAYS_SQL, ("dim_date",)),
    "v_peak_hours": (PEAK_HOURS_SQL, ("dim_time", "dim_date")),
    "v_service_responsiveness": (SERVICE_RESPONSIVENESS_SQL, ("dim_time",)),
    "v_trip_efficiency": (TRIP_EFFICIENCY_SQL, ("dim_time",)),
    "v_revenue_components": (REVENUE_COMPONENTS_SQL, ("dim_date",)),
    "v_top_pickup_zones": (TOP_PICKUP_ZONES_SQL, ("dim_zone",)),
    "v_top_dropoff_zones": (TOP_DROPOFF_ZONES_SQL, ("dim_zone",)),
    "v_location_hotspots": (LOCATION_HOTSPOTS_SQL, ("dim_zone",)),
}

# The same reports over a stored summary of the fact, which has a row for each date, hour and
# zone pair (see `hailyard.plans.summary`): a count or sum over trips becomes a sum over its rows.
_SUMMARISED = {
    "COUNT(*)": "SUM(total_trips)",
    "SUM(trip_miles)": "SUM(total_miles)",
    "SUM(base_passenger_fare)": "SUM(total_base_fare)",
    "SUM(tips)": "SUM(total_tips)",
    "SUM(total_fare)": "SUM(total_revenue)",
    "SUM(driver_pay)": "SUM(total_driver_pay)",
    "SUM(tolls)": "SUM(total_tolls)",
    "SUM(congestion_surcharge)": "SUM(total_congestion)",
    "SUM(cbd_congestion_fee)": "SUM(total_cbd_fee)",
}

SUMMARY_EFFICIENCY_SQL = f"""
WITH per_hour AS (
  SELECT time_id, SUM(moving_trips) AS total_trips, SUM(speed_sum) AS speed_sum, SUM(fast_trips) AS fast_trips,
         SUM(moving_miles) AS miles_sum, SUM(moving_minutes) AS minutes_sum
  FROM {{fact}} GROUP BY time_id HAVING SUM(moving_trips) > 0
)
{_EFFICIENCY_PER_HOUR}
"""


def over_summary(view: str) -> str:
    """The SQL of a published report that reads the summary, or for waits the counts per wait, in place of the fact."""
    if view == "v_trip_efficiency":
        return SUMMARY_EFFICIENCY_SQL
    template, _ = REPORT_VIEWS[view]
    for over_trips, over_rows in _SUMMARISED.items():
        template = template.replace(over_trips, over_rows)
    return template
