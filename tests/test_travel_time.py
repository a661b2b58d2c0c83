"""Travel time estimates: hand-worked medians, no look ahead, and the error on a month's trips."""

from __future__ import annotations

from datetime import datetime, timedelta
from statistics import median

from pyspark.sql import functions as F

from conftest import data_dir
from hailyard.operators.travel_time import estimate_trip_time
from hailyard.plans import jobs

CUT, END = datetime(2026, 1, 12), datetime(2026, 1, 13)


def _trips(spark, trips):
    """Trips from (pickup, miles, seconds)."""
    rows = [("HV0003", at, at + timedelta(seconds=seconds), 1, 2, miles, seconds) for at, miles, seconds in trips]
    schema = "hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id int, do_location_id int, trip_miles double, trip_time_seconds long"
    return spark.createDataFrame(rows, schema)


def test_medians_by_distance_and_hour(spark):
    quiet, busy = CUT - timedelta(hours=20), CUT - timedelta(hours=7)  # 04:00 and 17:00
    past = [(quiet, 2.0, 600)] * 3 + [(busy, 2.0, 900)] * 2 + [(quiet, 30.0, 3000)]
    running = [(CUT - timedelta(minutes=1), 2.0, 9999)] * 9  # not over at the cut, so they teach nothing
    asked = [(CUT + timedelta(hours=h), miles, 1) for h, miles in ((4, 2.0), (17, 2.0), (17, 2.0), (9, 2.0), (4, 40.0), (4, 0.0))]
    rows = estimate_trip_time(_trips(spark, past + running + asked + [(END, 2.0, 1)]), CUT, END, least_trips=5).collect()
    found = sorted((r.pickup_datetime.hour, float(r.trip_miles), r.estimated_seconds) for r in rows)
    # Two miles take 600 s at the median, half as long again at 17:00. Other distances go by the median pace of 300 s a mile.
    assert found == [(4, 0.0, 0.0), (4, 2.0, 600.0), (4, 40.0, 12000.0), (9, 2.0, 600.0), (17, 2.0, 900.0), (17, 2.0, 900.0)]


def test_nothing_to_learn_from(spark):
    rows = estimate_trip_time(_trips(spark, [(CUT, 2.0, 1), (CUT, 0.0, 1)]), CUT, END).collect()
    assert sorted(r.estimated_seconds for r in rows) == [0.0, 600.0]


def test_halves_the_error_of_one_median(spark):
    source = data_dir("sf0.01")
    rows = jobs.estimate_trip_time(spark, source).collect()
    trips = jobs._star(spark, source).clean_wide
    usual = median(r[0] for r in trips.where(F.col("dropoff_datetime") < jobs.FORECAST_CUT).select("trip_time_seconds").collect())
    coming = trips.where((F.col("pickup_datetime") >= jobs.FORECAST_CUT) & (F.col("pickup_datetime") < jobs.FORECAST_END))
    assert len(rows) == coming.count()
    assert median(abs(r.estimated_seconds - r.trip_time_seconds) for r in rows) <= 0.5 * median(abs(usual - r.trip_time_seconds) for r in rows)
    assert all(r.estimated_seconds >= 0 for r in rows)
