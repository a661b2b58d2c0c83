"""The zone demand forecast: hand-worked factors, no look ahead, and its error on a month's trips."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hailyard.operators.forecast import forecast_zone_demand
from hailyard.plans import jobs

START, CUT, END = datetime(2026, 1, 5), datetime(2026, 1, 12), datetime(2026, 1, 13)


def _trips(spark, pickups):
    return spark.createDataFrame(pickups, "pu_location_id int, pickup_datetime timestamp_ntz")


def test_factors_and_no_look_ahead(spark):
    # Zone 1 has two trips at 08:30 of each past day, zone 2 one at 09:00; zone 3 comes later only.
    past = [(zone, START + timedelta(days=day, hours=hour)) for day in range(7) for zone, hour in ((1, 8.5), (1, 8.5), (2, 9))]
    outside = [(1, START - timedelta(microseconds=1)), (4, END)]
    later = [(1, CUT), (1, CUT + timedelta(minutes=59)), (3, CUT + timedelta(hours=2))]
    found = {(r[0], r[1]): r[2:] for r in forecast_zone_demand(_trips(spark, past + outside + later), START, CUT, END).collect()}
    assert sorted(found) == [(zone, CUT + timedelta(hours=hour)) for zone in (1, 2) for hour in range(24)]
    # Two trips a day are 1/12 an hour; two of all three trips a day fall in hour 8, 16 times the mean.
    assert found[1, CUT + timedelta(hours=8)] == (pytest.approx(2 / 24 * 16), 0)
    assert found[2, CUT + timedelta(hours=9)] == (pytest.approx(1 / 24 * 8), 0)
    assert found[1, CUT] == (0.0, 2)
    without = {(r[0], r[1]): r[2] for r in forecast_zone_demand(_trips(spark, past), START, CUT, END).collect()}
    assert without == {key: value[0] for key, value in found.items()}
    assert forecast_zone_demand(_trips(spark, later), START, CUT, END).count() == 0


def test_beats_the_mean_on_a_month(spark):
    source = data_dir("sf0.01")
    rows = jobs.forecast_zone_demand(spark, source)
    trips = jobs._star(spark, source).clean_wide.where((F.col("pickup_datetime") >= jobs.FORECAST_START) & (F.col("pickup_datetime") < jobs.FORECAST_CUT))
    means = trips.groupBy("pu_location_id").agg((F.count("*") / (24 * 24)).alias("mean"))
    error = rows.join(means, "pu_location_id").agg(
        F.sum(F.pow(F.col("forecast_trips") - F.col("actual_trips"), 2)), F.sum(F.pow(F.col("mean") - F.col("actual_trips"), 2)), F.count("*")
    ).first()
    assert error[0] <= 0.95 * error[1] and error[2] == 168 * means.count()
