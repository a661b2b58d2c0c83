"""Dimensions, zone loading and reports on small hand-built trip sets."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from conftest import BASE_TRIP, plan_of, trip, trips
from hailyard.operators import reports
from hailyard.operators import star as star_ops
from hailyard.operators.clean import clean_rows, clean_trips
from hailyard.operators.ingest import ingest_filter
from hailyard.sources.trips import conform_trips, nan_as_null

D = Decimal
PICKUP = BASE_TRIP["pickup_datetime"]


def star(spark, rows, zones=None):
    staged = ingest_filter(nan_as_null(conform_trips(trips(spark, rows))))
    wide = clean_rows(staged)
    zone_rows = zones or [(i, f"Zone {i}", f"Borough {i % 6}") for i in range(1, 266)]
    raw_zones = spark.createDataFrame(zone_rows, "LocationID bigint, Zone string, Borough string")
    return {
        "fact": star_ops.fact_measures(wide),
        "dim_date": star_ops.dim_date(wide),
        "dim_time": star_ops.dim_time(spark),
        "dim_zone": star_ops.conform_zones(raw_zones),
        "dim_provider": star_ops.dim_provider(wide),
        "clean": clean_trips(staged),
    }


def at(day: int, hour: int = 8, **changes):
    pickup = datetime(2026, 1, day, hour, 5, 30)
    base = dict(
        request_datetime=pickup - timedelta(minutes=5),
        pickup_datetime=pickup,
        dropoff_datetime=pickup + timedelta(minutes=20),
    )
    base.update(changes)
    return trip(**base)


def test_dim_time_has_24_hours_with_periods(spark):
    rows = {r.hour: r for r in star_ops.dim_time(spark).collect()}
    assert len(rows) == 24
    assert [rows[h].period_of_day for h in (4, 5, 16, 20, 21)] == ["Night", "Morning", "Afternoon", "Evening", "Night"]
    assert [h for h in range(24) if rows[h].is_peak_hour] == [7, 8, 9, 16, 17, 18, 19]
    assert rows[8].time_label == "08:00"


def test_dim_date_of_a_new_year_friday(spark):
    rows = [trip(pickup_datetime=datetime(2027, 1, 1, 10), dropoff_datetime=datetime(2027, 1, 1, 10, 20),
                 request_datetime=datetime(2027, 1, 1, 9, 55))]
    [d] = star(spark, rows)["dim_date"].collect()
    assert (d.date_id, d.year, d.week_of_year, d.day_of_week) == (20270101, 2027, 53, 5)
    assert d.day_name == "Friday   " and d.month_name == "January  " and d.is_weekend is False


def test_dim_provider_numbers_licences_in_code_point_order(spark):
    rows = [trip(hvfhs_license_num=c) for c in ("HV0005", "HV0003", "HV0099", "HV0002", "HV0003")]
    got = [tuple(r) for r in star(spark, rows)["dim_provider"].orderBy("provider_id").collect()]
    assert got == [(1, "HV0002", "Juno"), (2, "HV0003", "Uber"), (3, "HV0005", "Lyft"), (4, "HV0099", "Unknown")]


def test_fact_keys_and_airport_flag(spark):
    parts = star(spark, [trip()])
    fact = star_ops.fact_trip(parts["clean"], parts["dim_provider"])
    [row] = fact.collect()
    assert (row.date_id, row.time_id, row.provider_id, row.is_airport_trip) == (20260105, 8, 1, True)
    assert "BroadcastHashJoin" in plan_of(fact)


def test_zone_tokens_become_unknown(spark):
    raw = spark.createDataFrame(
        [(1, "N/A", "Queens "), (2, None, "NA"), (3, "", "Unknown"), (4, " N/A", "null"), (5, "Zoné–1", "x")],
        "LocationID bigint, Zone string, Borough string",
    )
    got = [tuple(r) for r in star_ops.conform_zones(raw).orderBy("location_id").collect()]
    assert got == [
        (1, None, "Unknown", "Queens "),
        (2, None, "Unknown", "Unknown"),
        (3, None, "Unknown", "Unknown"),
        (4, None, " N/A", "Unknown"),
        (5, None, "Zoné–1", "x"),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [(1, "a", "b"), (1, "c", "d")],
        [(None, "a", "b")],
        [(40000, "a", "b")],
        [(1, "z" * 101, "b")],
        [(1, "a", "b" * 51)],
    ],
)
def test_zone_load_fails_on_bad_rows(spark, rows):
    raw = spark.createDataFrame(rows, "LocationID bigint, Zone string, Borough string")
    with pytest.raises(star_ops.ZoneLoadError):
        star_ops.validated_zones(raw)


def test_demand_ranks_share_and_leave_gaps(spark):
    rows = [at(5)] * 3 + [at(6)] * 3 + [at(7)]
    s = star(spark, rows)
    got = [(r.full_date, r.total_trips, r.demand_rank) for r in reports.daily_demand(s["fact"], s["dim_date"]).collect()]
    assert got == [(date(2026, 1, 5), 3, 1), (date(2026, 1, 6), 3, 1), (date(2026, 1, 7), 1, 3)]
    top = reports.top5_busiest_days(s["fact"], s["dim_date"]).collect()
    assert [r.full_date.day for r in top] == [5, 6, 7]


def test_median_of_two_waits_rounds_half_up(spark):
    rows = [
        trip(request_datetime=PICKUP - timedelta(seconds=4.8)),
        trip(request_datetime=PICKUP - timedelta(seconds=5.4)),
    ]
    s = star(spark, rows)
    [r] = reports.service_responsiveness(s["fact"], s["dim_time"]).collect()
    assert (r.min_wait_minutes, r.max_wait_minutes, r.median_wait_minutes) == (D("0.08"), D("0.09"), D("0.09"))


def test_mean_wait_is_exact_before_rounding(spark):
    rows = [trip(request_datetime=PICKUP - timedelta(seconds=0.6))] * 10000 + [trip(request_datetime=PICKUP)] * 10001
    s = star(spark, rows)
    [r] = reports.service_responsiveness(s["fact"], s["dim_time"]).collect()
    assert r.total_trips == 20001 and r.avg_wait_minutes == D("0.00") and r.median_wait_minutes == D("0.00")


def test_speed_is_the_mean_of_trip_speeds(spark):
    rows = [trip(trip_miles=1.0, trip_time=60), trip(trip_miles=1.0, trip_time=180),
            trip(trip_miles=10.0, trip_time=360), trip(trip_miles=10.0, trip_time=361),
            trip(trip_miles=0.0004, trip_time=100), trip(trip_time=0)]
    s = star(spark, rows)
    [r] = reports.trip_efficiency(s["fact"], s["dim_time"]).collect()
    assert r.total_trips == 4
    assert r.unrealistic_speed_count == 1
    expected = (D(60) + D(20) + D(100) + D(36000) / D(361)) / 4
    assert r.avg_speed_mph == expected.quantize(D("0.01"))


def test_tips_share_is_null_when_fares_sum_to_zero(spark):
    rows = [at(5, base_passenger_fare=10.0), at(5, base_passenger_fare=-10.0), at(6)]
    s = star(spark, rows)
    got = {r.full_date.day: r for r in reports.revenue_components(s["fact"], s["dim_date"]).collect()}
    assert got[5].tips_pct_of_fare is None and got[5].total_base_fare == D("0.00")
    assert got[6].tips_pct_of_fare == D("15.00")


def test_zones_sharing_a_name_stay_apart_by_id_and_merge_by_name(spark):
    zones = [(i, f"Zone {i}", f"Borough {i % 6}") for i in range(1, 266)]
    zones[4] = (5, "Zone 2", "Borough 2")
    rows = [trip(PULocationID=2, DOLocationID=7)] * 2 + [trip(PULocationID=5, DOLocationID=7)] * 2 + [trip()]
    s = star(spark, rows, zones)
    by_id = reports.top_pickup_zones(s["fact"], s["dim_zone"]).collect()
    assert [(r.location_id, r.total_trips, r.pickup_rank) for r in by_id] == [(2, 2, 1), (5, 2, 1), (132, 1, 3)]
    names = reports.top_pickup_zone_names(s["fact"], s["dim_zone"]).collect()
    assert (names[0].zone_name, names[0].trip_count) == ("Zone 2", 4)
    pairs = reports.location_hotspots(s["fact"], s["dim_zone"]).collect()
    assert (pairs[0].pickup_zone, pairs[0].dropoff_zone, pairs[0].trip_count) == ("Zone 2", "Zone 7", 4)


def test_no_trips_gives_empty_reports(spark):
    s = star(spark, [trip(pickup_datetime=None)])
    assert reports.daily_demand(s["fact"], s["dim_date"]).count() == 0
    assert reports.peak_hours(s["fact"], s["dim_time"], s["dim_date"]).count() == 0
    assert s["dim_time"].count() == 24


def test_peak_hours_split_weekday_and_weekend(spark):
    rows = [at(10, 8), at(10, 8), at(12, 8), at(12, 17)]
    s = star(spark, rows)
    got = {r.hour: (r.weekday_trips, r.weekend_trips, r.total_trips)
           for r in reports.peak_hours(s["fact"], s["dim_time"], s["dim_date"]).collect()}
    assert got == {8: (1, 2, 3), 17: (1, 0, 1)}


def test_trips_between_is_half_open(spark):
    rows = [trip(pickup_datetime=datetime(2026, 1, 10), dropoff_datetime=datetime(2026, 1, 10, 0, 20),
                 request_datetime=datetime(2026, 1, 9, 23, 58)),
            trip(pickup_datetime=datetime(2026, 1, 17), dropoff_datetime=datetime(2026, 1, 17, 0, 20),
                 request_datetime=datetime(2026, 1, 16, 23, 58))]
    s = star(spark, rows)
    got = reports.trips_between(s["fact"], "2026-01-10 00:00:00", "2026-01-17 00:00:00").collect()
    assert [r.pickup_datetime for r in got] == [datetime(2026, 1, 10)]


def test_reports_aggregate_before_joining(spark):
    s = star(spark, [trip()])
    plan = plan_of(reports.location_hotspots(s["fact"], s["dim_zone"]))
    assert "partial_count" in plan
    assert "EvalPython" not in plan and "InPandas" not in plan


def test_approximate_median_keeps_its_rank_error(spark):
    # Waits of 0 to 99.99 minutes in no order, with many ties in hour 1, and rows that don't count.
    fact = spark.range(30_000).selectExpr(
        "CAST(id % 3 AS SMALLINT) AS time_id",
        "CAST(IF(id % 3 = 1, id * 7919 % 10, id * 7919 % 10000 / 100) AS DECIMAL(10,2)) AS wait_time_minutes",
    )
    others = spark.sql("SELECT CAST(0 AS SMALLINT) AS time_id, EXPLODE(ARRAY(CAST(-5 AS DECIMAL(10,2)), NULL)) AS wait_time_minutes")
    found = {r.hour: r for r in reports.approx_median_wait_by_hour(fact.unionByName(others), star_ops.dim_time(spark), accuracy=100).collect()}
    assert sorted(found) == [0, 1, 2]
    for hour, row in found.items():
        waits = [r.wait_time_minutes for r in fact.where(f"time_id = {hour}").collect()]
        below, upto = (sum(keep(w) for w in waits) for keep in (lambda w: w < row[2], lambda w: w <= row[2]))
        assert row.total_trips == len(waits) == 10_000
        assert below <= 5_000 + 100 and upto >= 5_000 - 100
