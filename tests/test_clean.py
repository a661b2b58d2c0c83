"""Ingest and cleaning rules on single trips whose expected values are worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from conftest import BASE_TRIP, plan_of, trip, trips
from hailyard.functions.numeric import compiled_in_parts
from hailyard.operators.clean import clean_trips, rejection_counts
from hailyard.operators.ingest import ingest_filter, ingest_rejects
from hailyard.operators.quality import repeated_trip_rows
from hailyard.sources.trips import conform_trips, nan_as_null

D = Decimal
PICKUP = BASE_TRIP["pickup_datetime"]


def staged(spark, rows):
    return ingest_filter(nan_as_null(conform_trips(trips(spark, rows))))


def cleaned(spark, rows):
    return clean_trips(staged(spark, rows)).collect()


def test_base_trip_values(spark):
    [row] = cleaned(spark, [trip()])
    assert row.wait_time_minutes == D("5.50")
    assert row.trip_duration_minutes == D("20.00")
    assert row.tolls == D("0.00")
    assert row.total_fare == D("32.08")
    assert row.trip_miles == D("5.000")
    assert row.pu_location_id == 132 and row.do_location_id == 10
    assert row.trip_id == 1
    assert row.shared_request_flag is False


def test_ingest_rejects_missing_times_and_bad_measures(spark):
    rows = [
        trip(pickup_datetime=None),
        trip(dropoff_datetime=None),
        trip(trip_miles=-1.0),
        trip(trip_miles=None),
        trip(trip_miles=float("nan")),
        trip(trip_time=-1),
        trip(trip_time=None),
        trip(),
    ]
    raw = nan_as_null(conform_trips(trips(spark, rows)))
    assert ingest_filter(raw).count() == 1
    reasons = sorted(r.reject_reason for r in ingest_rejects(raw).collect())
    assert reasons == sorted(
        ["missing_pickup", "missing_dropoff", "bad_miles", "bad_miles", "bad_miles", "bad_seconds", "bad_seconds"]
    )


def test_cleaning_drops_missing_zones_and_money(spark):
    rows = [
        trip(PULocationID=None),
        trip(DOLocationID=None),
        trip(base_passenger_fare=None),
        trip(driver_pay=None),
        trip(driver_pay=float("nan")),
        trip(),
    ]
    assert len(staged(spark, rows).collect()) == 6
    assert len(cleaned(spark, rows)) == 1


def test_dropoff_order_and_wait_cap(spark):
    rows = [
        trip(dropoff_datetime=PICKUP - timedelta(seconds=1)),
        trip(dropoff_datetime=PICKUP, trip_time=0),
        trip(request_datetime=PICKUP - timedelta(seconds=7200)),
        trip(request_datetime=PICKUP - timedelta(seconds=7200, microseconds=500000)),
        trip(request_datetime=None),
        trip(request_datetime=PICKUP + timedelta(seconds=90)),
    ]
    waits = sorted((r.wait_time_minutes for r in cleaned(spark, rows)), key=lambda w: (w is None, w))
    assert waits == [D("-1.50"), D("5.50"), D("120.00"), None]


def test_rounding_rules(spark):
    rows = [
        trip(trip_time=61),
        trip(bcf=0.034999999999999996),
        trip(base_passenger_fare=10.004, tolls=0.004, tips=0.004, bcf=0.0, sales_tax=0.0,
             congestion_surcharge=0.0, airport_fee=0.0, cbd_congestion_fee=0.0),
        trip(tips=float("nan")),
        trip(base_passenger_fare=-5.0),
    ]
    out = cleaned(spark, rows)
    by_time = {r.trip_time_seconds: r for r in out}
    assert by_time[61].trip_duration_minutes == D("1.02")
    bcf = [r for r in out if r.bcf == D("0.04")]
    assert len(bcf) == 1 and bcf[0].total_fare == D("31.57")
    small = [r for r in out if r.base_passenger_fare == D("10.00")][0]
    assert (small.tolls, small.tips, small.total_fare) == (D("0.00"), D("0.00"), D("10.01"))
    nan_tips = [r for r in out if r.tips == D("0.00") and r.base_passenger_fare == D("20.00")][0]
    assert nan_tips.total_fare == D("29.08")
    negative = [r for r in out if r.base_passenger_fare == D("-5.00")][0]
    assert negative.total_fare == D("7.08")


def test_flags_are_true_only_for_exact_y(spark):
    rows = [trip(shared_request_flag=v) for v in ("Y", "N", "y", None, " ")]
    got = sorted((r.shared_request_flag for r in cleaned(spark, rows)), key=lambda v: (v is None, v))
    assert got == [False, False, False, True, None]


def test_repeated_rows_are_kept_with_distinct_ids(spark):
    out = cleaned(spark, [trip(), trip(), trip()])
    assert sorted(r.trip_id for r in out) == [1, 2, 3]


def test_trip_ids_cover_one_to_n_for_any_partitioning(spark):
    rows = [
        trip(
            request_datetime=PICKUP + timedelta(minutes=i - 5),
            pickup_datetime=PICKUP + timedelta(minutes=i),
            dropoff_datetime=PICKUP + timedelta(minutes=i + 20),
        )
        for i in range(200)
    ]
    for parts in (1, 3, 7):
        df = ingest_filter(nan_as_null(conform_trips(trips(spark, rows, partitions=parts))))
        ids = [r.trip_id for r in clean_trips(df).select("trip_id").collect()]
        assert sorted(ids) == list(range(1, 201))


def test_rejection_counts_list_every_rule(spark):
    rows = [
        trip(PULocationID=None, DOLocationID=None),
        trip(dropoff_datetime=PICKUP - timedelta(seconds=1)),
        trip(request_datetime=PICKUP - timedelta(hours=3)),
        trip(),
    ]
    got = {r.rule: r.failing_rows for r in rejection_counts(staged(spark, rows)).collect()}
    assert got == {
        "missing_pu_zone": 1,
        "missing_do_zone": 1,
        "missing_base_fare": 0,
        "missing_driver_pay": 0,
        "dropoff_before_pickup": 1,
        "wait_over_two_hours": 1,
    }


def test_clean_trips_plan_has_no_python(spark):
    plan = plan_of(clean_trips(staged(spark, [trip()])))
    assert "EvalPython" not in plan and "InPandas" not in plan
    assert "BroadcastHashJoin" in plan


def test_request_with_fraction_of_a_second(spark):
    rows = [trip(request_datetime=datetime(2026, 1, 5, 8, 5, 29, 700000))]
    [row] = cleaned(spark, rows)
    assert row.wait_time_minutes == D("0.01")


def test_long_stages_are_compiled_in_parts(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with pytest.raises(KeyError), compiled_in_parts(spark):
        inside = spark.conf.get(name)
        raise KeyError
    assert inside == "8000" and spark.conf.get(name) == before != inside


def test_repeated_rows_are_found_by_their_hash(spark):
    rows = [trip(tips=float("nan"), tolls=0.0), trip(tips=float("nan"), tolls=-0.0), trip(tips=None), trip(tips=None), trip(tips=1.0)]
    found = repeated_trip_rows(trips(spark, rows))
    assert sorted((str(r.tips), r.occurrences) for r in found.collect()) == [("None", 2), ("nan", 2)]
    assert "LeftSemi" in plan_of(found)  # whole rows are compared only where a hash occurs again
