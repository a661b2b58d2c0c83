"""Faults planted in small inputs: the checks list them, and the fact and reports fail on them."""

from __future__ import annotations

import gzip
import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from conftest import trip, write_trips
from hailyard.functions.numeric import round_double
from hailyard.operators.star import ZoneLoadError
from hailyard.plans import jobs
from hailyard.plans.build import load_zones
from hailyard.sources.runlog import open_too_long
from hailyard.sources.warehouse import fresh_warehouse

ZONES = [(10, "Queens", "Baisley Park"), (132, "Queens", "JFK Airport")]


def folder_with(spark, scratch, trips, zones=ZONES):
    write_trips(spark, trips, scratch)
    spark.createDataFrame(zones, "LocationID long, Borough string, Zone string").write.parquet(f"{scratch}/zone_lookup.parquet")
    runs = "run_id long, dataset string, start_ts timestamp_ntz, end_ts timestamp_ntz, rows_read long, rows_loaded long, rejected_rows long, status string, error_message string"
    spark.createDataFrame([(3, "a", None, None, None, None, None, "SUCCESS", None)] * 2, runs).write.parquet(f"{scratch}/ingest_runs.parquet")
    return scratch


def test_checks_list_planted_faults(spark, scratch):
    trips = [trip(), trip(hvfhs_license_num=None), trip(DOLocationID=77), trip(base_passenger_fare=2e12), trip(tips=float("inf"))]
    folder = folder_with(spark, scratch, trips, [*ZONES, (10, "Queens", "x" * 101)])
    assert {tuple(r) for r in jobs.check_domain(spark, folder).collect()} == {
        ("dim_zone", "zone_name", 1), ("fact_trip", "base_passenger_fare", 1), ("fact_trip", "tips", 1), ("fact_trip", "total_fare", 2),
    }
    assert {tuple(r) for r in jobs.check_references(spark, folder).collect()} == {("do_location_id", "77", 1), ("provider_id", None, 1)}
    assert ("dim_provider", "hvfhs_license_num", 1) in {tuple(r) for r in jobs.check_not_null(spark, folder).collect()}


def test_repeated_keys_are_listed(spark, scratch):
    folder = folder_with(spark, scratch, [trip(), trip()], [*ZONES, (10, "Queens", "again")])
    assert {tuple(r) for r in jobs.check_unique(spark, folder).collect()} == {("dim_zone", "location_id", "10", 2), ("run_log", "run_id", "3", 2)}


@pytest.mark.parametrize("fault", [{"hvfhs_license_num": None}, {"DOLocationID": 77}, {"PULocationID": 77}])
def test_reports_fail_where_the_fact_fails(spark, scratch, fault):
    folder = folder_with(spark, scratch, [trip(), trip(**fault)])
    for job in (jobs.fact_trip, jobs.daily_demand, jobs.top_pickup_zones, jobs.provider_daily_demand):
        with pytest.raises(Exception, match="licen|zone"):
            job(spark, folder).collect()


def test_amounts_beyond_their_type_fail_the_report(spark, scratch):
    folder = folder_with(spark, scratch, [trip(), trip(base_passenger_fare=2e12)])
    with pytest.raises(Exception, match="OUT_OF_RANGE|cannot be represented|overflow"):
        jobs.revenue_components(spark, folder).collect()


def test_rounding_keeps_fifteen_digits(spark):
    pick = random.Random(4)
    values = [pick.randint(-10**7, 10**7) / 1000 for _ in range(60_000)] + [pick.randint(0, 10**6) / 100 + 0.005 for _ in range(30_000)]
    values += [pick.uniform(-1, 1) * 10 ** pick.randint(-6, 7) for _ in range(30_000)] + [0.0, 0.034999999999999996, 1.005, 2.675, -0.005]
    got = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_double(F.col("x"), 2).alias("r")).collect()
    wrong = [(x, r) for x, r in got if r != Decimal(f"{x:.14e}").quantize(Decimal("0.01"), ROUND_HALF_UP)]
    assert not wrong


def test_percentiles_shares_and_stale_runs(spark, scratch):
    from datetime import datetime, timedelta

    pickup = datetime(2026, 1, 5, 8, 30)
    waits = [0, 3, 600, 1200]  # seconds: 0.00, 0.05, 10.00 and 20.00 minutes
    trips = [trip(request_datetime=pickup - timedelta(seconds=s), pickup_datetime=pickup, dropoff_datetime=pickup, dispatching_base_num=b) for s, b in zip(waits, ["b1 ", "B1", "", None])]
    folder = folder_with(spark, scratch, trips)
    row = jobs.hourly_wait_percentiles(spark, folder).first()
    assert tuple(map(str, row)) == ("8", "4", "5.03", "17.00", "19.70")
    assert {tuple(r)[1:] for r in jobs.base_dispatch_share(spark, folder).collect()} == {("B1", 2, 4, 0.5), ("", 1, 4, 0.25), (None, 1, 4, 0.25)}
    assert [tuple(r) for r in jobs.zone_pair_share(spark, folder).collect()] == [(132, 10, 4, 4, 1.0)]
    assert [tuple(r)[1:4] for r in jobs.provider_daily_demand(spark, folder).collect()] == [("HV0003", "Uber", 4)]
    runs = [(1, "a", datetime(2026, 2, 2, 6), "RUNNING"), (2, "a", datetime(2026, 2, 2, 5, 59, 30), "RUNNING"), (3, "a", datetime(2026, 1, 1), "FAILED")]
    stale = open_too_long(spark.createDataFrame(runs, "run_id long, dataset string, start_ts timestamp_ntz, status string"), "2026-02-03 06:00:00", 1440)
    assert [(r.run_id, r.open_minutes) for r in stale.collect()] == [(2, 1440)]


def test_zones_from_csv_files(spark, scratch):
    folder = os.path.join(scratch, "lookup.csv")
    os.mkdir(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as file:
        file.write('LocationID,Borough,Zone\n1,EWR,"Newark ""Air"", port "\n2,,N/A\n')
    with gzip.open(os.path.join(folder, "b.csv.gz"), "wt", encoding="utf-8") as file:
        file.write('"Zone","extra","LocationID","Borough"\n"Père\nLachaise","x","3"," Queens"\n')
    rows = {tuple(r) for r in load_zones(spark, folder, fresh_warehouse(spark, "zones")).collect()}
    assert rows == {(1, None, 'Newark "Air", port ', "EWR"), (2, None, "Unknown", "Unknown"), (3, None, "Père\nLachaise", " Queens")}
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as file:
        file.write("LocationID,Borough,Zone\n1.5,x,y\n")
    with pytest.raises((ValueError, ZoneLoadError)):
        load_zones(spark, folder, fresh_warehouse(spark, "zones"))
