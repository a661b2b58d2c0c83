"""Ingest, run log, staging visibility, builds and views in a scratch warehouse."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from conftest import BASE_TRIP, data_dir, plan_of, trip, write_trips
from hailyard.operators.ingest import land_trips, read_quarantine, read_staging, ingest_trips, resume_ingest
from hailyard.operators.reports import trips_between
from hailyard.plans import build
from hailyard.plans.views import register_views
from hailyard.sources.runlog import RunLog, seed_run_log
from hailyard.sources.trips import MissingColumnsError
from hailyard.sources.warehouse import Warehouse

PICKUP = BASE_TRIP["pickup_datetime"]


def test_ingest_round_trip_and_run_log(spark, scratch):
    rows = [trip(), trip(), trip(pickup_datetime=None), trip(trip_miles=float("nan"))]
    source = write_trips(spark, rows, scratch)
    wh = Warehouse(os.path.join(scratch, "wh"))
    first = ingest_trips(spark, source, wh, dataset="month.parquet")
    assert (first.run_id, first.counts.rows_read, first.counts.rows_loaded, first.counts.rejected_rows) == (1, 4, 2, 2)
    assert read_staging(spark, wh).count() == 2
    assert sorted(r.reject_reason for r in read_quarantine(spark, wh).collect()) == ["bad_miles", "missing_pickup"]
    second = ingest_trips(spark, source, wh, dataset="month.parquet")
    assert second.run_id == 2 and read_staging(spark, wh).count() == 4
    ingest_trips(spark, source, wh, dataset="month.parquet", overwrite=True)
    assert read_staging(spark, wh).count() == 2
    runs = {r.run_id: r for r in RunLog(spark, wh.run_log).current().collect()}
    assert [runs[i].status for i in (1, 2, 3)] == ["SUCCESS"] * 3
    assert runs[3].end_ts >= runs[3].start_ts


def test_missing_column_fails_the_run(spark, scratch):
    path = os.path.join(scratch, "bad.parquet")
    spark.createDataFrame([(1,)], "PULocationID int").write.parquet(path)
    wh = Warehouse(os.path.join(scratch, "wh"))
    with pytest.raises(MissingColumnsError):
        ingest_trips(spark, path, wh)
    [run] = RunLog(spark, wh.run_log).current().collect()
    assert run.status == "FAILED" and "hvfhs_license_num" in run.error_message


def test_resume_hides_partial_rows_and_reloads(spark, scratch):
    rows = [trip(pickup_datetime=PICKUP + timedelta(minutes=i), dropoff_datetime=PICKUP + timedelta(minutes=i + 9),
                 request_datetime=PICKUP + timedelta(minutes=i - 1)) for i in range(10)]
    source = write_trips(spark, rows, scratch)
    wh = Warehouse(os.path.join(scratch, "wh"))
    earlier = spark.createDataFrame(
        [(1, "old.parquet", None, None, None, None, None, "SUCCESS", None),
         (2, "month.parquet", None, None, None, None, None, "RUNNING", None)],
        "run_id bigint, dataset string, start_ts timestamp_ntz, end_ts timestamp_ntz, rows_read bigint, "
        "rows_loaded bigint, rejected_rows bigint, status string, error_message string",
    )
    seed_run_log(spark, wh.run_log, earlier)
    land_trips(spark.read.parquet(source).limit(4), wh, 2)
    result = resume_ingest(spark, source, wh, dataset="month.parquet")
    assert result.run_id == 3
    runs = {r.run_id: r for r in RunLog(spark, wh.run_log).current().collect()}
    assert runs[2].status == "FAILED" and runs[2].error_message
    assert runs[3].status == "SUCCESS" and runs[3].rows_loaded == 10
    assert read_staging(spark, wh).count() == 10


def test_monthly_build_views_follow_a_rebuild(spark):
    sf = data_dir("sf0.001")
    from hailyard.sources.warehouse import fresh_warehouse

    wh = fresh_warehouse(spark, "test-monthly")
    sizes = {r.table_name: r.row_count for r in build.monthly_build(
        spark, f"{sf}/trip_records.parquet", f"{sf}/zone_lookup.parquet", "trip_records.parquet", wh,
        earlier_runs=spark.read.parquet(f"{sf}/ingest_runs.parquet")).collect()}
    assert sizes["fact_trip"] == sizes["clean"] and sizes["dim_time"] == 24 and sizes["run_log"] == 15
    before = spark.table("v_daily_demand").agg(F.sum("total_trips")).first()[0]
    assert before == sizes["fact_trip"]
    ingest_trips(spark, f"{sf}/trip_records_late.parquet", wh)
    build.clean_trips(spark, wh)
    build.build_star(spark, wh)
    after = spark.table("v_daily_demand").agg(F.sum("total_trips")).first()[0]
    assert after > before
    again = {r.view_name: r.row_count for r in register_views(spark, wh).collect()}
    assert len(again) == 9
    fact = build.read_fact(spark, wh)
    assert fact.columns[:3] == ["trip_id", "date_id", "time_id"]
    ids = fact.select(F.min("trip_id"), F.max("trip_id"), F.count("trip_id")).first()
    assert (ids[0], ids[1]) == (1, ids[2])
    plan = plan_of(trips_between(fact, "2026-01-10 00:00:00", "2026-01-17 00:00:00"))
    assert "PartitionFilters" in plan and "date_id" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_star_build_fails_before_writing_on_null_licence(spark, scratch):
    rows = [trip(), trip(hvfhs_license_num=None)]
    source = write_trips(spark, rows, scratch)
    sf = data_dir("sf0.001")
    wh = Warehouse(os.path.join(scratch, "wh"))
    ingest_trips(spark, source, wh)
    build.load_zones(spark, f"{sf}/zone_lookup.parquet", wh)
    build.clean_trips(spark, wh)
    with pytest.raises(Exception, match="hvfhs_license_num"):
        build.build_star(spark, wh)
    assert not os.path.exists(os.path.join(scratch, "wh", "analytics", "fact_trip"))
