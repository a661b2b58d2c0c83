"""Each job against its DuckDB restatement, over the sf0.001 tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from conftest import data_dir
from hailyard.operators import duckdb_sql as duck
from hailyard.plans import jobs

CASES = {
    "ingest_trips": duck.INGEST_TRIPS_DUCKDB,
    "ingest_rejects": duck.INGEST_REJECTS_DUCKDB,
    "ingest_late_delivery": duck.INGEST_LATE_DELIVERY_DUCKDB,
    "latest_run": duck.LATEST_RUN_DUCKDB,
    "profile_source": duck.PROFILE_SOURCE_DUCKDB,
    "repeated_trip_rows": duck.REPEATED_TRIP_ROWS_DUCKDB,
    "clean_rejection_counts": duck.CLEAN_REJECTION_COUNTS_DUCKDB,
    "load_zones": duck.LOAD_ZONES_DUCKDB,
    "dim_date": duck.DIM_DATE_DUCKDB,
    "dim_provider": duck.DIM_PROVIDER_DUCKDB,
    "build_star": duck.BUILD_STAR_DUCKDB,
    "register_views": duck.REGISTER_VIEWS_DUCKDB,
    "monthly_build": duck.MONTHLY_BUILD_DUCKDB,
    "daily_demand": duck.DAILY_DEMAND_DUCKDB,
    "top5_busiest_days": duck.TOP5_BUSIEST_DAYS_DUCKDB,
    "daily_trip_counts": duck.DAILY_TRIP_COUNTS_DUCKDB,
    "peak_hours": duck.PEAK_HOURS_DUCKDB,
    "service_responsiveness": duck.SERVICE_RESPONSIVENESS_DUCKDB,
    "trip_efficiency": duck.TRIP_EFFICIENCY_DUCKDB,
    "revenue_components": duck.REVENUE_COMPONENTS_DUCKDB,
    "top_pickup_zones": duck.TOP_PICKUP_ZONES_DUCKDB,
    "top_dropoff_zones": duck.TOP_DROPOFF_ZONES_DUCKDB,
    "location_hotspots": duck.LOCATION_HOTSPOTS_DUCKDB,
    "top_pickup_zone_names": duck.TOP_PICKUP_ZONE_NAMES_DUCKDB,
    "airport_trips_by_day": duck.AIRPORT_TRIPS_BY_DAY_DUCKDB,
    "daily_demand_between": duck.DAILY_DEMAND_BETWEEN_DUCKDB,
    "late_delivery_impact": duck.LATE_DELIVERY_IMPACT_DUCKDB,
    "check_not_null": duck.CHECK_NOT_NULL_DUCKDB,
    "check_unique": duck.CHECK_UNIQUE_DUCKDB,
    "check_references": duck.CHECK_REFERENCES_DUCKDB,
    "check_domain": duck.CHECK_DOMAIN_DUCKDB,
    "stream_ingest_trips": duck.STREAM_INGEST_TRIPS_DUCKDB,
    "stream_daily_demand": duck.STREAM_DAILY_DEMAND_DUCKDB,
    "stream_daily_revenue": duck.STREAM_DAILY_REVENUE_DUCKDB,
}


@pytest.fixture(scope="module")
def duck_con():
    con = duckdb.connect()
    folder = data_dir("sf0.001")
    for table in ("trip_records", "trip_records_late", "zone_lookup", "ingest_runs"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def _norm(row) -> tuple:
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _key(row) -> tuple:
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, duck_con, name):
    got = [_norm(r) for r in getattr(jobs, name)(spark, data_dir("sf0.001")).collect()]
    want = [_norm(r) for r in duck_con.execute(CASES[name]).fetchall()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
