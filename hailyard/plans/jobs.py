"""Runnable jobs, one per published query, each taking (spark, source_dir).

`source_dir` is a folder holding the month's inputs under their table names:
`trip_records.parquet`, `trip_records_late.parquet`, `zone_lookup.parquet`
and `ingest_runs.parquet` (earlier run-log entries). Jobs that write tables
use a new warehouse under the cluster's shared folder (`spark.checkpoint.dir`)
and return what they wrote, read back; the others are lazy plans over the
source files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.operators import deliveries, fleet, quality, reports, zone_trips
from hailyard.operators import clean as clean_ops
from hailyard.operators import ingest as ingest_ops
from hailyard.operators.forecast import forecast_zone_demand as zone_forecast
from hailyard.operators.keyed_trips import merge_delivery, read_keyed_staging
from hailyard.operators.travel_time import estimate_trip_time as trip_time_estimate
from hailyard.plans import build as build_ops
from hailyard.plans import refresh, summary
from hailyard.plans.derived import SourceStar
from hailyard.plans.publish import publish_warehouse as publish
from hailyard.plans.views import register_views as register_report_views
from hailyard.sources.runlog import RunLog, conform_run_log, open_too_long
from hailyard.sources.runlog import latest_run as newest_run
from hailyard.sources.trips import read_trips, read_trips_as_is
from hailyard.sources.warehouse import Warehouse, fresh_warehouse
from hailyard.streaming import trips as streams

# The pickup-time range of the range-scan jobs: one week, half-open.
RANGE_START = "2026-01-10 00:00:00"
RANGE_END = "2026-01-17 00:00:00"
# The forecast learns from the first of these times to the second and covers the hours up to the third.
FORECAST_START, FORECAST_CUT, FORECAST_END = datetime(2026, 1, 1), datetime(2026, 1, 25), datetime(2026, 2, 1)
# The zone and hour of day of the lookup job.
LOOKUP_ZONE, LOOKUP_HOUR = 132, 17
# The time at which open runs are judged, and how long a run may take.
STALE_AS_OF, STALE_AFTER_MINUTES = "2026-02-03 06:00:00", 24 * 60


@dataclass(frozen=True)
class Sources:
    """Paths of the month's inputs in one folder."""

    folder: str

    def _p(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def trips(self) -> str:
        return self._p("trip_records")

    @property
    def late_trips(self) -> str:
        return self._p("trip_records_late")

    @property
    def keyed_trips(self) -> str:
        return self._p("keyed_trips")

    @property
    def keyed_changes(self) -> str:
        return self._p("keyed_trip_changes")

    @property
    def zones(self) -> str:
        return self._p("zone_lookup")

    @property
    def runs(self) -> str:
        return self._p("ingest_runs")

    @property
    def trip_files(self) -> str:
        """Glob of both trip deliveries, for streaming."""
        return f"{self.folder.rstrip('/')}/trip_records*.parquet"

    @property
    def dataset(self) -> str:
        return os.path.basename(self.trips)


def _star(spark: SparkSession, source_dir: str) -> SourceStar:
    s = Sources(source_dir)
    return SourceStar(spark, s.trips, s.zones)


def _earlier_runs(spark: SparkSession, s: Sources) -> DataFrame:
    return spark.read.parquet(s.runs)


def _ingested(spark: SparkSession, source_dir: str, label: str) -> tuple[Sources, Warehouse]:
    s = Sources(source_dir)
    wh = fresh_warehouse(spark, label)
    ingest_ops.ingest_trips(spark, s.trips, wh, dataset=s.dataset, earlier_runs=_earlier_runs(spark, s))
    return s, wh


# ------------------------------------------------------------ ingest and run log


def ingest_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the trip file into a new staging table; return the staged rows."""
    _, wh = _ingested(spark, source_dir, "ingest")
    return ingest_ops.read_staging(spark, wh)


def ingest_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the trip file; return its quarantined rows with their reject reason."""
    _, wh = _ingested(spark, source_dir, "rejects")
    return ingest_ops.read_quarantine(spark, wh)


def ingest_late_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the trip file and then the late delivery; return staging afterwards."""
    s, wh = _ingested(spark, source_dir, "late")
    ingest_ops.ingest_trips(spark, s.late_trips, wh, dataset=os.path.basename(s.late_trips))
    return ingest_ops.read_staging(spark, wh)


def merge_late_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the keyed trips, merge their later changes; return staging, one row per trip."""
    s = Sources(source_dir)
    wh = fresh_warehouse(spark, "keyed")
    merge_delivery(spark, s.keyed_trips, wh, earlier_runs=_earlier_runs(spark, s))
    merge_delivery(spark, s.keyed_changes, wh)
    return read_keyed_staging(spark, wh)


def parallel_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest three trip files at the same time; return their runs."""
    s = Sources(source_dir)
    wh = fresh_warehouse(spark, "parallel")
    files = {"trip_records": s.trips, "trip_records_late": s.late_trips, "keyed_trips": s.keyed_trips}
    ingest_ops.ingest_together(spark, files, wh, earlier_runs=_earlier_runs(spark, s))
    runs = RunLog(spark, wh.run_log).current().where(F.col("dataset").isin([*files]))
    return runs.select("dataset", "run_id", "status", "rows_read", "rows_loaded", "rejected_rows")


def refresh_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a star from keyed trips, merge their later changes and refresh the dates they touch; return the fact."""
    s = Sources(source_dir)
    wh = fresh_warehouse(spark, "refresh")
    build_ops.load_zones(spark, s.zones, wh)
    for source in (s.keyed_trips, s.keyed_changes):
        merge_delivery(spark, source, wh)
        refresh.refresh_star(spark, wh)
    return refresh.read_fact(spark, wh)


def latest_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest run of the earlier run log, with its status and counts."""
    return newest_run(conform_run_log(_earlier_runs(spark, Sources(source_dir))))


def stale_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of the earlier run log still open a day before the fixed time of the report."""
    return open_too_long(_earlier_runs(spark, Sources(source_dir)), STALE_AS_OF, STALE_AFTER_MINUTES)


def profile_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types, row count, NULL and NaN counts of the raw trip file."""
    return quality.profile_source(read_trips_as_is(spark, Sources(source_dir).trips))


def repeated_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip rows that occur more than once, with their occurrences."""
    return quality.repeated_trip_rows(read_trips_as_is(spark, Sources(source_dir).trips))


def clean_rejection_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaning rule, the staged rows it drops."""
    staged = ingest_ops.ingest_filter(read_trips(spark, Sources(source_dir).trips))
    return clean_ops.rejection_counts(staged)


# ------------------------------------------------------------ builds


def load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the zone lookup into a new zone dimension; return it."""
    wh = fresh_warehouse(spark, "zones")
    return build_ops.load_zones(spark, Sources(source_dir).zones, wh)


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, then build the clean trip table; return it."""
    _, wh = _ingested(spark, source_dir, "clean")
    return build_ops.clean_trips(spark, wh)


def _built(spark: SparkSession, source_dir: str, label: str) -> tuple[Sources, Warehouse]:
    s, wh = _ingested(spark, source_dir, label)
    build_ops.load_zones(spark, s.zones, wh)
    build_ops.clean_trips(spark, wh)
    return s, wh


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, load zones, clean, then build, check and write the star; return table sizes."""
    _, wh = _built(spark, source_dir, "star")
    return build_ops.build_star(spark, wh)


def register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star, publish the nine report views; return their row counts."""
    _, wh = _built(spark, source_dir, "views")
    build_ops.build_star(spark, wh)
    return register_report_views(spark, wh)


def monthly_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole monthly pipeline on empty staging; return every stage table's size."""
    s = Sources(source_dir)
    wh = fresh_warehouse(spark, "monthly")
    return build_ops.monthly_build(spark, s.trips, s.zones, s.dataset, wh, earlier_runs=_earlier_runs(spark, s))


def publish_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the monthly pipeline, then publish its tables and views in databases named after the new warehouse."""
    s = Sources(source_dir)
    wh = fresh_warehouse(spark, "published")
    build_ops.monthly_build(spark, s.trips, s.zones, s.dataset, wh, earlier_runs=_earlier_runs(spark, s))
    return publish(spark, wh, prefix=os.path.basename(wh.root).replace("-", "_") + "_")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension of the clean trips."""
    return _star(spark, source_dir).dim_date.orderBy("date_id")


def dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """The provider dimension of the clean trips; fails on a NULL licence."""
    star = _star(spark, source_dir)
    star.require_licences()
    return star.dim_provider.orderBy("provider_id")


def fact_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip fact; reading it fails on a NULL licence or a zone id missing from the zone table."""
    return _star(spark, source_dir).fact


def trips_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows picked up in the fixed one-week range."""
    return reports.trips_between(fact_trip(spark, source_dir), RANGE_START, RANGE_END)


def trips_at_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact by hour and zone; return the trips of one zone that begin in one hour of the day."""
    wh = fresh_warehouse(spark, "zone-trips")
    zone_trips.write_zone_trips(fact_trip(spark, source_dir), wh.zone_trips)
    return zone_trips.trips_at_zone(spark, wh.zone_trips, LOOKUP_ZONE, LOOKUP_HOUR)


def report_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the month's fact, add the late delivery's; return the summary over both."""
    s = Sources(source_dir)
    path = fresh_warehouse(spark, "summary").root
    for trips in (s.trips, s.late_trips):
        summary.add_delivery(SourceStar(spark, trips, s.zones).measures, path, os.path.basename(trips))
    date = F.make_date(F.floor(F.col("date_id") / 10000), F.floor(F.col("date_id") / 100) % 100, F.col("date_id") % 100)
    names = [name for name, *_ in summary.SUMS]
    return summary.read_summary(spark, path).select(
        date.alias("full_date"), F.col("time_id").alias("hour"), "pu_location_id", "do_location_id", "total_trips", *names
    )


# ------------------------------------------------------------ reports


def daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.daily_demand(star.measures, star.dim_date)


def top5_busiest_days(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.top5_busiest_days(star.measures, star.dim_date)


def daily_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.daily_trip_counts(star.measures, star.dim_date)


def peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.peak_hours(star.measures, star.dim_time, star.dim_date)


def service_responsiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.service_responsiveness(star.measures, star.dim_time)


def trip_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.trip_efficiency(star.measures, star.dim_time)


def revenue_components(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.revenue_components(star.measures, star.dim_date)


def top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.top_pickup_zones(star.measures, star.dim_zone)


def top_dropoff_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.top_dropoff_zones(star.measures, star.dim_zone)


def location_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.location_hotspots(star.measures, star.dim_zone)


def top_pickup_zone_names(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.top_pickup_zone_names(star.measures, star.dim_zone)


def airport_trips_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.airport_trips_by_day(star.measures, star.dim_date)


def approx_median_wait_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.approx_median_wait_by_hour(star.measures, star.dim_time)


def daily_demand_between(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.daily_demand_between(star.measures, star.dim_date, RANGE_START, RANGE_END)


def hourly_wait_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_wait_percentiles(_star(spark, source_dir).measures)


def zone_pair_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.zone_pair_share(_star(spark, source_dir).measures)


def provider_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.provider_daily_demand(_star(spark, source_dir).sound_trips)


def base_dispatch_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.base_dispatch_share(_star(spark, source_dir).clean_wide)


def forecast_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups per zone and hour of the month's last week, as forecast from the weeks before and as they were."""
    return zone_forecast(_star(spark, source_dir).clean_wide, FORECAST_START, FORECAST_CUT, FORECAST_END)


def estimate_trip_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travel times of the month's last week, as estimated from the weeks before and as they were."""
    return trip_time_estimate(_star(spark, source_dir).clean_wide, FORECAST_CUT, FORECAST_END)


def trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.trips_in_progress(_star(spark, source_dir).clean_wide)


def vehicle_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.vehicle_balance(_star(spark, source_dir).clean_wide)


def accessible_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.accessible_service(_star(spark, source_dir).clean_wide)


def match_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each row of the late delivery is to the month's trips: resent, corrected or new."""
    s = Sources(source_dir)
    return deliveries.match_late_rows(read_trips_as_is(spark, s.trips), read_trips_as_is(spark, s.late_trips))


def late_delivery_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(source_dir)
    first = ingest_ops.ingest_filter(read_trips(spark, s.trips))
    late = ingest_ops.ingest_filter(read_trips(spark, s.late_trips))
    return deliveries.late_delivery_impact(first, late)


# ------------------------------------------------------------ integrity checks


def _checked_tables(star: SourceStar) -> dict[str, DataFrame]:
    return dict(star.unchecked_dimensions(), fact_trip=star.fact_unchecked)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(_checked_tables(_star(spark, source_dir)))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    tables = dict(_checked_tables(star), clean=star.clean)
    tables["run_log"] = conform_run_log(_earlier_runs(spark, Sources(source_dir)))
    return quality.check_unique(tables)


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return quality.check_references(star.fact_unchecked, star.unchecked_dimensions())


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_domain(_checked_tables(_star(spark, source_dir)))


# ------------------------------------------------------------ streams


def stream_ingest_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both trip deliveries into staging; return the staged rows."""
    wh = fresh_warehouse(spark, "stream-ingest")
    paths = streams.stream_ingest(spark, Sources(source_dir).trip_files, wh)
    return streams.streamed_staging(spark, paths)


def stream_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both deliveries through the rules; return clean trips per pickup date."""
    wh = fresh_warehouse(spark, "stream-demand")
    return streams.read_stream_result(spark, streams.stream_daily_demand(spark, Sources(source_dir).trip_files, wh))


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both deliveries through the rules; return revenue totals per pickup date."""
    wh = fresh_warehouse(spark, "stream-revenue")
    return streams.read_stream_result(spark, streams.stream_daily_revenue(spark, Sources(source_dir).trip_files, wh))
