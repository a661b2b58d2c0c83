"""Sources and sinks: trip and zone readers, warehouse tables, the run log."""

from hailyard.sources.runlog import RunCounts, RunLog, current_runs, latest_run, seed_run_log
from hailyard.sources.trips import MissingColumnsError, read_trips, read_trips_as_is, trip_stream
from hailyard.sources.warehouse import (
    Warehouse,
    append_table,
    fresh_warehouse,
    replace_table,
    shared_folder,
    table_exists,
    write_clustered,
)
from hailyard.sources.zones import read_zone_lookup

__all__ = [
    "MissingColumnsError",
    "RunCounts",
    "RunLog",
    "Warehouse",
    "append_table",
    "current_runs",
    "fresh_warehouse",
    "latest_run",
    "read_trips",
    "read_trips_as_is",
    "read_zone_lookup",
    "replace_table",
    "seed_run_log",
    "shared_folder",
    "table_exists",
    "trip_stream",
    "write_clustered",
]
