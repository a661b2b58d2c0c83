"""Warehouse layout and table sinks.

A warehouse is a folder (local, HDFS or object store) with three layers,
mirroring the staging, modeled and analytics namespaces of the pipeline:

    staging/trip_landing     raw trips, append-only, partitioned by run_id and outcome
    staging/run_events       append-only run-log events
    modeled/trip_clean       clean trips, laid out by pickup time
    analytics/dim_*          dimensions
    analytics/fact_trip      trip fact, partitioned by date_id

A rebuild can write its modeled and analytics tables into a folder of its own,
`builds/<name>/`, while readers stay with the last one (see `hailyard.plans.releases`).
Tables are plain Parquet folders; Spark's overwrite mode replaces a table and
append mode adds files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by `spark.checkpoint.dir`.

    Written tables that cut lineage live under it. The setting is read from
    the session and never invented here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")
    return folder.rstrip("/")


def fresh_warehouse(spark: SparkSession, label: str) -> "Warehouse":
    """A new, empty warehouse folder under the shared folder."""
    return Warehouse(f"{shared_folder(spark)}/hailyard/{label}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class Warehouse:
    """Paths of the warehouse tables under one root folder."""

    root: str
    build: str = ""

    def _p(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def _built(self, layer: str, name: str) -> str:
        return self._p(f"builds/{self.build}/{layer}" if self.build else layer, name)

    @property
    def landing(self) -> str:
        return self._p("staging", "trip_landing")

    @property
    def keyed_staging(self) -> str:
        return self._p("staging", "keyed_trips")

    @property
    def run_log(self) -> str:
        return self._p("staging", "run_events")

    @property
    def published_run_log(self) -> str:
        return self._p("staging", "run_log")

    @property
    def clean(self) -> str:
        return self._built("modeled", "trip_clean")

    @property
    def dim_date(self) -> str:
        return self._built("analytics", "dim_date")

    @property
    def dim_time(self) -> str:
        return self._built("analytics", "dim_time")

    @property
    def dim_zone(self) -> str:
        return self._built("analytics", "dim_zone")

    @property
    def dim_provider(self) -> str:
        return self._built("analytics", "dim_provider")

    @property
    def fact(self) -> str:
        return self._built("analytics", "fact_trip")

    @property
    def zone_trips(self) -> str:
        return self._built("analytics", "zone_trips")

    @property
    def keyed_star(self) -> str:
        return self._p("analytics", "keyed_star")

    @property
    def releases(self) -> str:
        return self._p("builds", "releases")

    def stream_table(self, name: str) -> str:
        return self._p("streams", name)

    def stream_checkpoint(self, name: str) -> str:
        return self._p("_checkpoints", name)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at `path`."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table, matching columns by name."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table whole with the rows of `df`."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    order_by: list[str],
    partition_by: list[str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Replace a table, range-partitioned and sorted on `order_by`.

    Range partitioning on the full ordering (which should end in a unique
    column) splits even a single hot value of the leading column across
    tasks, and the local sort clusters each file for range scans and row-group
    skipping. With `partition_by`, each task writes only the few directory
    partitions its range covers.
    """
    cols = [F.col(c) for c in order_by]
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    sort_cols = [F.col(c) for c in (partition_by or [])] + cols
    replace_table(ranged.sortWithinPartitions(*sort_cols), path, partition_by)
