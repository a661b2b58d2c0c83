"""Staging for deliveries whose trips carry a key, so that corrections replace them.

Each delivery writes the merged table whole, as a new version named by its run:

    staging/keyed_trips/run_id=N/...

The version of the newest successful run is the current one. A merge that stops
midway leaves the earlier version current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailyard.operators.ingest import IngestResult, passes_ingest
from hailyard.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from hailyard.sources.runlog import RunCounts, RunLog, seed_run_log
from hailyard.sources.trips import conform_trips, nan_as_null
from hailyard.sources.warehouse import Warehouse, append_table, table_exists


def merged_trips(staged: DataFrame, delivery: DataFrame) -> DataFrame:
    """Staged trips after a delivery: its trips replace those of the same `trip_ref` whole, or are added.

    Both frames have one row per trip_ref, but a delivery with a `change_id` may
    hold several; the highest stands.
    """
    trip = F.struct(*RAW_TRIP_COLUMNS)
    if "change_id" in delivery.columns:
        changed = delivery.groupBy("trip_ref").agg(F.max_by(trip, "change_id").alias("changed"))
    else:
        changed = delivery.select("trip_ref", trip.alias("changed"))
    both = staged.select("trip_ref", trip.alias("staged")).join(changed, "trip_ref", "full")
    return both.select("trip_ref", F.coalesce("changed", "staged").alias("trip")).select("trip_ref", "trip.*")


def current_version(spark: SparkSession, wh: Warehouse) -> int | None:
    """The run whose merge is the current version; nothing before the first delivery."""
    if not table_exists(spark, wh.keyed_staging):
        return None
    committed = F.col("run_id").isin(RunLog(spark, wh.run_log).committed_runs())
    return spark.read.parquet(wh.keyed_staging).where(committed).agg(F.max("run_id")).first()[0]


def read_keyed_staging(spark: SparkSession, wh: Warehouse, version: int | None = None) -> DataFrame:
    """trip_ref and the 25 trip columns of a version, by default the current one; no rows before the first delivery."""
    version = version or current_version(spark, wh)
    if version is None:
        # A column of its own, not a constant: joins on trip_ref must stay joins by key.
        return spark.createDataFrame([], T.StructType([T.StructField("trip_ref", T.LongType()), *RAW_TRIP_SCHEMA.fields]))
    return spark.read.parquet(wh.keyed_staging).where(F.col("run_id") == version).select("trip_ref", *RAW_TRIP_COLUMNS)


def merge_delivery(
    spark: SparkSession, source: str, wh: Warehouse, dataset: str | None = None, earlier_runs: DataFrame | None = None
) -> IngestResult:
    """Merge a keyed trip file into staging and log the run.

    Rows without a trip_ref and rows that fail the ingest rules are rejected, so a
    rejected change leaves the trip as it was. `earlier_runs` seeds a new run log.
    """
    seed_run_log(spark, wh.run_log, earlier_runs)
    log = RunLog(spark, wh.run_log)
    run_id = log.start(dataset or os.path.basename(source.rstrip("/")))
    try:
        raw = spark.read.parquet(source)
        keys = [c for c in ("trip_ref", "change_id") if c == "trip_ref" or c in raw.columns]
        delivery = nan_as_null(conform_trips(raw, keys))
        usable = F.col("trip_ref").isNotNull() & passes_ingest()
        read, loaded = delivery.agg(F.count(F.lit(1)), F.count_if(usable)).first()
        merged = merged_trips(read_keyed_staging(spark, wh), delivery.where(usable))
        append_table(merged.withColumn("run_id", F.lit(run_id)), wh.keyed_staging, ["run_id"])
    except Exception as exc:
        log.fail(run_id, f"{type(exc).__name__}: {exc}")
        raise
    counts = RunCounts(read, loaded)
    log.succeed(run_id, counts)
    return IngestResult(run_id, counts)
