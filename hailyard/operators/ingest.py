"""Raw trip ingest into the append-only staging layer.

A row is usable when both trip times are present and miles and seconds are
known and not negative. Every input row lands exactly once, in one scan and
one write, in a landing table partitioned by run and outcome:

    trip_landing/run_id=N/outcome=loaded/...          staged rows
    trip_landing/run_id=N/outcome=missing_pickup/...  quarantined rows, by rule

Staging is the `loaded` partitions of committed runs, and the quarantine is
the rest, so staging plus quarantine gives back the input exactly. Counts of
rows read and loaded are observed on that same write, and the run is logged
RUNNING before and SUCCESS (or FAILED with the message) after. Nothing is
deduplicated: trips have no natural key, so copies cannot be told from twins.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hailyard.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from hailyard.sources.runlog import RunCounts, RunLog, seed_run_log
from hailyard.sources.trips import read_trips
from hailyard.sources.warehouse import Warehouse, append_table, replace_table, table_exists

LOADED = "loaded"

# Ingest rules, in the order they are tested; a rejected row carries the first it fails.
INGEST_RULES = ["missing_pickup", "missing_dropoff", "bad_miles", "bad_seconds"]


def reject_reason() -> Column:
    """The first ingest rule a trip row fails, or NULL when it passes.

    NaN must already be NULL, so a NULL or NaN miles value is `bad_miles`.
    """
    return (
        F.when(F.col("pickup_datetime").isNull(), F.lit("missing_pickup"))
        .when(F.col("dropoff_datetime").isNull(), F.lit("missing_dropoff"))
        .when(F.col("trip_miles").isNull() | (F.col("trip_miles") < 0), F.lit("bad_miles"))
        .when(F.col("trip_time").isNull() | (F.col("trip_time") < 0), F.lit("bad_seconds"))
    )


def passes_ingest() -> Column:
    """True for a row that survives ingest; never NULL."""
    return reject_reason().isNull()


def ingest_filter(trips: DataFrame) -> DataFrame:
    """Rows that survive ingest, columns unchanged."""
    return trips.where(passes_ingest())


def ingest_rejects(trips: DataFrame) -> DataFrame:
    """Rows that fail ingest, each with `reject_reason`, repeats kept."""
    return trips.select(*RAW_TRIP_COLUMNS, reject_reason().alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )


def landing_path(wh: Warehouse) -> str:
    return wh.landing


def _landing(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    path = landing_path(wh)
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path)


def _committed(spark: SparkSession, wh: Warehouse) -> list[int]:
    return RunLog(spark, wh.run_log).committed_runs()


def read_staging(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Staged trips: loaded rows of committed runs, pruned to their partitions."""
    landing = _landing(spark, wh)
    if landing is None:
        return spark.createDataFrame([], RAW_TRIP_SCHEMA)
    runs = _committed(spark, wh)
    return landing.where((F.col("outcome") == LOADED) & F.col("run_id").isin(runs)).select(*RAW_TRIP_COLUMNS)


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Quarantined rows of committed runs, with their reject_reason."""
    landing = _landing(spark, wh)
    if landing is None:
        return spark.createDataFrame([], RAW_TRIP_SCHEMA).withColumn("reject_reason", F.lit(None).cast("string"))
    runs = _committed(spark, wh)
    return landing.where((F.col("outcome") != LOADED) & F.col("run_id").isin(runs)).select(
        *RAW_TRIP_COLUMNS, F.col("outcome").alias("reject_reason")
    )


@dataclass(frozen=True)
class IngestResult:
    run_id: int
    counts: RunCounts


def land_trips(trips: DataFrame, wh: Warehouse, run_id: int, overwrite: bool = False) -> RunCounts:
    """Write every row of `trips` to the landing table under `run_id`; return the counts.

    The counts are observed on the write itself, so the source is scanned once.
    """
    obs = Observation(f"ingest_run_{run_id}")
    outcome = F.coalesce(reject_reason(), F.lit(LOADED))
    tagged = trips.select(*RAW_TRIP_COLUMNS, outcome.alias("outcome")).observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("outcome") == LOADED).alias("rows_loaded"),
    )
    if overwrite:
        replace_table(tagged.withColumn("run_id", F.lit(run_id).cast("bigint")), landing_path(wh), partition_by=["run_id", "outcome"])
    else:
        # Each run writes into its own folder, so runs can load at the same time.
        append_table(tagged, f"{landing_path(wh)}/run_id={run_id}", partition_by=["outcome"])
    metrics = obs.get
    return RunCounts(int(metrics.get("rows_read", 0) or 0), int(metrics.get("rows_loaded", 0) or 0))


def ingest_trips(
    spark: SparkSession,
    source: str,
    wh: Warehouse,
    dataset: str | None = None,
    earlier_runs: DataFrame | None = None,
    overwrite: bool = False,
) -> IngestResult:
    """Load a raw trip file into staging and log the run.

    `dataset` names the run (the file name by default). `earlier_runs` seeds a
    new run log. By default the rows are appended, so loading a file twice
    doubles it; `overwrite=True` replaces staging.
    """
    seed_run_log(spark, wh.run_log, earlier_runs)
    run_id = RunLog(spark, wh.run_log).start(dataset or os.path.basename(source.rstrip("/")))
    return _load(spark, source, wh, run_id, overwrite)


def _load(spark: SparkSession, source: str, wh: Warehouse, run_id: int, overwrite: bool = False, may_lack: Sequence[str] = ()) -> IngestResult:
    """Land a started run's file and log how it ended."""
    log = RunLog(spark, wh.run_log)
    try:
        counts = land_trips(read_trips(spark, source, may_lack), wh, run_id, overwrite=overwrite)
    except Exception as exc:
        log.fail(run_id, f"{type(exc).__name__}: {exc}")
        raise
    log.succeed(run_id, counts)
    return IngestResult(run_id, counts)


def ingest_together(
    spark: SparkSession, sources: dict[str, str], wh: Warehouse, earlier_runs: DataFrame | None = None, may_lack: Sequence[str] = ()
) -> dict[str, IngestResult | Exception]:
    """Load several trip files, given as dataset name and path, at the same time.

    All runs are logged RUNNING before the first one loads. Each ends by itself: a file
    that fails is logged FAILED, adds no rows and is returned as its exception. A file may
    lack the columns of `may_lack`, which are then NULL.
    """
    seed_run_log(spark, wh.run_log, earlier_runs)

    def start(dataset: str) -> int:
        return RunLog(spark, wh.run_log).start(dataset)

    def load(dataset: str, run_id: int) -> IngestResult | Exception:
        try:
            return _load(spark, sources[dataset], wh, run_id, may_lack=may_lack)
        except Exception as error:
            return error

    with ThreadPoolExecutor(max_workers=max(1, len(sources))) as pool:
        run_ids = [*pool.map(start, sources)]
        return dict(zip(sources, pool.map(load, sources, run_ids), strict=True))


def resume_ingest(
    spark: SparkSession,
    source: str,
    wh: Warehouse,
    dataset: str,
    earlier_runs: DataFrame | None = None,
) -> IngestResult:
    """Restart an ingest of `dataset` that stopped midway.

    The dataset's newest run still marked RUNNING is closed as FAILED; older ones
    stay as they are. Its partial rows were never committed, so staging never
    shows them; the dataset is then loaded again under a new run_id.
    """
    seed_run_log(spark, wh.run_log, earlier_runs)
    log = RunLog(spark, wh.run_log)
    for run_id in log.open_runs(dataset)[-1:]:
        log.fail(run_id, "ingest stopped before it finished; superseded by a restarted run")
    return ingest_trips(spark, source, wh, dataset=dataset)
