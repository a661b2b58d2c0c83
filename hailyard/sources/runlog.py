"""The ingest run log.

Parquet tables cannot update rows, so the log is an append-only table of
status events. Every change to a run (started, succeeded, failed) appends a
full row for that run with a rising `event_seq`; the current state of a run is
its row with the highest `event_seq`. Earlier log entries, for example an
exported `ingest_runs` table, seed the log with `event_seq` 0.

A run's staging rows become visible only once its SUCCESS event is written,
so the SUCCESS append is the commit point of an ingest.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailyard.schemas import RUN_LOG_COLUMNS, RUN_LOG_FIELDS, struct

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
_CLAIMING = threading.Lock()

_EVENT_FIELDS = RUN_LOG_FIELDS + [("event_seq", T.LongType())]
_EVENT_SCHEMA = struct(_EVENT_FIELDS)
_STORED_SCHEMA = struct(_EVENT_FIELDS + [("part", T.StringType())])


@dataclass(frozen=True)
class RunCounts:
    """Rows read, loaded and rejected by one ingest."""

    rows_read: int
    rows_loaded: int

    @property
    def rejected_rows(self) -> int:
        return self.rows_read - self.rows_loaded


def conform_run_log(df: DataFrame) -> DataFrame:
    """The nine run-log columns of an exported log, by name and type."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in RUN_LOG_FIELDS])


def seed_run_log(spark: SparkSession, path: str, earlier: DataFrame | None) -> None:
    """Create the log at `path`, seeded with earlier entries when given.

    The log is partitioned by `part`: seed rows live in `part=seed`, which a
    repeated seeding rewrites (dynamic partition overwrite), and status events
    are added as parts of their own, so that runs can write at the same time. Without earlier entries only the folder is
    created, so an existing log is never changed.
    """
    if earlier is None:
        empty = spark.createDataFrame([], _STORED_SCHEMA)
        empty.write.mode("append").partitionBy("part").parquet(path)
        return
    rows = conform_run_log(earlier).select(
        "*", F.lit(0).cast("bigint").alias("event_seq"), F.lit("seed").alias("part")
    )
    (
        rows.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(path)
    )


def run_events(spark: SparkSession, path: str) -> DataFrame:
    """All status events of the log (which `seed_run_log` must have created)."""
    return spark.read.schema(_STORED_SCHEMA).parquet(path).select(*[n for n, _ in _EVENT_FIELDS])


def current_runs(events: DataFrame) -> DataFrame:
    """One row per run_id: its latest event, without the event counter."""
    latest = events.groupBy("run_id").agg(F.max_by(F.struct(*RUN_LOG_COLUMNS[1:]), "event_seq").alias("s"))
    return latest.select("run_id", *[F.col(f"s.{c}").alias(c) for c in RUN_LOG_COLUMNS[1:]])


def latest_run(runs: DataFrame) -> DataFrame:
    """The run with the highest run_id, with its status and counts."""
    return runs.orderBy(F.desc("run_id")).limit(1).select(
        "run_id", "status", "rows_read", "rows_loaded", "rejected_rows"
    )


def open_too_long(runs: DataFrame, as_of: str, minutes: int) -> DataFrame:
    """Runs still RUNNING that started more than so many minutes before `as_of`."""
    open_micros = F.timestamp_diff("MICROSECOND", F.col("start_ts").cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz"))
    stale = runs.where((F.col("status") == RUNNING) & (open_micros > minutes * 60_000_000))
    whole = F.floor(open_micros / 60_000_000).cast("bigint").alias("open_minutes")
    return stale.select("run_id", "dataset", F.col("start_ts").cast("timestamp_ntz").alias("start_ts"), whole)


class RunLog:
    """Append-only run log stored at one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def events(self) -> DataFrame:
        return run_events(self.spark, self.path)

    def current(self) -> DataFrame:
        return current_runs(self.events())

    def _next(self, column: str) -> int:
        row = self.events().agg(F.max(column).alias("m")).first()
        return int(row["m"] or 0) + 1

    def _append(self, row: dict) -> None:
        seq = self._next("event_seq")
        values = [None if row.get(c) == "now" else row.get(c) for c in RUN_LOG_COLUMNS] + [seq]
        frame = self.spark.createDataFrame([tuple(values)], _EVENT_SCHEMA)
        # Wall-clock columns are stamped by Spark as zoneless local time.
        for ts in ("start_ts", "end_ts"):
            if row.get(ts) == "now":
                frame = frame.withColumn(ts, F.localtimestamp())
        frame.coalesce(1).write.parquet(f"{self.path}/part=run-{row['run_id']}-{seq}")

    def _state(self, run_id: int) -> dict:
        rows = self.current().where(F.col("run_id") == run_id).collect()
        if not rows:
            raise KeyError(f"no run {run_id} in the run log")
        return rows[0].asDict()

    def _claim(self, run_id: int) -> bool:
        """Create the file that stands for a run_id; false if another run has done so.

        File systems such as HDFS create a file for one writer only. The local one doesn't
        promise it, so runs of one Spark driver also take turns.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_claims/{run_id}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        with _CLAIMING:
            if files.exists(path):
                return False
            try:
                files.create(path, False).close()
            except Py4JJavaError as error:
                if "AlreadyExists" in error.java_exception.getClass().getName():
                    return False
                raise
            return True

    def start(self, dataset: str) -> int:
        """Record a RUNNING run for `dataset` under the next free run_id and return it."""
        run_id = self._next("run_id")
        while not self._claim(run_id):
            run_id += 1
        self._append({"run_id": run_id, "dataset": dataset, "start_ts": "now", "status": RUNNING})
        return run_id

    def succeed(self, run_id: int, counts: RunCounts) -> None:
        """Close a run as SUCCESS with its counts; this commits its staging rows."""
        state = self._state(run_id)
        state.update(
            end_ts="now",
            rows_read=counts.rows_read,
            rows_loaded=counts.rows_loaded,
            rejected_rows=counts.rejected_rows,
            status=SUCCESS,
            error_message=None,
        )
        self._append(state)

    def fail(self, run_id: int, message: str) -> None:
        """Close a run as FAILED with an error message."""
        state = self._state(run_id)
        state.update(end_ts="now", status=FAILED, error_message=message)
        self._append(state)

    def open_runs(self, dataset: str) -> list[int]:
        """Run ids of `dataset` that are still RUNNING."""
        rows = (
            self.current()
            .where((F.col("dataset") == dataset) & (F.col("status") == RUNNING))
            .select("run_id")
            .collect()
        )
        return sorted(int(r["run_id"]) for r in rows)

    def committed_runs(self) -> list[int]:
        """Run ids whose staging rows are committed: runs that ever reached SUCCESS.

        A later FAILED event (a downstream stage failing) keeps the rows; a run
        that never succeeded, such as one stopped midway, stays invisible.
        """
        rows = self.events().where(F.col("status") == SUCCESS).select("run_id").distinct().collect()
        return sorted(int(r["run_id"]) for r in rows)
