"""Structured Streaming jobs over arriving trip files.

Files are read with the fixed trip schema (no inference) and processed in
micro-batches. Progress lives in the checkpoint folder, so a restarted query
resumes after the last committed batch, and a batch that is replayed after a
crash rewrites exactly its own output partitions (`batch_id=N`, dynamic
partition overwrite). Together that applies each input row exactly once.

* `stream_ingest` lands every row like the batch ingest does (staged rows
  and quarantined rows, partitioned by batch and outcome) and records rows
  read, loaded and rejected per micro-batch.
* `stream_daily_demand` and `stream_daily_revenue` keep per-day totals of
  clean trips in the streaming state store (one row per pickup date, so the
  state is bounded by the number of dates) and publish the complete result
  after every batch. No watermark is set: a trip that arrives days late
  still counts for its own pickup date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hailyard.functions.numeric import compiled_in_parts
from hailyard.operators.clean import clean_rows
from hailyard.operators.ingest import LOADED, ingest_filter, reject_reason
from hailyard.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from hailyard.sources.trips import trip_stream
from hailyard.sources.warehouse import Warehouse, table_exists


# Files taken into one micro-batch, by their size together. A batch costs some seconds
# whatever it holds, so their number follows the data and not the number of files.
BATCH_BYTES = 8 * 2**30


@dataclass(frozen=True)
class StreamPaths:
    landing: str
    batch_counts: str
    checkpoint: str


def _paths(wh: Warehouse, name: str) -> StreamPaths:
    return StreamPaths(
        landing=wh.stream_table(f"{name}_landing"),
        batch_counts=wh.stream_table(f"{name}_batch_counts"),
        checkpoint=wh.stream_checkpoint(name),
    )


def _overwrite_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _run(spark: SparkSession, stream_writer, checkpoint: str) -> None:
    with compiled_in_parts(spark):
        query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def stream_ingest(
    spark: SparkSession, source: str, wh: Warehouse, name: str = "trip_ingest", batch_bytes: int = BATCH_BYTES
) -> StreamPaths:
    """Ingest every trip file available under `source` (a folder or glob), exactly once.

    Runs until all available files are processed, then stops; call again to
    pick up files that arrived since.
    """
    paths = _paths(wh, name)

    def land(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"{name}_batch_{batch_id}")
        outcome = F.coalesce(reject_reason(), F.lit(LOADED))
        rows = batch.select(*RAW_TRIP_COLUMNS, outcome.alias("outcome")).observe(
            obs,
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("outcome") == LOADED).alias("rows_loaded"),
        )
        _overwrite_batch(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), paths.landing,
                         ["batch_id", "outcome"])
        m = obs.get
        read, loaded = int(m.get("rows_read", 0) or 0), int(m.get("rows_loaded", 0) or 0)
        counts = batch.sparkSession.createDataFrame(
            [(batch_id, read, loaded, read - loaded)], "batch_id bigint, rows_read bigint, rows_loaded bigint, rejected_rows bigint"
        )
        _overwrite_batch(counts.coalesce(1), paths.batch_counts, ["batch_id"])

    stream = trip_stream(spark, source, batch_bytes=batch_bytes)
    _run(spark, stream.writeStream.foreachBatch(land), paths.checkpoint)
    return paths


def streamed_staging(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Staged rows landed by `stream_ingest`."""
    if not table_exists(spark, paths.landing):
        return spark.createDataFrame([], RAW_TRIP_SCHEMA)
    return spark.read.parquet(paths.landing).where(F.col("outcome") == LOADED).select(*RAW_TRIP_COLUMNS)


def streamed_batch_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """batch_id, rows_read, rows_loaded, rejected_rows per micro-batch."""
    return spark.read.parquet(paths.batch_counts).select("batch_id", "rows_read", "rows_loaded", "rejected_rows")


def _clean_stream(spark: SparkSession, source: str, batch_bytes: int) -> DataFrame:
    trips = trip_stream(spark, source, batch_bytes=batch_bytes)
    return clean_rows(ingest_filter(trips)).withColumn("full_date", F.to_date("pickup_datetime"))


def _publish_complete(spark: SparkSession, aggregated: DataFrame, result: str, checkpoint: str) -> None:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(result)

    _run(spark, aggregated.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def stream_daily_demand(
    spark: SparkSession, source: str, wh: Warehouse, name: str = "daily_demand", batch_bytes: int = BATCH_BYTES
) -> str:
    """Keep clean-trip counts per pickup date up to date; return the result table path."""
    counts = _clean_stream(spark, source, batch_bytes).groupBy("full_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_trips")
    )
    result = wh.stream_table(name)
    _publish_complete(spark, counts, result, wh.stream_checkpoint(name))
    return result


def stream_daily_revenue(
    spark: SparkSession, source: str, wh: Warehouse, name: str = "daily_revenue", batch_bytes: int = BATCH_BYTES
) -> str:
    """Keep clean-trip revenue totals per pickup date up to date; return the result table path."""
    money = "decimal(10,2)"
    totals = _clean_stream(spark, source, batch_bytes).groupBy("full_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_trips"),
        F.sum(F.col("base_passenger_fare").cast(money)).cast("decimal(20,2)").alias("total_base_fare"),
        F.sum(F.col("tips").cast(money)).cast("decimal(20,2)").alias("total_tips"),
        F.sum(F.col("total_fare").cast(money)).cast("decimal(20,2)").alias("total_revenue"),
        F.sum(F.col("driver_pay").cast(money)).cast("decimal(20,2)").alias("total_driver_pay"),
    )
    result = wh.stream_table(name)
    _publish_complete(spark, totals, result, wh.stream_checkpoint(name))
    return result


def read_stream_result(spark: SparkSession, path: str) -> DataFrame:
    """The latest published result of a streaming aggregate, ordered by date."""
    return spark.read.parquet(path).orderBy("full_date")
