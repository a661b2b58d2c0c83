"""Streaming ingest and running totals: exactly once across a restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from conftest import data_dir, trip, trips
from hailyard.operators.clean import clean_rows
from hailyard.operators.ingest import ingest_filter
from hailyard.sources.trips import read_trips
from hailyard.sources.warehouse import Warehouse
from hailyard.streaming import trips as streams


def test_stream_ingest_resumes_after_restart(spark, scratch):
    sf = data_dir("sf0.001")
    landing = os.path.join(scratch, "arriving")
    os.makedirs(landing)
    wh = Warehouse(os.path.join(scratch, "wh"))
    shutil.copy(f"{sf}/trip_records.parquet", os.path.join(landing, "part-1.parquet"))
    paths = streams.stream_ingest(spark, landing, wh)
    demand = streams.stream_daily_demand(spark, landing, wh)
    first = streams.streamed_staging(spark, paths).count()
    shutil.copy(f"{sf}/trip_records_late.parquet", os.path.join(landing, "part-2.parquet"))
    streams.stream_ingest(spark, landing, wh)
    streams.stream_daily_demand(spark, landing, wh)
    streams.stream_ingest(spark, landing, wh)
    both = [read_trips(spark, f"{sf}/trip_records.parquet"), read_trips(spark, f"{sf}/trip_records_late.parquet")]
    staged = [ingest_filter(df) for df in both]
    expected = staged[0].count() + staged[1].count()
    got = streams.streamed_staging(spark, paths)
    assert first == staged[0].count()
    assert got.count() == expected
    assert got.exceptAll(staged[0].unionByName(staged[1])).count() == 0
    counts = streams.streamed_batch_counts(spark, paths).agg(
        F.sum("rows_read"), F.sum("rows_loaded"), F.sum("rejected_rows")
    ).first()
    assert counts[0] == both[0].count() + both[1].count() and counts[1] == expected
    per_day = {r.full_date: r.total_trips for r in streams.read_stream_result(spark, demand).collect()}
    clean = clean_rows(staged[0]).unionByName(clean_rows(staged[1]))
    want = {r.d: r.n for r in clean.groupBy(F.to_date("pickup_datetime").alias("d")).agg(F.count("*").alias("n")).collect()}
    assert per_day == want


def test_files_share_a_batch(spark, scratch):
    landing, wh = os.path.join(scratch, "arriving"), Warehouse(os.path.join(scratch, "wh"))
    trips(spark, [trip()] * 6, partitions=3).write.parquet(landing)
    paths = streams.stream_ingest(spark, landing, wh)
    assert [r.rows_read for r in streams.streamed_batch_counts(spark, paths).collect()] == [6]
