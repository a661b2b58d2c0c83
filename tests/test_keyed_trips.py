"""Keyed deliveries: corrections replace trips, rejected ones don't, and merging twice is harmless."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from conftest import plan_of, trip
from hailyard.operators.keyed_trips import merge_delivery, merged_trips, read_keyed_staging
from hailyard.schemas import RAW_TRIP_SCHEMA
from hailyard.sources.runlog import RunLog
from hailyard.sources.warehouse import Warehouse


def write_keyed(spark, rows, keys, path):
    schema = T.StructType([T.StructField(k, T.LongType()) for k in keys] + RAW_TRIP_SCHEMA.fields)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return path


def test_corrections_replace_trips(spark, scratch):
    first = write_keyed(spark, [
        (1, *trip(tips=1.0)), (2, *trip(tips=2.0)), (3, *trip(tips=3.0)), (4, *trip(pickup_datetime=None)),
    ], ["trip_ref"], os.path.join(scratch, "first.parquet"))
    changes = write_keyed(spark, [
        (12, 1, *trip(tips=12.0)), (11, 1, *trip(tips=11.0)), (13, 1, *trip(trip_miles=-1.0)),  # the highest is rejected
        (14, 2, *trip(tips=float("nan"), hvfhs_license_num=None)),  # NULLs replace values too
        (15, 3, *trip(trip_time=None)), (16, 4, *trip(tips=4.0)), (17, 5, *trip(tips=5.0)), (18, None, *trip(tips=6.0)),
    ], ["change_id", "trip_ref"], os.path.join(scratch, "changes.parquet"))
    wh = Warehouse(os.path.join(scratch, "wh"))
    assert merge_delivery(spark, first, wh).counts.rows_loaded == 3
    want = {1: (12.0, "HV0003"), 2: (None, None), 3: (3.0, "HV0003"), 4: (4.0, "HV0003"), 5: (5.0, "HV0003")}
    for _ in range(2):
        result = merge_delivery(spark, changes, wh)
        assert (result.counts.rows_read, result.counts.rows_loaded) == (8, 5)
        rows = read_keyed_staging(spark, wh).collect()
        assert len(rows) == 5 and {r.trip_ref: (r.tips, r.hvfhs_license_num) for r in rows} == want
    assert [r.status for r in RunLog(spark, wh.run_log).current().collect()] == ["SUCCESS"] * 3


def test_failed_merge_keeps_the_current_version(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    merge_delivery(spark, write_keyed(spark, [(1, *trip())], ["trip_ref"], os.path.join(scratch, "a.parquet")), wh)
    bad = os.path.join(scratch, "b.parquet")
    spark.createDataFrame([(1,)], "trip_ref long").write.parquet(bad)
    with pytest.raises(ValueError):
        merge_delivery(spark, bad, wh)
    assert read_keyed_staging(spark, wh).count() == 1
    assert {r.run_id: r.status for r in RunLog(spark, wh.run_log).current().collect()} == {1: "SUCCESS", 2: "FAILED"}


def test_first_delivery_is_joined_by_key(spark, scratch):
    delivery = spark.createDataFrame([(1, *trip())], T.StructType([T.StructField("trip_ref", T.LongType()), *RAW_TRIP_SCHEMA.fields]))
    staged = read_keyed_staging(spark, Warehouse(os.path.join(scratch, "wh")))
    merged = merged_trips(staged, delivery)
    assert "NestedLoop" not in plan_of(merged)  # it would send the whole delivery through the driver
    assert [r.trip_ref for r in merged.collect()] == [1]
