"""What happens to staging, star and summary when further deliveries arrive."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from conftest import data_dir, trip, write_trips
from pyspark.sql import functions as F

from hailyard.functions.numeric import minutes_from_seconds, round_double
from hailyard.operators import quality, reports, zone_trips
from hailyard.operators.deliveries import match_late_rows
from hailyard.operators.ingest import ingest_together, ingest_trips, read_staging
from hailyard.operators.keyed_trips import merge_delivery
from hailyard.plans import refresh, summary
from hailyard.plans.build import load_zones
from hailyard.plans.derived import SourceStar
from hailyard.plans.jobs import Sources
from hailyard.plans.releases import open_star, released_star, replace_star, replacement_steps
from hailyard.schemas import RAW_TRIP_COLUMNS
from hailyard.sources.runlog import RunLog
from hailyard.sources.trips import read_trips_as_is
from hailyard.sources.warehouse import Warehouse

SOURCES = Sources(data_dir("sf0.001"))


def rows_of(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def parquet_files(folder: str) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_files_ingested_together_end_by_themselves(spark, scratch):
    good = {f"file{i}": write_trips(spark, [trip(tips=float(i))] * (i + 1) + [trip(trip_miles=None)], scratch, f"file{i}") for i in range(4)}
    spark.createDataFrame([(1,)], "other int").write.parquet(f"{scratch}/bad.parquet")
    wh = Warehouse(f"{scratch}/wh")
    results = ingest_together(spark, good | {"bad": f"{scratch}/bad.parquet"}, wh)
    runs = {r.dataset: r for r in RunLog(spark, wh.run_log).current().collect()}
    assert sorted(r.run_id for r in runs.values()) == [1, 2, 3, 4, 5]
    assert {n: (r.status, r.rows_read, r.rows_loaded) for n, r in runs.items() if n != "bad"} == {f"file{i}": ("SUCCESS", i + 2, i + 1) for i in range(4)}
    assert runs["bad"].status == "FAILED" and "lacks columns" in runs["bad"].error_message and isinstance(results["bad"], Exception)
    assert Counter(r.tips for r in read_staging(spark, wh).collect()) == {0.0: 1, 1.0: 2, 2.0: 3, 3.0: 4}


def test_a_claimed_run_id_is_not_used_again(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    source = write_trips(spark, [trip()], scratch)
    assert ingest_trips(spark, source, wh).run_id == 1
    assert RunLog(spark, wh.run_log)._claim(2)  # another ingest has claimed it and not logged anything yet
    assert ingest_trips(spark, source, wh).run_id == 3


def test_a_stopped_rebuild_leaves_the_star_whole(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    with pytest.raises(LookupError):
        open_star(spark, wh)
    ingest_trips(spark, write_trips(spark, [trip()] * 3, scratch, "a"), wh)
    first = replace_star(spark, wh, SOURCES.zones)
    before = {name: rows_of(table) for name, table in open_star(spark.newSession(), wh).items()}
    ingest_trips(spark, write_trips(spark, [trip(hvfhs_license_num="HV0009")] * 2, scratch, "b"), wh)
    written = []
    for name in replacement_steps(spark, wh, SOURCES.zones):
        written.append(name)
        assert {name: rows_of(table) for name, table in open_star(spark.newSession(), wh).items()} == before
        if name == "dim_provider":
            break
    assert len(written) == 4 and released_star(spark, wh) == first
    replace_star(spark, wh, SOURCES.zones)
    after = {name: table.count() for name, table in open_star(spark.newSession(), wh).items()}
    assert (after["fact_trip"], after["dim_provider"]) == (5, 2)


def keyed(spark, path: str, rows: list[tuple[int, int, dict]]) -> str:
    """A keyed delivery: change_id, trip_ref and what differs from the base trip."""
    frame = spark.createDataFrame([(change, ref, *trip(**changes)) for change, ref, changes in rows], _keyed_schema(spark))
    frame.write.parquet(path)
    return path


def _keyed_schema(spark):
    return spark.read.parquet(SOURCES.keyed_changes).select("change_id", "trip_ref", *RAW_TRIP_COLUMNS).schema


def day(n: int) -> dict:
    from datetime import datetime

    return {f"{name}_datetime": datetime(2026, 1, n, 8, minute) for name, minute in (("request", 0), ("pickup", 5), ("dropoff", 25))}


def test_a_refresh_writes_only_the_dates_that_changed(spark, scratch):
    wh, fresh = Warehouse(f"{scratch}/wh"), Warehouse(f"{scratch}/fresh")
    first = keyed(spark, f"{scratch}/first", [(1, 1, day(1)), (2, 2, day(2)), (3, 3, day(3)), (4, 4, day(4)), (5, 5, day(5) | {"tips": None, "tolls": 1.0})])
    changes = [(6, 1, day(1)), (7, 2, day(6)), (8, 3, day(3) | {"PULocationID": None}), (9, 6, day(4)), (10, 5, day(5) | {"tips": 1.0, "tolls": None})]
    for target in (wh, fresh):
        load_zones(spark, SOURCES.zones, target)
        merge_delivery(spark, first, target)
    assert refresh.refresh_star(spark, wh) == [20260101, 20260102, 20260103, 20260104, 20260105]
    before = parquet_files(wh.keyed_star)
    second = keyed(spark, f"{scratch}/second", changes)
    for target in (wh, fresh):
        merge_delivery(spark, second, target)
    assert refresh.refresh_star(spark, wh) == [20260104, 20260105, 20260106]
    assert before <= parquet_files(wh.keyed_star)
    refresh.refresh_star(spark, fresh)
    for read in (refresh.read_fact, refresh.read_dates, refresh.read_providers):
        assert rows_of(read(spark, wh)) == rows_of(read(spark, fresh))
    assert {r.trip_ref: r.date_id for r in refresh.read_fact(spark, wh).collect()} == {1: 20260101, 2: 20260106, 4: 20260104, 5: 20260105, 6: 20260104}
    assert refresh.refresh_star(spark, wh) == []
    third = keyed(spark, f"{scratch}/third", [(11, 9, day(7) | {"hvfhs_license_num": "HV0002"})])  # licences are numbered anew
    merge_delivery(spark, third, wh)
    assert len(refresh.refresh_star(spark, wh)) == 5
    assert {r.trip_ref: r.provider_id for r in refresh.read_fact(spark, wh).collect()} == {1: 2, 2: 2, 4: 2, 5: 2, 6: 2, 9: 1}


def test_reports_from_the_summary_equal_those_from_the_fact(spark, scratch):
    first, late = (SourceStar(spark, path, SOURCES.zones) for path in (SOURCES.trips, SOURCES.late_trips))
    both = first.measures.unionByName(late.measures)
    for star, name in ((late, "late"), (first, "first"), (late, "late")):  # a repeated delivery is not counted twice
        summary.add_delivery(star.measures, f"{scratch}/summary", name)
    dims = {"dim_date": first.dim_date.union(late.dim_date).distinct(), "dim_time": first.dim_time, "dim_zone": first.dim_zone}
    answers = summary.reports_from_summary(spark, f"{scratch}/summary", dims)
    assert len(answers) == 9
    for view, answer in answers.items():
        template, needed = reports.REPORT_VIEWS[view]
        expected = spark.sql(template, fact=both, **{name: dims[name] for name in needed})
        assert answer.dtypes == expected.dtypes and answer.collect() == expected.collect(), view
    assert rows_of(summary.read_summary(spark, f"{scratch}/summary").drop("speed_sum")) == rows_of(summary.summarised(both).drop("speed_sum"))


def test_lookups_by_zone_find_each_trip_once(spark, scratch):
    star = SourceStar(spark, SOURCES.trips, SOURCES.zones)
    fact = star.fact.checkpoint()
    zone_trips.write_zone_trips(fact, f"{scratch}/zones")
    hours = [zone_trips.trips_at_zone(spark, f"{scratch}/zones", 132, hour) for hour in range(24)]
    found = sum((rows_of(rows) for rows in hours), Counter())
    assert found == rows_of(fact.where("pu_location_id = 132 OR do_location_id = 132")) and len(found) > 10
    assert zone_trips.trips_at_zone(spark, f"{scratch}/zones", 999, 3).count() == 0


def test_late_rows_are_resent_corrected_or_new(spark):
    def values(row, names) -> tuple:
        return tuple("NaN" if row[c] != row[c] else row[c] for c in names)

    fixed = [c for c in RAW_TRIP_COLUMNS if c not in ("dropoff_datetime", "tips", "driver_pay")]
    earlier, late = read_trips_as_is(spark, SOURCES.trips), read_trips_as_is(spark, SOURCES.late_trips)
    rows = earlier.collect()
    whole, part = Counter(values(r, RAW_TRIP_COLUMNS) for r in rows), Counter(values(r, fixed) for r in rows)
    expected = Counter()
    for row in late.collect():
        same = whole[values(row, RAW_TRIP_COLUMNS)], part[values(row, fixed)]
        expected[(values(row, RAW_TRIP_COLUMNS), *same, "resent" if same[0] else "corrected" if same[1] else "new")] += 1
    found = Counter((values(r, RAW_TRIP_COLUMNS), r.same_rows, r.same_trips, r.status) for r in match_late_rows(earlier, late).collect())
    assert found == expected and {key[-1] for key in found} == {"resent", "corrected", "new"}


def test_repeated_and_unknown_keys_are_listed(spark):
    sound = spark.range(1, 101).withColumnRenamed("id", "trip_id")
    assert quality.check_unique({"clean": sound}).count() == 0
    broken = sound.where("trip_id <> 7").union(sound.where("trip_id = 9"))
    assert [tuple(r) for r in quality.check_unique({"clean": broken}).collect()] == [("clean", "trip_id", "9", 2)]
    fact = spark.createDataFrame([(1, 1, 1, 2, 1), (1, 5, 1, 9, None), (3, 1, 1, 9, 1)], [fk for fk, _, _ in quality.FOREIGN_KEYS])
    dims = {name: spark.createDataFrame([(1,), (2,)], [key]) for name, key in [("dim_date", "date_id"), ("dim_time", "time_id"), ("dim_zone", "location_id"), ("dim_provider", "provider_id")]}
    assert rows_of(quality.check_references(fact, dims)) == Counter(
        [("date_id", "3", 1), ("time_id", "5", 1), ("do_location_id", "9", 2), ("provider_id", None, 1)]
    )


def test_missing_numbers_stay_missing(spark):
    row = spark.range(1).select(round_double(F.lit(None).cast("double"), 2), minutes_from_seconds(F.lit(None).cast("bigint"))).first()
    assert tuple(row) == (None, None)
