"""Reports on the use of vehicles against plain Python over the same clean trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, time
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest
from conftest import data_dir, trip, trips

from hailyard.operators import fleet
from hailyard.operators.clean import clean_rows
from hailyard.operators.ingest import ingest_filter
from hailyard.plans.derived import SourceStar
from hailyard.plans.jobs import Sources


@pytest.fixture(scope="module")
def clean(spark):
    """The given month's clean trips, with one overnight trip and two that meet added."""
    s = Sources(data_dir("sf0.001"))
    at = [datetime(2026, 2, 1, *hm) for hm in ((8, 0), (8, 10), (8, 20))]
    extra = [trip(hvfhs_license_num=None, pickup_datetime=a, dropoff_datetime=b, request_datetime=None) for a, b in zip(at, at[1:])]
    extra += [trip(hvfhs_license_num="X", request_datetime=None, pickup_datetime=datetime(2026, 2, 1, 23), dropoff_datetime=datetime(2026, 2, 2, 1))]
    extra += [trip(hvfhs_license_num="X", request_datetime=None, pickup_datetime=datetime(2026, 2, 2, 3), dropoff_datetime=datetime(2026, 2, 2, 3))]
    added = clean_rows(ingest_filter(trips(spark, extra)))
    return SourceStar(spark, s.trips, s.zones).clean_wide.unionByName(added).checkpoint()


def test_trips_in_progress(spark, clean):
    spans = defaultdict(list)
    for r in clean.collect():
        spans[r.hvfhs_license_num].append((r.pickup_datetime, r.dropoff_datetime))
    expected = {}
    for licence, own in spans.items():
        for date in {start.date() for start, _ in own}:
            moments = {datetime.combine(date, time())} | {start for start, _ in own if start.date() == date}
            counts = {m: sum(start <= m < end for start, end in own) for m in moments}
            most = max(counts.values())
            expected[licence, date] = (most, min(m for m, n in counts.items() if n == most))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    found = {(r.hvfhs_license_num, r.full_date): (r.peak_trips, r.peak_at) for r in fleet.trips_in_progress(clean).collect()}
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == expected
    assert found[None, datetime(2026, 2, 1).date()] == (1, datetime(2026, 2, 1, 8))
    assert found["X", datetime(2026, 2, 2).date()] == (1, datetime(2026, 2, 2))


def test_vehicle_balance(spark, clean):
    left, reached = Counter(), Counter()
    for r in clean.collect():
        left[r.pu_location_id, r.pickup_datetime.replace(minute=0, second=0, microsecond=0)] += 1
        reached[r.do_location_id, r.dropoff_datetime.replace(minute=0, second=0, microsecond=0)] += 1
    expected, balance = {}, Counter()
    for zone, hour in sorted(left.keys() | reached.keys()):
        balance[zone, hour.date()] += reached[zone, hour] - left[zone, hour]
        expected[zone, hour] = (left[zone, hour], reached[zone, hour], balance[zone, hour.date()])
    found = {(r.location_id, r.hour_start): (r.departures, r.arrivals, r.day_balance) for r in fleet.vehicle_balance(clean).collect()}
    assert found == expected


def test_accessible_service(spark, clean):
    def rounded(value) -> Decimal:
        return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)

    rows = defaultdict(list)
    for r in clean.collect():
        rows[r.hvfhs_license_num].append((bool(r.wav_request_flag), bool(r.wav_match_flag), r.wait_time_minutes))
    expected = {}
    for licence, own in rows.items():
        asked, served = sum(q for q, _, _ in own), sum(q and m for q, m, _ in own)
        waits = [[w for q, _, w in own if q == kind and w is not None and w >= 0] for kind in (True, False)]
        share = rounded(Decimal(served * 100) / asked) if asked else None
        expected[licence] = (len(own), asked, served, share, *(rounded(median(w)) if w else None for w in waits))
    assert {r[0]: tuple(r)[1:] for r in fleet.accessible_service(clean).collect()} == expected
