"""Replace the published star as one unit.

A rebuild writes into a folder of its own and is released by adding one row, naming that
folder, to a small table. Readers take the newest released build for all five tables, so
they never see tables of two builds or a table that is being written. A rebuild that stops
midway is never released, and the next one starts in a new folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.plans.build import clean_trips, load_zones, star_steps
from hailyard.plans.views import register_star_views
from hailyard.sources.warehouse import Warehouse, table_exists


def released_star(spark: SparkSession, wh: Warehouse) -> Warehouse | None:
    """The warehouse as its newest released build has it; nothing before the first release."""
    if not table_exists(spark, wh.releases):
        return None
    newest = spark.read.parquet(wh.releases).orderBy(F.desc("number"), F.desc("build")).first()
    return newest and replace(wh, build=newest.build)


def replacement_steps(spark: SparkSession, wh: Warehouse, zones_source: str) -> Iterator[str]:
    """The work of `replace_star`, step by step: the name of each table once it is written."""
    new = replace(wh, build=uuid.uuid4().hex[:12])
    load_zones(spark, zones_source, new)
    yield "dim_zone"
    clean_trips(spark, new)
    yield from star_steps(spark, new)
    number = spark.read.parquet(wh.releases).agg(F.max("number")).first()[0] + 1 if table_exists(spark, wh.releases) else 1
    release = spark.createDataFrame([(number, new.build)], "number long, build string")
    release.coalesce(1).write.mode("append").parquet(wh.releases)


def replace_star(spark: SparkSession, wh: Warehouse, zones_source: str) -> Warehouse:
    """Build a star from staging and a zone file, check it, and let readers have it once it is whole."""
    for _ in replacement_steps(spark, wh, zones_source):
        pass
    return released_star(spark, wh)


def open_star(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """Name the five tables of the newest released build in a session; they stay those of one build."""
    current = released_star(spark, wh)
    if current is None:
        raise LookupError(f"no star has been released in {wh.root}")
    return {name: spark.table(name) for name in register_star_views(spark, current)}
