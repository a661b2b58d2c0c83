"""A star over keyed trips that is brought up to date date by date.

Each refresh writes the trips of the dates that changed into a folder of its own, and then
a date dimension that names, for every date, the refresh that holds its trips. That last
write makes the refresh current: until then readers see the star as it was. Dates that no
change touched keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.functions.calendar import date_key
from hailyard.functions.numeric import compiled_in_parts
from hailyard.operators import clean as clean_ops
from hailyard.operators import star as star_ops
from hailyard.operators.keyed_trips import current_version, read_keyed_staging
from hailyard.plans.build import star_violations
from hailyard.schemas import DIM_DATE_FIELDS, DIM_PROVIDER_FIELDS, FACT_FIELDS, RAW_TRIP_COLUMNS
from hailyard.sources.warehouse import Warehouse, table_exists


def _kept_trips(spark: SparkSession, wh: Warehouse, version: int) -> DataFrame:
    """The staged trips of a version that pass the cleaning rules, numbered by their trip_ref."""
    return read_keyed_staging(spark, wh, version).where(clean_ops.passes_clean()).withColumnRenamed("trip_ref", "trip_id")


def changed_dates(before: DataFrame, after: DataFrame) -> set[int]:
    """The pickup dates, as date keys, of trips that were added, changed or taken out.

    Only keys, dates and two hashes of each trip are compared, not whole trips.
    """

    def marks(trips: DataFrame, name: str) -> DataFrame:
        values = [value for c in RAW_TRIP_COLUMNS for value in (F.col(c), F.col(c).isNull())]  # a hash alone skips NULLs
        hashes = [F.xxhash64(F.lit(salt), *values).alias(f"hash_{salt}") for salt in (1, 2)]
        return trips.select("trip_id", F.struct(date_key(F.col("pickup_datetime")).alias("date_id"), *hashes).alias(name))

    both = marks(before, "old").join(marks(after, "new"), "trip_id", "full")
    dates = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.explode(F.array("old.date_id", "new.date_id")).alias("date_id"))
    return {row.date_id for row in dates.where("date_id IS NOT NULL").distinct().collect()}


def _newest(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """The current date dimension with `version` (of staging), `refresh` and `stored_in`."""
    path = f"{wh.keyed_star}/dim_date"
    if not table_exists(spark, path):
        return None
    dates = spark.read.parquet(path)
    newest = dates.orderBy(F.desc("version"), F.desc("refresh")).select("refresh").first()
    return newest and dates.where(F.col("refresh") == newest.refresh)


def refresh_star(spark: SparkSession, wh: Warehouse) -> list[int]:
    """Bring the star in line with the current keyed staging; returns the date keys it wrote.

    Fails before writing where the star's checks fail. If a licence gets another
    provider_id, all dates are written. An unchanged staging changes nothing. The zone
    dimension must have been loaded.
    """
    with compiled_in_parts(spark):
        return _refresh(spark, wh)


def _refresh(spark: SparkSession, wh: Warehouse) -> list[int]:
    version, current = current_version(spark, wh), _newest(spark, wh)
    built_from = None if current is None else current.first().version
    if version is None or version == built_from:
        return []
    kept = _kept_trips(spark, wh, version)
    errors = clean_ops.raw_domain_errors(kept)
    if errors:
        raise star_ops.StarBuildError(f"clean values exceed their stored types: {errors}")
    found = kept.select(F.to_date("pickup_datetime").alias("pickup_datetime"), "hvfhs_license_num").distinct().checkpoint()
    dates, providers = star_ops.dim_date(found), star_ops.dim_provider(found).checkpoint()

    changed = None
    if current is not None:
        ids = {row.hvfhs_license_num: row.provider_id for row in providers.collect()}
        if all(ids.get(row.hvfhs_license_num, row.provider_id) == row.provider_id for row in read_providers(spark, wh).collect()):
            changed = changed_dates(_kept_trips(spark, wh, built_from), kept)
    is_changed: Column = F.lit(True) if changed is None else F.col("date_id").isin(changed)

    trips = kept.withColumn("date_id", date_key(F.col("pickup_datetime"))).where(is_changed).drop("date_id")
    clean = clean_ops.narrow_clean(clean_ops.clean_projection(trips))
    fact = star_ops.fact_trip(clean, providers)
    tables = {"dim_date": dates, "dim_time": star_ops.dim_time(spark), "dim_zone": spark.read.parquet(wh.dim_zone), "dim_provider": providers}
    violations = star_violations(tables | {"fact_trip": fact}, clean)
    if violations.any():
        raise star_ops.StarBuildError(f"star checks failed: {violations}")

    refresh = uuid.uuid4().hex[:12]
    by_date = fact.repartitionByRange("date_id", "pickup_datetime", "trip_id").sortWithinPartitions("date_id", "pickup_datetime", "trip_id")
    by_date.write.partitionBy("date_id").parquet(f"{wh.keyed_star}/fact_trip/refresh={refresh}")
    providers.coalesce(1).write.parquet(f"{wh.keyed_star}/dim_provider/refresh={refresh}")
    stored_in = F.lit(refresh)
    if changed is not None:
        dates = dates.join(F.broadcast(current.select("date_id", F.col("stored_in").alias("before"))), "date_id", "left")
        stored_in = F.when(is_changed, refresh).otherwise(F.col("before"))
    manifest = dates.select(*[n for n, _ in DIM_DATE_FIELDS], stored_in.alias("stored_in"), F.lit(version).cast("bigint").alias("version"))
    manifest.coalesce(1).write.parquet(f"{wh.keyed_star}/dim_date/refresh={refresh}")
    return sorted(row.date_id for row in manifest.where(is_changed).select("date_id").collect())


def read_dates(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The current date dimension."""
    return _newest(spark, wh).select(*[n for n, _ in DIM_DATE_FIELDS])


def read_providers(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The current provider dimension."""
    refresh = _newest(spark, wh).first().refresh
    return spark.read.parquet(f"{wh.keyed_star}/dim_provider/refresh={refresh}").select(*[n for n, _ in DIM_PROVIDER_FIELDS])


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The current fact, with trip_ref in place of trip_id; only the folders of current dates are read."""
    root = f"{wh.keyed_star}/fact_trip"
    folders = [f"{root}/refresh={row.stored_in}/date_id={row.date_id}" for row in _newest(spark, wh).select("stored_in", "date_id").collect()]
    fact = spark.read.option("basePath", root).parquet(*folders)
    return fact.select(*[F.col(n).cast(t).alias("trip_ref" if n == "trip_id" else n) for n, t in FACT_FIELDS])
