"""Materialised builds: zone load, clean table, star schema and the monthly run.

Each stage reads the tables the previous one wrote, so lineage is cut at
every layer and a lost executor only recomputes from the last table. Checks
run before any overwrite; dimensions are written before the fact. The small
dimensions are checkpointed to the cluster's checkpoint folder so that the
checks, the fact join and the write all reuse one computation of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.functions.numeric import compiled_in_parts
from hailyard.operators import clean as clean_ops
from hailyard.operators import quality
from hailyard.operators import star as star_ops
from hailyard.operators.ingest import ingest_trips, read_staging
from hailyard.schemas import CLEAN_FIELDS, FACT_FIELDS
from hailyard.sources.runlog import RunLog, conform_run_log
from hailyard.sources.warehouse import Warehouse, replace_table
from hailyard.sources.zones import read_zone_lookup

STAR_TABLES = ["dim_date", "dim_time", "dim_zone", "dim_provider", "fact_trip"]


class StageFailed(RuntimeError):
    """A stage of the monthly build failed; later stages did not run."""


def load_zones(spark: SparkSession, zone_source: str, wh: Warehouse) -> DataFrame:
    """Replace the zone dimension from a zone file; fail before writing on bad rows."""
    zones = star_ops.validated_zones(read_zone_lookup(spark, zone_source))
    replace_table(zones.coalesce(1), wh.dim_zone)
    return spark.read.parquet(wh.dim_zone)


def clean_trips(spark: SparkSession, wh: Warehouse, num_partitions: int | None = None) -> DataFrame:
    """Replace the clean table from committed staging, laid out by pickup time.

    Kept rows are numbered straight off the staging scan, range-partitioned
    on (pickup_datetime, trip_id) and only then typed and rounded, so the
    range-sampling pass reads just the scan and the rounding runs once, in
    the reduce tasks. Fails before writing when a value does not fit its
    stored type.
    """
    kept = read_staging(spark, wh).where(clean_ops.passes_clean())
    errors = clean_ops.raw_domain_errors(kept)
    if errors:
        raise star_ops.StarBuildError(f"clean values exceed their stored types: {errors}")
    order = [F.col("pickup_datetime"), F.col("trip_id")]
    numbered = clean_ops.with_row_ids(kept)
    ranged = numbered.repartitionByRange(num_partitions, *order) if num_partitions else numbered.repartitionByRange(*order)
    clean = clean_ops.narrow_clean(clean_ops.clean_projection(ranged)).sortWithinPartitions(*order)
    with compiled_in_parts(spark):
        replace_table(clean, wh.clean)
    return read_clean(spark, wh)


def read_clean(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.parquet(wh.clean).select(*[F.col(n).cast(t).alias(n) for n, t in CLEAN_FIELDS])


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored fact in its column order (the date_id partition column reads back last)."""
    return spark.read.parquet(wh.fact).select(*[F.col(n).cast(t).alias(n) for n, t in FACT_FIELDS])


@dataclass
class StarViolations:
    not_null: list
    unique: list
    references: list
    domain: list

    def any(self) -> bool:
        return bool(self.not_null or self.unique or self.references or self.domain)


def star_violations(tables: dict[str, DataFrame], clean: DataFrame, run_log: DataFrame | None = None) -> StarViolations:
    """Run the four integrity checks; for keys and references, how many values break the rule."""
    dims = {k: tables[k] for k in STAR_TABLES[:-1]}
    keyed = dict(tables, clean=clean)
    if run_log is not None:
        keyed["run_log"] = run_log
    repeated = quality.check_unique(keyed).groupBy("table_name", "column_name").agg(F.count("*").alias("repeated_keys"))
    unmatched = quality.check_references(tables["fact_trip"], dims).groupBy("fk_column")
    return StarViolations(
        not_null=quality.check_not_null(tables).collect(),
        unique=repeated.collect(),
        references=unmatched.agg(F.count("*").alias("values"), F.sum("trip_count").alias("trips")).collect(),
        domain=quality.check_domain(tables).collect(),
    )


def build_star(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Build, check and write the star from the stored clean and zone tables.

    Returns one row per table with its row count. Nothing is written when a
    check fails; dimensions are written before the fact, and the fact is
    stored partitioned by date_id and sorted by pickup time within a date.
    """
    for _ in star_steps(spark, wh):
        pass
    return star_counts(spark, wh)


def star_steps(spark: SparkSession, wh: Warehouse) -> Iterator[str]:
    """The work of `build_star`, step by step: the name of each table once it is written."""
    clean = read_clean(spark, wh)
    zones = spark.read.parquet(wh.dim_zone)
    dim_date = star_ops.dim_date(clean).checkpoint()
    dim_provider = star_ops.dim_provider(clean).checkpoint()
    dim_time = star_ops.dim_time(spark)
    fact = star_ops.fact_trip(clean, dim_provider)
    tables = {
        "dim_date": dim_date,
        "dim_time": dim_time,
        "dim_zone": zones,
        "dim_provider": dim_provider,
        "fact_trip": fact,
    }
    found = star_violations(tables, clean)
    if found.any():
        raise star_ops.StarBuildError(f"star checks failed: {found}")
    replace_table(dim_date.orderBy("date_id").coalesce(1), wh.dim_date)
    yield "dim_date"
    replace_table(dim_time.coalesce(1), wh.dim_time)
    yield "dim_time"
    replace_table(dim_provider.orderBy("provider_id").coalesce(1), wh.dim_provider)
    yield "dim_provider"
    replace_table(fact.sortWithinPartitions("date_id", "pickup_datetime", "trip_id"), wh.fact, partition_by=["date_id"])
    yield "fact_trip"


def star_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """table_name, row_count for the five stored star tables."""
    paths = {
        "dim_date": wh.dim_date,
        "dim_time": wh.dim_time,
        "dim_zone": wh.dim_zone,
        "dim_provider": wh.dim_provider,
        "fact_trip": wh.fact,
    }
    return _counts(spark, paths)


def _counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    frames = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, p in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def monthly_build(
    spark: SparkSession,
    trips_source: str,
    zones_source: str,
    dataset: str,
    wh: Warehouse,
    earlier_runs: DataFrame | None = None,
) -> DataFrame:
    """Ingest, zone load, clean, star build and view registration for one month.

    Returns table_name, row_count for staging, clean, the five star tables
    and the run log. A failing stage stops the later ones, keeps the tables
    already written, marks the month's run FAILED and raises `StageFailed`.
    """
    from hailyard.plans.views import register_views

    result = ingest_trips(spark, trips_source, wh, dataset=dataset, earlier_runs=earlier_runs)
    log = RunLog(spark, wh.run_log)
    stages = [
        ("load_zones", lambda: load_zones(spark, zones_source, wh)),
        ("clean_trips", lambda: clean_trips(spark, wh)),
        ("build_star", lambda: build_star(spark, wh)),
        ("register_views", lambda: register_views(spark, wh)),
    ]
    for name, stage in stages:
        try:
            stage()
        except Exception as exc:
            log.fail(result.run_id, f"stage {name} failed: {type(exc).__name__}: {exc}")
            raise StageFailed(f"stage {name} failed") from exc
    sizes = {
        "staging": read_staging(spark, wh),
        "clean": spark.read.parquet(wh.clean),
        "dim_date": spark.read.parquet(wh.dim_date),
        "dim_time": spark.read.parquet(wh.dim_time),
        "dim_zone": spark.read.parquet(wh.dim_zone),
        "dim_provider": spark.read.parquet(wh.dim_provider),
        "fact_trip": spark.read.parquet(wh.fact),
        "run_log": log.current(),
    }
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in sizes.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_log_table(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The current state of every run, one row per run_id."""
    return conform_run_log(RunLog(spark, wh.run_log).current())
