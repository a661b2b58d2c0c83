"""Publish a stored warehouse as named databases that any session can query.

The tables are external ones over the warehouse's folders, so publishing copies no
trips. The views read the same folders by path, so that after a rebuild they show the
new rows in every session; a session that has read a table by name before the rebuild
needs REFRESH TABLE. Lasting names need a lasting catalog, such as a Hive metastore;
Spark's in-memory catalog keeps them for all sessions of one application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.operators.ingest import LOADED, landing_path
from hailyard.operators.reports import REPORT_VIEWS
from hailyard.plans.build import STAR_TABLES, run_log_table
from hailyard.schemas import (
    CLEAN_FIELDS,
    DIM_DATE_FIELDS,
    DIM_PROVIDER_FIELDS,
    DIM_TIME_FIELDS,
    DIM_ZONE_FIELDS,
    FACT_FIELDS,
    RAW_TRIP_SCHEMA,
    RUN_LOG_FIELDS,
)
from hailyard.sources.runlog import RunLog
from hailyard.sources.warehouse import Warehouse, replace_table

LAYERS = ("staging", "modeled", "analytics")


def _create_table(spark: SparkSession, wh: Warehouse, name: str, fields, path: str, partitions: str = "") -> None:
    """An external table over `path`; fails if the name belongs to anything but this warehouse."""
    columns = ", ".join(f"`{column}` {kind.simpleString()}" for column, kind in fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING PARQUET {partitions} "
        f"LOCATION '{path}' TBLPROPERTIES ('trip_warehouse' = '{wh.root}')"
    )
    if spark.sql(f"SHOW TBLPROPERTIES {name} ('trip_warehouse')").first()["value"] != wh.root:
        raise ValueError(f"{name} exists and is not of the warehouse at {wh.root}; publish under another prefix")
    spark.catalog.refreshTable(name)


def publish_warehouse(spark: SparkSession, wh: Warehouse, prefix: str = "") -> DataFrame:
    """Name every table of a built warehouse and the nine report views in three databases.

    The databases are `staging`, `modeled` and `analytics`, each with `prefix` before its
    name. Publishing again brings the names up to date and adds none. Returns layer,
    object_name, object_type and row_count, counted by name in a session of its own.
    """
    staging, modeled, analytics = (f"`{prefix}{layer}`" for layer in LAYERS)
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` LOCATION '{wh.root.rstrip('/')}/{layer}'")

    raw = [(field.name, field.dataType) for field in RAW_TRIP_SCHEMA]
    by_run = "PARTITIONED BY (run_id BIGINT, outcome STRING)"
    _create_table(spark, wh, f"{staging}.trip_raw", raw, landing_path(wh), by_run)
    for run in RunLog(spark, wh.run_log).committed_runs():
        spark.sql(f"ALTER TABLE {staging}.trip_raw ADD IF NOT EXISTS PARTITION (run_id = {run}, outcome = '{LOADED}')")
    replace_table(run_log_table(spark, wh).coalesce(1), wh.published_run_log)
    _create_table(spark, wh, f"{staging}.run_log", RUN_LOG_FIELDS, wh.published_run_log)
    _create_table(spark, wh, f"{modeled}.trip_clean", CLEAN_FIELDS, wh.clean)
    fields = (DIM_DATE_FIELDS, DIM_TIME_FIELDS, DIM_ZONE_FIELDS, DIM_PROVIDER_FIELDS, FACT_FIELDS)
    paths = (wh.dim_date, wh.dim_time, wh.dim_zone, wh.dim_provider, wh.fact)
    for table, columns, path in zip(STAR_TABLES, fields, paths, strict=True):
        _create_table(spark, wh, f"{analytics}.{table}", columns, path)

    tables = {"fact": f"parquet.`{wh.fact}`"} | {name: f"parquet.`{path}`" for name, path in zip(STAR_TABLES, paths, strict=True)}
    for view, (template, _) in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {analytics}.{view} AS {template.format(**tables)}")

    published = [("staging", "trip_raw", "table"), ("staging", "run_log", "table"), ("modeled", "trip_clean", "table")]
    published += [("analytics", name, "table") for name in STAR_TABLES] + [("analytics", name, "view") for name in REPORT_VIEWS]
    reader = spark.newSession()
    rows = [(*what, reader.table(f"`{prefix}{what[0]}`.{what[1]}").agg(F.count("*")).first()[0]) for what in published]
    return spark.createDataFrame(rows, "layer string, object_name string, object_type string, row_count bigint")
