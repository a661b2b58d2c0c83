"""Published views over a stored star.

Each star table becomes a SQL view over its Parquet folder, and each of the
nine reports a SQL view over those. Views keep only SQL text, so Spark
re-resolves the files on every query: after the star is rebuilt, the views
show the new rows. `CREATE OR REPLACE` makes registering twice a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.operators.reports import REPORT_VIEWS
from hailyard.schemas import (
    DIM_DATE_FIELDS,
    DIM_PROVIDER_FIELDS,
    DIM_TIME_FIELDS,
    DIM_ZONE_FIELDS,
    FACT_FIELDS,
)
from hailyard.sources.warehouse import Warehouse


def _typed_select(fields) -> str:
    return ", ".join(f"CAST(`{n}` AS {t.simpleString()}) AS `{n}`" for n, t in fields)


def register_star_views(spark: SparkSession, wh: Warehouse) -> dict[str, str]:
    """Register fact_trip and the four dimensions as views; return name -> path."""
    tables = {
        "fact_trip": (wh.fact, FACT_FIELDS),
        "dim_date": (wh.dim_date, DIM_DATE_FIELDS),
        "dim_time": (wh.dim_time, DIM_TIME_FIELDS),
        "dim_zone": (wh.dim_zone, DIM_ZONE_FIELDS),
        "dim_provider": (wh.dim_provider, DIM_PROVIDER_FIELDS),
    }
    for name, (path, fields) in tables.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {_typed_select(fields)} FROM parquet.`{path}`")
    return {name: path for name, (path, _) in tables.items()}


def register_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Register the star views and the nine report views; return view_name, row_count."""
    register_star_views(spark, wh)
    names = {"fact": "fact_trip", "dim_date": "dim_date", "dim_time": "dim_time", "dim_zone": "dim_zone"}
    for view, (template, _) in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {template.format(**names)}")
    return view_row_counts(spark, list(REPORT_VIEWS))


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """view_name, row_count: the rows a select from each view returns."""
    out = None
    for view in views:
        frame = spark.table(view).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(view).alias("view_name"), "row_count"
        )
        out = frame if out is None else out.unionByName(frame)
    return out
