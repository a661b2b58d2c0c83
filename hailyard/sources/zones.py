"""Reader for the zone lookup, from Parquet or from CSV files with headers.

Columns are chosen by header name, so their order and any extra columns do
not matter.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_SOURCE_COLUMNS = ["LocationID", "Zone", "Borough"]


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """LocationID, Zone and Borough from a Parquet or header CSV zone file or folder (`*.csv`, `*.csv.gz`).

    CSV values are read as text with nothing treated as missing, so the
    missing-value tokens reach `conform_zones`, which decides what is missing.
    """
    if re.search(r"\.csv(\.\w+)?/?$", path.lower()):
        return _read_csv(spark, path)
    return _named(spark.read.parquet(path))


def _named(raw: DataFrame) -> DataFrame:
    present = {c.lower(): c for c in raw.columns}
    missing = [c for c in ZONE_SOURCE_COLUMNS if c.lower() not in present]
    if missing:
        raise ValueError(f"zone source lacks columns: {', '.join(missing)}")
    return raw.select(
        F.col(f"`{present['locationid']}`").alias("LocationID"),
        F.col(f"`{present['zone']}`").cast("string").alias("Zone"),
        F.col(f"`{present['borough']}`").cast("string").alias("Borough"),
    )


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV file by its own header, since files of a folder may order their columns differently."""
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "emptyValue": "", "inferSchema": False}
    files = sorted(row.path for row in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").collect())
    if not files:
        raise ValueError(f"no CSV files in {path}")
    zones = reduce(DataFrame.unionByName, (_named(spark.read.options(**options).csv(file)) for file in files))
    wrong = zones.where("LocationID IS NOT NULL AND NOT trim(LocationID) RLIKE '^[+-]?[0-9]+$'")
    if not wrong.isEmpty():
        raise ValueError("a zone id is not a whole number")
    return zones
