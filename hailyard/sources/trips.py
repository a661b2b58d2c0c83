"""Readers for raw trip exports.

A trip file is read by column name. Every one of the 25 expected columns must
be present (matched case-insensitively, as Spark resolves names); extra
columns are ignored and each column is cast to its fixed type. Only the
footer schema is inspected, so the check costs no data scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.functions.numeric import nan_to_null
from hailyard.schemas import RAW_DOUBLE_COLUMNS, RAW_TRIP_FIELDS, RAW_TRIP_SCHEMA


class MissingColumnsError(ValueError):
    """A trip file lacks one or more of the 25 required columns."""


def conform_trips(df: DataFrame, keys: Sequence[str] = (), may_lack: Sequence[str] = ()) -> DataFrame:
    """Select the 25 trip columns by name, after whole-number `keys`, and cast them to their fixed types.

    A column of `may_lack` that the file doesn't have is NULL. A number that doesn't fit
    its column's type fails the read.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [n for n, _ in RAW_TRIP_FIELDS if n.lower() not in present and n not in may_lack]
    if missing:
        raise MissingColumnsError(f"trip source lacks columns: {', '.join(missing)}")
    trips = [(F.col(f"`{present[n.lower()]}`") if n.lower() in present else F.lit(None)).cast(t).alias(n) for n, t in RAW_TRIP_FIELDS]
    return df.select(*[F.col(k).cast("bigint").alias(k) for k in keys], *trips)


def read_trips_as_is(spark: SparkSession, path: str) -> DataFrame:
    """The 25 trip columns as stored, NaN kept as NaN."""
    return conform_trips(spark.read.parquet(path))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column of a trip frame."""
    return df.select(
        *[nan_to_null(F.col(c)).alias(c) if c in RAW_DOUBLE_COLUMNS else F.col(c) for c in df.columns]
    )


def read_trips(spark: SparkSession, path: str, may_lack: Sequence[str] = ()) -> DataFrame:
    """The 25 trip columns with NaN read as NULL, the form every job works on."""
    return nan_as_null(conform_trips(spark.read.parquet(path), may_lack=may_lack))


def trip_stream(spark: SparkSession, path: str, batch_bytes: int | None = None) -> DataFrame:
    """A stream of trip files under `path` (a folder or glob), with the fixed schema.

    Streaming file sources never infer a schema: files are read with the
    25-column schema and NaN becomes NULL as in the batch reader. A micro-batch takes
    files of up to `batch_bytes` together, and one file at least.
    """
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return nan_as_null(reader.parquet(path))
