"""Integrity checks of the star and profiles of the raw source.

Parquet tables accept NULLs in required columns and know no keys, so each
rule is a job that returns its violations; an empty result means the rule
holds. Null and domain checks are one aggregation pass per table; the
reference check aggregates the foreign keys to their distinct values before an
anti join, so the fact is never shuffled whole; the unique check groups by a
key only where it isn't a plain numbering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailyard.schemas import AMOUNT_COLUMNS, RAW_DOUBLE_COLUMNS, RAW_TRIP_COLUMNS

# Columns that may hold NULLs; every other dimension and fact column is required.
NULLABLE = {
    "dim_zone": {"zone_code"},
    "fact_trip": {"request_datetime", "wait_time_minutes", "shared_request_flag", "shared_match_flag"},
}

# Primary-key and unique columns per table.
UNIQUE_KEYS = [
    ("clean", "trip_id"),
    ("dim_date", "date_id"),
    ("dim_time", "time_id"),
    ("dim_zone", "location_id"),
    ("dim_provider", "provider_id"),
    ("dim_provider", "hvfhs_license_num"),
    ("fact_trip", "trip_id"),
    ("run_log", "run_id"),
]

# Fact foreign keys and the dimension key each must match.
FOREIGN_KEYS = [
    ("date_id", "dim_date", "date_id"),
    ("time_id", "dim_time", "time_id"),
    ("pu_location_id", "dim_zone", "location_id"),
    ("do_location_id", "dim_zone", "location_id"),
    ("provider_id", "dim_provider", "provider_id"),
]

# Widest text per (table, column), in characters.
TEXT_WIDTHS = {
    ("dim_date", "month_name"): 10,
    ("dim_date", "day_name"): 10,
    ("dim_time", "time_label"): 10,
    ("dim_time", "period_of_day"): 20,
    ("dim_zone", "zone_code"): 10,
    ("dim_zone", "zone_name"): 100,
    ("dim_zone", "borough"): 50,
    ("dim_provider", "hvfhs_license_num"): 10,
    ("dim_provider", "provider_name"): 50,
}

# Exclusive magnitude limits of the fact's decimal columns.
TWO_PLACE_LIMIT = 100_000_000
MILES_LIMIT = 10_000_000
FACT_TWO_PLACE = ["wait_time_minutes", "trip_duration_minutes", *AMOUNT_COLUMNS, "total_fare"]

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _stack(df: DataFrame, labels: list[str], value_name: str) -> DataFrame:
    """Turn a one-row frame with columns `labels` into (column_name, value) rows."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in labels)
    return df.selectExpr(f"stack({len(labels)}, {pairs}) AS (column_name, {value_name})")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, null_count for required columns holding NULLs."""
    frames = []
    for name, df in tables.items():
        required = [c for c in df.columns if c not in NULLABLE.get(name, set())]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        frames.append(_stack(counts, required, "null_count").select(F.lit(name).alias("table_name"), "*"))
    return _union(frames).where(F.col("null_count") > 0)


def _runs_from_one(df: DataFrame, column: str) -> bool:
    """Whether a column holds each whole number from 1 to the row count once, found without a shuffle.

    Two sums of 64-bit hashes must be those of the numbers themselves.
    """
    def sums(rows: DataFrame, key: Column) -> tuple:
        hashes = (F.sum(F.xxhash64(F.lit(salt), key.cast("bigint")).cast("decimal(38,0)")) for salt in (1, 2))
        return tuple(rows.agg(F.count(key), *hashes).first())

    found = sums(df, F.col(column))
    return found == sums(df.sparkSession.range(1, found[0] + 1), F.col("id"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, key_value, occurrences for key values seen twice or more.

    Trip ids normally run from 1 to N. They are tested for that first, and grouped by
    value only if they don't.
    """
    frames = []
    for name, column in UNIQUE_KEYS:
        if name not in tables:
            continue
        rows = tables[name].where(F.col(column).isNotNull())
        if column == "trip_id" and _runs_from_one(rows, column):
            rows = rows.limit(0)
        dupes = rows.groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        frames.append(
            dupes.select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("key_value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    return _union(frames)


def check_references(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """fk_column, key_value, trip_count for fact keys with no dimension row (NULL counts as unmatched).

    All five keys are counted in one scan of the fact.
    """
    keys = [F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("key")) for fk, _, _ in FOREIGN_KEYS]
    used = fact.select(F.inline(F.array(*keys))).groupBy("fk_column", "key").agg(F.count(F.lit(1)).alias("trip_count"))
    known = _union([dims[dim].select(F.lit(fk).alias("fk_column"), F.col(key).cast("bigint").alias("key")) for fk, dim, key in FOREIGN_KEYS])
    return used.join(known.distinct(), ["fk_column", "key"], "left_anti").select("fk_column", F.col("key").cast("string").alias("key_value"), "trip_count")


def _domain_violations(name: str, df: DataFrame) -> dict[str, Column]:
    checks: dict[str, Column] = {}
    for (table, column), width in TEXT_WIDTHS.items():
        if table == name and column in df.columns:
            checks[column] = F.char_length(F.col(column)) > width
    if name == "fact_trip":
        for column in FACT_TWO_PLACE:
            if column in df.columns:
                checks[column] = F.abs(F.col(column)) >= TWO_PLACE_LIMIT
        if "trip_miles" in df.columns:
            checks["trip_miles"] = F.abs(F.col("trip_miles")) >= MILES_LIMIT
        if "trip_time_seconds" in df.columns:
            secs = F.col("trip_time_seconds").cast("bigint")
            checks["trip_time_seconds"] = (secs < _INT_MIN) | (secs > _INT_MAX)
    return checks


def check_domain(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, violation_count for values beyond their width or precision.

    Run on the star before it is narrowed to its stored types, so that values
    too wide for them are counted instead of failing the cast.
    """
    frames = []
    for name, df in tables.items():
        checks = _domain_violations(name, df)
        if not checks:
            continue
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(c) for c, cond in checks.items()])
        frames.append(_stack(counts, list(checks), "violation_count").select(F.lit(name).alias("table_name"), "*"))
    return _union(frames).where(F.col("violation_count") > 0)


def profile_source(raw: DataFrame) -> DataFrame:
    """Per column of a trip file: its type, the total rows, NULLs and NaNs (NaN is not NULL here).

    One aggregation pass over the file.
    """
    types = dict(raw.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in RAW_TRIP_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c in RAW_DOUBLE_COLUMNS:
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"x_{c}"))
    row = raw.agg(*aggs)
    parts = []
    for c in RAW_TRIP_COLUMNS:
        nan = f"`x_{c}`" if c in RAW_DOUBLE_COLUMNS else "CAST(0 AS BIGINT)"
        parts.append(f"'{c}', '{types[c]}', `n_{c}`, {nan}")
    stacked = row.selectExpr(
        "__rows",
        f"stack({len(RAW_TRIP_COLUMNS)}, {', '.join(parts)}) AS (column_name, data_type, null_count, nan_count)",
    )
    return stacked.select(
        "column_name",
        "data_type",
        F.col("__rows").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint"),
        F.col("nan_count").cast("bigint"),
    )


def repeated_trip_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice, with their number of occurrences.

    All 25 columns form the group key; NULL matches NULL and NaN matches NaN.
    Rows are first counted by a 64-bit hash, so that tasks hold numbers instead of
    whole rows. Only rows whose hash occurs again are then compared in full.
    """
    # Adding 0.0 turns -0.0, which equals 0.0, into it.
    values = [F.col(c) + F.lit(0.0) if c in RAW_DOUBLE_COLUMNS else F.col(c) for c in RAW_TRIP_COLUMNS]
    hashed = raw.withColumn("row_hash", F.xxhash64(*values))
    again = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select("row_hash")
    return (
        hashed.join(again, "row_hash", "left_semi")
        .groupBy(*RAW_TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(*RAW_TRIP_COLUMNS, F.col("occurrences").cast(T.LongType()))
    )
