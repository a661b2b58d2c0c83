"""Star schema builders: date, hour, zone and provider dimensions and the trip fact.

Dimensions are small by construction (one row per observed date, hour,
zone or licence) and are joined to the fact by broadcast after a size
check. The fact is a narrow projection of the clean trips plus one broadcast
join, so it keeps the clean table's layout and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailyard.functions.calendar import date_attributes, date_key
from hailyard.schemas import (
    DIM_DATE_FIELDS,
    DIM_PROVIDER_FIELDS,
    DIM_TIME_FIELDS,
    DIM_ZONE_FIELDS,
    FACT_FIELDS,
)

# Zones whose trips count as airport trips, at either end.
AIRPORT_ZONES = [1, 132, 138]

# Licence codes with a known provider name.
PROVIDER_NAMES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}
UNKNOWN = "Unknown"

# Values of the zone file that mean "missing" and become Unknown: the empty
# string and the missing-value tokens a CSV reader commonly recognises.
MISSING_ZONE_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Hour-of-day periods, as inclusive hour ranges; other hours are Night.
PERIODS = [("Morning", 5, 11), ("Afternoon", 12, 16), ("Evening", 17, 20)]
NIGHT = "Night"
# Peak hours, as inclusive ranges.
PEAK_HOURS = [(7, 9), (16, 19)]

ZONE_NAME_WIDTH = 100
BOROUGH_WIDTH = 50

# Largest dimension broadcast to the fact; beyond it a shuffle join is used.
MAX_BROADCAST_ROWS = 1_000_000


class StarBuildError(RuntimeError):
    """The star cannot be built because an integrity rule is broken."""


class ZoneLoadError(StarBuildError):
    """The zone lookup has a bad, missing or repeated id, or an over-long text."""


def checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of `dim` only when it has at most `max_rows` rows."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def _cast_to(df: DataFrame, fields) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])


# ---------------------------------------------------------------- dim_time


def hour_series(spark: SparkSession) -> DataFrame:
    """Hours 0 to 23 inclusive, as column `hour`."""
    return spark.range(0, 24).select(F.col("id").cast("int").alias("hour"))


def dim_time(spark: SparkSession) -> DataFrame:
    """24 rows, one per hour: label HH:00, period of day and peak flag."""
    h = F.col("hour")
    period = F.lit(NIGHT)
    for name, lo, hi in reversed(PERIODS):
        period = F.when(h.between(lo, hi), F.lit(name)).otherwise(period)
    peak = F.lit(False)
    for lo, hi in PEAK_HOURS:
        peak = peak | h.between(lo, hi)
    frame = hour_series(spark).select(
        h.alias("time_id"),
        h,
        F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":00")).alias("time_label"),
        period.alias("period_of_day"),
        peak.alias("is_peak_hour"),
    )
    return _cast_to(frame, DIM_TIME_FIELDS)


# ---------------------------------------------------------------- dim_zone


def fill_unknown(c: Column) -> Column:
    """NULL, empty and missing-value tokens become Unknown; other text is kept exactly."""
    return F.when(c.isNull() | c.isin(*MISSING_ZONE_TOKENS), F.lit(UNKNOWN)).otherwise(c)


def _zone_id(raw: DataFrame) -> Column:
    return F.col("LocationID").try_cast("bigint")


def zone_violations(raw: DataFrame) -> dict[str, int]:
    """Counts of zone rows that would make the load fail (one aggregation)."""
    lid = _zone_id(raw)
    row = raw.agg(
        F.count_if(F.col("LocationID").isNull()).alias("null_id"),
        F.count_if(F.col("LocationID").isNotNull() & (lid.isNull() | ~lid.between(-32768, 32767))).alias(
            "id_out_of_range"
        ),
        (F.count(lid) - F.count_distinct(lid)).alias("repeated_id"),
        F.count_if(F.char_length(fill_unknown(F.col("Zone"))) > ZONE_NAME_WIDTH).alias("zone_name_too_long"),
        F.count_if(F.char_length(fill_unknown(F.col("Borough"))) > BOROUGH_WIDTH).alias("borough_too_long"),
    ).first()
    return {k: int(v) for k, v in row.asDict().items()}


def conform_zones(raw: DataFrame, narrow: bool = True) -> DataFrame:
    """The zone dimension: id, an always-NULL zone code, name and borough filled with Unknown.

    With `narrow` off, ids that the stored type can't hold stay for the checks.
    """
    frame = raw.select(
        _zone_id(raw).alias("location_id"),
        F.lit(None).cast("string").alias("zone_code"),
        fill_unknown(F.col("Zone")).alias("zone_name"),
        fill_unknown(F.col("Borough")).alias("borough"),
    )
    return _cast_to(frame, DIM_ZONE_FIELDS) if narrow else frame


def validated_zones(raw: DataFrame) -> DataFrame:
    """`conform_zones`, after failing on any bad, missing or repeated id or long text."""
    bad = {k: v for k, v in zone_violations(raw).items() if v}
    if bad:
        raise ZoneLoadError(f"zone lookup rejected: {bad}")
    return conform_zones(raw)


# ---------------------------------------------------------------- dim_date


def pickup_date() -> Column:
    """Calendar date of the pickup (zoneless, so no time-zone shift)."""
    return F.to_date(F.col("pickup_datetime"))


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per distinct pickup date of the clean trips, with calendar attributes.

    The distinct runs first on the date alone (a partial aggregate per task),
    so the attributes are derived once per date.
    """
    dates = clean.select(pickup_date().alias("d")).distinct()
    return _cast_to(dates.select(*date_attributes(F.col("d"))), DIM_DATE_FIELDS)


# ---------------------------------------------------------------- dim_provider


def provider_name(licence: Column) -> Column:
    """Provider name of a licence code; any other code is Unknown."""
    name = F.lit(UNKNOWN)
    for code, label in reversed(list(PROVIDER_NAMES.items())):
        name = F.when(licence == code, F.lit(label)).otherwise(name)
    return name


def dim_provider(clean: DataFrame) -> DataFrame:
    """One row per distinct licence, numbered 1..n in code-point order of the licence.

    A NULL licence, if any, is kept as a row so the not-null check reports it.
    """
    licences = clean.select("hvfhs_license_num").distinct()
    numbered = licences.select(
        F.row_number().over(Window.orderBy(F.col("hvfhs_license_num").asc_nulls_first())).alias("provider_id"),
        "hvfhs_license_num",
        provider_name(F.col("hvfhs_license_num")).alias("provider_name"),
    )
    return _cast_to(numbered, DIM_PROVIDER_FIELDS)


# ---------------------------------------------------------------- fact_trip


def is_airport_trip() -> Column:
    """Either end of the trip is an airport zone; the airport fee is ignored."""
    return F.col("pu_location_id").isin(*AIRPORT_ZONES) | F.col("do_location_id").isin(*AIRPORT_ZONES)


def fact_keys() -> list[Column]:
    """date_id and time_id from the pickup time, without a lookup."""
    return [
        date_key(F.col("pickup_datetime")).alias("date_id"),
        F.hour(F.col("pickup_datetime")).alias("time_id"),
    ]


def _fact_select(df: DataFrame, with_ids: bool, narrow: bool = True) -> DataFrame:
    keys = fact_keys()
    cols = []
    for name, typ in FACT_FIELDS:
        if name == "date_id":
            expr = keys[0].cast(typ)
        elif name == "time_id":
            expr = keys[1].cast(typ)
        elif name == "is_airport_trip":
            expr = is_airport_trip()
        elif name in ("trip_id", "provider_id") and not with_ids:
            continue
        else:
            expr = F.col(name).cast(typ) if narrow else F.col(name)
        cols.append(expr.alias(name))
    return df.select(*cols)


def _with_provider(clean: DataFrame, providers: DataFrame, how: str = "inner") -> DataFrame:
    known = checked_broadcast(providers.where("hvfhs_license_num IS NOT NULL").select("hvfhs_license_num", "provider_id"))
    return clean.join(known, "hvfhs_license_num", how)


def fact_trip(clean: DataFrame, providers: DataFrame) -> DataFrame:
    """The trip fact: clean trips with their provider id, keys and airport flag.

    `clean` must carry trip_id. The provider dimension is broadcast after a
    size check, so the fact keeps the clean table's partitioning.
    """
    return _fact_select(_with_provider(clean, providers), with_ids=True)


def fact_trip_unchecked(clean_wide: DataFrame, providers: DataFrame) -> DataFrame:
    """The fact before narrowing to stored types, for the checks; trips without a licence have no provider."""
    return _fact_select(_with_provider(clean_wide, providers, "left"), with_ids=True, narrow=False)


def fact_measures(clean: DataFrame) -> DataFrame:
    """The fact's keys and measures for reports: no trip_id and no provider join.

    No report reads trip_id or provider_id, so reports built on this frame
    skip numbering trips and joining the provider dimension.
    """
    return _fact_select(clean, with_ids=False)
