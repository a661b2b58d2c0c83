"""Exact numeric helpers built from Spark column expressions.

Raw amounts arrive as doubles. A warehouse total must not depend on binary
noise such as 0.034999999999999996, so every double is first taken to 15
significant digits (the precision a double reliably carries) and only then
rounded half away from zero to its stored scale. Means and medians are taken
over exact decimals and rounded once at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Significant decimal digits kept from a double before rounding.
DOUBLE_DIGITS = 15


# The longest method, in bytes, that Java's HotSpot compiles; longer ones stay interpreted.
LONGEST_COMPILED = "8000"


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """Have Spark split the code of stages that round many columns, for the jobs that run inside.

    Spark writes a stage as one Java method, which the rounding of a whole trip makes too
    long to be compiled. Results are the same either way. The setting is put back at the end.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, LONGEST_COMPILED)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.nanvl(c, F.lit(None).cast("double"))


# Amounts from this size on are held at it. No stored type takes it, so builds
# and reports fail on such a value and the domain check lists it.
LARGEST = 1e12


def round_double(x: Column, scale: int) -> Column:
    """Round a double half away from zero to `scale` places, after keeping 15 significant digits.

    Binary noise such as 0.034999999999999996 moves a tie by less than half a unit
    of the 15th digit, so that much is added before the number is cut to whole
    units. The units stay whole numbers until one multiplication makes them a
    decimal(18, scale).
    """
    units = F.least(F.abs(x), F.lit(LARGEST)) * 10**scale
    noise = F.lit(0.5) * F.pow(F.lit(10.0), F.floor(F.log10(F.greatest(units, F.lit(0.1)))) - (DOUBLE_DIGITS - 1))
    whole = F.floor(units + 0.5 + noise)
    return _in_units(F.when(x < 0, -whole).when(x.isNotNull(), whole), scale)


def _in_units(units: Column, scale: int) -> Column:
    """A whole number of the last place's units as decimal(18, scale)."""
    return (units.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(T.DecimalType(18, scale))


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact elapsed microseconds between two zoneless timestamps."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def _half_away_ratio(numer: Column, denom: int) -> Column:
    """numer / denom rounded half away from zero, for whole numbers and an even denominator."""
    whole = F.call_function("div", F.abs(numer) + denom // 2, F.lit(denom))
    return F.when(numer < 0, -whole).otherwise(whole)


def minutes_from_micros(micros: Column, scale: int = 2) -> Column:
    """Microseconds as minutes, rounded half away from zero; decimal(18, scale)."""
    return _in_units(_half_away_ratio(micros, 60_000_000 // 10**scale), scale)


def minutes_from_seconds(seconds: Column, scale: int = 2) -> Column:
    """Seconds as minutes, rounded half away from zero; decimal(18, scale).

    Seconds beyond 10**15 are held there, which no stored type takes.
    """
    held = F.greatest(F.least(seconds, F.lit(10**15)), F.lit(-(10**15)))
    return _in_units(F.when(seconds.isNotNull(), _half_away_ratio(held * 10**scale, 60)), scale)
