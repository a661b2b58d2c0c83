"""Calendar attributes of a date, as plain column expressions.

Everything here depends only on the date value, never on the session time
zone or locale, so a rebuild in another zone gives the same dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# English weekday names, Sunday first (Sunday is weekday 0).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Names are right-padded with blanks to this many characters.
NAME_WIDTH = 9


def date_key(d: Column) -> Column:
    """yyyyMMdd as an int, computed arithmetically (no string formatting)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("smallint")


def month_name(d: Column) -> Column:
    """English month name padded to 9 characters."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.rpad(F.element_at(names, F.month(d)), NAME_WIDTH, " ")


def day_name(d: Column) -> Column:
    """English weekday name padded to 9 characters."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.rpad(F.element_at(names, F.dayofweek(d)), NAME_WIDTH, " ")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)


def iso_week(d: Column) -> Column:
    """ISO 8601 week number; 2027-01-01 is in week 53."""
    return F.weekofyear(d).cast("smallint")


def date_attributes(d: Column) -> list[Column]:
    """The ten dim_date columns for a date column, in table order."""
    return [
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        F.month(d).cast("smallint").alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
        iso_week(d).alias("week_of_year"),
    ]


def date_from_key(date_id: Column) -> Column:
    """The date of a yyyyMMdd int key."""
    return F.make_date(
        (date_id / 10000).cast("int"), ((date_id / 100).cast("int") % 100), date_id % 100
    )
