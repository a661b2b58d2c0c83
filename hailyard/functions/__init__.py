"""Column-expression helpers: exact rounding, calendar attributes, flags."""

from hailyard.functions.calendar import date_attributes, date_key, day_name, day_of_week, month_name
from hailyard.functions.flags import yes_flag
from hailyard.functions.numeric import (
    micros_between,
    minutes_from_micros,
    minutes_from_seconds,
    nan_to_null,
    round_double,
)

__all__ = [
    "date_attributes",
    "date_key",
    "day_name",
    "day_of_week",
    "micros_between",
    "minutes_from_micros",
    "minutes_from_seconds",
    "month_name",
    "nan_to_null",
    "round_double",
    "yes_flag",
]
