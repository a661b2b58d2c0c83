"""Text flag decoding."""

from __future__ import annotations

from pyspark.sql import Column


def yes_flag(c: Column) -> Column:
    """True only for exactly 'Y'; NULL stays NULL; anything else is false."""
    return c == "Y"
