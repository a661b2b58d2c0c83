"""The star derived on the fly from source files, without writing anything.

`SourceStar` declares every layer (staged, clean, dimensions, fact) as a
lazy DataFrame over the raw trip and zone files, so a report or check on it
is a single Catalyst plan: the scan reads only the columns it needs, cleaning
fuses into the scan stage and the fact is aggregated before any join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailyard.operators import clean as clean_ops
from hailyard.operators import star as star_ops
from hailyard.operators.ingest import ingest_filter
from hailyard.sources.trips import read_trips
from hailyard.sources.zones import read_zone_lookup


class SourceStar:
    """Every star table as a lazy plan over one trip file and one zone file."""

    def __init__(self, spark: SparkSession, trips_path: str, zones_path: str):
        self.spark = spark
        self.trips_path = trips_path
        self.zones_path = zones_path

    @cached_property
    def staged(self) -> DataFrame:
        """Trip rows that pass the ingest rules."""
        return ingest_filter(read_trips(self.spark, self.trips_path))

    @cached_property
    def clean_wide(self) -> DataFrame:
        """Clean trips in wide types, without trip_id."""
        return clean_ops.clean_rows(self.staged)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean trips in stored types, numbered 1..N."""
        return clean_ops.clean_trips(self.staged)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star_ops.dim_date(self.clean_wide)

    @cached_property
    def dim_time(self) -> DataFrame:
        return star_ops.dim_time(self.spark)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return star_ops.validated_zones(read_zone_lookup(self.spark, self.zones_path))

    @cached_property
    def dim_provider(self) -> DataFrame:
        return star_ops.dim_provider(self.clean_wide)

    @cached_property
    def fact(self) -> DataFrame:
        """The trip fact with trip_id and provider_id, in stored types; reading it fails as `sound_trips` does."""
        return star_ops.fact_trip(clean_ops.narrow_clean(clean_ops.with_row_ids(self.sound_trips)), self.dim_provider)

    @cached_property
    def fact_unchecked(self) -> DataFrame:
        """The fact with ids before narrowing, for the integrity checks."""
        wide = clean_ops.with_row_ids(self.clean_wide)
        return star_ops.fact_trip_unchecked(wide, self.dim_provider)

    @cached_property
    def sound_trips(self) -> DataFrame:
        """Clean trips; reading one without a licence or with an unlisted zone fails.

        The zone ids are at most 65,536, as their stored type has no more.
        """
        zones = [row.location_id for row in self.dim_zone.select("location_id").collect()]
        listed = F.col("pu_location_id").isin(zones) & F.col("do_location_id").isin(zones)
        sound = (
            F.when(F.col("hvfhs_license_num").isNull(), F.raise_error(F.lit("a clean trip has no licence")))
            .when(~listed, F.raise_error(F.lit("a clean trip's zone has no row in the zone table")))
            .otherwise(F.lit(True))
        )
        return self.clean_wide.where(sound)

    @cached_property
    def measures(self) -> DataFrame:
        """The fact's keys and measures, which is all any report reads."""
        return star_ops.fact_measures(self.sound_trips)

    def unchecked_dimensions(self) -> dict[str, DataFrame]:
        """The dimensions with whatever faults their sources have, for the integrity checks."""
        return {
            "dim_date": self.dim_date,
            "dim_time": self.dim_time,
            "dim_zone": star_ops.conform_zones(read_zone_lookup(self.spark, self.zones_path), narrow=False),
            "dim_provider": self.dim_provider,
        }

    def require_licences(self) -> None:
        """Fail when a clean trip has no licence: such a trip has no provider."""
        if self.clean_wide.where(F.col("hvfhs_license_num").isNull()).limit(1).count():
            raise star_ops.StarBuildError("a clean trip has a NULL hvfhs_license_num")
