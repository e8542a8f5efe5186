"""Jobs over the positions of current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import functions as fx
from stratum.operators import geography
from stratum.operators.changes import current_listings
from stratum.sources import inputs
from stratum.workspace import shared_dir


def _positions(spark: SparkSession, data_dir: str, *places: str) -> DataFrame:
    """id, latitude and longitude of current listings, and normalised place names, '' as NULL; stored."""
    shared_dir(spark)  # where checkpoints go
    current = current_listings(inputs.listing_changes(spark, data_dir), ["latitude", "longitude", *places])
    named = current.withColumns({p: F.nullif(fx.lower_trim(p), F.lit("")) for p in places})
    return geography.positions(named, "id", *places).checkpoint()


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A position for every current listing: its own, or an estimate from its city or state."""
    return geography.fill_positions(_positions(spark, data_dir, "city", "state"))


def nearest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other listings of every current listing that has a valid position."""
    return geography.nearest(_positions(spark, data_dir).where(F.col("latitude").isNotNull()))
