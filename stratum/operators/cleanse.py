"""Cleansing of raw listing rows into silver rows.

Every step is a column expression, so the whole cleansing is one projection inside one generated
code stage: no shuffle, no Python.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions import (
    fold_case,
    lower_trim,
    merge_address,
    parse_decimal_comma,
    reset_out_of_range,
    sanitize_url,
)
from stratum.schemas import LATITUDE_RANGE, LONGITUDE_RANGE, SILVER_FIELDS, URL_PREFIX


def fold_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Lower-case ``cols`` and keep their spaces."""
    return df.withColumns({c: fold_case(c) for c in cols})


def to_silver(raw: DataFrame) -> DataFrame:
    """Cleanse raw listing rows into the 13 silver columns, one row per raw row.

    name, country, state, street: lower-cased and stripped. brewery_type, city: lower-cased only.
    address: the three address lines merged. longitude, latitude: parsed floats, reset to 0 beyond
    range. website_url: kept only when it starts with 'http'. id, postal_code, phone: unchanged.
    """
    return raw.select(
        "id",
        lower_trim("name").alias("name"),
        fold_case("brewery_type").alias("brewery_type"),
        fold_case("city").alias("city"),
        "postal_code",
        lower_trim("country").alias("country"),
        reset_out_of_range(parse_decimal_comma("longitude"), *LONGITUDE_RANGE).alias("longitude"),
        reset_out_of_range(parse_decimal_comma("latitude"), *LATITUDE_RANGE).alias("latitude"),
        "phone",
        sanitize_url("website_url", URL_PREFIX, "").alias("website_url"),
        lower_trim("state").alias("state"),
        lower_trim("street").alias("street"),
        merge_address("address_1", "address_2", "address_3").alias("address"),
    ).select(*SILVER_FIELDS)


def as_stored_city(df: DataFrame, col: str = "city") -> DataFrame:
    """A city of '' as the partitioned silver table returns it: NULL."""
    return df.withColumn(col, F.when(F.col(col) != "", F.col(col)))
