"""Field lists, schemas and the fixed parameters of the directory's data checks."""

from pyspark.sql import types as T

# The 16 text fields of a raw listing record, in raw-table order.
RAW_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province",
    "postal_code", "country", "longitude", "latitude", "phone", "website_url", "state", "street",
]

RAW_RECORD = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

# Silver (cleansed) columns, in table order; the address lines and state_province are gone and the
# merged address is last.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brewery_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("phone", T.StringType()),
        T.StructField("website_url", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)
SILVER_FIELDS = [f.name for f in SILVER_SCHEMA.fields]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("brewery_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

BRONZE_SCHEMA = RAW_RECORD

# Change-feed columns in table order (listing_changes).
CHANGE_FIELDS = ["change_id", "op", "changed_at", "received_at"] + RAW_FIELDS

# Accepted listing types (the type check's allow-list).
ACCEPTED_TYPES = [
    "micro", "nano", "regional", "brewpub", "large", "planning", "bar", "contract", "proprietor", "closed",
]

# Accepted countries after lower-casing and trimming (the country check's allow-list).
ACCEPTED_COUNTRIES = [
    "austria", "england", "france", "ireland", "isle of man", "poland", "portugal", "scotland",
    "south korea", "united states",
]

# Accepted postal-code shapes once every digit is masked as 'D'.
POSTAL_MASKS = ["DDDDD", "DDDDD-DDDD"]

# Valid coordinate ranges (inclusive).
LONGITUDE_RANGE = (-180.0, 180.0)
LATITUDE_RANGE = (-90.0, 90.0)

# Website URLs must start with this (case-sensitive) to be kept.
URL_PREFIX = "http"

# Fixed upper bound on a gold count; a count equal to it passes.
GOLD_COUNT_BOUND = 70
