"""The three layer jobs: raw records into bronze, cleansed rows into silver, counts into gold.

Each job reads its input, runs its blocking gate *before* writing anything, then replaces its
table through :mod:`stratum.sources.tables`, so a failed gate or a failed write leaves the previous
table readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import gate_unique
from stratum.operators.summarize import count_by
from stratum.schemas import GOLD_SCHEMA, RAW_FIELDS
from stratum.sources import tables
from stratum.sources.landing import require_latest_committed
from stratum.sources.records import run_records
from stratum.plans.spec import DIRECTORY, LayerSpec

SILVER_PARTITION = DIRECTORY.partition_by[0]
GOLD_KEYS = tuple(DIRECTORY.group_by)


@dataclass(frozen=True)
class LayerPaths:
    """Locations of the landing folder and the three layer tables."""

    landing: str
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "LayerPaths":
        root = root.rstrip("/")
        return cls(f"{root}/landing", f"{root}/bronze", f"{root}/silver", f"{root}/gold")


def newest_run_records(runs: DataFrame, responses: DataFrame) -> tuple[int, str, DataFrame]:
    """(run_id, snapshot_id, records) of the newest committed run; fails when none is committed.

    The run id is a literal filter, so only that run's pages are read from the Parquet scan.
    """
    run_id, snapshot_id = require_latest_committed(runs)
    pages = responses.where(F.col("run_id") == F.lit(run_id))
    return run_id, snapshot_id, run_records(pages, keep=()).select(*RAW_FIELDS)


def landed_fingerprint(responses: DataFrame, run_id: int) -> str:
    """Names the set of responses landed for a run; it changes when a page is fetched again."""
    pages = responses.where((F.col("run_id") == run_id) & (F.col("status") == 200))
    page = F.struct("run_id", "shard", "page")
    newest = pages.groupBy(page.alias("p")).agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("id")
    )
    row = newest.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def write_bronze(
    records: DataFrame,
    path: str,
    snapshot_id: str | None = None,
    spec: LayerSpec = DIRECTORY,
    landed: str | None = None,
) -> DataFrame:
    """Replace the bronze table with ``records`` (the raw fields) and return it read back.

    The table notes the snapshot it was loaded from, so later stages can tell whether the
    layers built on top of it are current.
    """
    fields = spec.raw_schema.fieldNames()
    tables.overwrite(records.select(*fields), path, notes={"snapshot_id": snapshot_id, "landed": landed})
    return read_bronze(records.sparkSession, path, spec)


def read_bronze(spark: SparkSession, path: str, spec: LayerSpec = DIRECTORY) -> DataFrame:
    """The stored bronze table with the raw schema."""
    return tables.read(spark, path, spec.raw_schema)


def build_silver(
    bronze: DataFrame, path: str, bronze_version: int | None = None, spec: LayerSpec = DIRECTORY
) -> DataFrame:
    """Refuse duplicate keys (NULL included), cleanse every row, write laid out by the partition
    columns (for the directory: by city).

    A city of '' is stored, like NULL, in the default partition and reads back as NULL. The table
    notes the bronze version it was cleansed from.
    """
    gate_unique(bronze, spec.key)
    tables.overwrite(
        spec.cleanse(bronze), path, partition_by=list(spec.partition_by),
        notes={"bronze_version": bronze_version},
    )
    return read_silver(bronze.sparkSession, path, spec)


def current_bronze(spark: SparkSession, runs: DataFrame, responses: DataFrame, path: str,
                   rebuild: bool = False) -> int:
    """Make sure bronze holds the newest committed snapshot; returns the bronze version.

    Bronze is loaded unless it already came from the very responses that are landed now.
    """
    run_id, snapshot_id, records = newest_run_records(runs, responses)
    stored, landed = tables.current(spark, path), landed_fingerprint(responses, run_id)
    held = stored["notes"] if stored else {}
    if rebuild or (held.get("snapshot_id"), held.get("landed")) != (snapshot_id, landed):
        write_bronze(records, path, snapshot_id, landed=landed)
        stored = tables.current(spark, path)
    return stored["version"]


def current_silver(spark: SparkSession, bronze_path: str, silver_path: str, bronze_version: int,
                   rebuild: bool = False, spec: LayerSpec = DIRECTORY) -> int:
    """Make sure silver is cleansed from the given bronze version; returns the silver version."""
    stored = tables.current(spark, silver_path)
    if rebuild or stored is None or stored["notes"].get("bronze_version") != bronze_version:
        bronze = tables.read(spark, bronze_path, spec.raw_schema, version=bronze_version)
        build_silver(bronze, silver_path, bronze_version, spec)
        stored = tables.current(spark, silver_path)
    return stored["version"]


def read_silver(spark: SparkSession, path: str, spec: LayerSpec = DIRECTORY) -> DataFrame:
    """The stored silver table with its declared types and column order (city stays text)."""
    return tables.read(spark, path, spec.silver_schema)


def gold_counts(silver: DataFrame, spec: LayerSpec = DIRECTORY) -> DataFrame:
    """Rows per group (for the directory: per city and type); NULL is a value of either key."""
    keys = list(spec.group_by)
    return count_by(silver, keys).select(*keys, F.col("count").cast("bigint").alias("count"))


def build_gold(spark: SparkSession, silver_path: str, gold_path: str, spec: LayerSpec = DIRECTORY) -> DataFrame:
    """Refuse duplicate keys in stored silver, count per group, replace gold."""
    silver = read_silver(spark, silver_path, spec)
    gate_unique(silver, spec.key)
    tables.overwrite(gold_counts(silver, spec), gold_path)
    return tables.read(spark, gold_path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The stored gold table with its declared types."""
    return tables.read(spark, path, GOLD_SCHEMA)
