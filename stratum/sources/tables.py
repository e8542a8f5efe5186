"""Stored tables: plain Parquet folders, and one small file that names those in force.

::

    <table>/v0/, <table>/v1/, ...    each written once, by one Spark job
    <table>/current.json             the folders that make up the table now, and notes of the writer

Parquet alone has no atomic overwrite: a failed ``mode('overwrite')`` leaves the target empty. Here a
job writes to a new folder, and ``current.json`` is replaced when that is complete. So readers see the
previous content or all of the new, and a DataFrame read before keeps its own files. One job at a time
may write a table. Folders no longer in force stay until the table's owner removes them.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CURRENT = "current.json"
_BUCKET_DIR = "_bucket_dir"
#: Session setting: the number of buckets of a new bucketed table.
BUCKETS_SETTING = "stratum.tables.buckets"


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small file; readers see the old text or all of the new.

    The text is written beside the target and renamed.
    """
    fs, target = _fs(spark, path)
    hidden = _path(spark, f"{target.getParent()}/.{target.getName()}-{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(hidden, target, replace)


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


@contextmanager
def partitioned_write_settings(spark: SparkSession):
    """Keep the configured shuffle parallelism for a partitioned write.

    Every output folder costs at least one file per writing task whatever its size, so adaptive
    coalescing (which merges partitions by bytes) would leave a write of many small partitions to
    one or two tasks. Skewed partitions are still split: that is a separate adaptive rule.
    """
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def current(spark: SparkSession, table: str) -> dict | None:
    """``version``, ``folders`` and ``notes`` of a stored table, or None if it was never written."""
    path = f"{table}/{_CURRENT}"
    return json.loads(read_text_file(spark, path)) if exists(spark, path) else None


def _next_version(spark: SparkSession, table: str) -> int:
    """One more than the last folder, whether that was completed or not."""
    fs, p = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return 1 + max((int(n[1:]) for n in names if n[0] == "v" and n[1:].isdigit()), default=-1)


def _write(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Rows of one partition land in few files; one that holds many rows is split over several tasks."""
    if not partition_by:
        df.write.parquet(folder)
        return
    with partitioned_write_settings(df.sparkSession):
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(folder)


def _put_in_force(spark: SparkSession, table: str, state: dict) -> None:
    write_text_file(spark, f"{table}/{_CURRENT}", json.dumps(state, sort_keys=True))


def overwrite(df: DataFrame, table: str, partition_by: Sequence[str] = (), notes: dict | None = None) -> int:
    """Replace the whole table with ``df`` and return the number of the new version."""
    version = _next_version(df.sparkSession, table)
    _write(df, f"{table}/v{version}", partition_by)
    _put_in_force(df.sparkSession, table, {"version": version, "folders": [f"v{version}"], "notes": notes or {}})
    return version


def replace_buckets(
    df: DataFrame, table: str, bucket_col: str, touched: Iterable[int], notes: dict | None = None
) -> int:
    """Replace the buckets listed in ``touched`` with the rows of ``df`` and keep all others.

    ``df`` holds the complete new content of every touched bucket; a touched bucket without a row in
    ``df`` disappears.
    """
    spark = df.sparkSession
    version, before = _next_version(spark, table), current(spark, table)
    _write(df.withColumn(_BUCKET_DIR, F.col(bucket_col)), f"{table}/v{version}", [_BUCKET_DIR])
    names = {f"{_BUCKET_DIR}={b}" for b in touched}
    kept = [f for f in (before["folders"] if before else []) if f.split("/")[-1] not in names]
    new = [f"v{version}/{name}" for name in sorted(names) if exists(spark, f"{table}/v{version}/{name}")]
    _put_in_force(spark, table, {"version": version, "folders": kept + new, "notes": notes or {}})
    return version


def read(
    spark: SparkSession,
    table: str,
    schema: T.StructType | None = None,
    buckets: Iterable[int] | None = None,
    version: int | None = None,
) -> DataFrame:
    """The current rows of a table, with columns in ``schema`` order.

    With a schema, partition values are read as the declared types (a city '007' stays text) and the
    column order is restored. ``buckets`` limits a bucketed table to those buckets; ``version`` reads an
    earlier state of a table that is always replaced as a whole. Raises FileNotFoundError when the table
    was never written.
    """
    state = current(spark, table)
    if state is None:
        raise FileNotFoundError(f"no stored table at {table}")
    folders = state["folders"] if version is None else [f"v{version}"]
    if buckets is not None:
        names = {f"{_BUCKET_DIR}={b}" for b in buckets}
        folders = [f for f in folders if f.split("/")[-1] in names]
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"table {table} has no data in these buckets")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(*(f"{table}/{f}" for f in folders))
    return df if schema is None else df.select(*schema.fieldNames())


def read_or_empty(
    spark: SparkSession, table: str, schema: T.StructType, buckets: Iterable[int] | None = None
) -> DataFrame:
    """Like :func:`read`, but a table that was never written reads as empty."""
    if current(spark, table) is None:
        return spark.createDataFrame([], schema)
    return read(spark, table, schema, buckets)


def bucket_count(spark: SparkSession, table: str, wanted: int | None = None) -> int:
    """The number of buckets that a table's keys are spread over.

    A stored table keeps the number in its notes. A new one gets ``wanted``, else the session's
    ``stratum.tables.buckets``, else one bucket per shuffle partition.
    """
    state = current(spark, table)
    if state and "buckets" in state["notes"]:
        return state["notes"]["buckets"]
    default = spark.conf.get("spark.sql.shuffle.partitions")
    return wanted or int(spark.conf.get(BUCKETS_SETTING, default))


def bucket_of(col: str, buckets: int):
    """Hash bucket of a key column: a stable, non-negative integer below ``buckets``."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")
