"""Choosing landed pages, landing them as snapshot folders, and finding the newest complete snapshot.

A page can be requested several times (retries after 429/5xx, or a second successful fetch). The
*landed* response of a (run, shard, page) is its status-200 response with the latest fetched_at
(ties: greatest response_id).

Bodies are by far the widest column, so the choice is made on narrow columns only: the few
responses that lose to a later fetch of the same page are found first, and the bodies are then
filtered with an anti-join against those losers. The loser set is broadcast only after a size
check; beyond the bound the anti-join shuffles. Bodies are never shuffled to pick a winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources import tables
from stratum.sources.inputs import checked_broadcast

PAGE_KEY = ["run_id", "shard", "page"]

# Most superseded responses broadcast to the body scan; above this the anti-join is shuffled.
MAX_BROADCAST_LOSERS = 2_000_000

SUCCESS_MARKER = "_SUCCESS"
SNAPSHOT_COL = "snapshot"

# What stands for CR and LF in a landed line.
_BREAKS = "\x1e\x1f"


def superseded_responses(responses: DataFrame) -> DataFrame:
    """run_id and response_id of every status-200 response that is not the landed one for its page."""
    narrow = responses.where(F.col("status") == 200).select(*PAGE_KEY, "response_id", "fetched_at")
    repeated = (
        narrow.groupBy(*PAGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("keep"),
        )
        .where(F.col("fetches") > 1)
    )
    return (
        narrow.join(repeated, PAGE_KEY)
        .where(F.col("response_id") != F.col("keep"))
        .select("run_id", "response_id")
    )


def landed_responses(
    responses: DataFrame, max_broadcast: int = MAX_BROADCAST_LOSERS, superseded: DataFrame | None = None
) -> DataFrame:
    """The landed status-200 response of every (run_id, shard, page), with all its columns.

    ``superseded`` holds the :func:`superseded_responses` if the caller has them already.
    """
    ok = responses.where(F.col("status") == 200)
    losers = superseded_responses(responses) if superseded is None else superseded
    return ok.join(checked_broadcast(losers.select("response_id"), max_broadcast), "response_id", "left_anti")


def one_line(body) -> "F.Column":
    """A body on one line: line breaks become control characters that no valid JSON text holds.

    :func:`landed_bodies` turns them back, so a body is read exactly as it was delivered.
    """
    return F.translate(F.coalesce(body, F.lit("")), "\r\n", _BREAKS)


def landed_bodies(spark: SparkSession, root: str, snapshot_id: str) -> DataFrame:
    """The bodies (column ``body``) landed for one snapshot."""
    lines = spark.read.text(f"{root}/{SNAPSHOT_COL}={snapshot_id}")
    return lines.select(F.translate("value", _BREAKS, "\r\n").alias("body"))


def land_pages(pages: DataFrame, root: str, complete_snapshots: list[str]) -> None:
    """Store landed bodies, one per line, in one folder per snapshot under ``root``.

    ``pages`` has ``snapshot_id`` and ``body``. Only the snapshots present in ``pages`` are
    replaced (dynamic partition overwrite), so older snapshots stay. A ``_SUCCESS`` marker is then
    written into each snapshot folder listed in ``complete_snapshots``; readers ignore folders
    without it.
    """
    spark = pages.sparkSession
    with tables.partitioned_write_settings(spark):
        (
            pages.select(F.col("snapshot_id").alias(SNAPSHOT_COL), one_line(F.col("body")).alias("value"))
            .hint("rebalance", SNAPSHOT_COL)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SNAPSHOT_COL)
            .text(root)
        )
    for snap in complete_snapshots:
        folder = f"{root}/{SNAPSHOT_COL}={snap}"
        if not tables.exists(spark, folder):
            spark.createDataFrame([], "value string").write.mode("overwrite").text(folder)
        tables.write_text_file(spark, f"{folder}/{SUCCESS_MARKER}", "")


def land_snapshot(pages: DataFrame, root: str, snapshot_id: str, complete: bool) -> None:
    """Replace the landed bodies of one snapshot with those of ``pages``, which may have none.

    The folder carries the success marker only if the snapshot is ``complete``.
    """
    spark, folder = pages.sparkSession, f"{root}/{SNAPSHOT_COL}={snapshot_id}"
    lines = pages.select(one_line(F.col("body")).alias("value"))
    lines.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(folder)
    if complete:
        tables.write_text_file(spark, f"{folder}/{SUCCESS_MARKER}", "")


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Snapshot ids under ``root`` whose folder carries the success marker, oldest first."""
    fs, p = tables._fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(SNAPSHOT_COL + "="):
            snap = name.split("=", 1)[1]
            if fs.exists(tables._path(spark, f"{root}/{name}/{SUCCESS_MARKER}")):
                found.append(snap)
    return sorted(found)


def read_latest_snapshot(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """(snapshot id, bodies) of the newest complete landed snapshot; fails when there is none."""
    snaps = complete_snapshots(spark, root)
    if not snaps:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    latest = snaps[-1]
    return latest, landed_bodies(spark, root, latest)


def latest_committed_run(runs: DataFrame) -> DataFrame:
    """One row (run_id, snapshot_id): the committed run with the greatest snapshot_id."""
    return (
        runs.where(F.col("committed"))
        .agg(F.max_by(F.struct("run_id", "snapshot_id"), F.col("snapshot_id")).alias("r"))
        .where(F.col("r").isNotNull())
        .select("r.run_id", "r.snapshot_id")
    )


def require_latest_committed(runs: DataFrame) -> tuple[int, str]:
    """(run_id, snapshot_id) of the newest committed run, read as two scalars; fails when none."""
    row = latest_committed_run(runs).first()
    if row is None:
        raise LookupError("no committed extraction run")
    return int(row["run_id"]), row["snapshot_id"]
