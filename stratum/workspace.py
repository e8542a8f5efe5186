"""Where jobs keep the tables they write when the caller gives no explicit location.

The shared folder comes from the session: ``spark.checkpoint.dir`` (the folder a cluster names for
checkpoints, visible to every executor). Only on a local master with no such folder configured do
we create one, so tests and single-machine runs work without set-up; on a cluster an unset folder is
an error, because a machine-local folder would not be visible to executors.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder, the same in every session, so stored tables outlive one.

    Only on a local master without such a setting is it a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-"))
    return sc.getCheckpointDir().rstrip("/")


def dataset_key(data_dir: str) -> str:
    """A short, stable folder name for a folder of input tables."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", norm.rstrip("/").split("/")[-1])[:40]
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def job_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder holding the tables one job writes for one input folder.

    Each job gets its own folder so that a result returned lazily by one job is never replaced by
    another job run later in the same session.
    """
    return f"{shared_dir(spark)}/stratum/{dataset_key(data_dir)}/{job}"
