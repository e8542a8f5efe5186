"""Input documents and intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratum.workspace import shared_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per document, with ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the folder that all executors share."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so nothing before them runs again when an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
