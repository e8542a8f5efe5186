"""Listing records parsed from landed page bodies (the raw, bronze-shaped rows)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.bodies import parse_listing_body
from stratum.schemas import RAW_FIELDS
from stratum.sources.landing import PAGE_KEY, landed_responses


def parse_records(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per array element of each body: the ``keep`` columns, then the 16 raw fields.

    A body that is not a valid JSON array gives one all-NULL record; '[]' gives none. This is a
    narrow (per-row) step: no shuffle.
    """
    return pages.select(*keep, F.inline(parse_listing_body(F.col("body")))).select(*keep, *RAW_FIELDS)


def run_records(responses: DataFrame, keep: Sequence[str] = ("run_id", "shard", "page")) -> DataFrame:
    """Records of every landed page of every run in ``responses``."""
    return parse_records(landed_responses(responses), keep)


def committed_records(
    responses: DataFrame, runs: DataFrame, keep: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Records of the landed pages of committed runs only (complete snapshots).

    A semi-join keeps the pages of committed runs, so the bodies are not shuffled while the run ids fit
    into a broadcast, and any number of runs works.
    """
    committed = runs.where(F.col("committed")).select("run_id")
    return run_records(responses.join(committed, "run_id", "left_semi"), keep)


def placed_records(responses: DataFrame, first_of: str | None = None) -> DataFrame:
    """Records of the landed pages with their place: run_id, shard, page and position in the page.

    With ``first_of``, a page gives only its first record with each value of that field, and none without
    one. So a value that very many records have stays a row per page.
    """
    pages, records = landed_responses(responses), parse_listing_body(F.col("body"))
    if first_of is None:
        placed = pages.select(*PAGE_KEY, F.posexplode(records).alias("position", "record"))
        return placed.select(*PAGE_KEY, "position", "record.*")
    pages = pages.select(*PAGE_KEY, records.alias("records")).withColumn("values", F.col(f"records.{first_of}"))
    # Without "outer", Spark adds a filter for empty pages, for which it parses each body once more.
    placed = pages.select(*PAGE_KEY, "values", F.posexplode_outer("records").alias("position", "record"))
    first = F.array_position("values", F.col(f"record.{first_of}")) == F.col("position") + 1
    return placed.where(first).select(*PAGE_KEY, "position", "record.*")
