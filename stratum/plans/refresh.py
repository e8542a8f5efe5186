"""The scheduled refresh: probe the source, land a run, then bronze, silver and gold.

Each stage reports its rules as rows (stage, rule, severity, violations, passed). A failing
``error`` rule stops the run after its stage: later stages report nothing and their tables are not
replaced. ``warn`` rules never stop it. Silver and gold are checked *before* they are published.

With ``resume=True`` a finished stage leaves a marker (with its report rows) under the run's
snapshot id; a rerun for the same snapshot skips marked stages and returns their recorded rows. As
every table replacement is atomic, a stop at any point leaves each table either as it was or fully
replaced, and the rerun finishes with the same tables and rows as one uninterrupted run.

:func:`refresh` takes the newest run. :func:`catch_up` takes all runs that were not processed yet, one
after the other, and keeps a record of each, so it can stop after any of them.
"""

from __future__ import annotations

import json
from contextlib import closing
from functools import cached_property
from typing import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators import quality
from stratum.plans import layers
from stratum.plans.layers import LayerPaths
from stratum.plans.spec import DIRECTORY, LayerSpec
from stratum.schemas import RAW_FIELDS
from stratum.sources import landing, metadata, tables
from stratum.sources.records import parse_records

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

STAGES = ("source", "bronze", "silver", "gold")


OUTCOME_SCHEMA = "run_id long, failed_stage string, bronze_run_id long, silver_run_id long, gold_run_id long"


def _rows(stage: str, report: DataFrame) -> list[dict]:
    return [
        {"stage": stage, "rule": r["rule"], "severity": r["severity"],
         "violations": int(r["violations"]), "passed": bool(r["passed"])}
        for r in report.collect()
    ]


def _record(paths: LayerPaths, snapshot_id: str, name: str) -> str:
    return f"{paths.landing}/_refresh/{snapshot_id}/{name}.json"


def _failed(rows: list[dict]) -> str | None:
    """The first stage with a failing error rule."""
    return next((r["stage"] for r in rows if r["severity"] == quality.ERROR and not r["passed"]), None)


class Fetched:
    """What was fetched from the source for some runs.

    The input tables are read when this is first asked for, once for all the runs and not once for each.
    """

    def __init__(self, run_ids: Sequence[int], runs: DataFrame, meta: DataFrame, responses: DataFrame):
        self.runs, self.meta, self.responses = (df.where(F.col("run_id").isin(*run_ids)) for df in (runs, meta, responses))

    @cached_property
    def superseded(self) -> DataFrame:
        """The few responses that were fetched again later; kept, as the counts and each run need them."""
        return landing.superseded_responses(self.responses).persist()

    @cached_property
    def counts(self) -> dict[int, Row]:
        """By run: the reported total, the number of planned pages, and how many landed for these."""
        chosen = landing.landed_responses(self.responses, superseded=self.superseded)
        landed = chosen.groupBy(*landing.PAGE_KEY).agg(F.count(F.lit(1)).alias("landed"))
        planned = metadata.plan_pages(self.meta, self.runs).join(landed, landing.PAGE_KEY, "left")
        pages = planned.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"), F.sum("landed").alias("landed"))
        totals = metadata.run_totals(self.meta).select("run_id", "total").join(pages, "run_id", "left")
        return {r.run_id: r for r in totals.fillna(0, ["pages", "landed"]).collect()}

    def pages(self, run_id: int) -> DataFrame:
        """The landed responses of one run."""
        own = F.col("run_id") == run_id
        return landing.landed_responses(self.responses.where(own), superseded=self.superseded.where(own))

    def close(self) -> None:
        if "superseded" in self.__dict__:
            self.superseded.unpersist()


def refresh(
    spark: SparkSession,
    runs: DataFrame,
    meta: DataFrame,
    responses: DataFrame,
    paths: LayerPaths,
    resume: bool = False,
    spec: LayerSpec = DIRECTORY,
) -> DataFrame:
    """Run the whole refresh for the newest committed run; returns every rule evaluated."""
    run_id, snapshot_id = landing.require_latest_committed(runs)
    with closing(Fetched([run_id], runs, meta, responses)) as fetched:
        rows = refresh_run(spark, run_id, snapshot_id, fetched, paths, resume, spec)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def refresh_run(
    spark: SparkSession,
    run_id: int,
    snapshot_id: str,
    fetched: Fetched,
    paths: LayerPaths,
    resume: bool = False,
    spec: LayerSpec = DIRECTORY,
) -> list[dict]:
    """The refresh for one of the ``fetched`` runs; returns the rules evaluated until a stage failed."""

    def source_stage() -> list[dict]:
        row = fetched.counts.get(run_id)
        bad = 0 if row and row.total and row.total > 0 else 1
        complete = row is not None and 0 < row.pages == row.landed
        landing.land_snapshot(fetched.pages(run_id), paths.landing, snapshot_id, complete)
        return [{"stage": "source", "rule": "source_not_empty", "severity": quality.ERROR,
                 "violations": bad, "passed": bad == 0}]

    def bronze_stage() -> list[dict]:
        bodies = landing.landed_bodies(spark, paths.landing, snapshot_id)
        records = parse_records(bodies).select(*RAW_FIELDS)
        bronze = layers.write_bronze(records, paths.bronze, snapshot_id, spec)
        return _rows("bronze", quality.report(bronze, [quality.unique(spec.key, "unique_id")]))

    def silver_stage() -> list[dict]:
        silver = spec.cleanse(layers.read_bronze(spark, paths.bronze, spec))
        rows = _rows("silver", quality.report(silver, spec.silver_rules()))
        if not _failed(rows):
            tables.overwrite(silver, paths.silver, partition_by=list(spec.partition_by))
        return rows

    def gold_stage() -> list[dict]:
        stored = layers.read_silver(spark, paths.silver, spec)
        rows = _rows("gold", quality.report(stored, [quality.unique(spec.key, "unique_id")]))
        gold = layers.gold_counts(stored, spec)
        rows += _rows("gold", quality.gold_rules(gold))
        if not _failed(rows):
            tables.overwrite(gold, paths.gold)
        return rows

    out: list[dict] = []
    for name, work in zip(STAGES, (source_stage, bronze_stage, silver_stage, gold_stage), strict=True):
        marker = _record(paths, snapshot_id, name)
        if resume and tables.exists(spark, marker):
            rows = json.loads(tables.read_text_file(spark, marker))
        else:
            rows = work()
            tables.write_text_file(spark, marker, json.dumps(rows))
        out += rows
        if _failed(rows):
            break
    return out


def catch_up(
    spark: SparkSession,
    runs: DataFrame,
    meta: DataFrame,
    responses: DataFrame,
    paths: LayerPaths,
    spec: LayerSpec = DIRECTORY,
) -> DataFrame:
    """Refresh from every run that was not processed yet, oldest first.

    Returns a row per run: the stage that failed ('extract' for an uncommitted run), and the runs whose
    rows bronze, silver and gold hold after it. Bronze is replaced unless the source stage fails; silver
    and gold only if their error rules pass.

    The outcome of every run is stored beside the landed pages. A run with an outcome is never processed
    again, and one that was interrupted goes on at the stage where it stopped. An uncommitted run may
    still be going on; its outcome is final once a later run is complete.
    """
    listed = runs.select("run_id", "snapshot_id", "committed").orderBy("snapshot_id").collect()  # a row per run
    newest = max((r.snapshot_id for r in listed if r.committed), default="")
    stored = {r.run_id: _record(paths, r.snapshot_id, "outcome") for r in listed}
    stored = {run_id: path for run_id, path in stored.items() if tables.exists(spark, path)}
    waiting = [r.run_id for r in listed if r.committed and r.run_id not in stored]
    held: dict = dict.fromkeys(STAGES[1:])
    out = []
    with closing(Fetched(waiting, runs, meta, responses)) as fetched:
        for run in listed:
            if run.run_id in stored:
                outcome = json.loads(tables.read_text_file(spark, stored[run.run_id]))
            else:
                failed = "extract"
                if run.committed:
                    rows = refresh_run(spark, run.run_id, run.snapshot_id, fetched, paths, resume=True, spec=spec)
                    failed = _failed(rows)
                    passed = STAGES[1 : STAGES.index(failed) if failed else None]
                    replaced = {*passed, *(["bronze"] if failed != "source" else [])}
                    held |= dict.fromkeys(replaced, run.run_id)
                outcome = {"failed_stage": failed, "held": held}
                if run.snapshot_id <= newest:
                    tables.write_text_file(spark, _record(paths, run.snapshot_id, "outcome"), json.dumps(outcome))
            held = dict(outcome["held"])
            out.append((run.run_id, outcome["failed_stage"], *(held[layer] for layer in STAGES[1:])))
    return spark.createDataFrame(out, OUTCOME_SCHEMA)
