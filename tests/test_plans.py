"""Physical-plan properties: the work stays in the JVM, scans are shared and filters are pushed."""

from __future__ import annotations

import contextlib
import io

from stratum.jobs import common, extraction
from stratum.operators import quality
from stratum.operators.cleanse import to_silver
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleansing_runs_without_python(spark):
    text = plan(to_silver(common.bronze_rows(spark, data_dir("sf0.001"))))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_row_rules_share_one_scan(spark):
    silver = common.silver_rows(spark, data_dir("sf0.001"))
    rules = [r for r in quality.silver_rules() if r.kind != "duplicates"]
    text = plan(quality.report(silver, rules))
    # the silver rows come from one landed-body scan plus the narrow scans that choose pages
    assert text.count("ReadSchema: struct<response_id:bigint,run_id:bigint,status:int,body:string>") == 1


def test_newest_run_filter_reaches_the_scan(spark):
    text = plan(common.bronze_rows(spark, data_dir("sf0.001")))
    assert "EqualTo(run_id," in text
    body_scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "body" in line]
    assert body_scans and all("fetched_at" not in line for line in body_scans)


def test_page_choice_never_shuffles_bodies(spark):
    text = plan(extraction.json_scan(spark, data_dir("sf0.001")))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert exchanges, "the page choice should shuffle narrow keys"
    assert all("body" not in line for line in exchanges)
