"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import language
from stratum.llm.jobs import identify_languages


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = identify_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 64)
    words = {"aa": "lorem ipsum dolor", "bb": "xyz qqq wvw"}
    rows = [(k, t * n, lang, 0.5) for n in (1, 40) for k, (lang, t) in enumerate(words.items())]
    train = spark.createDataFrame([*rows, (8, None, "aa", 0.0), (9, "x", None, 0.0)], "doc_id int, text string, lang string, score double")
    odd = [(1, None), (2, ""), (3, "12 !! _"), (4, "wvw " * 900), (5, "dolor"), (5, "dolor"), (None, "dolor")]
    docs = spark.createDataFrame(odd, "doc_id int, text string").withColumn("score", F.lit("x"))
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in language.predict(docs, language.train(train)).collect()))
    assert got == [(0, "aa"), (1, "und"), (2, "und"), (3, "und"), (4, "bb"), (5, "aa"), (5, "aa")]
    nothing = language.train(train.limit(0))
    assert {(r.lang_pred, r.score) for r in language.predict(docs, nothing).collect()} == {("und", 0.0)}
    assert language.predict(docs.limit(0), nothing).count() == 0


def test_rare_languages_are_learned(spark, monkeypatch):
    """Many copies of one text neither crowd out a rare language nor are drawn as a whole."""
    monkeypatch.setattr(language, "TRAINING_TEXTS", 100)
    rows = [(k, "lorem ipsum dolor", "aa") for k in range(4000)] + [(k, f"xyz qqq wvw {k}", "bb") for k in range(4)]
    languages, table = language.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert languages == ["aa", "bb"]
    assert np.exp(table[language.BUCKETS]) == pytest.approx([4000 / 4004, 4 / 4004], rel=1e-4)
    docs = spark.createDataFrame([(1, "wvw qqq"), (2, "dolor")], "doc_id int, text string")
    assert [r.lang_pred for r in language.predict(docs, (languages, table)).orderBy("doc_id").collect()] == ["bb", "aa"]
