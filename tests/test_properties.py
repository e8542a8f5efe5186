"""Property tests: many generated values go through Spark in one DataFrame per example batch."""

from __future__ import annotations

import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum import functions as fx

# Letters, digits, ASCII and no-break spaces, tabs, pipes, and letters whose lower case is special.
ALPHABET = st.sampled_from(list("aZ09 |\t İΣσßŁé,.-+eE") + ["NaN", "Infinity"])
TEXT = st.one_of(st.none(), st.lists(ALPHABET, max_size=12).map("".join))


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in sorted(df.select("i", expr(F.col("v"))).collect())]


@settings(max_examples=10, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_lower_trim_laws(spark, values):
    once = spark_values(spark, values, fx.lower_trim)
    assert once == [None if v is None else v.lower().strip(" ") for v in values]
    assert spark_values(spark, once, fx.lower_trim) == once
    shouted = [None if v is None else "  " + v.upper() + " " for v in values if v is None or v.isascii()]
    plain = [v for v in values if v is None or v.isascii()]
    assert spark_values(spark, shouted, fx.lower_trim) == spark_values(spark, plain, fx.lower_trim)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=30))
def test_merge_address_rule(spark, triples):
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(triples)], "i int, a string, b string, c string")
    got = [r[1] for r in sorted(df.select("i", fx.merge_address("a", "b", "c")).collect())]
    want = []
    for t in triples:
        joined = "|".join(x if x is not None else "" for x in t)
        want.append(None if joined == "||" else joined.replace("||", "").lower().strip(" "))
    assert got == want


NUMBER_TEXT = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=64).map(repr),
    st.decimals(allow_nan=False, allow_infinity=False, places=6).map(lambda d: str(d).replace(".", ",")),
    st.lists(ALPHABET, max_size=8).map("".join),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_coordinate_parse_and_reset(spark, values):
    got = spark_values(spark, values, lambda c: fx.reset_out_of_range(fx.parse_decimal_comma(c), -90.0, 90.0))
    pattern = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)[ \t\n\x0b\f\r]*$")
    for v, g in zip(values, got):
        t = None if v is None else v.replace(",", ".")
        if t is None or not pattern.match(t):
            assert g is None, v
            continue
        x = float(np.float32(float(t.strip())))
        want = 0.0 if math.isnan(x) or not -90.0 <= x <= 90.0 else x
        assert g == want, v
