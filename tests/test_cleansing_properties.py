"""Money and integer cleansing against plain-Python versions of the same
rules, over generated cell texts (evaluated in one Spark job per example)."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import clean_integers, clean_money

MISSING = {"", "null", "none", "nan"}

money_texts = st.text(alphabet="0123456789.,  -₽руб.RUBNa\t", min_size=0, max_size=9)
int_texts = st.one_of(
    st.integers(-500, 500).map(str),
    st.floats(-500, 500, allow_nan=False).map(lambda x: f"{x:.3f}"),
    st.text(alphabet="0123456789.-e+ x", min_size=0, max_size=6),
).filter(lambda t: _in_smallint(t))


def _in_smallint(text) -> bool:
    """False for texts that read as numbers outside smallint (those fail the job)."""
    value = integer_rule(text)
    return value is None or -32768 <= value <= 32767


def _clean(text):
    if text is None:
        return None
    t = text.strip()
    return None if t.lower() in MISSING else t


def money_rule(text):
    t = _clean(text)
    if t is None:
        return None
    digits = re.sub(r"[^0-9.,]", "", t).replace(",", ".")
    if not re.fullmatch(r"[0-9]+(\.[0-9]*)?|\.[0-9]+", digits):
        return None
    return Decimal(digits).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def integer_rule(text):
    t = _clean(text)
    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    value = float(t)
    return value if math.isinf(value) else int(value)


@pytest.mark.parametrize("text", ["40000", "1e400"])
def test_integer_outside_smallint_fails_the_job(spark, text):
    with pytest.raises(Exception, match="outside smallint"):
        _run(spark, [text], clean_integers)


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").select("o").collect()]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(money_texts, min_size=30, max_size=80))
def test_money_matches_rule(spark, values):
    got = _run(spark, values, lambda c: clean_money(c)[1])
    assert got == [money_rule(v) for v in values]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(int_texts, min_size=30, max_size=80))
def test_integers_match_rule(spark, values):
    got = _run(spark, values, clean_integers)
    assert got == [integer_rule(v) for v in values]
