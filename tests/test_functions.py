"""Cell cleansers and the row fingerprint, against hand-written expectations
and a brute-force Python rendering of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    clean_dates,
    clean_integers,
    clean_money,
    clean_nulls,
    clean_timestamps,
    float_text,
    money_digits,
)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_nulls(spark):
    values = ["  latte ", "\tNULL", "None", "nan", "", None, " card ", "null value", "0"]
    assert _one_column(spark, values, clean_nulls) == [
        "latte", None, None, None, None, None, "card", "null value", "0",
    ]


def test_clean_timestamps_as_coded_and_corrected(spark):
    values = [
        "2024-03-01 10:15:30.123456",
        "2024-03-01 10:15:30",          # whole second: lost as coded, kept corrected
        "2024-03-01T10:15:30.123456",   # T separator
        "2024-03-01 10:15:30.123456+03:00",
        "2024-03-01 10:15:30.1234567",  # seven fraction digits
        "n/a",
        None,
    ]
    as_coded = _one_column(spark, values, clean_timestamps)
    corrected = _one_column(spark, values, lambda c: clean_timestamps(c, corrected=True))
    t = dt.datetime(2024, 3, 1, 10, 15, 30, 123456)
    assert as_coded == [t, None, None, None, None, None, None]
    assert corrected == [t, dt.datetime(2024, 3, 1, 10, 15, 30), None, None, None, None, None]


def test_clean_dates_as_coded_and_corrected(spark):
    values = ["2024-03-01 00:00:00", "2024-03-01", "2024-03-01 00:00:00.5", "2024-02-30 00:00:00", None]
    as_coded = _one_column(spark, values, clean_dates)
    corrected = _one_column(spark, values, lambda c: clean_dates(c, corrected=True))
    d = dt.date(2024, 3, 1)
    assert as_coded == [d, None, None, None, None]
    assert corrected == [d, d, d, None, None]


def test_clean_integers(spark):
    values = ["10", "10.0", "10.9", "-3.7", "24", "x", "inf", " 7 ", None, "1e1"]
    assert _one_column(spark, values, clean_integers) == [10, 10, 10, -3, 24, None, None, 7, None, 10]


def test_clean_money(spark):
    values = ["38.7", "38,70", "38.70 ₽", "RUB 38.70", "-38.70", "NaN", "38,70 руб.", "1 38,70", "1,38.70", None, "0.005"]
    rub = _one_column(spark, values, lambda c: clean_money(c)[1])
    assert rub == [
        Decimal("38.70"), Decimal("38.70"), Decimal("38.70"), Decimal("38.70"), Decimal("38.70"),
        # "38,70 руб." keeps the abbreviation's point, so "38.70." does not parse
        None, None, Decimal("138.70"), None, None, Decimal("0.01"),
    ]


def test_money_numeric_zero_reads_as_missing(spark):
    df = spark.createDataFrame([("0", "n"), ("0", "s"), ("0.0", "n")], "v string, k string")
    got = [r[0] for r in df.select(money_digits("v", "k")).collect()]
    assert got == [None, "0", None]


@pytest.mark.parametrize("text", ["38.7", "30", "30.00", "0.00001", "123456.789", "0.1", "1234567.5", "99.99"])
def test_float_text_matches_python_repr(spark, text):
    got = spark.range(1).select(float_text(F.lit(text), F.lit(text).cast("double"))).first()[0]
    assert got == repr(float(text))


def _python_fingerprint(fields: dict) -> str:
    """Brute-force rendering of the fingerprint rule in plain Python."""
    parts = []
    for name in sorted(fields):
        value = fields[name]
        if value is None:
            continue
        if isinstance(value, dt.datetime):
            text = str(value.replace(tzinfo=dt.timezone.utc))
        else:
            text = str(value)
        parts.append(f"{name}={text}")
    return hashlib.md5("".join(parts).encode("utf-8")).hexdigest()


def test_fingerprint_matches_brute_force(spark):
    from tillroll.operators.projection import type_cells

    cells = [
        # made-up workbook rows for the test, including odd cells
        (1, 2, "2024-03-01 00:00:00", "2024-03-01 10:15:30.500000", "10.0", " Card ", "ANON-0001",
         "38,70 руб.", "Latte", "Morning", "Fri", "Mar", "5", "3", "sssssnssssss"),
        (1, 3, "2024-03-01 00:00:00", "2024-03-01 11:00:00.000000", None, "cash", "None",
         "30", "Кофе – тёмный", None, "Fri", "Mar", "5", "3", "sssssnssssss"),
        (1, 4, None, None, "24", None, None, None, None, None, None, None, None, None, "------------"),
    ]
    schema = ("file_id bigint, sheet_row int, date string, datetime string, hour_of_day string, "
              "cash_type string, card string, money string, coffee_name string, Time_of_Day string, "
              "Weekday string, Month_name string, Weekdaysort string, Monthsort string, cell_kinds string")
    rows = spark.createDataFrame(cells, schema)
    typed = type_cells(rows, ["sheet_row"], corrected=True, with_value=True, with_hash=True)
    typed = typed.orderBy("sheet_row").collect()
    for r in typed:
        d = r.asDict()
        value = d["revenue_value"]
        fields = {
            "sale_date": d["sale_date"], "sale_datetime": d["sale_datetime"],
            "hour_of_day": d["hour_of_day"], "payment_type": d["payment_type"],
            "card_anon_hash": d["card_anon_hash"],
            "revenue_rub": None if value is None else repr(float(value)),
            "coffee_name": d["coffee_name"], "time_of_day": d["time_of_day"],
            "weekday": d["weekday"], "month_name": d["month_name"],
            "weekdaysort": d["weekdaysort"], "monthsort": d["monthsort"],
        }
        assert d["row_hash"] == _python_fingerprint(fields)


def test_fingerprint_of_a_known_row(spark):
    from tests.workbook_tables import workbooks
    from tillroll.operators.projection import type_cells

    _, rows = workbooks(spark, (1, "a.xlsx", "2024-03-03", [("2024-03-01 10:15:50.520", "card", "ANON-0001", "38.70", "Latte")]))
    assert type_cells(rows, [], with_hash=True).first()["row_hash"] == "a844f831dd9c8942c6e9eeb56843cbac"
