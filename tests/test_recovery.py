"""Repairs of a small, made-up warehouse, with the rows that each must leave."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tests.workbook_tables import SALES, workbooks
from tillroll.operators.incremental import auto_windows, export_restatements
from tillroll.plans.loads import Pipeline
from tillroll.sources.layers import LayerStore

EARLY = ("2024-03-01 08:00:00.500", "cash", None, "20.00", "Latte")
LATER = ("2024-03-03 11:00:00.600", "card", "ANON-0003", "50.00", "Latte")
LAST = ("2024-03-05 11:00:00.700", "card", "ANON-0003", "10.00", "Latte")


def new_store(spark, bootstrap=True):
    store = LayerStore(spark, os.path.join(tempfile.mkdtemp(prefix="recovery-"), "layers"))
    if bootstrap:
        store.bootstrap()
    return store


def loaded_store(spark):
    """A warehouse that a run of March 3rd filled from one workbook."""
    store = new_store(spark)
    files, rows = workbooks(spark, (1, "a.xlsx", "2024-03-03 01:00:00", SALES))
    windows = auto_windows(files, store.read("stg"), "2024-03-03 00:00:00")
    Pipeline(spark, store, "corrected").run(files, rows, windows, "2024-03-03 02:00:00").raise_if_failed()
    return store


def mart(store):
    return {r.sale_date.day: (str(r.total_revenue_rub), r.total_units_sold, r.top_hour) for r in store.read("dm").collect()}


def keys(store):
    return sorted((r.src_name, r.sale_datetime, r.row_hash) for r in store.read("stg").collect())


def files_of(store, day):
    return sorted(os.listdir(os.path.join(store.path("stg"), f"event_date={day}")))


def test_restated_days(spark):
    edited = (*SALES[3][:3], "26.00", SALES[3][4])
    second = [SALES[0], SALES[1], EARLY, edited, SALES[4], LATER]
    got = export_restatements(*workbooks(
        spark,
        (1, "a.xlsx", "2024-03-03 01:00:00", SALES),
        (2, "a.xlsx", "2024-03-04 01:00:00", second),
        (3, "a.xlsx", "2024-03-04 01:05:00", second),
        (4, "a.xlsx", "2024-03-05 01:00:00", second[3:]),
        (5, "b.xlsx", "2024-03-05 01:00:00", SALES),
    )).orderBy("file_id", "sale_date").collect()
    money = Decimal
    first, next_day = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert [tuple(r) for r in got] == [
        # One sale left and a cheaper one came: as many units, other revenue.
        (2, first, "a.xlsx", 1, 3, 3, money("107.40"), money("97.40")),
        (2, next_day, "a.xlsx", 1, 2, 2, money("65.01"), money("66.01")),
        (4, first, "a.xlsx", 3, 3, 0, money("97.40"), money("0.00")),
    ]
