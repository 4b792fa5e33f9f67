"""Several loads of one small, made-up workbook through all three layers,
under both profiles, with the mart that each must leave."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tests.conftest import SMALL
from tillroll.operators.incremental import auto_windows, fixed_windows
from tillroll.plans.loads import Pipeline
from tillroll.schema import EXPECTED_HEADER
from tillroll.sources.layers import LayerStore
from tillroll.sources.tables import Inputs

PROFILES = ["as_coded", "corrected"]
R1 = ("2024-03-01 10:15:50.520", "card", "ANON-0001", "38.70", "Latte")
R2 = ("2024-03-01 12:10:00.100", "card", "ANON-0002", "38.70", "Cocoa")
R3 = ("2024-03-01 12:40:00.200", "cash", None, "30.00", "Americano")
R4 = ("2024-03-02 09:05:00.300", "card", "ANON-0001", "25.00", "Espresso")
R5 = ("2024-03-02 14:30:00.400", "cash", None, "40.01", "Latte")
BASE = [R1, R2, R3, R4, R5]
FIRST, SECOND, THIRD = "2024-03-01 00:00:00", "2024-03-02 00:00:00", "2024-03-03 00:00:00"
FULL = {1: ("107.40", "35.80", 3, 12, 2), 2: ("65.01", "32.51", 2, 9, 1)}


class Shop:
    """A warehouse that starts empty, and one workbook at a time to load."""

    def __init__(self, spark, profile):
        self.spark, self.run_no = spark, 0
        inputs = Inputs(spark, SMALL)
        self.file_schema, self.row_schema = inputs.sheet_files.schema, inputs.sheet_rows.schema
        self.store = LayerStore(spark, os.path.join(tempfile.mkdtemp(prefix="scenario-"), "layers"))
        self.store.bootstrap()
        self.pipeline = Pipeline(spark, self.store, profile)

    def workbook(self, sales, name="a.xlsx", header=EXPECTED_HEADER):
        files = [(1, name, f"/landing/{name}", dt.datetime(2024, 3, 4), "Sheet1", list(header))]
        rows = []
        for i, (when, pay, card, money, coffee) in enumerate(sales):
            t = dt.datetime.fromisoformat(when)
            rows.append((1, i + 2, f"{t:%Y-%m-%d} 00:00:00", when, str(t.hour), pay, card, money, coffee, "Morning",
                         f"{t:%a}", f"{t:%b}", str(t.isoweekday()), str(t.month), "dsnsssssssnn"))
        return self.spark.createDataFrame(files, self.file_schema), self.spark.createDataFrame(rows, self.row_schema)

    def load(self, sales, lo=None, hi=THIRD, name="a.xlsx"):
        """One run over ``[lo, hi)``, or from the source's mark if ``lo`` is None."""
        files, rows = self.workbook(sales, name)
        windows = fixed_windows(files, lo, hi) if lo else auto_windows(files, self.store.read("stg"), hi)
        self.run_no += 1
        return self.pipeline.run(files, rows, windows, dt.datetime(2024, 3, 5, self.run_no))

    def counts(self):
        return self.store.read("stg").count(), self.store.read("ods").count()

    def mart(self):
        rows = self.store.read("dm").collect()
        return {r.sale_date.day: (str(r.total_revenue_rub), str(r.avg_check_rub), r.total_units_sold, r.top_hour,
                                  r.top_hour_sales) for r in rows}

    def files_of(self, day):
        folder = os.path.join(self.store.path("stg"), f"event_date={day}")
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


@pytest.fixture(params=PROFILES)
def shop(spark, request):
    made = Shop(spark, request.param)
    made.load(BASE, FIRST).raise_if_failed()
    assert made.mart() == FULL and made.counts() == (5, 5)
    return made


@pytest.mark.parametrize("profile", PROFILES)
def test_two_scheduled_runs(spark, profile):
    shop = Shop(spark, profile)
    shop.load(BASE, hi=SECOND).raise_if_failed()
    second = shop.load(BASE, hi=THIRD)
    second.raise_if_failed()
    source = second.reports["staging"].metrics[0]
    assert (source["deleted"], source["loaded"], source["skipped"]) == (1, 3, 2)
    shrunk = FULL | {1: ("30.00", "30.00", 1, 12, 1)}
    assert shop.mart() == (FULL if profile == "corrected" else shrunk)


def test_edited_sale(shop):
    shop.load([R1, (*R2[:3], "40.00", R2[4]), R3, R4, R5], FIRST, SECOND).raise_if_failed()
    assert shop.counts() == (5, 5 if shop.pipeline.corrected else 6)
    assert shop.mart()[1] == ("108.70", "36.23", 3, 12, 2)


def test_emptied_day_leaves_other_days_files_alone(shop):
    before = shop.files_of("2024-03-01")
    shop.load([R1, R2, R3], SECOND).raise_if_failed()
    assert shop.counts() == (3, 3 if shop.pipeline.corrected else 5)
    assert shop.mart() == ({1: FULL[1]} if shop.pipeline.corrected else FULL)
    assert shop.files_of("2024-03-01") == before


def test_late_sale(shop):
    late = [*BASE, ("2024-03-01 08:00:00.500", "cash", None, "20.00", "Latte")]
    shop.load(late).raise_if_failed()
    assert shop.mart() == (FULL if shop.pipeline.corrected else FULL | {2: ("40.01", "40.01", 1, 14, 1)})
    shop.load(late, FIRST, SECOND).raise_if_failed()
    assert shop.mart()[1] == ("127.40", "31.85", 4, 12, 2)


def test_second_source_only_adds_files(shop):
    before = shop.files_of("2024-03-01")
    shop.load(BASE, FIRST, name="b.xlsx").raise_if_failed()
    assert shop.counts() == (10, 5)
    assert set(before) < set(shop.files_of("2024-03-01"))
    sources = {r[0] for r in shop.store.read("ods").select("src_name").collect()}
    assert sources == ({"a.xlsx"} if shop.pipeline.corrected else {"b.xlsx"})


def test_bad_header_raises_and_changes_nothing(shop):
    before = [sorted(map(str, shop.store.read(layer).collect())) for layer in ("stg", "ods", "dm")]
    swapped = [EXPECTED_HEADER[1], EXPECTED_HEADER[0], *EXPECTED_HEADER[2:]]
    files, rows = shop.workbook(BASE, header=swapped)
    named, _ = shop.workbook(BASE)
    with pytest.raises(ValueError, match="unexpected header"):
        shop.pipeline.load_staging(rows, fixed_windows(named, FIRST, THIRD), "2024-03-06 00:00:00", files)
    assert before == [sorted(map(str, shop.store.read(layer).collect())) for layer in ("stg", "ods", "dm")]


@pytest.mark.parametrize("profile", PROFILES)
def test_range_edges_and_repeats(spark, profile):
    shop = Shop(spark, profile)
    shop.load([*BASE, R1, (R1[0], "Card", *R1[2:])], R1[0], R3[0]).raise_if_failed()
    assert [r[0] for r in shop.store.read("stg").select("revenue_rub").collect()].count(Decimal("38.70")) == 3
    assert shop.mart()[1][2] == 3


@pytest.mark.parametrize("profile", PROFILES)
def test_zero_revenue_fails_the_run_and_is_reported(spark, profile):
    shop = Shop(spark, profile)
    outcome = shop.load([(*R1[:3], "0", R1[4]), R2, R3, R4, R5], FIRST)
    with pytest.raises(RuntimeError, match="clean failed"):
        outcome.raise_if_failed()
    assert shop.counts() == (5, 0)
    report = {r["step"]: (r["status"], r["loaded"], r["violations"]) for r in outcome.report(spark).collect()}
    assert report == {"staging": ("done", 5, None), "clean": ("failed", 0, 1), "mart": ("not_started", 0, None)}
