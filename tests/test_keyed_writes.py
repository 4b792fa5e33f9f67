"""Keyed writes and mart measures on small hand-built tables, checked
against brute-force Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillroll.operators.aggregates import mart_measures
from tillroll.operators.keyed import (
    insert_if_absent,
    range_replace,
    sync_range,
    upsert_by_date,
    upsert_by_hash,
)

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def _t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_range_replace_deletes_even_with_empty_batch(spark):
    target = spark.createDataFrame(
        [("a", _t(0), "h1"), ("a", _t(5), "h2"), ("a", _t(30), "h3"), ("b", _t(5), "h4")],
        "src_name string, sale_datetime timestamp, row_hash string",
    )
    windows = spark.createDataFrame([("a", _t(1), _t(24))], "src_name string, window_from timestamp, window_to timestamp")
    got = range_replace(target, target.limit(0), windows)
    assert sorted(r["row_hash"] for r in got.collect()) == ["h1", "h3", "h4"]


def test_insert_if_absent_ignores_present_and_repeated_keys(spark):
    schema = "src_name string, sale_datetime timestamp, row_hash string, v int"
    target = spark.createDataFrame([("a", _t(0), "h1", 1)], schema)
    batch = spark.createDataFrame(
        [("a", _t(0), "h1", 9), ("a", _t(1), "h2", 2), ("a", _t(1), "h2", 2), ("b", _t(0), "h1", 3), (None, _t(2), "h5", 4)],
        schema,
    )
    got = insert_if_absent(target, batch, ["src_name", "sale_datetime", "row_hash"])
    keys = Counter((r["src_name"], r["row_hash"]) for r in got.collect())
    assert keys == Counter({("a", "h1"): 1, ("a", "h2"): 1, ("b", "h1"): 1, (None, "h5"): 1})
    assert got.where((F.col("src_name") == "a") & (F.col("row_hash") == "h1")).first()["v"] == 1


def test_upsert_by_hash_keeps_ids(spark):
    schema = "id bigint, src_row_hash string, src_name string, load_date timestamp"
    clean = spark.createDataFrame([(1, "h1", "a", _t(0)), (2, "h2", "a", _t(0))], schema)
    delta = spark.createDataFrame([("h2", "b", _t(9)), ("h3", "b", _t(9))],
                                  "src_row_hash string, src_name string, load_date timestamp")
    got = {r["src_row_hash"]: r for r in upsert_by_hash(clean, delta, first_new_id=10).collect()}
    assert got["h1"]["id"] == 1 and got["h1"]["src_name"] == "a"
    assert got["h2"]["id"] == 2 and got["h2"]["src_name"] == "b" and got["h2"]["load_date"] == _t(9)
    assert got["h3"]["id"] >= 10


def test_upsert_by_date_replaces_matched_days(spark):
    mart = spark.createDataFrame([(dt.date(2024, 3, 1), 5), (dt.date(2024, 3, 2), 7)], "sale_date date, n bigint")
    days = spark.createDataFrame([(dt.date(2024, 3, 2), 1), (dt.date(2024, 3, 3), 2)], "sale_date date, n bigint")
    got = dict(map(tuple, upsert_by_date(mart, days).collect()))
    assert got == {dt.date(2024, 3, 1): 5, dt.date(2024, 3, 2): 1, dt.date(2024, 3, 3): 2}


def test_sync_range_retracts_vanished_hashes(spark):
    schema = "id bigint, sale_datetime timestamp, src_row_hash string"
    clean = spark.createDataFrame([(1, _t(1), "keep"), (2, _t(2), "gone"), (3, _t(50), "outside")], schema)
    staged = spark.createDataFrame([(_t(1), "keep"), (_t(3), "new")], "sale_datetime timestamp, src_row_hash string")
    got = sync_range(clean, staged, F.lit(_t(0)), F.lit(_t(24)), first_new_id=100)
    by_hash = {r["src_row_hash"]: r["id"] for r in got.collect()}
    assert set(by_hash) == {"keep", "new", "outside"}
    assert by_hash["keep"] == 1 and by_hash["new"] >= 100


def test_mart_measures_against_brute_force(spark):
    # made-up sales for the test: ties for the peak hour, a NULL hour, half-cent averages
    sales = [
        (dt.date(2024, 3, 1), 9, Decimal("10.00")), (dt.date(2024, 3, 1), 9, Decimal("10.01")),
        (dt.date(2024, 3, 1), 8, Decimal("0.01")), (dt.date(2024, 3, 1), 8, Decimal("5.00")),
        (dt.date(2024, 3, 2), None, Decimal("3.33")), (dt.date(2024, 3, 2), None, Decimal("3.34")),
        (dt.date(2024, 3, 2), 23, Decimal("1.00")),
        (dt.date(2024, 3, 3), 0, Decimal("0.05")), (dt.date(2024, 3, 3), 0, Decimal("0.10")),
    ]
    df = spark.createDataFrame(sales, "sale_date date, hour_of_day smallint, revenue_rub decimal(10,2)")
    got = {r["sale_date"]: r for r in mart_measures(df).collect()}
    for day in {s[0] for s in sales}:
        rows = [s for s in sales if s[0] == day]
        total = sum(s[2] for s in rows)
        avg = (total / len(rows)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        counts = Counter(s[1] for s in rows)
        best = max(counts.values())
        hours = sorted(h for h, n in counts.items() if n == best and h is not None)
        top = hours[0] if hours else None
        r = got[day]
        assert r["total_revenue_rub"] == total
        assert r["avg_check_rub"] == avg
        assert r["total_units_sold"] == len(rows)
        assert r["top_hour"] == top and r["top_hour_sales"] == best
