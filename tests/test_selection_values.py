"""Selections, checks and reports over small, made-up workbooks and layers,
with the rows that each must return."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.workbook_tables import SALES, workbooks
from tillroll.operators import incremental as inc
from tillroll.operators.keyed import assign_ids
from tillroll.operators.projection import drop_bad_event_time, lineage_columns, range_filter, typed_projection
from tillroll.operators.quality import constraint_check
from tillroll.plans.loads import load_metrics
from tillroll.schema import CLEAN_SCHEMA, EXPECTED_HEADER, MART_SCHEMA, STAGING_SCHEMA
from tillroll.sources.layers import LayerStore

WHOLE_SECOND = ("2024-03-02 10:00:00", "card", "ANON-0009", "1.00", "Latte")
UNREADABLE = ("n/a", "card", "ANON-0009", "1.00", "Latte")


def at(text):
    return dt.datetime.fromisoformat(text)


def table(spark, schema, *rows):
    """Rows given as dicts; columns left out are null, whatever the schema says."""
    loose = type(schema)([type(f)(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], loose)


def staged(spark, *sales):
    """Staged rows of (id, source, event time, hash[, load time])."""
    return table(spark, STAGING_SCHEMA, *[
        {"id": i, "src_name": s, "sale_datetime": at(t), "sale_date": at(t).date(), "row_hash": h,
         "load_date": at(rest[0] if rest else "2024-03-03 00:00:00")} for i, s, t, h, *rest in sales
    ])


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def books(spark):
    """Source a with an older and a current workbook, b with a bad header, c never staged."""
    return workbooks(
        spark,
        (1, "a.xlsx", "2024-03-03 01:00:00", SALES[:2]),
        (2, "a.xlsx", "2024-03-04 01:00:00", [*SALES, WHOLE_SECOND, UNREADABLE]),
        (3, "b.xlsx", "2024-03-04 01:00:00", SALES, [*EXPECTED_HEADER[:3], "Cash_type", *EXPECTED_HEADER[4:], None]),
        (4, "c x.xlsx", "2024-03-04 01:00:00", SALES[:1]),
    )


@pytest.fixture(scope="module")
def layer(spark):
    return staged(spark, (1, "a.xlsx", "2024-03-01 12:40:00.2", "h1"), (2, "b.xlsx", "2024-03-01 12:00:00", "h2"))


def test_header_contract(books):
    got = rows_of(inc.header_contract(books[0]), "file_id", "header_ok", "mismatches")
    assert got == [(1, True, 0), (2, True, 0), (3, False, 2), (4, True, 0)]


def test_typed_projection_and_unreadable_times(books):
    typed = typed_projection(books[1], books[0]).where("file_id = 2")
    first = typed.where("sheet_row = 2").first()
    assert (first.src_name, first.sale_datetime, str(first.revenue_rub), first.hour_of_day, first.payment_type) == (
        "a.xlsx", at("2024-03-01 10:15:50.520"), "38.70", 10, "card"
    )
    assert (typed.count(), drop_bad_event_time(typed).count()) == (7, 5)
    corrected = typed_projection(books[1], books[0], corrected=True).where("file_id = 2")
    assert drop_bad_event_time(corrected).count() == 6


def test_range_filter_is_half_open(books):
    typed = typed_projection(books[1], books[0]).where("file_id = 2")
    inside = range_filter(typed, "2024-03-01 12:10:00.100", "2024-03-02 09:05:00.300")
    assert rows_of(inside, "sheet_row") == [(3,), (4,)]


def test_lineage_columns(books):
    got = lineage_columns(books[1], books[0], "2024-07-05 00:00:00").where("sheet_row = 2")
    assert rows_of(got, "file_id", "src_name", "load_date") == [
        (i, name, at("2024-07-05")) for i, name in ((1, "a.xlsx"), (2, "a.xlsx"), (3, "b.xlsx"), (4, "c x.xlsx"))
    ]


def test_surrogate_ids_are_new_and_unique(spark):
    ids = [r.id for r in assign_ids(spark.range(1000).repartition(7).select(F.col("id").alias("n")), 41).collect()]
    assert len(set(ids)) == 1000 and min(ids) == 42


def test_marks_and_automatic_batch(books, layer):
    assert rows_of(inc.source_high_water(books[0], layer), "src_name", "high_water") == [
        ("a.xlsx", at("2024-03-01 12:40:00.2")), ("b.xlsx", at("2024-03-01 12:00:00")), ("c x.xlsx", at("2024-01-01"))
    ]
    got = inc.auto_increment(*books, layer, "2024-03-02 14:00:00")
    assert rows_of(got, "src_name", "file_id", "sheet_row") == [("a.xlsx", 2, 4), ("a.xlsx", 2, 5), ("c x.xlsx", 4, 2)]


def test_load_metrics(books, layer):
    windows = inc.auto_windows(books[0], layer, "2024-03-02 14:00:00")
    got = load_metrics(books[1], layer, windows)
    assert rows_of(got, "src_name", "deleted", "loaded", "skipped") == [("a.xlsx", 1, 2, 5), ("c x.xlsx", 0, 1, 0)]


def test_manual_requests_select_from_the_workbook_they_could_see(spark, books, layer):
    requests = spark.createDataFrame(
        [(i, "a.xlsx", at("2024-03-04"), at(asked), lo, hi) for i, asked, lo, hi in (
            (1, "2024-03-03 12:00:00", "2024-03-01", "2024-03-03T00:00:00+03:00"),
            (2, "2024-03-05 00:00:00", "2024-03-02", "2024-03-03"),
            (3, "2024-03-05 00:00:00", "2024-03-03", "2024-03-02"),
            (4, "2024-03-05 00:00:00", "yesterday", "2024-03-02"),
            (5, "2024-03-05 00:00:00", None, "2024-03-02"),
            (6, "2024-03-01 00:00:00", "2024-03-01", "2024-03-03"),
        )],
        "run_id long, src_name string, logical_date timestamp, requested_at timestamp, date_from string, date_to string",
    )
    resolved = inc.run_request_validation(requests, layer)
    assert rows_of(resolved, "run_id", "mode") == [
        (1, "manual"), (2, "manual"), (3, "manual"), (4, "error"), (5, "auto"), (6, "manual")
    ]
    got = inc.range_backfill(resolved, *books)
    assert rows_of(got, "run_id", "file_id", "sheet_row") == [(1, 1, 2), (1, 1, 3), (2, 2, 5), (2, 2, 6)]


def test_deltas_start_after_the_newest_load(spark):
    stg = staged(spark, (1, "a", "2024-03-01", "h1", "2024-03-02"), (2, "a", "2024-03-01", "h2", "2024-03-03"))
    clean = table(spark, CLEAN_SCHEMA, {"id": 1, "load_date": at("2024-03-02")}, {"id": 2, "load_date": at("2024-03-05")})
    mart = table(spark, MART_SCHEMA, {"loaded_at": at("2024-03-02")}, {"loaded_at": None})
    assert rows_of(inc.staging_delta(stg, clean.where("id = 1")), "id") == [(2,)]
    assert rows_of(inc.staging_delta(stg, clean.limit(0)), "id") == [(1,), (2,)]
    assert rows_of(inc.clean_delta(clean, mart), "id") == [(2,)]


def test_change_sync(spark):
    good = {"revenue_rub": 1, "coffee_name": "Latte", "payment_type": "card", "hour_of_day": 1, "src_name": "a",
            "sale_datetime": at("2024-03-01 01:00:00"), "load_date": at("2024-03-02")}
    stg = table(spark, STAGING_SCHEMA, *[]).unionByName(table(spark, STAGING_SCHEMA, *[
        {**{k: v for k, v in good.items() if k != "revenue_rub"}, "id": i, "row_hash": h} for i, h in enumerate("abcc")
    ])).withColumn("revenue_rub", F.when(F.col("row_hash") != "b", F.lit(1).cast("decimal(10,2)")))
    clean = table(spark, CLEAN_SCHEMA, *[
        {"id": i, "src_row_hash": h, "sale_datetime": at(t)} for i, h, t in
        ((1, "a", "2024-03-01 01:00:00"), (2, "b", "2024-03-01 01:00:00"), (3, "z", "2024-04-01 00:00:00"))
    ])
    got = inc.change_sync(stg, clean, "2024-03-01", "2024-04-01")
    assert rows_of(got, "src_row_hash", "action") == [("a", "unchanged"), ("b", "retract"), ("c", "insert")]


def test_late_arrivals(books, layer):
    got = inc.late_arrivals(*books, layer)
    assert rows_of(got, "src_name", "sheet_row") == [("a.xlsx", 2), ("a.xlsx", 3)]


def test_changes_between_exports(books):
    got = inc.snapshot_diff(*books)
    assert {(r.file_id, r.prev_file_id, r.change) for r in got.collect()} == {(2, 1, "added")}
    assert got.count() == 4


def test_ingest_report(books):
    got = inc.file_ingest_report(*books)
    assert rows_of(got, "file_id", "header_ok", "n_rows", "n_bad_time", "n_bad_time_corrected", "n_repeats") == [
        (1, True, 2, 0, 0, 0), (2, True, 7, 2, 1, 0), (3, False, 5, 0, 0, 0), (4, True, 1, 0, 0, 0)
    ]


def test_constraint_check_counts_each_rule(spark, layer):
    clean = table(spark, CLEAN_SCHEMA, {"id": 1, "hour_of_day": 24, "payment_type": "voucher"})
    got = {r.rule: r.violations for r in constraint_check(layer, clean, table(spark, MART_SCHEMA)).collect()}
    assert got["clean_sales.hour_of_day:check"] == got["clean_sales.payment_type:check"] == 1
    assert got["clean_sales.id:not_null"] == got["clean_sales.revenue_rub:check"] == 0
    assert got["clean_sales.sale_date:not_null"] == 1
    assert not any(n for rule, n in got.items() if rule.startswith(("staged", "mart")))


def test_layer_tables_are_created_once(spark, layer):
    store = LayerStore(spark, os.path.join(tempfile.mkdtemp(prefix="layers-"), "layers"))
    store.bootstrap({"stg": layer})
    store.bootstrap({"stg": layer.limit(0), "dm": table(spark, MART_SCHEMA, {"sale_date": dt.date(2024, 3, 1)})})
    assert [store.read(name).count() for name in ("stg", "ods", "dm")] == [2, 0, 0]
    assert store.read("stg").columns == [f.name for f in STAGING_SCHEMA.fields]
    with pytest.raises(Exception, match="(?i)exist"):
        store.create("stg", layer)
