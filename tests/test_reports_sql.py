"""Each report that has an exact SQL statement of its result returns the
same multiset of rows as that statement run by DuckDB over the same tables,
on the small table set and on the odd copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import ODD, SMALL, duck, rows_of
from tillroll.plans import report_jobs as R

CASES = {
    "daily_totals": (R.daily_totals_job, R.DAILY_TOTALS_SQL),
    "hourly_totals": (R.hourly_totals_job, R.HOURLY_TOTALS_SQL),
    "hour_rank": (R.hour_rank_job, R.HOUR_RANK_SQL),
    "peak_hour": (R.peak_hour_job, R.PEAK_HOUR_SQL),
    "daily_peak_join": (R.daily_peak_join_job, R.DAILY_PEAK_JOIN_SQL),
    "source_daily_mart": (R.source_daily_mart_job, R.SOURCE_DAILY_MART_SQL),
    "product_daily_sales": (R.product_daily_sales_job, R.PRODUCT_DAILY_SALES_SQL),
    "payment_mix_daily": (R.payment_mix_daily_job, R.PAYMENT_MIX_DAILY_SQL),
    "weekday_hour_profile": (R.weekday_hour_profile_job, R.WEEKDAY_HOUR_PROFILE_SQL),
    "monthly_rollup": (R.monthly_rollup_job, R.MONTHLY_ROLLUP_SQL),
    "rolling_7day_revenue": (R.rolling_7day_revenue_job, R.ROLLING_7DAY_REVENUE_SQL),
    "top_products_per_month": (R.top_products_per_month_job, R.TOP_PRODUCTS_PER_MONTH_SQL),
    "card_repeat_customers": (R.card_repeat_customers_job, R.CARD_REPEAT_CUSTOMERS_SQL),
    "mart_drift_check": (R.mart_drift_check_job, R.MART_DRIFT_CHECK_SQL),
    "layer_reconciliation": (R.layer_reconciliation_job, R.LAYER_RECONCILIATION_SQL),
    "hash_source_conflicts": (R.hash_source_conflicts_job, R.HASH_SOURCE_CONFLICTS_SQL),
    "clean_projection": (R.clean_projection_job, R.CLEAN_PROJECTION_SQL),
    "quality_filter": (R.quality_filter_job, R.QUALITY_FILTER_SQL),
    "reject_report": (R.reject_report_job, R.REJECT_REPORT_SQL),
    "unique_key_check": (R.unique_key_check_job, R.UNIQUE_KEY_CHECK_SQL),
}


def _compare(spark, folder, job, sql):
    got = job(spark, folder)
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert sorted(got.columns) == sorted(cols)
    assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of(expected, cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_small(spark, name):
    job, sql = CASES[name]
    _compare(spark, SMALL, job, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_odd(spark, name):
    job, sql = CASES[name]
    _compare(spark, ODD, job, sql)
