"""Reports over the layer tables: the mart's measures, business breakdowns,
rule and key checks, and reconciliations between layers.

Every report reads the clean (or staging) layer once and aggregates with
map-side partial aggregation, so a hot product, source or card only grows a
combiner, never one task's buffer.  Each job takes a session and the folder
holding the layer tables.

Beside each job that has an exact SQL statement of its result sits that
statement (``*_SQL``), written for DuckDB over the same tables; the test
suite compares the two.  Money in these statements is handled in integer
cents so that rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import aggregates as agg
from tillroll.operators import quality, reports
from tillroll.operators.projection import clean_projection, quality_filter
from tillroll.session import configure, run_folder
from tillroll.sources.tables import Inputs, write_and_read


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    configure(spark)
    return Inputs(spark, folder)


# Half-up average check in cents from a cent total ``c`` and a count ``n``,
# both positive, as a decimal(8,2).
_AVG = "(((2 * {c} + {n}) // (2 * {n})) * 0.01)::DECIMAL(8,2)"


def _avg(c: str, n: str) -> str:
    return _AVG.format(c=c, n=n)


# ------------------------------------------------------------ mart measures

DAILY_TOTALS_SQL = f"""
SELECT sale_date,
       SUM(revenue_rub)::DECIMAL(12,2) AS total_revenue_rub,
       {_avg("SUM((revenue_rub * 100)::BIGINT)", "COUNT(*)")} AS avg_check_rub,
       COUNT(*)::BIGINT AS total_units_sold
FROM clean_sales
GROUP BY sale_date
"""


def daily_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue, units and average check per sale date."""
    return agg.daily_totals(_inputs(spark, folder).clean_sales)


HOURLY_TOTALS_SQL = """
SELECT sale_date, hour_of_day,
       COUNT(*)::BIGINT AS amount_per_hour,
       SUM(revenue_rub)::DECIMAL(12,2) AS revenue_per_hour
FROM clean_sales
GROUP BY sale_date, hour_of_day
"""


def hourly_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sale count and revenue per date and hour."""
    return agg.hourly_totals(_inputs(spark, folder).clean_sales)


HOUR_RANK_SQL = """
SELECT sale_date, hour_of_day, amount_per_hour,
       ROW_NUMBER() OVER (PARTITION BY sale_date
                          ORDER BY amount_per_hour DESC, hour_of_day ASC NULLS LAST)::INTEGER AS rn
FROM (SELECT sale_date, hour_of_day, COUNT(*)::BIGINT AS amount_per_hour
      FROM clean_sales GROUP BY sale_date, hour_of_day)
"""


def hour_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's hours numbered by descending sale count."""
    hourly = agg.hourly_totals(_inputs(spark, folder).clean_sales)
    return agg.hour_rank(hourly).select("sale_date", "hour_of_day", "amount_per_hour", "rn")


PEAK_HOUR_SQL = f"""
SELECT sale_date, hour_of_day AS top_hour, amount_per_hour AS top_hour_sales
FROM ({HOUR_RANK_SQL}) WHERE rn = 1
"""


def peak_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest hour per day by sale count."""
    return agg.peak_hour(agg.hourly_totals(_inputs(spark, folder).clean_sales))


DAILY_PEAK_JOIN_SQL = f"""
SELECT d.sale_date, d.total_revenue_rub, d.avg_check_rub, d.total_units_sold,
       p.top_hour, p.top_hour_sales
FROM ({DAILY_TOTALS_SQL}) d LEFT JOIN ({PEAK_HOUR_SQL}) p ON d.sale_date = p.sale_date
"""


def daily_peak_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals left-joined with the busiest hour."""
    return agg.daily_peak_join(_inputs(spark, folder).clean_sales)


def _measures_sql(keys: str, source: str) -> str:
    """Mart measures per ``keys`` over the rows of ``source`` (a FROM item)."""
    return f"""
WITH h AS (
  SELECT {keys}, hour_of_day, COUNT(*)::BIGINT AS n,
         SUM((revenue_rub * 100)::BIGINT) AS cents
  FROM {source} GROUP BY {keys}, hour_of_day),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {keys}
                               ORDER BY n DESC, hour_of_day ASC NULLS LAST) AS rn FROM h)
SELECT {keys},
       (SUM(cents) * 0.01)::DECIMAL(12,2) AS total_revenue_rub,
       {_avg("SUM(cents)", "SUM(n)")} AS avg_check_rub,
       SUM(n)::BIGINT AS total_units_sold,
       MAX(CASE WHEN rn = 1 THEN hour_of_day END)::SMALLINT AS top_hour,
       MAX(CASE WHEN rn = 1 THEN n END)::BIGINT AS top_hour_sales
FROM r GROUP BY {keys}
"""


SOURCE_DAILY_MART_SQL = _measures_sql("src_name, sale_date", "clean_sales")


def source_daily_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mart's measures per source and date."""
    return reports.source_daily_mart(_inputs(spark, folder).clean_sales)


# --------------------------------------------------------- business reports

PRODUCT_DAILY_SALES_SQL = """
SELECT sale_date, coffee_name, COUNT(*)::BIGINT AS units,
       SUM(revenue_rub)::DECIMAL(12,2) AS revenue_rub
FROM clean_sales GROUP BY sale_date, coffee_name
"""


def product_daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product per day."""
    return reports.product_daily_sales(_inputs(spark, folder).clean_sales)


PAYMENT_MIX_DAILY_SQL = """
SELECT sale_date, payment_type, units, revenue_rub,
       units / SUM(units) OVER (PARTITION BY sale_date) AS unit_share
FROM (SELECT sale_date, payment_type, COUNT(*)::BIGINT AS units,
             SUM(revenue_rub)::DECIMAL(12,2) AS revenue_rub
      FROM clean_sales GROUP BY sale_date, payment_type)
"""


def payment_mix_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cash versus card units, revenue and unit share per day."""
    return reports.payment_mix_daily(_inputs(spark, folder).clean_sales)


WEEKDAY_HOUR_PROFILE_SQL = """
SELECT isodow(sale_date)::INTEGER AS iso_weekday, hour_of_day,
       COUNT(*)::BIGINT AS units, SUM(revenue_rub)::DECIMAL(12,2) AS revenue_rub,
       COUNT(DISTINCT sale_date)::BIGINT AS n_days
FROM clean_sales GROUP BY 1, 2
"""


def weekday_hour_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and contributing days per ISO weekday and hour."""
    return reports.weekday_hour_profile(_inputs(spark, folder).clean_sales)


MONTHLY_ROLLUP_SQL = f"""
SELECT strftime(sale_date, '%Y-%m') AS month, COUNT(*)::BIGINT AS units,
       SUM(revenue_rub)::DECIMAL(14,2) AS revenue_rub,
       {_avg("SUM((revenue_rub * 100)::BIGINT)", "COUNT(*)")} AS avg_check_rub
FROM clean_sales GROUP BY 1
UNION ALL
SELECT NULL, COUNT(*)::BIGINT, SUM(revenue_rub)::DECIMAL(14,2),
       {_avg("SUM((revenue_rub * 100)::BIGINT)", "COUNT(*)")}
FROM clean_sales
"""


def monthly_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and average check per month, plus a grand total."""
    return reports.monthly_rollup(_inputs(spark, folder).clean_sales)


ROLLING_7DAY_REVENUE_SQL = """
WITH d AS (SELECT sale_date, SUM(revenue_rub) AS rev FROM clean_sales GROUP BY sale_date)
SELECT a.sale_date, a.rev::DECIMAL(12,2) AS revenue_rub,
       SUM(b.rev)::DECIMAL(14,2) AS revenue_7d,
       COUNT(*)::INTEGER AS days_with_sales_7d
FROM d a JOIN d b ON b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date
GROUP BY a.sale_date, a.rev
"""


def rolling_7day_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's revenue and its trailing seven-calendar-day revenue."""
    return reports.rolling_7day_revenue(_inputs(spark, folder).clean_sales)


TOP_PRODUCTS_PER_MONTH_SQL = """
SELECT month, rank, coffee_name, units, revenue_rub FROM (
  SELECT month, coffee_name, units, revenue_rub,
         ROW_NUMBER() OVER (PARTITION BY month ORDER BY units DESC, revenue_rub DESC,
                            coffee_name ASC)::INTEGER AS rank
  FROM (SELECT strftime(sale_date, '%Y-%m') AS month, coffee_name, COUNT(*)::BIGINT AS units,
               SUM(revenue_rub)::DECIMAL(12,2) AS revenue_rub
        FROM clean_sales GROUP BY 1, 2))
WHERE rank <= 3
"""


def top_products_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling products of each month."""
    return reports.top_products_per_month(_inputs(spark, folder).clean_sales)


CARD_REPEAT_CUSTOMERS_SQL = """
SELECT card_anon_hash, COUNT(*)::BIGINT AS n_purchases,
       SUM(revenue_rub)::DECIMAL(14,2) AS revenue_rub,
       MIN(sale_datetime) AS first_sale, MAX(sale_datetime) AS last_sale,
       COUNT(DISTINCT src_name)::BIGINT AS n_sources,
       COUNT(DISTINCT sale_date)::BIGINT AS n_days
FROM clean_sales WHERE card_anon_hash IS NOT NULL GROUP BY card_anon_hash
"""


def card_repeat_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase history per anonymised card."""
    return reports.card_repeat_customers(_inputs(spark, folder).clean_sales)


def approx_distinct_cards_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct paying cards per day."""
    return reports.approx_distinct_cards_daily(_inputs(spark, folder).clean_sales)


def check_size_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile check per day."""
    return reports.check_size_percentiles(_inputs(spark, folder).clean_sales)


# ------------------------------------------------- checks and reconciliation

MART_DRIFT_CHECK_SQL = f"""
WITH c AS ({DAILY_PEAK_JOIN_SQL})
SELECT COALESCE(m.sale_date, c.sale_date) AS sale_date,
       CASE WHEN c.sale_date IS NULL THEN 'missing_in_clean'
            WHEN m.sale_date IS NULL THEN 'missing_in_mart'
            WHEN m.total_revenue_rub = c.total_revenue_rub
             AND m.avg_check_rub = c.avg_check_rub
             AND m.total_units_sold = c.total_units_sold
             AND m.top_hour IS NOT DISTINCT FROM c.top_hour
             AND m.top_hour_sales IS NOT DISTINCT FROM c.top_hour_sales THEN 'match'
            ELSE 'differs' END AS status,
       m.total_units_sold AS mart_units, c.total_units_sold AS clean_units,
       (m.total_revenue_rub - c.total_revenue_rub)::DECIMAL(13,2) AS revenue_gap
FROM mart_days m FULL JOIN c ON m.sale_date = c.sale_date
"""


def mart_drift_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mart against a full recomputation from the clean layer."""
    t = _inputs(spark, folder)
    return reports.mart_drift_check(t.clean_sales, t.mart_days)


_PASSES_SQL = """sale_datetime IS NOT NULL AND revenue_rub IS NOT NULL AND coffee_name IS NOT NULL
  AND COALESCE(lower(payment_type) IN ('cash', 'card'), FALSE)
  AND COALESCE(hour_of_day BETWEEN 0 AND 23, FALSE)"""

LAYER_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT sale_date, COUNT(*) AS staged,
         COUNT(*) FILTER (WHERE {_PASSES_SQL}) AS staged_passing,
         COUNT(DISTINCT row_hash) FILTER (WHERE {_PASSES_SQL}) AS staged_distinct_hash
  FROM staged_sales GROUP BY sale_date),
c AS (SELECT sale_date, COUNT(*) AS clean FROM clean_sales GROUP BY sale_date),
k AS (SELECT sale_date FROM s UNION SELECT sale_date FROM c UNION SELECT sale_date FROM mart_days)
SELECT k.sale_date, COALESCE(s.staged, 0)::BIGINT AS staged,
       COALESCE(s.staged_passing, 0)::BIGINT AS staged_passing,
       COALESCE(s.staged_distinct_hash, 0)::BIGINT AS staged_distinct_hash,
       COALESCE(c.clean, 0)::BIGINT AS clean,
       m.total_units_sold::BIGINT AS mart_units
FROM k LEFT JOIN s ON k.sale_date IS NOT DISTINCT FROM s.sale_date
       LEFT JOIN c ON k.sale_date IS NOT DISTINCT FROM c.sale_date
       LEFT JOIN mart_days m ON k.sale_date IS NOT DISTINCT FROM m.sale_date
"""


def layer_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per date across staging, passing staging, clean and mart."""
    t = _inputs(spark, folder)
    return reports.layer_reconciliation(t.staged_sales, t.clean_sales, t.mart_days)


HASH_SOURCE_CONFLICTS_SQL = """
SELECT row_hash, COUNT(DISTINCT src_name)::BIGINT AS n_sources,
       list_sort(list(DISTINCT src_name)) AS sources, COUNT(*)::BIGINT AS n_rows
FROM staged_sales GROUP BY row_hash HAVING COUNT(DISTINCT src_name) >= 2
"""


def hash_source_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged content hashes carried by two or more sources."""
    return reports.hash_source_conflicts(_inputs(spark, folder).staged_sales)


CLEAN_PROJECTION_SQL = """
SELECT id AS stg_id, sale_date, sale_datetime, hour_of_day, lower(payment_type) AS payment_type,
       card_anon_hash, revenue_rub, coffee_name, load_date, row_hash AS src_row_hash, src_name
FROM staged_sales
"""


def clean_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows projected to the clean layer's columns."""
    return clean_projection(_inputs(spark, folder).staged_sales)


QUALITY_FILTER_SQL = f"SELECT * FROM staged_sales WHERE {_PASSES_SQL}"


def quality_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows meeting the clean layer's business rules."""
    return quality_filter(_inputs(spark, folder).staged_sales)


REJECT_REPORT_SQL = """
SELECT id, src_name,
       CASE WHEN sale_datetime IS NULL THEN 'no_event_time'
            WHEN revenue_rub IS NULL THEN 'no_revenue'
            WHEN coffee_name IS NULL THEN 'no_product'
            WHEN NOT COALESCE(lower(payment_type) IN ('cash', 'card'), FALSE) THEN 'bad_payment'
            WHEN NOT COALESCE(hour_of_day BETWEEN 0 AND 23, FALSE) THEN 'bad_hour' END AS reason
FROM staged_sales WHERE reason IS NOT NULL
"""


def reject_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows the clean load drops, with the first rule each breaks,
    written to a quarantine table and read back from it."""
    rejected = quality.reject_report(_inputs(spark, folder).staged_sales)
    return write_and_read(spark, rejected, run_folder(spark, "quarantine"))


def constraint_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per NOT NULL, CHECK and width rule of the three layers."""
    t = _inputs(spark, folder)
    return quality.constraint_check(t.staged_sales, t.clean_sales, t.mart_days)


UNIQUE_KEY_CHECK_SQL = """
WITH d AS (
  SELECT 'stg_id' AS key_name, COUNT(*) AS n FROM staged_sales WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT 'stg_natural', COUNT(*) FROM staged_sales
  WHERE src_name IS NOT NULL AND sale_datetime IS NOT NULL AND row_hash IS NOT NULL
  GROUP BY src_name, sale_datetime, row_hash
  UNION ALL
  SELECT 'ods_id', COUNT(*) FROM clean_sales WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT 'ods_hash', COUNT(*) FROM clean_sales WHERE src_row_hash IS NOT NULL GROUP BY src_row_hash
  UNION ALL
  SELECT 'dm_date', COUNT(*) FROM mart_days WHERE sale_date IS NOT NULL GROUP BY sale_date),
k(key_name) AS (VALUES ('stg_id'), ('stg_natural'), ('ods_id'), ('ods_hash'), ('dm_date'))
SELECT k.key_name, COUNT(d.n)::BIGINT AS duplicate_keys,
       COALESCE(SUM(d.n - 1), 0)::BIGINT AS excess_rows
FROM k LEFT JOIN d ON d.key_name = k.key_name AND d.n > 1
GROUP BY k.key_name
"""


def unique_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys of each layer table."""
    t = _inputs(spark, folder)
    return quality.unique_key_check(t.staged_sales, t.clean_sales, t.mart_days)
