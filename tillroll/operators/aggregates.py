"""The daily mart's measures: totals, hourly counts, hour ranking, peak hour.

Money stays exact: sums of ``decimal(10,2)`` are exact decimals, and the
average check is the exact total divided by the unit count, rounded half up
to cents once (a mean rounded at six places and again at two can be a cent
out).

The mart needs both per-day and per-hour figures.  Both come from one
aggregation at (keys, hour): every task pre-aggregates to at most 25 rows
per key before the shuffle, and the day level is rolled up from that small
result, so the fact table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sort position of a NULL hour: after every real hour.
_NULL_HOUR_RANK = 1_000_000


def avg_check(total: Column, units: Column) -> Column:
    """``total / units`` rounded half away from zero to cents, decimal(8,2).

    The decimal quotient keeps at least 20 fraction digits; a quotient with
    at most 10^12 units is either exactly on a half cent or at least 10^-13
    away from it, so rounding that quotient equals rounding the exact ratio.
    """
    quotient = total / units.cast("decimal(20,0)")
    return F.when(units > 0, F.round(quotient, 2).cast("decimal(8,2)"))


def hourly_totals(sales: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sale count and exact revenue per key and hour; a NULL hour is a group."""
    keys = keys or ["sale_date"]
    return sales.groupBy(*keys, "hour_of_day").agg(
        F.count(F.lit(1)).alias("amount_per_hour"),
        F.sum("revenue_rub").cast("decimal(12,2)").alias("revenue_per_hour"),
    )


def hour_rank(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Number each key's hours 1, 2, ... by descending count, ties to the
    earliest hour, a NULL hour last."""
    keys = keys or ["sale_date"]
    w = Window.partitionBy(*keys).orderBy(
        F.col("amount_per_hour").desc(), F.col("hour_of_day").asc_nulls_last()
    )
    return hourly.withColumn("rn", F.row_number().over(w))


def _peak_struct(count: Column, hour: Column) -> Column:
    # Larger is busier; among equal counts the earlier hour wins, NULL last.
    order = -F.coalesce(hour.cast("int"), F.lit(_NULL_HOUR_RANK))
    return F.struct(count.alias("n"), order.alias("order"), hour.alias("hour"))


def roll_up_days(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Day-level measures from hourly rows: total, units, average, peak hour.

    The peak is the maximum of (count, -hour), which equals taking the row
    ranked first by ``hour_rank``.
    """
    keys = keys or ["sale_date"]
    days = hourly.groupBy(*keys).agg(
        F.sum("revenue_per_hour").alias("_total"),
        F.sum("amount_per_hour").alias("total_units_sold"),
        F.max(_peak_struct(F.col("amount_per_hour"), F.col("hour_of_day"))).alias("_peak"),
    )
    return days.select(
        *keys,
        F.col("_total").cast("decimal(12,2)").alias("total_revenue_rub"),
        avg_check(F.col("_total"), F.col("total_units_sold")).alias("avg_check_rub"),
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        F.col("_peak.hour").cast("smallint").alias("top_hour"),
        F.col("_peak.n").cast("bigint").alias("top_hour_sales"),
    )


def mart_measures(sales: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All mart measures per key from one scan of ``sales``."""
    return roll_up_days(hourly_totals(sales, keys), keys)


def daily_totals(sales: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact revenue, units and average check per key (default sale_date)."""
    keys = keys or ["sale_date"]
    days = sales.groupBy(*keys).agg(
        F.sum("revenue_rub").alias("_total"),
        F.count(F.lit(1)).alias("total_units_sold"),
    )
    return days.select(
        *keys,
        F.col("_total").cast("decimal(12,2)").alias("total_revenue_rub"),
        avg_check(F.col("_total"), F.col("total_units_sold")).alias("avg_check_rub"),
        "total_units_sold",
    )


def peak_hour(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The hour ranked first per key, with its sale count."""
    keys = keys or ["sale_date"]
    return (
        hour_rank(hourly, keys)
        .where(F.col("rn") == 1)
        .select(
            *keys,
            F.col("hour_of_day").alias("top_hour"),
            F.col("amount_per_hour").alias("top_hour_sales"),
        )
    )


def daily_peak_join(sales: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily totals left-joined one to one with the peak hour.

    Both sides derive from one hourly aggregate, so Spark reuses its shuffle
    and the facts are read once.
    """
    keys = keys or ["sale_date"]
    hourly = hourly_totals(sales, keys)
    totals = hourly.groupBy(*keys).agg(
        F.sum("revenue_per_hour").alias("_total"),
        F.sum("amount_per_hour").alias("total_units_sold"),
    ).select(
        *keys,
        F.col("_total").cast("decimal(12,2)").alias("total_revenue_rub"),
        avg_check(F.col("_total"), F.col("total_units_sold")).alias("avg_check_rub"),
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
    )
    return join_on(totals, peak_hour(hourly, keys), keys, "left")


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = part if cond is None else cond & part
    joined = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        fixed = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
    else:
        fixed = [left[k] for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*fixed, *rest)
