"""Analytical reports over the clean layer and the workbook rows.

Every report is one or two aggregations with map-side partial aggregation,
so a hot product, source or card only ever adds rows to a combiner, never to
a single task's buffer.  Distinct counts are taken in two grouping steps
(first by the key and the counted value, then by the key) rather than by
collecting values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.aggregates import avg_check, daily_peak_join, join_on, mart_measures
from tillroll.operators.projection import passes_quality

MART_MEASURES = ["total_revenue_rub", "avg_check_rub", "total_units_sold", "top_hour", "top_hour_sales"]


def source_daily_mart(clean: DataFrame) -> DataFrame:
    """Mart measures per (source, date)."""
    return mart_measures(clean, ["src_name", "sale_date"])


def product_daily_sales(clean: DataFrame) -> DataFrame:
    """Units and exact revenue per (date, product as stored)."""
    return clean.groupBy("sale_date", "coffee_name").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("revenue_rub").cast("decimal(12,2)").alias("revenue_rub"),
    )


def payment_mix_daily(clean: DataFrame) -> DataFrame:
    """Units, revenue and unit share per (date, payment type)."""
    mix = clean.groupBy("sale_date", "payment_type").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("revenue_rub").cast("decimal(12,2)").alias("revenue_rub"),
    )
    # The window spans one day's payment groups: a handful of rows.
    day_units = F.sum("units").over(Window.partitionBy("sale_date"))
    return mix.withColumn("unit_share", F.col("units") / day_units)


def weekday_hour_profile(clean: DataFrame) -> DataFrame:
    """Units, revenue and contributing days per (ISO weekday, hour)."""
    per_day = clean.groupBy("sale_date", "hour_of_day").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("revenue_rub").alias("revenue_rub"),
    )
    iso = ((F.dayofweek("sale_date") + 5) % 7 + 1).alias("iso_weekday")
    return per_day.groupBy(iso, "hour_of_day").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue_rub").cast("decimal(12,2)").alias("revenue_rub"),
        F.count(F.lit(1)).alias("n_days"),
    )


def monthly_rollup(clean: DataFrame) -> DataFrame:
    """Units, revenue and average check per month (``yyyy-MM``) plus a total row."""
    month = F.date_format("sale_date", "yyyy-MM").alias("month")
    rolled = clean.rollup(month).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("revenue_rub").alias("_total"),
        F.grouping_id().alias("_level"),
    )
    return rolled.where(F.col("month").isNotNull() | (F.col("_level") == 1)).select(
        "month",
        "units",
        F.col("_total").cast("decimal(14,2)").alias("revenue_rub"),
        avg_check(F.col("_total"), F.col("units")).alias("avg_check_rub"),
    )


def rolling_7day_revenue(clean: DataFrame) -> DataFrame:
    """Each day's revenue and the trailing seven-calendar-day revenue.

    Each day's total is sent to itself and the six following dates; summing
    per target date gives the trailing window without a global ordered
    window, so the work stays spread over tasks.
    """
    days = clean.groupBy("sale_date").agg(F.sum("revenue_rub").alias("revenue"))
    spread = days.select(
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(6)), lambda k: F.date_add("sale_date", k))
        ).alias("target"),
        "revenue",
    )
    trailing = spread.groupBy("target").agg(
        F.sum("revenue").alias("revenue_7d"), F.count(F.lit(1)).alias("days_with_sales_7d")
    )
    return days.join(trailing, days["sale_date"] == trailing["target"], "inner").select(
        "sale_date",
        F.col("revenue").cast("decimal(12,2)").alias("revenue_rub"),
        F.col("revenue_7d").cast("decimal(14,2)").alias("revenue_7d"),
        F.col("days_with_sales_7d").cast("int").alias("days_with_sales_7d"),
    )


def top_products_per_month(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each month by units, then revenue,
    then name."""
    per = clean.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"), "coffee_name").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("revenue_rub").cast("decimal(12,2)").alias("revenue_rub"),
    )
    w = Window.partitionBy("month").orderBy(
        F.col("units").desc(), F.col("revenue_rub").desc(), F.col("coffee_name").asc()
    )
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "coffee_name", "units", "revenue_rub")


def card_repeat_customers(clean: DataFrame) -> DataFrame:
    """Purchase history per card: visits, spend, first and last sale, shops, days."""
    cards = clean.where(F.col("card_anon_hash").isNotNull())
    per_day = cards.groupBy("card_anon_hash", "src_name", "sale_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("revenue_rub").alias("rev"),
        F.min("sale_datetime").alias("first_sale"),
        F.max("sale_datetime").alias("last_sale"),
    )
    return per_day.groupBy("card_anon_hash").agg(
        F.sum("n").cast("bigint").alias("n_purchases"),
        F.sum("rev").cast("decimal(14,2)").alias("revenue_rub"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.countDistinct("src_name").alias("n_sources"),
        F.countDistinct("sale_date").alias("n_days"),
    )


def approx_distinct_cards_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct cards per day, and exact cash units."""
    return clean.groupBy("sale_date").agg(
        F.approx_count_distinct("card_anon_hash", rsd).cast("double").alias("distinct_cards"),
        F.count_if(F.col("card_anon_hash").isNull()).alias("cash_units"),
    )


def check_size_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile check per day (bounded sketch)."""
    return clean.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(
            F.col("revenue_rub").cast("double"), [0.5, 0.9], accuracy
        ).alias("_p"),
    ).select(
        "sale_date", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")
    )


def mart_drift_check(clean: DataFrame, mart: DataFrame) -> DataFrame:
    """Stored mart against a full recomputation, day by day."""
    fresh = daily_peak_join(clean).select(
        "sale_date", *[F.col(m).alias(f"c_{m}") for m in MART_MEASURES]
    )
    stored = mart.select("sale_date", *[F.col(m).alias(f"m_{m}") for m in MART_MEASURES])
    both = join_on(stored.withColumn("_in_mart", F.lit(True)),
                   fresh.withColumn("_in_clean", F.lit(True)), ["sale_date"], "full")
    equal = F.lit(True)
    for m in MART_MEASURES:
        equal = equal & F.col(f"m_{m}").eqNullSafe(F.col(f"c_{m}"))
    status = (
        F.when(F.col("_in_clean").isNull(), F.lit("missing_in_clean"))
        .when(F.col("_in_mart").isNull(), F.lit("missing_in_mart"))
        .when(equal, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return both.select(
        "sale_date",
        status.alias("status"),
        F.col("m_total_units_sold").alias("mart_units"),
        F.col("c_total_units_sold").alias("clean_units"),
        (F.col("m_total_revenue_rub") - F.col("c_total_revenue_rub"))
        .cast("decimal(13,2)")
        .alias("revenue_gap"),
    )


def layer_reconciliation(staged: DataFrame, clean: DataFrame, mart: DataFrame) -> DataFrame:
    """Row counts per date across staging, rules-passing staging, clean, mart.

    Each side is reduced to one row per date first; the small results are
    stacked and summed, so a NULL date stays one group.
    """
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("bigint")
    st = staged.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(passes_quality()).alias("staged_passing"),
    )
    hashes = (
        staged.where(passes_quality())
        .groupBy("sale_date", "row_hash").agg(F.lit(1).alias("_one"))
        .groupBy("sale_date").agg(F.count(F.lit(1)).alias("staged_distinct_hash"))
    )
    cl = clean.groupBy("sale_date").agg(F.count(F.lit(1)).alias("clean"))
    cols = ["staged", "staged_passing", "staged_distinct_hash", "clean", "mart_units"]

    def side(df: DataFrame, present: list[str]) -> DataFrame:
        return df.select(
            "sale_date",
            *[(F.col(c) if c in present else (none if c == "mart_units" else zero)).alias(c) for c in cols],
        )

    stacked = (
        side(st, ["staged", "staged_passing"])
        .unionByName(side(hashes, ["staged_distinct_hash"]))
        .unionByName(side(cl, ["clean"]))
        .unionByName(side(mart.select("sale_date", F.col("total_units_sold").alias("mart_units")), ["mart_units"]))
    )
    return stacked.groupBy("sale_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols[:4]],
        F.max("mart_units").alias("mart_units"),
    )


def hash_source_conflicts(staged: DataFrame) -> DataFrame:
    """Staged content hashes carried by two or more sources."""
    per_source = staged.groupBy("row_hash", "src_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_source.groupBy("row_hash")
        .agg(
            F.count(F.lit(1)).alias("n_sources"),
            F.array_sort(F.collect_list("src_name")).alias("sources"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_sources") >= 2)
    )


def date_hour_mismatch(typed_corrected: DataFrame) -> DataFrame:
    """Rows whose date or hour cell disagrees with their event time (UTC).

    ``typed_corrected`` holds ``file_id, sheet_row, sale_date,
    sale_datetime, hour_of_day`` typed with the corrected parsers.
    """
    ts = F.col("sale_datetime")
    date_mismatch = F.coalesce(F.col("sale_date") != F.to_date(ts), F.lit(False))
    hour_mismatch = F.coalesce(F.col("hour_of_day").cast("int") != F.hour(ts), F.lit(False))
    return typed_corrected.where(ts.isNotNull()).select(
        "file_id", "sheet_row", "sale_date", "sale_datetime", "hour_of_day",
        date_mismatch.alias("date_mismatch"), hour_mismatch.alias("hour_mismatch"),
    ).where(F.col("date_mismatch") | F.col("hour_mismatch"))


def duplicate_content_report(hashed: DataFrame) -> DataFrame:
    """Fingerprints held by two or more rows of the same file."""
    return (
        hashed.groupBy("file_id", "row_hash")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("sheet_row").alias("first_sheet_row"))
        .where(F.col("n_rows") >= 2)
    )
