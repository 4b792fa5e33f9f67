"""Fixed names and types: the workbook contract and the three layer tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve header names a workbook's first row must carry, in this order
# and case; the sheet cells are paired with them by position.
EXPECTED_HEADER = [
    "date", "datetime", "hour_of_day", "cash_type", "card",
    "money", "coffee_name", "Time_of_Day", "Weekday", "Month_name",
    "Weekdaysort", "Monthsort",
]

# Default lower bound of an automatic load for a source that has never been
# staged, and the default mark of an empty downstream layer (both UTC).
FIRST_LOAD_FROM = "2024-01-01 00:00:00"
EPOCH_MARK = "1970-01-01 00:00:00"

# Payment types the clean layer admits (compared after lower-casing).
PAYMENT_TYPES = ["cash", "card"]

STAGING_COLUMNS = [
    "id", "sale_date", "sale_datetime", "hour_of_day", "payment_type",
    "card_anon_hash", "revenue_rub", "coffee_name", "time_of_day", "weekday",
    "month_name", "weekdaysort", "monthsort", "load_date", "src_name", "row_hash",
]

CLEAN_COLUMNS = [
    "id", "sale_date", "sale_datetime", "hour_of_day", "payment_type",
    "card_anon_hash", "revenue_rub", "coffee_name", "load_date",
    "src_row_hash", "src_name",
]

MART_COLUMNS = [
    "sale_date", "total_revenue_rub", "avg_check_rub", "total_units_sold",
    "top_hour", "top_hour_sales", "loaded_at",
]

# The typed business fields of one workbook row, as typed_projection names them.
TYPED_FIELDS = [
    "sale_date", "sale_datetime", "hour_of_day", "payment_type", "card_anon_hash",
    "revenue_rub", "coffee_name", "time_of_day", "weekday", "month_name",
    "weekdaysort", "monthsort",
]

STAGING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("sale_date", T.DateType()),
    T.StructField("sale_datetime", T.TimestampType(), False),
    T.StructField("hour_of_day", T.ShortType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("card_anon_hash", T.StringType()),
    T.StructField("revenue_rub", T.DecimalType(10, 2)),
    T.StructField("coffee_name", T.StringType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("weekdaysort", T.ShortType()),
    T.StructField("monthsort", T.ShortType()),
    T.StructField("load_date", T.TimestampType(), False),
    T.StructField("src_name", T.StringType(), False),
    T.StructField("row_hash", T.StringType(), False),
])

CLEAN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("sale_date", T.DateType(), False),
    T.StructField("sale_datetime", T.TimestampType(), False),
    T.StructField("hour_of_day", T.ShortType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("card_anon_hash", T.StringType()),
    T.StructField("revenue_rub", T.DecimalType(10, 2), False),
    T.StructField("coffee_name", T.StringType(), False),
    T.StructField("load_date", T.TimestampType(), False),
    T.StructField("src_row_hash", T.StringType(), False),
    T.StructField("src_name", T.StringType(), False),
])

MART_SCHEMA = T.StructType([
    T.StructField("sale_date", T.DateType(), False),
    T.StructField("total_revenue_rub", T.DecimalType(12, 2), False),
    T.StructField("avg_check_rub", T.DecimalType(8, 2), False),
    T.StructField("total_units_sold", T.LongType(), False),
    T.StructField("top_hour", T.ShortType(), False),
    T.StructField("top_hour_sales", T.LongType(), False),
    T.StructField("loaded_at", T.TimestampType()),
])
