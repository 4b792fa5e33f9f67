"""Jobs over the landed workbook rows: cell cleansing, typing, fingerprints
and per-file reports.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected.  The workbook rows are the
largest table, so every job here is a narrow projection of it plus at most
one small-side join (the file list) or one aggregation keyed by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import (
    clean_dates,
    clean_integers,
    clean_money,
    clean_nulls,
    clean_timestamps,
)
from tillroll.operators.incremental import (
    header_contract as header_verdicts,
    latest_snapshot as latest_snapshot_rows,
    snapshot_diff as snapshot_changes,
)
from tillroll.operators.keyed import assign_ids, max_id
from tillroll.operators.projection import (
    drop_bad_event_time as drop_bad_times,
    lineage_columns as stamp_lineage,
    range_filter as keep_range,
    type_cells,
    typed_projection as type_rows,
)
from tillroll.operators.reports import date_hour_mismatch as mismatched_rows, duplicate_content_report
from tillroll.schema import EXPECTED_HEADER
from tillroll.session import configure
from tillroll.sources.tables import Inputs

# Run time that stamps rows loaded by the jobs below (UTC).
RUN_TIME = "2024-07-05 00:00:00"
# The example event-time range the range filter job keeps (UTC, half open).
EXAMPLE_RANGE = ("2024-03-10 00:00:00", "2024-03-13 00:00:00")

ROW_KEY = ["file_id", "sheet_row"]


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    configure(spark)
    return Inputs(spark, folder)


def clean_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve cells trimmed, with empty/null/none/nan turned into NULL."""
    rows = _inputs(spark, folder).sheet_rows
    return rows.select(*ROW_KEY, *[clean_nulls(F.col(f"`{c}`")).alias(c) for c in EXPECTED_HEADER])


def clean_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Event time parsed as coded: a 1-6 digit fraction is required."""
    rows = _inputs(spark, folder).sheet_rows
    return rows.select(*ROW_KEY, clean_timestamps("datetime").alias("sale_datetime"))


def clean_timestamps_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    """Event time parsed with the fraction optional."""
    rows = _inputs(spark, folder).sheet_rows
    return rows.select(*ROW_KEY, clean_timestamps("datetime", corrected=True).alias("sale_datetime"))


def clean_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sale date as coded: the cell must carry a whole-second time."""
    rows = _inputs(spark, folder).sheet_rows
    return rows.select(*ROW_KEY, clean_dates("date").alias("sale_date"))


def clean_dates_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sale date accepting a bare date, a whole-second or a fractional time."""
    rows = _inputs(spark, folder).sheet_rows
    return rows.select(*ROW_KEY, clean_dates("date", corrected=True).alias("sale_date"))


def clean_money_job(spark: SparkSession, folder: str) -> DataFrame:
    """Money cell as an unrounded double and as stored cents."""
    rows = _inputs(spark, folder).sheet_rows
    kind = F.coalesce(F.substring("cell_kinds", EXPECTED_HEADER.index("money") + 1, 1), F.lit("s"))
    value, cents = clean_money("money", kind)
    return rows.select(*ROW_KEY, value.alias("revenue_value"), cents.alias("revenue_rub"))


def clean_integers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hour and sort-order cells truncated toward zero to smallint."""
    rows = _inputs(spark, folder).sheet_rows
    return rows.select(
        *ROW_KEY,
        clean_integers("hour_of_day").alias("hour_of_day"),
        clean_integers("Weekdaysort").alias("weekdaysort"),
        clean_integers("Monthsort").alias("monthsort"),
    )


def row_fingerprint_job(spark: SparkSession, folder: str) -> DataFrame:
    """Content hash of every typed workbook row."""
    rows = _inputs(spark, folder).sheet_rows
    return type_cells(rows, ROW_KEY, with_hash=True).select(*ROW_KEY, "row_hash")


def typed_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook row typed into staging columns, any header."""
    t = _inputs(spark, folder)
    return type_rows(t.sheet_rows, t.sheet_files)


def drop_bad_event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows whose event time parsed (as coded)."""
    t = _inputs(spark, folder)
    return drop_bad_times(type_rows(t.sheet_rows, t.sheet_files))


def range_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows inside the example half-open event-time range."""
    t = _inputs(spark, folder)
    return keep_range(type_rows(t.sheet_rows, t.sheet_files), *EXAMPLE_RANGE)


def lineage_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook row stamped with the run time and its source name."""
    t = _inputs(spark, folder)
    return stamp_lineage(t.sheet_rows, t.sheet_files, RUN_TIME)


def surrogate_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """A unique id above the staging maximum for every workbook row."""
    t = _inputs(spark, folder)
    above = max_id(t.staged_sales)
    return assign_ids(t.sheet_rows.select(*ROW_KEY), above)


def header_contract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Header verdict and mismatch count of every landed file."""
    return header_verdicts(_inputs(spark, folder).sheet_files)


def latest_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every source's current, valid workbook."""
    t = _inputs(spark, folder)
    return latest_snapshot_rows(t.sheet_files, t.sheet_rows)


def snapshot_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales added, removed or changed between consecutive exports."""
    t = _inputs(spark, folder)
    return snapshot_changes(t.sheet_files, t.sheet_rows)


def date_hour_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose date or hour cell disagrees with their event time."""
    rows = _inputs(spark, folder).sheet_rows
    typed = rows.select(
        *ROW_KEY,
        clean_dates("date", corrected=True).alias("sale_date"),
        clean_timestamps("datetime", corrected=True).alias("sale_datetime"),
        clean_integers("hour_of_day").alias("hour_of_day"),
    )
    return mismatched_rows(typed)


def duplicate_content_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints repeated within one file, with their first sheet row."""
    rows = _inputs(spark, folder).sheet_rows
    return duplicate_content_report(type_cells(rows, ROW_KEY, with_hash=True))


def file_ingest_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: header verdict, rows, unreadable times, repeats."""
    from tillroll.operators.incremental import file_ingest_report

    t = _inputs(spark, folder)
    return file_ingest_report(t.sheet_files, t.sheet_rows)
