"""Incremental selection and the three loads as jobs over the input tables.

Selections (``*_job`` returning the rows a load would pick) only read.
Loads write: they copy the given layer tables into a fresh layer store under
the cluster's shared checkpoint folder, apply the load there (rewriting only
the partitions it touches) and return the written table read back, so the
result is what a later run would find on storage.

Parameters (logical date, run time, manual bounds) are arguments with the
defaults of one example daily run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import incremental as inc
from tillroll.operators.keyed import (
    absent_rows,
    assign_ids,
    max_id,
    upsert_by_date,
    upsert_by_hash,
)
from tillroll.operators.projection import ts_lit, type_cells
from tillroll.operators.quality import (
    clean_rules,
    guard_rules,
    mart_rules,
    staging_rules,
)
from tillroll.plans.loads import (
    REPORT_SCHEMA,
    Pipeline,
    RunOutcome,
    clean_delta_rows,
    load_metrics,
    mart_rows,
    new_mart,
    new_mart_corrected,
)
from tillroll.schema import STAGING_COLUMNS
from tillroll.session import configure, run_folder
from tillroll.sources.layers import LayerStore
from tillroll.sources.tables import Inputs, write_table

LOGICAL_DATE = "2024-07-04 00:00:00"
RUN_TIME = "2024-07-05 00:00:00"
# Window of the example range replacement (UTC, half open).
REPLACE_WINDOW = ("2024-02-01 00:00:00", "2024-03-01 00:00:00")
# Bounds of the example manual run, as a user passes them.
MANUAL_BOUNDS = ("2024-03-10T00:00:00+00:00", "2024-03-13T00:00:00+00:00")
# Range the change comparison and the corrected clean load cover (UTC).
SYNC_RANGE = ("2024-01-01 00:00:00", "2024-07-01 00:00:00")

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    configure(spark)
    return Inputs(spark, folder)


def layer_copies(spark: SparkSession, t: Inputs, label: str, layers: tuple[str, ...] = ("stg", "ods", "dm")) -> LayerStore:
    """A new layer store holding copies of the ``layers`` that a job works on."""
    store = LayerStore(spark, run_folder(spark, label))
    tables = {"stg": "staged_sales", "ods": "clean_sales", "dm": "mart_days"}
    for layer in layers:
        store.create(layer, getattr(t, tables[layer]))
    return store


# -------------------------------------------------------------- selections

def source_high_water_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged event time per source, defaulting to 2024-01-01."""
    t = _inputs(spark, folder)
    return inc.source_high_water(t.sheet_files, t.staged_sales)


def auto_increment_job(spark: SparkSession, folder: str, logical_date: str = LOGICAL_DATE) -> DataFrame:
    """Each source's automatic batch: current-file rows in [mark, logical date)."""
    t = _inputs(spark, folder)
    return inc.auto_increment(t.sheet_files, t.sheet_rows, t.staged_sales, logical_date)


def run_request_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every run request resolved to auto, manual or error with its window."""
    t = _inputs(spark, folder)
    return inc.run_request_validation(t.run_requests, t.staged_sales).select(
        "run_id", "mode", "window_from", "window_to", "empty_window"
    )


def range_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each manual request selects from the workbook visible to it."""
    t = _inputs(spark, folder)
    resolved = inc.run_request_validation(t.run_requests, t.staged_sales)
    for run in resolved.where(F.col("mode") == "error").select("run_id").toLocalIterator():
        log.error("run %s selects nothing: its date range is not readable", run["run_id"])
    return inc.range_backfill(resolved, t.sheet_files, t.sheet_rows)


def staging_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows loaded after the clean layer's mark."""
    t = _inputs(spark, folder)
    return inc.staging_delta(t.staged_sales, t.clean_sales)


def clean_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows loaded after the mart's mark."""
    t = _inputs(spark, folder)
    return inc.clean_delta(t.clean_sales, t.mart_days)


def change_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert / unchanged / retract per hash between staging and clean."""
    t = _inputs(spark, folder)
    return inc.change_sync(t.staged_sales, t.clean_sales, *SYNC_RANGE)


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current-file rows older than their source's mark and never staged."""
    t = _inputs(spark, folder)
    return inc.late_arrivals(t.sheet_files, t.sheet_rows, t.staged_sales)


def load_metrics_job(spark: SparkSession, folder: str, logical_date: str = LOGICAL_DATE) -> DataFrame:
    """Deleted, loaded and skipped counts per source of the scheduled load."""
    t = _inputs(spark, folder)
    windows = inc.auto_windows(t.sheet_files, t.staged_sales, logical_date)
    return load_metrics(t.sheet_rows, t.staged_sales, windows)


# ------------------------------------------------------- keyed write steps

def _new_ids(df: DataFrame, staged: DataFrame) -> DataFrame:
    return assign_ids(df, max_id(staged))


def range_replace_job(spark: SparkSession, folder: str, window=REPLACE_WINDOW,
                      run_ts: str = RUN_TIME) -> DataFrame:
    """Staging with one event-time window of every source replaced by the
    window's rows of its current workbook (repeats kept)."""
    t = _inputs(spark, folder)
    store = layer_copies(spark, t, "range-replace", ("stg",))
    windows = inc.fixed_windows(t.sheet_files, *window)
    Pipeline(spark, store).load_staging(t.sheet_rows, windows, run_ts, t.sheet_files, dedupe=False)
    return store.read("stg")


def insert_if_absent_job(spark: SparkSession, folder: str, run_ts: str = RUN_TIME) -> DataFrame:
    """Staging plus every valid-header workbook row whose key is new, once;
    the new rows are appended, existing files are never rewritten."""
    t = _inputs(spark, folder)
    valid = t.sheet_files.where(inc.header_ok()).select("file_id", "src_name")
    typed = type_cells(t.sheet_rows.join(valid, "file_id"), ["src_name"], with_hash=True)
    batch = typed.where(F.col("sale_datetime").isNotNull()).withColumn("load_date", ts_lit(run_ts))
    store = layer_copies(spark, t, "insert-if-absent", ("stg",))
    current = store.read("stg")
    fresh = _new_ids(absent_rows(current, batch, ["src_name", "sale_datetime", "row_hash"]), current)
    store.append("stg", guard_rules(fresh.select(*STAGING_COLUMNS), staging_rules()))
    return store.read("stg")


def upsert_by_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    """The clean layer after upserting every rules-passing staged row."""
    t = _inputs(spark, folder)
    delta = clean_delta_rows(t.staged_sales)
    content = guard_rules(upsert_by_hash(t.clean_sales, delta), clean_rules())
    store = LayerStore(spark, run_folder(spark, "upsert-by-hash"))
    store.create("ods", content)
    return store.read("ods")


def upsert_by_date_job(spark: SparkSession, folder: str, run_ts: str = RUN_TIME) -> DataFrame:
    """The mart after replacing every date present in the clean layer."""
    t = _inputs(spark, folder)
    content = guard_rules(upsert_by_date(t.mart_days, mart_rows(t.clean_sales, run_ts)), mart_rules())
    return _mart_result(spark, content, "upsert-by-date")


def _mart_result(spark: SparkSession, content: DataFrame, label: str) -> DataFrame:
    store = LayerStore(spark, run_folder(spark, label))
    store.create("dm", content)
    return store.read("dm")


# ------------------------------------------------------------------- loads

def daily_mart_job(spark: SparkSession, folder: str, run_ts: str = RUN_TIME) -> DataFrame:
    """The flagship mart load: new clean rows aggregated per date and
    upserted into the mart (matched dates replaced outright)."""
    t = _inputs(spark, folder)
    content = guard_rules(new_mart(t.mart_days, t.clean_sales, run_ts), mart_rules())
    return _mart_result(spark, content, "daily-mart")


def daily_mart_corrected_job(spark: SparkSession, folder: str, run_ts: str = RUN_TIME) -> DataFrame:
    """Corrected mart load: every touched date recomputed from all its rows."""
    t = _inputs(spark, folder)
    content = guard_rules(new_mart_corrected(t.mart_days, t.clean_sales, run_ts), mart_rules())
    return _mart_result(spark, content, "daily-mart-corrected")


def load_staging_job(spark: SparkSession, folder: str, logical_date: str = LOGICAL_DATE,
                     run_ts: str = RUN_TIME) -> DataFrame:
    """Scheduled staging load of each source's current valid workbook."""
    t = _inputs(spark, folder)
    store = layer_copies(spark, t, "load-staging", ("stg",))
    windows = inc.auto_windows(t.sheet_files, store.read("stg"), logical_date)
    outcome = Pipeline(spark, store).load_staging(t.sheet_rows, windows, run_ts, t.sheet_files)
    for source in outcome.metrics:
        log.info("staging: %s", source)
    return store.read("stg")


def load_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean load as coded: staged rows past the mark, upserted by hash."""
    t = _inputs(spark, folder)
    store = layer_copies(spark, t, "load-clean", ("stg", "ods"))
    Pipeline(spark, store).load_clean()
    return store.read("ods")


def load_clean_corrected_job(spark: SparkSession, folder: str, date_range=SYNC_RANGE) -> DataFrame:
    """Corrected clean load: the range made equal to the passing staged rows."""
    t = _inputs(spark, folder)
    store = layer_copies(spark, t, "load-clean-corrected", ("stg", "ods"))
    Pipeline(spark, store, "corrected").load_clean([date_range])
    return store.read("ods")


def scheduled_run(spark: SparkSession, folder: str, logical_date: str = LOGICAL_DATE,
                  run_ts: str = RUN_TIME) -> tuple[LayerStore, RunOutcome]:
    """One scheduled daily run (staging, clean, mart): the layers as it left
    them and its outcome.

    A step that fails after its retries stops the later ones.  Call the
    outcome's ``raise_if_failed`` unless a failed run is acceptable.  The
    run's report is stored beside the layers in either case.
    """
    t = _inputs(spark, folder)
    store = layer_copies(spark, t, "scheduled-run")
    windows = inc.auto_windows(t.sheet_files, store.read("stg"), logical_date)
    return store, _reported(spark, store, Pipeline(spark, store).run(t.sheet_files, t.sheet_rows, windows, run_ts))


def manual_range_run(spark: SparkSession, folder: str, bounds=MANUAL_BOUNDS,
                     run_ts: str = RUN_TIME) -> tuple[LayerStore, RunOutcome]:
    """A manual reload of one event-time range for all sources, with the same
    results as ``scheduled_run``; the bounds are validated before anything is
    written."""
    t = _inputs(spark, folder)
    lo, hi = parse_bounds(spark, *bounds)
    store = layer_copies(spark, t, "manual-run")
    windows = inc.fixed_windows(t.sheet_files, lo, hi)
    return store, _reported(spark, store, Pipeline(spark, store).run(t.sheet_files, t.sheet_rows, windows, run_ts))


def _reported(spark: SparkSession, store: LayerStore, outcome: RunOutcome) -> RunOutcome:
    """Store the run's report and log its steps, failed ones as errors."""
    write_table(outcome.report(spark), report_path(store))
    for name, status, attempts, error in outcome.steps:
        level = logging.INFO if status == "ok" else logging.ERROR
        log.log(level, "%s %s after %d attempt(s): %s", name, status, attempts, error or "no error")
    return outcome


def report_path(store: LayerStore) -> str:
    """Where the report of a run over ``store`` lies."""
    return f"{store.root}/run_report"


def scheduled_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mart that the scheduled run leaves, also after a failed step."""
    return scheduled_run(spark, folder)[0].read("dm")


def scheduled_run_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run's report: what each source loaded or why it did not,
    and whether the clean and mart steps were done."""
    store, _ = scheduled_run(spark, folder)
    return spark.read.schema(REPORT_SCHEMA).parquet(report_path(store))


def manual_range_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mart that the manual reload leaves, also after a failed step."""
    return manual_range_run(spark, folder)[0].read("dm")


def parse_bounds(spark: SparkSession, date_from: str, date_to: str):
    """Both bounds of a manual run as UTC wall times (offsets dropped, as
    coded); raises when either does not parse."""
    row = spark.range(1).select(
        inc.parse_bound(F.lit(date_from)).alias("lo"), inc.parse_bound(F.lit(date_to)).alias("hi")
    ).first()
    if row["lo"] is None or row["hi"] is None:
        raise ValueError(f"unparseable bounds: {date_from!r}, {date_to!r}")
    return row["lo"], row["hi"]


def layer_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the three layers (twice, the second a no-op) and report
    each table's row and column counts."""
    t = _inputs(spark, folder)
    store = layer_copies(spark, t, "layers")
    store.bootstrap()
    parts = []
    for layer in ("stg", "ods", "dm"):
        table = store.read(layer)
        parts.append(table.agg(
            F.lit(layer).alias("layer"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(table.columns)).alias("n_columns"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
