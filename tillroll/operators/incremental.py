"""Incremental selection: current workbooks, high-water marks, load windows,
deltas between layers and change capture.

Marks are aggregates; a single mark for a whole layer is fetched as one
scalar so the filter that uses it is a literal Parquet can push down.
Per-source marks stay DataFrames joined on ``src_name``: one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.projection import (
    clean_projection,
    in_range,
    passes_quality,
    ts_lit,
    type_cells,
)
from tillroll.schema import EPOCH_MARK, EXPECTED_HEADER, FIRST_LOAD_FROM


# ---------------------------------------------------------------- headers

def header_contract(files: DataFrame) -> DataFrame:
    """Header verdict per landed file: exactly the twelve names, in order and
    case, nothing after them."""
    header = F.col("header")
    misses = [
        F.when(F.coalesce(F.try_element_at(header, F.lit(i + 1)) == F.lit(name), F.lit(False)), 0)
        .otherwise(1)
        for i, name in enumerate(EXPECTED_HEADER)
    ]
    extra = F.greatest(F.coalesce(F.size(header), F.lit(0)) - len(EXPECTED_HEADER), F.lit(0))
    mismatches = sum(misses[1:], misses[0]) + extra
    return files.select(
        "file_id", "src_name", (mismatches == 0).alias("header_ok"), mismatches.cast("int").alias("mismatches")
    )


def header_ok() -> Column:
    """True when a file row's ``header`` is exactly the expected twelve names."""
    expected = F.array(*[F.lit(n) for n in EXPECTED_HEADER])
    return F.coalesce(F.col("header") == expected, F.lit(False))


# ------------------------------------------------------- current workbooks

def current_files(files: DataFrame) -> DataFrame:
    """Each source's current workbook (latest landed_at, then greatest
    file_id), kept only when its header is valid: no fallback to older files."""
    latest = files.groupBy("src_name").agg(
        F.max(F.struct("landed_at", "file_id", header_ok().alias("ok"))).alias("_f")
    )
    return latest.where(F.col("_f.ok")).select(
        "src_name", F.col("_f.file_id").alias("file_id"), F.col("_f.landed_at").alias("landed_at")
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Each source's current workbook if its header is not valid: such a
    source loads nothing."""
    latest = files.groupBy("src_name").agg(
        F.max(F.struct("landed_at", "file_id", header_ok().alias("ok"))).alias("_f")
    )
    return latest.where(~F.col("_f.ok")).select("src_name", F.col("_f.file_id").alias("file_id"))


def latest_snapshot(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of every source's current workbook."""
    current = current_files(files)
    return rows.select("file_id", "sheet_row").join(current, "file_id").select(
        "src_name", "file_id", "sheet_row", "landed_at"
    )


# ----------------------------------------------------------------- marks

def scalar_mark(df: DataFrame, column: str, default: str) -> Column:
    """A layer-wide high-water mark as a literal: max of ``column`` or ``default``.

    One row reaches the driver; the literal lets the filter that uses it be
    pushed into the Parquet scan.
    """
    value = df.agg(F.max(column).alias("m")).first()["m"]
    return ts_lit(default) if value is None else F.lit(value).cast("timestamp")


def source_high_water(files: DataFrame, staged: DataFrame, default: str = FIRST_LOAD_FROM) -> DataFrame:
    """Latest staged event time per source of the file list, else ``default``."""
    sources = files.select("src_name").distinct()
    marks = staged.groupBy("src_name").agg(F.max("sale_datetime").alias("_m"))
    return sources.join(marks, "src_name", "left").select(
        "src_name", F.coalesce("_m", ts_lit(default)).alias("high_water")
    )


def auto_windows(files: DataFrame, staged: DataFrame, logical_date) -> DataFrame:
    """Automatic load windows ``[mark, logical_date)`` per source with a valid
    current workbook: (src_name, file_id, window_from, window_to)."""
    marks = source_high_water(files, staged)
    return current_files(files).join(marks, "src_name").select(
        "src_name", "file_id",
        F.col("high_water").alias("window_from"),
        ts_lit(logical_date).alias("window_to"),
    )


def fixed_windows(files: DataFrame, date_from, date_to) -> DataFrame:
    """The same explicit window for every source with a valid current workbook."""
    return current_files(files).select(
        "src_name", "file_id",
        ts_lit(date_from).alias("window_from"), ts_lit(date_to).alias("window_to"),
    )


def window_rows(rows: DataFrame, windows: DataFrame, *, corrected: bool = False,
                with_hash: bool = False) -> DataFrame:
    """Typed rows of each window's file whose event time lies in its window.

    ``windows`` carries (src_name, file_id, window_from, window_to) and maybe
    more keys; rows join it on file_id.
    """
    extra = [c for c in windows.columns if c not in ("file_id",)]
    joined = rows.join(windows, "file_id")
    typed = type_cells(joined, ["file_id", "sheet_row", *extra], corrected=corrected, with_hash=with_hash)
    return typed.where(in_range(F.col("sale_datetime"), F.col("window_from"), F.col("window_to")))


def auto_increment(files: DataFrame, rows: DataFrame, staged: DataFrame, logical_date) -> DataFrame:
    """Each source's automatic batch: current-file rows from its staged mark
    (inclusive) up to the logical date (exclusive)."""
    batch = window_rows(rows, auto_windows(files, staged, logical_date))
    return batch.select("src_name", "file_id", "sheet_row", "sale_datetime")


# ------------------------------------------------------------- run requests

_ISO_BOUND = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)


def parse_bound(text: Column) -> Column:
    """An ISO-8601 date or date-time bound read as UTC wall time.

    As coded, an offset is dropped rather than converted.  Unparseable text
    gives NULL.
    """
    date = F.regexp_extract(text, _ISO_BOUND, 1)
    time = F.regexp_extract(text, _ISO_BOUND, 3)
    wall = F.when(time == "", date).otherwise(F.concat(date, F.lit(" "), time))
    parsed = F.try_to_timestamp(wall, F.lit("yyyy-MM-dd[ HH:mm[:ss[.SSSSSS]]]"))
    return F.when(text.rlike(_ISO_BOUND), parsed)


def run_request_validation(requests: DataFrame, staged: DataFrame, default: str = FIRST_LOAD_FROM) -> DataFrame:
    """Resolve each request to 'auto', 'manual' or 'error' with its window."""
    marks = staged.groupBy("src_name").agg(F.max("sale_datetime").alias("_m"))
    blank_from = F.coalesce(F.col("date_from") == "", F.lit(True))
    blank_to = F.coalesce(F.col("date_to") == "", F.lit(True))
    auto = blank_from | blank_to
    lo, hi = parse_bound(F.col("date_from")), parse_bound(F.col("date_to"))
    mode = F.when(auto, "auto").when(lo.isNotNull() & hi.isNotNull(), "manual").otherwise("error")
    resolved = requests.join(marks, "src_name", "left").select(
        "run_id", "src_name", "logical_date", "requested_at",
        mode.alias("mode"),
        F.when(auto, F.coalesce("_m", ts_lit(default))).when(~auto, lo).alias("_lo"),
        F.when(auto, F.col("logical_date")).when(~auto, hi).alias("_hi"),
    )
    ok = F.col("mode") != "error"
    return resolved.select(
        "run_id", "src_name", "logical_date", "requested_at", "mode",
        F.when(ok, F.col("_lo")).alias("window_from"),
        F.when(ok, F.col("_hi")).alias("window_to"),
        F.when(ok, F.col("_lo") >= F.col("_hi")).alias("empty_window"),
    )


def visible_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """The file each request sees: its source's latest landed at or before
    ``requested_at`` (then greatest file_id), if that file's header is valid."""
    cand = requests.select("run_id", "src_name", "requested_at").join(
        files.select("src_name", "file_id", "landed_at", header_ok().alias("ok")), "src_name"
    ).where(F.col("landed_at") <= F.col("requested_at"))
    latest = cand.groupBy("run_id").agg(F.max(F.struct("landed_at", "file_id", "ok")).alias("_f"))
    return latest.where(F.col("_f.ok")).select("run_id", F.col("_f.file_id").alias("file_id"))


def range_backfill(requests_resolved: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows each manual request selects from the workbook visible to it."""
    manual = requests_resolved.where(F.col("mode") == "manual")
    windows = visible_files(manual, files).join(
        manual.select("run_id", "src_name", "window_from", "window_to"), "run_id"
    )
    batch = window_rows(rows, windows)
    return batch.select("run_id", "file_id", "sheet_row", "sale_datetime")


# --------------------------------------------------------- layer deltas

def staging_delta(staged: DataFrame, clean: DataFrame) -> DataFrame:
    """Staged rows loaded after the clean layer's latest load time."""
    mark = scalar_mark(clean, "load_date", EPOCH_MARK)
    return staged.where(F.col("load_date") > mark)


def clean_delta(clean: DataFrame, mart: DataFrame) -> DataFrame:
    """Clean rows loaded after the mart's latest (non-NULL) load time."""
    mark = scalar_mark(mart, "loaded_at", EPOCH_MARK)
    return clean.where(F.col("load_date") > mark)


def latest_per_hash(clean_rows: DataFrame, key: str = "src_row_hash") -> DataFrame:
    """One row per hash: the one with the greatest (load_date, src_name)."""
    cols = [c for c in clean_rows.columns if c != key]
    picked = clean_rows.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct("load_date", "src_name")).alias("_r")
    )
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*clean_rows.columns)


def staged_clean_rows(staged: DataFrame) -> DataFrame:
    """Staged rows passing the rules, projected to clean columns, one per hash."""
    projected = clean_projection(staged.where(passes_quality()))
    return latest_per_hash(projected)


def change_sync(staged: DataFrame, clean: DataFrame, date_from, date_to) -> DataFrame:
    """Compare staged and clean rows of a range by hash: insert new, keep
    unchanged, retract vanished."""
    lo, hi = ts_lit(date_from), ts_lit(date_to)
    st = staged_clean_rows(staged.where(in_range(F.col("sale_datetime"), lo, hi))).select(
        "src_row_hash", F.col("sale_date").alias("s_date"), F.col("sale_datetime").alias("s_ts")
    )
    cl = clean.where(in_range(F.col("sale_datetime"), lo, hi)).select(
        "src_row_hash", F.col("sale_date").alias("c_date"), F.col("sale_datetime").alias("c_ts"),
        F.lit(True).alias("_in_clean"),
    )
    both = st.withColumn("_in_stg", F.lit(True)).join(cl, "src_row_hash", "full")
    action = (
        F.when(F.col("_in_clean").isNull(), "insert")
        .when(F.col("_in_stg").isNull(), "retract")
        .otherwise("unchanged")
    )
    present = F.col("_in_clean").isNotNull()
    return both.select(
        "src_row_hash",
        action.alias("action"),
        F.when(present, F.col("c_date")).otherwise(F.col("s_date")).alias("sale_date"),
        F.when(present, F.col("c_ts")).otherwise(F.col("s_ts")).alias("sale_datetime"),
    )


def late_arrivals(files: DataFrame, rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Current-file rows older than their source's mark and not yet staged."""
    marks = source_high_water(files, staged)
    current = current_files(files).join(marks, "src_name")
    typed = type_cells(rows.join(current, "file_id"),
                       ["file_id", "sheet_row", "src_name", "high_water"], with_hash=True)
    older = typed.where(F.col("sale_datetime") < F.col("high_water"))
    staged_keys = staged.select("src_name", "sale_datetime", "row_hash")
    return older.join(staged_keys, ["src_name", "sale_datetime", "row_hash"], "left_anti").select(
        "src_name", "file_id", "sheet_row", "sale_datetime", "high_water"
    )


def snapshot_diff(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Sales added, removed or changed between consecutive valid exports.

    Files are paired per source by (landed_at, file_id).  Only rows of paired
    files are fingerprinted.  Their counts go to the pair where the file is the
    newer side and to the pair where it is the older side; the per-time multisets
    of fingerprints are then compared by counting, so no group's rows are ever
    collected.
    """
    from pyspark.sql import Window

    valid = files.where(header_ok()).select("src_name", "file_id", "landed_at")
    order = Window.partitionBy("src_name").orderBy("landed_at", "file_id")
    pairs = valid.select(
        F.col("file_id"), F.lag("file_id").over(order).alias("prev_file_id")
    ).where(F.col("prev_file_id").isNotNull())

    from tillroll.functions import clean_timestamps

    sides = pairs.select("file_id", F.col("file_id").alias("_newer"), F.col("prev_file_id").alias("_older")).unionByName(
        pairs.select(F.col("prev_file_id").alias("file_id"), F.col("file_id").alias("_newer"), F.col("prev_file_id").alias("_older"))
    )
    paired = rows.join(sides.select("file_id"), "file_id", "left_semi")
    typed = type_cells(paired, ["file_id", "sheet_row", "datetime"], with_hash=True)
    keyed = typed.select(
        "file_id", "row_hash", clean_timestamps(F.col("datetime"), corrected=True).alias("t")
    ).where(F.col("t").isNotNull())
    per_time = keyed.groupBy("file_id", "t", "row_hash").agg(F.count(F.lit(1)).alias("n"))
    is_newer = F.col("file_id") == F.col("_newer")
    per_hash = per_time.join(sides, "file_id").groupBy(
        F.col("_newer").alias("file_id"), F.col("_older").alias("prev_file_id"), "t", "row_hash"
    ).agg(
        F.sum(F.when(is_newer, F.col("n")).otherwise(0)).alias("n_new"),
        F.sum(F.when(is_newer, 0).otherwise(F.col("n"))).alias("n_old"),
    )
    per_t = per_hash.groupBy("file_id", "prev_file_id", "t").agg(
        F.sum("n_new").alias("n_new"),
        F.sum("n_old").alias("n_old"),
        F.max((F.col("n_new") != F.col("n_old")).cast("int")).alias("differs"),
    )
    change = (
        F.when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .when(F.col("differs") == 1, "changed")
    )
    return per_t.select(
        "file_id", "prev_file_id", F.col("t").alias("sale_datetime"), change.alias("change")
    ).where(F.col("change").isNotNull())


def export_restatements(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Closed days whose number of sales or revenue a new workbook changes.

    Each source's workbooks with a valid header are compared in landing order.
    A day is closed once it ends before the earlier workbook landed.  Only
    daily totals are compared; a day missing from one side counts as zero, and
    a sale repeated within a workbook counts once.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("src_name").orderBy("landed_at", "file_id")
    pairs = files.where(header_ok()).select(
        "file_id", "src_name", F.lag("file_id").over(order).alias("prev_file_id"),
        F.to_date(F.lag("landed_at").over(order)).alias("open_from"),
    ).where("prev_file_id IS NOT NULL")
    sides = pairs.select("*", F.explode(F.array(
        F.struct(F.col("file_id").alias("read_id"), F.lit(1).alias("is_new")),
        F.struct(F.col("prev_file_id").alias("read_id"), F.lit(0).alias("is_new")),
    )).alias("side")).select(*pairs.columns, "side.*")
    valid = rows.join(files.where(header_ok()).select("file_id"), "file_id", "left_semi")
    typed = type_cells(valid, ["file_id"], corrected=True, with_hash=True)
    counts = passes_quality() & F.col("sale_date").isNotNull() & (F.col("revenue_rub") > 0)
    # Filtered after the repeats are gone: a filter on typed cells would parse them twice.
    sales = typed.groupBy("file_id", "row_hash").agg(
        F.first("sale_date").alias("sale_date"), F.first("revenue_rub").alias("revenue_rub"), F.first(counts).alias("counts")
    )
    daily = (
        sales.where("counts").groupBy(F.col("file_id").alias("read_id"), "sale_date")
        .agg(F.count("*").alias("n"), F.sum("revenue_rub").alias("total"))
    )

    def total(column: str, is_new: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("is_new") == is_new, F.col(column))), F.lit(0))

    restated = daily.join(sides, "read_id").where("sale_date < open_from").groupBy(
        "file_id", "sale_date", "src_name", "prev_file_id"
    ).agg(
        total("n", 0).alias("prev_units"), total("n", 1).alias("units"),
        total("total", 0).cast("decimal(12,2)").alias("prev_revenue_rub"),
        total("total", 1).cast("decimal(12,2)").alias("revenue_rub"),
    )
    return restated.where("prev_units <> units OR prev_revenue_rub <> revenue_rub")


def file_ingest_report(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per landed file: header verdict, rows, unreadable event times, repeats."""
    typed = type_cells(rows, ["file_id", "sheet_row", "datetime"], with_hash=True)
    from tillroll.functions import clean_timestamps

    flagged = typed.select(
        "file_id", "row_hash",
        F.col("sale_datetime").isNull().cast("int").alias("bad"),
        clean_timestamps(F.col("datetime"), corrected=True).isNull().cast("int").alias("bad_c"),
    )
    per_hash = flagged.groupBy("file_id", "row_hash").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"), F.sum("bad_c").alias("bad_c")
    )
    per_file = per_hash.groupBy("file_id").agg(
        F.sum("n").alias("n_rows"), F.sum("bad").alias("n_bad_time"),
        F.sum("bad_c").alias("n_bad_time_corrected"), F.count(F.lit(1)).alias("_distinct"),
    )
    verdict = header_contract(files).select("file_id", "src_name", "header_ok")
    zero = F.lit(0).cast("bigint")
    return verdict.join(per_file, "file_id", "left").select(
        "file_id", "src_name", "header_ok",
        F.coalesce(F.col("n_rows").cast("bigint"), zero).alias("n_rows"),
        F.coalesce(F.col("n_bad_time").cast("bigint"), zero).alias("n_bad_time"),
        F.coalesce(F.col("n_bad_time_corrected").cast("bigint"), zero).alias("n_bad_time_corrected"),
        F.coalesce((F.col("n_rows") - F.col("_distinct")).cast("bigint"), zero).alias("n_repeats"),
    )
