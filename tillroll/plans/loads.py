"""The three loads (workbook -> staging -> clean -> mart) as DataFrame plans,
and ``Pipeline``, which applies them in place to a ``LayerStore``.

Each ``new_*`` function maps the current content of a table (all of it, or
just the partitions a load touches) and its input to the new content.  The
same functions serve a one-off job over plain input tables and the
incremental pipeline, which feeds them only the touched partitions.

Profiles:

``as_coded``
    Keeps the legacy loader's behaviour, defects included: whole-second sales are
    dropped, the clean upsert is keyed by content hash (an edited sale is
    added beside its old version), and the mart aggregates only new clean
    rows yet replaces whole days.
``corrected``
    Optional fractions and bare dates are parsed; the clean load makes a
    range equal to the staged rows (retracting vanished sales); the mart
    recomputes every touched date from all its clean rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import mart_measures
from tillroll.operators.incremental import (
    header_ok,
    latest_per_hash,
    rejected_files,
    scalar_mark,
    window_rows,
)
from tillroll.operators.keyed import (
    max_id,
    range_replace,
    sync_range,
    upsert_by_date,
    upsert_by_hash,
)
from tillroll.operators.projection import (
    clean_projection,
    in_range,
    passes_quality,
    ts_lit,
    type_cells,
)
from tillroll.operators.quality import clean_rules, guard_rules, mart_rules, staging_rules
from tillroll.schema import EPOCH_MARK, MART_COLUMNS, STAGING_COLUMNS
from tillroll.sources.layers import LayerStore

STAGING_KEY = ["src_name", "sale_datetime", "row_hash"]
PROFILES = ("as_coded", "corrected")


# ------------------------------------------------------------------ staging

def staging_batch(rows: DataFrame, windows: DataFrame, run_ts, *, corrected: bool = False) -> DataFrame:
    """Typed, fingerprinted workbook rows inside each source's window,
    stamped with the run time (no id yet)."""
    typed = window_rows(rows, windows.select("src_name", "file_id", "window_from", "window_to"),
                        corrected=corrected, with_hash=True)
    return typed.select(
        *[c for c in STAGING_COLUMNS if c not in ("id", "load_date", "src_name", "row_hash")],
        ts_lit(run_ts).alias("load_date"), "src_name", "row_hash",
    )


def load_metrics(rows: DataFrame, staged: DataFrame, windows: DataFrame) -> DataFrame:
    """Per loaded source: its window and the deleted, loaded and skipped counts.

    ``loaded`` counts file rows with a readable time inside the window before
    duplicates are removed; ``skipped`` the file's other rows.
    """
    w = windows.select("src_name", "file_id", "window_from", "window_to")
    typed = type_cells(rows.join(w, "file_id"), ["src_name", "window_from", "window_to"])
    inside = in_range(F.col("sale_datetime"), F.col("window_from"), F.col("window_to"))
    per_file = typed.groupBy("src_name").agg(
        F.count_if(F.coalesce(inside, F.lit(False))).alias("loaded"),
        F.count_if(~F.coalesce(inside, F.lit(False))).alias("skipped"),
    )
    hit = in_range(F.col("sale_datetime"), F.col("window_from"), F.col("window_to"))
    deleted = staged.select("src_name", "sale_datetime").join(
        w.select("src_name", "window_from", "window_to"), "src_name"
    ).groupBy("src_name").agg(F.count_if(hit).alias("deleted"))
    zero = F.lit(0).cast("bigint")
    return (
        w.join(per_file, "src_name", "left").join(deleted, "src_name", "left")
        .select(
            "src_name", "window_from", "window_to",
            F.coalesce("deleted", zero).alias("deleted"),
            F.coalesce("loaded", zero).alias("loaded"),
            F.coalesce("skipped", zero).alias("skipped"),
        )
    )


# -------------------------------------------------------------------- clean

def clean_delta_rows(staged_delta: DataFrame) -> DataFrame:
    """Staged rows passing the rules, as clean rows without id, one per hash
    (the greatest (load_date, src_name) wins)."""
    projected = clean_projection(staged_delta.where(passes_quality())).drop("stg_id")
    return latest_per_hash(projected)


def new_clean(clean: DataFrame, delta: DataFrame, first_id: int) -> DataFrame:
    """As coded: upsert the delta keyed by content hash, keeping ids."""
    return upsert_by_hash(clean, delta, first_new_id=first_id)


# --------------------------------------------------------------------- mart

def mart_rows(sales: DataFrame, run_ts) -> DataFrame:
    """Mart rows for the dates present in ``sales``, stamped ``loaded_at``."""
    return mart_measures(sales).withColumn("loaded_at", ts_lit(run_ts)).select(*MART_COLUMNS)


def new_mart(mart: DataFrame, clean: DataFrame, run_ts) -> DataFrame:
    """As coded: aggregate the clean rows loaded after the mart's mark and
    replace those dates outright."""
    mark = scalar_mark(mart, "loaded_at", EPOCH_MARK)
    return upsert_by_date(mart, mart_rows(clean.where(F.col("load_date") > mark), run_ts))


def new_mart_corrected(mart: DataFrame, clean: DataFrame, run_ts, touched: DataFrame | None = None) -> DataFrame:
    """Corrected: recompute every touched date from all its clean rows; a
    touched date without clean rows leaves the mart.

    ``touched`` is a one-column DataFrame of dates; by default the dates of
    clean rows loaded after the mart's mark.
    """
    if touched is None:
        mark = scalar_mark(mart, "loaded_at", EPOCH_MARK)
        touched = clean.where(F.col("load_date") > mark).select("sale_date").distinct()
    touched = touched.select("sale_date").distinct()
    fresh = mart_rows(clean.join(touched, "sale_date", "left_semi"), run_ts)
    kept = mart.join(touched, "sale_date", "left_anti")
    return kept.unionByName(fresh)


# ----------------------------------------------------------------- pipeline

class ConstraintError(ValueError):
    """Rows that a layer cannot hold; ``violations`` counts them."""

    def __init__(self, rule: str, violations: int):
        super().__init__(f"constraint violated: {rule} ({violations} rows)")
        self.violations = violations


@dataclass
class StepReport:
    """What one load did: a row of counts per source (staging) or the number
    of ``loaded`` rows or days, and the dates that changed."""

    metrics: list = field(default_factory=list)
    touched: list = field(default_factory=list)
    loaded: int = 0


STEP_RETRIES = 2
WINDOW_SCHEMA = "src_name string, file_id bigint, window_from timestamp, window_to timestamp"
REPORT_SCHEMA = (
    "step string, src_name string, status string, window_from timestamp, window_to timestamp, "
    "deleted bigint, loaded bigint, skipped bigint, violations bigint"
)


def merged_spans(spans: list[tuple]) -> list[tuple]:
    """Half-open spans joined where they overlap or meet, in order; empty ones go."""
    out: list[tuple] = []
    for lo, hi in sorted(s for s in spans if None not in s and s[0] < s[1]):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


class Pipeline:
    """Runs the three loads in place on a ``LayerStore``.

    Only small metadata reaches the driver: one window per source, the list
    of touched dates, and scalar marks.
    """

    def __init__(self, spark: SparkSession, store: LayerStore, profile: str = "as_coded"):
        if profile not in PROFILES:
            raise ValueError(f"unknown profile {profile!r}")
        self.spark = spark
        self.store = store
        self.profile = profile

    @property
    def corrected(self) -> bool:
        return self.profile == "corrected"

    def _fixed(self, windows: DataFrame) -> DataFrame:
        """``windows`` (one row per source) as values, so that they stay the
        same while the table that they came from changes."""
        columns = [c.split()[0] for c in WINDOW_SCHEMA.split(", ")]
        return self.spark.createDataFrame(windows.select(*columns).collect(), WINDOW_SCHEMA)

    # staging -----------------------------------------------------------
    def load_staging(self, rows: DataFrame, windows: DataFrame, run_ts, files: DataFrame | None = None,
                     *, dedupe: bool = True) -> StepReport:
        """Replace each window of staging with the window's workbook rows.

        ``windows`` has (src_name, file_id, window_from, window_to), one row
        per source to load.  With ``files``, the landed workbooks, the load
        raises before any change if one that ``windows`` names has a bad
        header, and the report also lists the sources whose current workbook
        was rejected.  ``dedupe`` loads rows with the same key once.

        Only partitions that lose rows are rewritten; all other new rows are
        appended.
        """
        windows = self._fixed(windows)
        if files is not None:
            bad = files.where(~header_ok()).join(windows, "file_id", "left_semi").select("file_id").limit(10).collect()
            if bad:
                raise ValueError(f"unexpected header in workbook {sorted(r[0] for r in bad)}")
        spans = merged_spans([(w["window_from"], w["window_to"]) for w in windows.collect()])
        staged = self.store.read("stg")
        first_id = max_id(staged) + 1
        day = F.to_date("sale_datetime")
        inside = in_range(F.col("sale_datetime"), F.col("window_from"), F.col("window_to"))
        held = self.store.read_between("stg", spans[0][0], spans[-1][1]) if spans else staged.limit(0)
        lost = (
            held.select("src_name", "sale_datetime").join(windows, "src_name").where(inside)
            .groupBy("src_name", day.alias("day")).agg(F.count("*").alias("n"))
        )
        typed = staging_batch(rows, windows, run_ts, corrected=self.corrected)
        typed = typed.withColumn("id", F.lit(first_id) + F.monotonically_increasing_id()).select(*STAGING_COLUMNS)
        with (
            self.store.scratch(guard_rules(typed, staging_rules()), "batch") as batch,
            self.store.scratch(lost, "lost") as lost,
        ):
            metrics = self._staging_counts(rows, windows, batch, lost)
            adds = batch.dropDuplicates(STAGING_KEY) if dedupe else batch
            days = sorted(r[0] for r in lost.select("day").distinct().collect())
            if days:
                content = range_replace(self.store.read_partitions("stg", days), adds.where(day.isin(days)), windows)
                self.store.replace_partitions("stg", content, days)
            self.store.append("stg", adds.where(~day.isin(days)))
        if files is not None:
            metrics += [{"src_name": r["src_name"], "status": "rejected"} for r in rejected_files(files).collect()]
        return StepReport(metrics=metrics, touched=days)

    def _staging_counts(self, rows: DataFrame, windows: DataFrame, batch: DataFrame, lost: DataFrame) -> list[dict]:
        """Per source the window and the deleted, loaded and skipped rows."""
        total = rows.select("file_id").join(windows, "file_id").groupBy("src_name").agg(F.count("*").alias("total"))
        loaded = batch.groupBy("src_name").agg(F.count("*").alias("loaded"))
        deleted = lost.groupBy("src_name").agg(F.sum("n").alias("deleted"))
        counted = windows.join(total, "src_name", "left").join(loaded, "src_name", "left").join(deleted, "src_name", "left")
        counted = counted.na.fill(0, ["total", "loaded", "deleted"]).select(
            "src_name", F.lit("done").alias("status"), "window_from", "window_to", "deleted", "loaded",
            (F.col("total") - F.col("loaded")).alias("skipped"),
        )
        return [r.asDict() for r in counted.collect()]

    # clean -------------------------------------------------------------
    def load_clean(self, spans: list[tuple] | None = None) -> StepReport:
        """As coded: promote staged rows newer than the clean mark.
        Corrected: make the clean rows of ``spans``, which are half open, in
        order and apart from each other, equal staging.

        Fails before writing if a promoted row has no sale date or no
        positive revenue.
        """
        stg, ods = self.store.read("stg"), self.store.read("ods")
        first_id = max_id(ods) + 1
        if self.corrected:
            if not spans:
                return StepReport()
            first, last = spans[0][0], spans[-1][1]
            inside = reduce(Column.__or__, [in_range(F.col("sale_datetime"), ts_lit(lo), ts_lit(hi)) for lo, hi in spans])
            delta = clean_delta_rows(self.store.read_between("stg", first, last).where(inside))
        else:
            delta = clean_delta_rows(stg.where(F.col("load_date") > scalar_mark(ods, "load_date", EPOCH_MARK)))
        with self.store.scratch(delta, "clean-delta") as delta:
            broken = F.col("sale_date").isNull() | (F.col("revenue_rub") <= 0)
            found = delta.agg(
                F.count("*").alias("loaded"), F.count_if(broken).alias("broken"), F.collect_set("sale_date").alias("dates")
            ).first()
            if found["broken"]:
                raise ConstraintError("a clean row needs a sale date and a positive revenue", found["broken"])
            touched = set(found["dates"])
            if self.corrected:
                touched.update(r[0] for r in ods.where(inside).select("sale_date").distinct().collect())
                part = self.store.read_partitions("ods", sorted(touched))
                content = part.where(~inside).unionByName(
                    sync_range(part.where(inside), delta, ts_lit(first), ts_lit(last), first_new_id=first_id)
                )
            else:
                content = new_clean(self.store.read_partitions("ods", sorted(touched)), delta, first_id)
            self.store.replace_partitions("ods", guard_rules(content, clean_rules()), sorted(touched))
        return StepReport(touched=sorted(touched), loaded=found["loaded"])

    # mart ----------------------------------------------------------------
    def build_mart(self, run_ts, touched: list | None = None) -> StepReport:
        """As coded: aggregate new clean rows into their dates.
        Corrected: recompute the touched dates from all their clean rows."""
        ods, dm = self.store.read("ods"), self.store.read("dm")
        if touched is None:
            mark = scalar_mark(dm, "loaded_at", EPOCH_MARK)
            new = ods.where(F.col("load_date") > mark).select("sale_date").distinct()
            touched = sorted(r[0] for r in new.collect())
        if self.corrected:
            dates = self.spark.createDataFrame([(d,) for d in touched], "sale_date date")
            content = new_mart_corrected(dm, self.store.read_partitions("ods", touched), run_ts, dates)
        else:
            content = new_mart(dm, ods, run_ts)
        self.store.replace_all("dm", guard_rules(content, mart_rules()))
        return StepReport(touched=touched, loaded=len(touched))

    # one run ---------------------------------------------------------------
    def run(self, files: DataFrame, rows: DataFrame, windows: DataFrame, run_ts,
            retries: int = STEP_RETRIES) -> RunOutcome:
        """Staging, clean and mart loads in order.

        Each step is retried ``retries`` times; a step that still fails stops
        the later ones.  Every step commits its table before the next starts,
        so a stopped run leaves the earlier layers loaded, as a scheduler
        would find them.  The outcome tells what happened, and its
        ``raise_if_failed`` turns a failed step into an error.
        """
        windows = self._fixed(windows)
        outcome = RunOutcome()
        stg = outcome.attempt("staging", lambda: self.load_staging(rows, windows, run_ts, files), retries)
        if stg is None:
            return outcome
        if not self.corrected:
            if outcome.attempt("clean", self.load_clean, retries) is not None:
                outcome.attempt("mart", lambda: self.build_mart(run_ts), retries)
            return outcome
        spans = merged_spans([(m["window_from"], m["window_to"]) for m in stg.metrics if m["status"] == "done"])
        ods = outcome.attempt("clean", lambda: self.load_clean(spans), retries)
        if ods is not None:
            outcome.attempt("mart", lambda: self.build_mart(run_ts, ods.touched), retries)
        return outcome


@dataclass
class RunOutcome:
    """Per-step status of one run: ``steps`` holds (name, status, attempts,
    error) and ``reports`` the successful steps' reports by name."""

    steps: list = field(default_factory=list)
    reports: dict = field(default_factory=dict)
    violations: dict = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return all(s[1] == "ok" for s in self.steps)

    def attempt(self, name: str, step, retries: int):
        """Run ``step`` up to ``1 + retries`` times; record and return its
        report, or ``None`` when every attempt failed."""
        error = None
        for tries in range(1, 2 + retries):
            try:
                report = step()
            except Exception as exc:  # a failed Spark job surfaces as any exception type
                error = exc
                continue
            self.steps.append((name, "ok", tries, None))
            self.reports[name] = report
            return report
        self.steps.append((name, "failed", tries, f"{type(error).__name__}: {str(error)[:300]}"))
        self.violations[name] = getattr(error, "violations", None)
        return None

    def raise_if_failed(self) -> None:
        for name, status, _, error in self.steps:
            if status != "ok":
                raise RuntimeError(f"step {name} failed: {error}")

    def report(self, spark: SparkSession) -> DataFrame:
        """The run as a table: a row per source for the staging step, with its
        window and counts or as rejected, then one each for clean and mart."""
        status = {name: "done" if s == "ok" else "failed" for name, s, _, _ in self.steps}
        rows = [{"step": "staging", **m} for m in self.reports.get("staging", StepReport()).metrics]
        if status.get("staging") == "failed":
            rows.append({"step": "staging", "status": "failed"})
        for step in ("clean", "mart"):
            done = self.reports.get(step, StepReport())
            rows.append({"step": step, "status": status.get(step, "not_started"), "loaded": done.loaded})
        clean = rows[-2]
        clean["violations"] = {"done": 0, "failed": self.violations.get("clean")}.get(clean["status"])
        names = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], REPORT_SCHEMA)
