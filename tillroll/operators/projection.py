"""Row-level operators: typing workbook rows, stamping lineage, the clean
projection and the business-rule filter.

Typing runs as a short chain of projections (clean the text, parse it,
derive amounts, hash the typed row).  Each step references the previous
one's columns, so Catalyst keeps the steps apart instead of inlining every
cleanser many times over, and all of it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    clean_nulls,
    field_texts,
    fingerprint,
    money_cents,
    money_digits_text,
    money_value,
    parse_date_text,
    parse_integer_text,
    parse_timestamp_text,
    with_float_text,
)
from tillroll.schema import EXPECTED_HEADER, PAYMENT_TYPES, TYPED_FIELDS

# Staging column name for each workbook cell, in sheet order.
CELL_TO_COLUMN = {
    "date": "sale_date",
    "datetime": "sale_datetime",
    "hour_of_day": "hour_of_day",
    "cash_type": "payment_type",
    "card": "card_anon_hash",
    "money": "revenue_rub",
    "coffee_name": "coffee_name",
    "Time_of_Day": "time_of_day",
    "Weekday": "weekday",
    "Month_name": "month_name",
    "Weekdaysort": "weekdaysort",
    "Monthsort": "monthsort",
}
_TEXT_CELLS = ["cash_type", "card", "coffee_name", "Time_of_Day", "Weekday", "Month_name"]
_INT_CELLS = ["hour_of_day", "Weekdaysort", "Monthsort"]
_MONEY_POSITION = EXPECTED_HEADER.index("money") + 1


def ts_lit(value) -> Column:
    """A UTC timestamp literal from ISO text or a datetime."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def type_cells(
    rows: DataFrame,
    keep: list[str],
    *,
    corrected: bool = False,
    with_value: bool = False,
    with_hash: bool = False,
) -> DataFrame:
    """Type the twelve cells of ``rows`` into staging columns.

    ``keep`` columns pass through unchanged.  ``corrected`` accepts
    whole-second times and bare dates.  ``with_value`` adds the unrounded
    amount ``revenue_value``; ``with_hash`` adds ``row_hash``, the content
    fingerprint of the twelve typed fields.
    """
    kinds = F.col("cell_kinds") if "cell_kinds" in rows.columns else F.lit(None).cast("string")
    cleaned = rows.select(
        *keep,
        *[clean_nulls(F.col(f"`{cell}`")).alias(f"_t_{cell}") for cell in EXPECTED_HEADER],
        F.coalesce(F.substring(kinds, _MONEY_POSITION, 1), F.lit("s")).alias("_money_kind"),
    )
    parsed = cleaned.select(
        *keep,
        parse_date_text("_t_date", corrected).alias("sale_date"),
        parse_timestamp_text("_t_datetime", corrected).alias("sale_datetime"),
        *[parse_integer_text(f"_t_{c}").alias(CELL_TO_COLUMN[c]) for c in _INT_CELLS],
        *[F.col(f"_t_{c}").alias(CELL_TO_COLUMN[c]) for c in _TEXT_CELLS],
        money_digits_text("_t_money", "_money_kind").alias("_money_digits"),
    )
    digits = F.col("_money_digits")
    amounts = [money_cents(digits).alias("revenue_rub")]
    if with_value or with_hash:
        amounts.append(money_value(digits).alias("revenue_value"))
    typed = parsed.select(*keep, *[c for c in TYPED_FIELDS if c != "revenue_rub"], "_money_digits", *amounts)
    if with_hash:
        typed = with_float_text(typed, "_money_digits", "revenue_value", "_revenue_text")
        texts = field_texts(
            **{c: F.col(c) for c in TYPED_FIELDS if c != "revenue_rub"},
            revenue_text=F.col("_revenue_text"),
        )
        typed = typed.withColumn("row_hash", fingerprint(texts))
    out = [*keep, *TYPED_FIELDS]
    if with_value:
        out.append("revenue_value")
    if with_hash:
        out.append("row_hash")
    return typed.select(*out)


def with_source_name(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's ``src_name`` from its file (an equi-join on file_id).

    Only two narrow columns of the file list take part; Spark broadcasts it
    when its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    names = files.select("file_id", "src_name")
    return rows.join(names, "file_id", "inner")


def typed_projection(
    rows: DataFrame,
    files: DataFrame,
    *,
    corrected: bool = False,
    with_value: bool = False,
    with_hash: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Workbook rows typed into staging columns, with their source name."""
    joined = with_source_name(rows, files)
    return type_cells(
        joined,
        ["file_id", "sheet_row", "src_name", *extra],
        corrected=corrected,
        with_value=with_value,
        with_hash=with_hash,
    )


def drop_bad_event_time(typed: DataFrame) -> DataFrame:
    """Rows whose event time is present and parsed."""
    return typed.where(F.col("sale_datetime").isNotNull())


def in_range(ts: Column, lo: Column, hi: Column) -> Column:
    """``lo <= ts < hi``: the half-open window every load uses."""
    return (ts >= lo) & (ts < hi)


def range_filter(df: DataFrame, lo, hi, column: str = "sale_datetime") -> DataFrame:
    """Rows whose event time lies in ``[lo, hi)``; NULL times are dropped."""
    lo_c = lo if isinstance(lo, Column) else ts_lit(lo)
    hi_c = hi if isinstance(hi, Column) else ts_lit(hi)
    return df.where(in_range(F.col(column), lo_c, hi_c))


def source_name_from_path(path: Column, file_id: Column) -> Column:
    """The source name a landed file carries: its base name without the
    ``<file_id>_`` prefix the landing zone adds."""
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    prefix = F.concat(file_id.cast("string"), F.lit("_"))
    return F.when(base.startswith(prefix), base.substr(F.length(prefix) + 1, F.length(base))).otherwise(base)


def lineage_columns(rows: DataFrame, files: DataFrame, run_ts) -> DataFrame:
    """Stamp rows with the run time and the source name taken from the path."""
    paths = files.select("file_id", "file_path")
    return rows.select("file_id", "sheet_row").join(paths, "file_id").select(
        "file_id",
        "sheet_row",
        ts_lit(run_ts).alias("load_date"),
        source_name_from_path(F.col("file_path"), F.col("file_id")).alias("src_name"),
    )


def clean_projection(stg: DataFrame, keep_id_as: str = "stg_id") -> DataFrame:
    """Staged rows as clean-layer rows: payment lower-cased, hash renamed."""
    return stg.select(
        F.col("id").alias(keep_id_as),
        "sale_date",
        "sale_datetime",
        "hour_of_day",
        F.lower("payment_type").alias("payment_type"),
        "card_anon_hash",
        "revenue_rub",
        "coffee_name",
        "load_date",
        F.col("row_hash").alias("src_row_hash"),
        "src_name",
    )


def quality_rules() -> list[tuple[str, Column]]:
    """The clean layer's business rules, in the order a reject report names them."""
    return [
        ("no_event_time", F.col("sale_datetime").isNotNull()),
        ("no_revenue", F.col("revenue_rub").isNotNull()),
        ("no_product", F.col("coffee_name").isNotNull()),
        ("bad_payment", F.coalesce(F.lower("payment_type").isin(PAYMENT_TYPES), F.lit(False))),
        ("bad_hour", F.coalesce(F.col("hour_of_day").between(0, 23), F.lit(False))),
    ]


def passes_quality() -> Column:
    """True when a staged row meets every business rule (never NULL)."""
    cond = F.lit(True)
    for _, rule in quality_rules():
        cond = cond & rule
    return cond


def quality_filter(stg: DataFrame) -> DataFrame:
    """Staged rows that meet the clean layer's rules; others drop silently."""
    return stg.where(passes_quality())


def first_failed_rule() -> Column:
    """Name of the first business rule a staged row breaks, else NULL."""
    expr = F.lit(None).cast("string")
    for name, rule in reversed(quality_rules()):
        expr = F.when(~rule, F.lit(name)).otherwise(expr)
    return expr
