"""Content fingerprint of a typed workbook row.

The fingerprint is the lower-case hex MD5 of ``name=value`` pairs, in
ascending name order and joined with no separator, over the twelve typed
business fields; NULL fields are left out.  Each value is rendered as the
loader's Python code would print it:

* dates as ``yyyy-MM-dd``;
* times as ``yyyy-MM-dd HH:mm:ss.ffffff+00:00``, the fraction left out when
  it is zero;
* integers in decimal;
* revenue as the shortest round-trip text of the unrounded amount
  (``38.7``, ``30.0``, ``1e-05``);
* text as cleaned, case kept.

Everything is a built-in expression; the revenue text is built from the
cleaned digits rather than from a double, so it matches Python's float
repr without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twelve typed fields in the order they are hashed (ascending by name).
FINGERPRINT_FIELDS = [
    "card_anon_hash", "coffee_name", "hour_of_day", "month_name", "monthsort",
    "payment_type", "revenue_rub", "sale_date", "sale_datetime", "time_of_day",
    "weekday", "weekdaysort",
]

# Doubles keep 15 significant decimal digits exactly: a shorter digit string
# is then its own shortest round-trip form.
_EXACT_DIGITS = 15


def float_text(digits: Column, value: Column | None = None) -> Column:
    """Python's ``repr`` of the non-negative float read from ``digits``.

    ``digits`` is plain decimal text (digits with at most one point).  When it
    has more significant digits than a double keeps, the shortest form is
    taken from ``value`` (the parsed double) instead.
    """
    plain = _repr_from_decimal(digits, F.lit(0))
    if value is None:
        return plain
    java = value.cast("string")
    mantissa = F.regexp_extract(java, r"^([0-9.]*)", 1)
    exponent = F.coalesce(F.regexp_extract(java, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    long_form = _repr_from_decimal(mantissa, exponent)
    return F.when(_significant(digits) <= _EXACT_DIGITS, plain).otherwise(long_form)


def _split(text: Column) -> tuple[Column, Column]:
    whole = F.substring_index(text, ".", 1)
    frac = F.when(text.contains("."), F.substring_index(text, ".", -1)).otherwise(F.lit(""))
    return whole, frac


def _significant(text: Column) -> Column:
    whole, frac = _split(text)
    allz = F.concat(whole, frac)
    return F.length(F.regexp_replace(F.regexp_replace(allz, "^0+", ""), "0+$", ""))


def _decimal_parts(text: Column, shift: Column) -> tuple[Column, Column]:
    """Significant digits and decimal exponent of ``text * 10**shift``."""
    whole, frac = _split(text)
    all_digits = F.concat(whole, frac)
    stripped = F.regexp_replace(all_digits, "^0+", "")
    leading = F.length(all_digits) - F.length(stripped)
    exp10 = F.length(whole) - 1 - leading + shift
    sig = F.regexp_replace(stripped, "0+$", "")
    return sig, exp10


def _render(present: Column, sig: Column, exp10: Column) -> Column:
    """Python's float text from significant digits and a decimal exponent.

    Plain notation for decimal exponents -4..15, scientific otherwise.
    """
    n = F.length(sig)
    int_len = exp10 + 1
    positive = F.concat(
        F.rpad(sig.substr(F.lit(1), int_len), int_len, "0"),
        F.lit("."),
        F.when(n > int_len, sig.substr(int_len + 1, n)).otherwise(F.lit("0")),
    )
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp10 - 1), sig)
    scientific = F.concat(
        sig.substr(F.lit(1), F.lit(1)),
        F.when(n > 1, F.concat(F.lit("."), sig.substr(F.lit(2), n))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp10 < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp10).cast("string"), 2, "0"),
    )
    return (
        F.when(~present, F.lit(None).cast("string"))
        .when(n == 0, F.lit("0.0"))
        .when((exp10 >= 0) & (exp10 < 16), positive)
        .when((exp10 < 0) & (exp10 >= -4), negative)
        .otherwise(scientific)
    )


def _repr_from_decimal(text: Column, shift: Column) -> Column:
    """Render ``text * 10**shift`` the way Python prints a float."""
    sig, exp10 = _decimal_parts(text, shift)
    return _render(text.isNotNull(), sig, exp10)


def _source_digits(digits: Column, value: Column) -> tuple[Column, Column]:
    """The digit text and shift the float text is read from: the cell's own
    digits when a double keeps them exactly, else the double's Java text."""
    java = value.cast("string")
    mantissa = F.regexp_extract(java, r"^([0-9.]*)", 1)
    exponent = F.coalesce(F.regexp_extract(java, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    exact = _significant(digits) <= _EXACT_DIGITS
    return (
        F.when(exact, digits).otherwise(mantissa),
        F.when(exact, F.lit(0)).otherwise(exponent),
    )


def with_float_text(df: DataFrame, digits: str, value: str, name: str) -> DataFrame:
    """``df`` plus column ``name``, ``float_text`` of the ``digits`` and
    ``value`` columns, computed in steps.

    Each step's columns are used several times by the next, so the
    optimizer keeps the steps apart instead of inlining (and repeating)
    the digit arithmetic; the generated code stays small enough to compile.
    """
    src, shift = _source_digits(F.col(digits), F.col(value))
    step = df.withColumns({"_ft_src": src, "_ft_shift": shift})
    sig, exp10 = _decimal_parts(F.col("_ft_src"), F.col("_ft_shift"))
    step = step.withColumns({"_ft_sig": sig, "_ft_exp10": exp10})
    step = step.withColumn(name, _render(F.col("_ft_src").isNotNull(), F.col("_ft_sig"), F.col("_ft_exp10")))
    return step.drop("_ft_src", "_ft_shift", "_ft_sig", "_ft_exp10")


def timestamp_text(ts: Column) -> Column:
    """Python's ``str`` of a UTC datetime (session time zone must be UTC)."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(
        micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise(F.lit(""))
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), fraction, F.lit("+00:00")),
    )


def field_texts(
    *,
    sale_date: Column,
    sale_datetime: Column,
    hour_of_day: Column,
    payment_type: Column,
    card_anon_hash: Column,
    revenue_text: Column,
    coffee_name: Column,
    time_of_day: Column,
    weekday: Column,
    month_name: Column,
    weekdaysort: Column,
    monthsort: Column,
) -> dict[str, Column]:
    """The rendered text of each typed field, keyed by field name."""
    return {
        "card_anon_hash": card_anon_hash,
        "coffee_name": coffee_name,
        "hour_of_day": hour_of_day.cast("string"),
        "month_name": month_name,
        "monthsort": monthsort.cast("string"),
        "payment_type": payment_type,
        "revenue_rub": revenue_text,
        "sale_date": F.date_format(sale_date, "yyyy-MM-dd"),
        "sale_datetime": timestamp_text(sale_datetime),
        "time_of_day": time_of_day,
        "weekday": weekday,
        "weekdaysort": weekdaysort.cast("string"),
    }


def fingerprint(texts: dict[str, Column]) -> Column:
    """MD5 hex of the non-NULL ``name=value`` pairs in name order."""
    pairs = [F.concat(F.lit(f"{name}="), texts[name]) for name in FINGERPRINT_FIELDS]
    return F.md5(F.concat_ws("", *pairs))
