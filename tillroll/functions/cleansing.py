"""Column cleansers for workbook cells.

Each function maps a text column to a cleaned, typed column using only
built-in Spark expressions, so the work stays inside whole-stage codegen.
They reproduce how the loader reads a cell: the text is first normalised by
``clean_nulls``, then parsed strictly; anything unparseable becomes NULL.
Values that cannot be stored (integers outside ``smallint``, money of 10^8 or
more) fail the job instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a cell: every Unicode White_Space
# character plus the four information separators U+001C..U+001F.
EDGE_CHARACTERS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Texts that mean "no value", compared after lower-casing.
MISSING_WORDS = ["", "null", "none", "nan"]

_DATE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_FRACTION = r"\.[0-9]{1,6}"

TIMESTAMP_PATTERN = rf"^{_DATE} {_TIME}{_FRACTION}$"
TIMESTAMP_PATTERN_CORRECTED = rf"^{_DATE} {_TIME}({_FRACTION})?$"
DATE_PATTERN = rf"^{_DATE} {_TIME}$"
DATE_PATTERN_CORRECTED = rf"^{_DATE}( {_TIME}({_FRACTION})?)?$"

# An ASCII decimal number: sign, digits with an optional point, exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What is left of a money cell after dropping all but digits and points.
MONEY_DIGITS_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
MONEY_LIMIT = 100_000_000  # decimal(10,2) holds values below 10^8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_nulls(c: Column | str) -> Column:
    """Trim Unicode white space; empty, null, none and nan (any case) -> NULL."""
    trimmed = F.btrim(_col(c).cast("string"), F.lit(EDGE_CHARACTERS))
    # Only short texts can be a missing word; longer ones skip lower-casing.
    short = F.length(trimmed) <= max(len(w) for w in MISSING_WORDS)
    return F.when(~short | ~F.lower(trimmed).isin(MISSING_WORDS), trimmed)


def _parse_timestamp(text: Column, pattern: str, fmt: str) -> Column:
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))


def parse_timestamp_text(text: Column | str, corrected: bool = False) -> Column:
    """Cleaned event-time text -> UTC timestamp (see ``clean_timestamps``)."""
    text = _col(text)
    if corrected:
        return _parse_timestamp(text, TIMESTAMP_PATTERN_CORRECTED, "yyyy-M-d H:m:s[.SSSSSS]")
    return _parse_timestamp(text, TIMESTAMP_PATTERN, "yyyy-M-d H:m:s.SSSSSS")


def parse_date_text(text: Column | str, corrected: bool = False) -> Column:
    """Cleaned sale-date text -> date (see ``clean_dates``)."""
    text = _col(text)
    if corrected:
        ts = _parse_timestamp(text, DATE_PATTERN_CORRECTED, "yyyy-M-d[ H:m:s[.SSSSSS]]")
    else:
        ts = _parse_timestamp(text, DATE_PATTERN, "yyyy-M-d H:m:s")
    return F.to_date(ts)


def parse_integer_text(text: Column | str) -> Column:
    """Cleaned integer text -> smallint (see ``clean_integers``)."""
    text = _col(text)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    out_of_range = (value >= SMALLINT_MAX + 1) | (value <= SMALLINT_MIN - 1)
    return F.when(
        out_of_range,
        F.raise_error(F.concat(F.lit("integer cell outside smallint: "), text)),
    ).otherwise(value.cast("short"))


def clean_timestamps(c: Column | str, corrected: bool = False) -> Column:
    """Event-time cell -> UTC timestamp.

    As coded the fraction of a second is required, so a sale at a whole
    second is lost; ``corrected`` makes the fraction optional.
    """
    return parse_timestamp_text(clean_nulls(c), corrected)


def clean_dates(c: Column | str, corrected: bool = False) -> Column:
    """Sale-date cell -> date.

    As coded the cell must carry a whole-second time; ``corrected`` also
    accepts a bare date and a fractional time.
    """
    return parse_date_text(clean_nulls(c), corrected)


def clean_integers(c: Column | str) -> Column:
    """Integer cell -> smallint, read as a number and truncated toward zero.

    Only ASCII decimal numbers are read (``inf``, ``1_0``, ``0x1p3`` and
    non-ASCII digits give NULL); a value outside smallint fails the job.
    """
    return parse_integer_text(clean_nulls(c))


def money_digits_text(text: Column | str, kind: Column | str | None = None) -> Column:
    """The digits-and-point text a cleaned money cell is read from, or NULL.

    A number cell (kind ``n``) holding zero reads as missing.  Otherwise every
    character but ASCII digits, ``.`` and ``,`` is dropped (so the sign is
    lost), commas become points, and the rest must be a plain decimal.
    """
    text = _col(text)
    if kind is not None:
        numeric_zero = (_col(kind) == F.lit("n")) & (text.try_cast("double") == F.lit(0.0))
        text = F.when(F.coalesce(~numeric_zero, F.lit(True)), text)
    digits = F.translate(F.regexp_replace(text, r"[^0-9.,]", ""), ",", ".")
    return F.when(digits.rlike(MONEY_DIGITS_PATTERN), digits)


def money_digits(c: Column | str, kind: Column | str | None = None) -> Column:
    """``money_digits_text`` of the cell after ``clean_nulls``."""
    return money_digits_text(clean_nulls(c), kind)


def money_value(digits: Column) -> Column:
    """The unrounded amount as a double."""
    return digits.try_cast("double")


def money_cents(digits: Column) -> Column:
    """The amount stored as decimal(10,2), rounded half away from zero.

    Fails the job for amounts that round to 10^8 or more.
    """
    whole = F.regexp_replace(F.substring_index(digits, ".", 1), "^0+", "")
    too_long = F.length(whole) > 8
    rounded = F.when(~too_long, digits.try_cast("decimal(11,2)"))
    overflow = too_long | (rounded >= F.lit(MONEY_LIMIT))
    return F.when(
        overflow, F.raise_error(F.concat(F.lit("money of 10^8 or more: "), digits))
    ).otherwise(rounded.cast("decimal(10,2)"))


def clean_money(c: Column | str, kind: Column | str | None = None) -> tuple[Column, Column]:
    """Money cell -> (revenue_value double, revenue_rub decimal(10,2))."""
    digits = money_digits(c, kind)
    return money_value(digits), money_cents(digits)


def cell_kind(kinds: Column | str, position: int) -> Column:
    """The kind letter of the cell at 1-based ``position`` (``s`` if unknown)."""
    return F.coalesce(F.substring(_col(kinds), position, 1), F.lit("s"))
