"""Column functions: cell cleansers and the row fingerprint."""

from tillroll.functions.cleansing import (
    cell_kind,
    clean_dates,
    clean_integers,
    clean_money,
    clean_nulls,
    clean_timestamps,
    money_cents,
    money_digits,
    money_digits_text,
    money_value,
    parse_date_text,
    parse_integer_text,
    parse_timestamp_text,
)
from tillroll.functions.fingerprint import (
    FINGERPRINT_FIELDS,
    field_texts,
    fingerprint,
    float_text,
    timestamp_text,
    with_float_text,
)

__all__ = [
    "FINGERPRINT_FIELDS",
    "cell_kind",
    "clean_dates",
    "clean_integers",
    "clean_money",
    "clean_nulls",
    "clean_timestamps",
    "field_texts",
    "fingerprint",
    "float_text",
    "money_cents",
    "money_digits",
    "money_digits_text",
    "money_value",
    "parse_date_text",
    "parse_integer_text",
    "parse_timestamp_text",
    "timestamp_text",
    "with_float_text",
]
