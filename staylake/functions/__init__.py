"""Column expressions shared by the staging, star-schema and mart builds."""

from staylake.functions.dates import dmy_date
from staylake.functions.months import month_label, month_ordinal
from staylake.functions.numbers import (
    correlation,
    integer_text,
    is_integer_text,
    percent_change_text,
    round_ratio,
    safe_ratio,
)
from staylake.functions.text import NULL_TOKENS, clean_name, nfc_strip, null_tokens

__all__ = [
    "NULL_TOKENS",
    "clean_name",
    "correlation",
    "dmy_date",
    "integer_text",
    "is_integer_text",
    "month_label",
    "month_ordinal",
    "nfc_strip",
    "null_tokens",
    "percent_change_text",
    "round_ratio",
    "safe_ratio",
]
