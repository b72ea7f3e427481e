"""Column expressions shared by the operators."""

from marketframe.functions.columns import (
    ANNUALIZATION,
    first_row_flag,
    nan_to_null,
    plain_decimal_text,
    safe_ratio,
    weekday_session_day,
)

__all__ = [
    "ANNUALIZATION",
    "first_row_flag",
    "nan_to_null",
    "plain_decimal_text",
    "safe_ratio",
    "weekday_session_day",
]
