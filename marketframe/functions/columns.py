"""Small column builders used across the library.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Trading sessions per year; daily Sharpe ratios are scaled by its square root.
TRADING_DAYS_PER_YEAR = 252
ANNUALIZATION = math.sqrt(TRADING_DAYS_PER_YEAR)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL. Spark orders NaN above every number, so a NaN price
    left in place would pass ``>=`` tests and create false events."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` that is NULL on a zero or NULL divisor (ANSI mode would raise)."""
    return F.try_divide(num, den)


def first_row_flag(window) -> Column:
    """True on the first row of each window partition.

    ``lag`` of a literal is NULL only where no earlier row exists, which is a
    cheaper test than ``row_number() == 1``.
    """
    return F.lag(F.lit(True)).over(window).isNull()


def weekday_session_day(date_col: Column) -> Column:
    """True for Monday to Friday (Spark's ``dayofweek`` is 1 for Sunday)."""
    return F.dayofweek(date_col).between(2, 6)


def plain_decimal_text(col: Column, scale: int = 10) -> Column:
    """Render a double in plain decimal notation, never exponent form.

    The value is rounded to ``scale`` places, trailing zeros are dropped and a
    whole number keeps one ``.0``: 0.2 -> ``0.2``, 1 -> ``1.0``, 5e-4 -> ``0.0005``.
    """
    text = col.cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(trimmed, r"\.$", ".0")
    )


def ordered_window(keys, order):
    """Window partitioned by ``keys`` and ordered by ``order``."""
    return Window.partitionBy(*keys).orderBy(order)
