"""Daily returns, normalised prices and compounded growth of value series.

All functions work on long tables holding many series at once: ``keys`` name
the series (a symbol, a portfolio, a fund) and ``order`` orders its rows.
Windows are partitioned by the series key, so a table already partitioned by
that key (such as the panel) needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import first_row_flag


def _window(keys, order):
    return Window.partitionBy(*keys).orderBy(order)


def daily_returns(df: DataFrame, keys=("symbol",), order="session", value="close",
                  out="ret") -> DataFrame:
    """``x_t / x_(t-1) - 1``; 0 on the first row; NULL after a zero value."""
    w = _window(keys, order)
    ret = F.when(first_row_flag(w), F.lit(0.0)).otherwise(
        F.try_divide(F.col(value), F.lag(value).over(w)) - F.lit(1.0)
    )
    return df.withColumn(out, ret)


def normalize(df: DataFrame, keys=("symbol",), order="session", value="close",
              out="normalized") -> DataFrame:
    """Series divided by its first value (NULL when that is 0)."""
    run = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.try_divide(F.col(value), F.first(value).over(run)))


def cumulative_growth(df: DataFrame, keys=("symbol",), order="session", ret="ret",
                      out="cumulative") -> DataFrame:
    """Running product of ``1 + ret``.

    A plain product, not ``exp(sum(log))``: a market-neutral return can be
    -1 or below, where the logarithm is undefined.
    """
    run = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.product(F.lit(1.0) + F.col(ret)).over(run))
