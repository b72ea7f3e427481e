"""Performance statistics of value series.

For a series in date order: the daily return ``r`` (0 on the first row), its
mean over all rows, the population standard deviation (volatility), the
annualised Sharpe ratio ``sqrt(252) * mean / volatility`` without a risk-free
rate (NULL at zero volatility), and the total return as a growth factor
``last / first``.

The statistics are plain grouped aggregates, so Spark computes them with
partial (map-side) aggregation; the only window is the per-series lag of the
daily return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import ANNUALIZATION
from marketframe.operators.returns import daily_returns

STAT_NAMES = ("mean_return", "volatility", "sharpe", "total_return")


def sharpe_ratio(mean: Column, vol: Column) -> Column:
    return F.when(vol != 0, F.lit(ANNUALIZATION) * F.try_divide(mean, vol))


def series_stats(df: DataFrame, keys, order: str, values: dict[str, str],
                 date_col: str | None = None, final_value: str | None = None) -> DataFrame:
    """Statistics per series.

    ``values`` maps an output prefix to a value column, so a series and its
    benchmark on the same rows are measured in one pass, e.g.
    ``{"": "value", "benchmark_": "bench"}``. With ``date_col`` the result
    also has ``first_date``, ``last_date`` and ``sessions`` (row count); with
    ``final_value`` the last value of that column as ``final_value``.
    """
    keys = list(keys)
    staged = df
    aggs = []
    for prefix, col in values.items():
        r = f"__r_{prefix or 'x'}"
        staged = daily_returns(staged, keys, order, col, r)
        mean = F.avg(r)
        vol = F.stddev_pop(r)
        aggs += [
            mean.alias(f"{prefix}mean_return"),
            vol.alias(f"{prefix}volatility"),
            sharpe_ratio(mean, vol).alias(f"{prefix}sharpe"),
            F.try_divide(F.max_by(col, order), F.min_by(col, order)).alias(f"{prefix}total_return"),
        ]
    if date_col:
        aggs = [
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.count(F.lit(1)).alias("sessions"),
        ] + aggs
    if final_value:
        aggs.insert(3 if date_col else 0, F.max_by(final_value, order).alias("final_value"))
    return staged.groupBy(*keys).agg(*aggs)


def max_drawdown(df: DataFrame, keys, order: str, value: str, date_col: str,
                 beside: dict[str, str] | None = None) -> DataFrame:
    """Deepest peak-to-trough fall of each series.

    ``drawdown`` of a row is value over the running peak minus 1; the result
    has one row per series with ``max_drawdown`` (the lowest drawdown, 0 for a
    series that never falls; ties to the earliest trough), ``peak_date`` and
    ``peak_value`` (the latest row at or before the trough holding the running
    peak) and ``trough_date`` and ``trough_value``. ``beside`` maps further output
    columns to columns of the same rows whose deepest fall is wanted too. One
    running window per series and one grouped aggregate with partial aggregation.
    """
    beside = beside or {}
    keys = list(keys)
    run = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                               Window.currentRow)
    peak = F.max(F.struct(F.col(value).alias("v"), F.col(date_col).alias("d"))).over(run)
    others = [(F.try_divide(F.col(c), F.max(c).over(run)) - 1).alias(out) for out, c in beside.items()]
    staged = df.select(*keys, date_col, value, peak.alias("__peak"), *others).withColumn(
        "__dd", F.try_divide(F.col(value), F.col("__peak.v")) - F.lit(1.0))
    worst = F.min(F.when(F.col("__dd").isNotNull(), F.struct(
        F.col("__dd").alias("dd"), F.col(date_col).alias("trough_date"),
        F.col(value).alias("trough_value"), F.col("__peak.d").alias("peak_date"),
        F.col("__peak.v").alias("peak_value"))))
    out = staged.groupBy(*keys).agg(worst.alias("w"), *[F.min(c).alias(c) for c in beside]).where("w is not null")
    return out.select(*keys, F.col("w.dd").alias("max_drawdown"), "w.peak_date", "w.peak_value",
                      "w.trough_date", "w.trough_value", *beside)


def drawdown_recovery(df: DataFrame, keys, order: str, value: str, date_col: str) -> DataFrame:
    """Deepest fall of each series and the row that first regains the peak before it.

    Returns ``max_drawdown``, ``peak_value``, ``trough_date``,
    ``recovery_date`` and ``rows_to_recover`` (1 if the next row recovers).
    Drawdowns equal to 9 decimals tie, and the earliest wins. A peak that is not
    above 0 gives no drawdown. A series that never falls has 0 and NULLs; one
    that never recovers has NULL in the last two.

    The next row at or above an earlier peak is also the next to set or equal
    the running peak, so a window in reverse order finds it for all rows at once.
    """
    keys = list(keys)
    series = Window.partitionBy(*keys)
    so_far = series.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = series.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    staged = df.select(*keys, order, date_col, value, F.max(value).over(so_far).alias("__peak"))
    fall = F.when(F.col("__peak") > 0, F.col(value) / F.col("__peak") - 1).otherwise(F.lit(0.0))
    at_peak = F.when(F.col(value) >= F.col("__peak"), F.struct(F.col(order).alias("at"), F.col(date_col).alias("day")))
    staged = staged.withColumn("__next", F.last(at_peak, ignorenulls=True).over(later)).withColumn("__fall", fall)
    worst = F.min(F.struct(
        F.round("__fall", 9).alias("rounded"), F.col(order).alias("at"), F.col("__fall").alias("fall"),
        F.col("__peak").alias("peak"), F.col(date_col).alias("day"), F.col("__next").alias("next")))
    out = staged.groupBy(*keys).agg(worst.alias("w"))
    fell = F.col("w.rounded") < 0
    return out.select(
        *keys, F.when(fell, F.col("w.fall")).otherwise(F.lit(0.0)).alias("max_drawdown"),
        F.when(fell, F.col("w.peak")).alias("peak_value"), F.when(fell, F.col("w.day")).alias("trough_date"),
        F.when(fell, F.col("w.next.day")).alias("recovery_date"),
        F.when(fell, F.col("w.next.at") - F.col("w.at")).alias("rows_to_recover"))


def rolling_sharpe(df: DataFrame, keys, order: str, value: str, lookback: int = 252,
                   flat: float = 1e-12) -> DataFrame:
    """Rows of ``df`` with a full window of ``lookback`` rows, with its ``sharpe``.

    The window is the row and those before it in its series. The ratio is that of
    :func:`series_stats`; it is NULL where the volatility is below ``flat``.

    Each series is cut into blocks of ``lookback`` rows. A window is the end of one
    block and the start of the next, and both are running aggregates, so the work
    for a row does not grow with ``lookback``.
    """
    keys = list(keys)
    series = Window.partitionBy(*keys).orderBy(order)
    block = Window.partitionBy(*keys, "__block")

    def moments(window) -> Column:
        running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.struct(F.count("__r").over(running).alias("n"), F.avg("__r").over(running).alias("mean"),
                        F.var_pop("__r").over(running).alias("var"))

    staged = daily_returns(df, keys, order, value, "__r").withColumn("__n", F.row_number().over(series))
    staged = staged.withColumn("__block", F.floor((F.col("__n") - 1) / lookback))
    staged = staged.withColumn("__tail", moments(block.orderBy(F.desc(order)))).withColumn("__head", moments(block.orderBy(order)))
    tail = F.when(F.col("__n") % lookback != 0, F.lag("__tail", lookback - 1).over(series))
    staged = staged.withColumn("__tail", tail).where(F.col("__n") >= lookback)

    def part(name: str) -> tuple[Column, Column]:
        return F.coalesce(f"__head.{name}", F.lit(0)), F.coalesce(f"__tail.{name}", F.lit(0))

    (n1, n2), (mean1, mean2), (var1, var2) = part("n"), part("mean"), part("var")
    share = F.try_divide(n2, n1 + n2)
    mean = mean1 + (mean2 - mean1) * share
    vol = F.sqrt(var1 * (1 - share) + var2 * share + (mean2 - mean1) * (mean2 - mean1) * share * (1 - share))
    sharpe = F.when(vol >= flat, sharpe_ratio(mean, vol))
    return staged.withColumn("sharpe", sharpe).drop("__r", "__n", "__block", "__tail", "__head")
