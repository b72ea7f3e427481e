"""The benchmark series and its use beside other series.

The benchmark is an ordinary symbol of the panel. Its series has one row per
session, so it is bounded by the length of the calendar and is broadcast when
joined to the much larger per-symbol or per-portfolio tables. A benchmark
without bars is a flat series of 1.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.returns import daily_returns

DEFAULT_BENCHMARK = "IXF"


def benchmark_series(panel: DataFrame, calendar: DataFrame, benchmark: str = DEFAULT_BENCHMARK,
                     value: str = "close", out: str = "bench") -> DataFrame:
    """(session, session_date, ``out``) for every session; 1.0 if the benchmark has no bars."""
    b = panel.where(F.col("symbol") == F.lit(benchmark)).select("session", F.col(value).alias(out))
    return calendar.join(F.broadcast(b), "session", "left").select(
        "session", "session_date", F.coalesce(F.col(out), F.lit(1.0)).alias(out)
    )


def benchmark_returns(panel: DataFrame, calendar: DataFrame,
                      benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """(session, benchmark_ret)."""
    s = benchmark_series(panel, calendar, benchmark)
    return daily_returns(s.withColumn("__k", F.lit(0)), ("__k",), "session", "bench",
                         "benchmark_ret").select("session", "benchmark_ret")


def rescale_to_first(df: DataFrame, keys, order: str, value: str, bench: str,
                     out: str = "benchmark_value") -> DataFrame:
    """``bench_t * value_0 / bench_0`` per series: the benchmark rescaled to
    start at the series' first value."""
    run = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    return df.withColumn(
        out,
        F.try_divide(F.col(bench) * F.first(value).over(run), F.first(bench).over(run)),
    )
