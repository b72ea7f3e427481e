"""Bollinger bands and the Bollinger value of each symbol's close.

The window is the current session and the ``lookback - 1`` before it. Mean
and sample deviation exist only when the window is full; the bands are
``mean +/- width * std``. The Bollinger value is ``z = (close - mean) / std``
on a full window whose closes are not all equal, else 0 (forward filling
makes flat windows common, and a flat window would otherwise divide a float
residue by zero). Band crossings flag the sessions where ``z >= level`` or
``z <= -level`` changes state against the previous session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bollinger(panel: DataFrame, lookback: int = 20, width: float = 1.0, keys=("symbol",),
              order="session", value="close") -> DataFrame:
    """Adds ``mean``, ``std``, ``upper``, ``lower`` and ``z``."""
    w = Window.partitionBy(*keys).orderBy(order)
    roll = w.rowsBetween(-(lookback - 1), Window.currentRow)
    x = F.col(value)
    full = F.count(x).over(roll) == lookback
    mean = F.when(full, F.avg(x).over(roll))
    std = F.when(full, F.stddev_samp(x).over(roll))
    varies = F.max(x).over(roll) > F.min(x).over(roll)
    out = panel.withColumns({"mean": mean, "std": std, "__varies": varies})
    return out.withColumns(
        {
            "upper": F.col("mean") + F.lit(width) * F.col("std"),
            "lower": F.col("mean") - F.lit(width) * F.col("std"),
            "z": F.when(F.col("std").isNotNull() & F.col("__varies"),
                        (x - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0)),
        }
    ).drop("__varies")


def band_crossings(df: DataFrame, level: float = 1.0, keys=("symbol",), order="session",
                   z="z") -> DataFrame:
    """Adds ``upper_cross`` and ``lower_cross``; both are false on the first row."""
    w = Window.partitionBy(*keys).orderBy(order)
    up = F.col(z) >= level
    down = F.col(z) <= -level
    return df.withColumns(
        {
            "upper_cross": F.coalesce(up != F.lag(up).over(w), F.lit(False)),
            "lower_cross": F.coalesce(down != F.lag(down).over(w), F.lit(False)),
        }
    )
