"""Event detection and the conversion of events into orders.

Two signals are supported:

* a **price drop**: the traded (unadjusted) close was at or above a threshold
  on the previous session and is below it now;
* a **Bollinger event**: a symbol's Bollinger value falls through a level
  (yesterday ``>= level``, today ``<= level`` or ``< level``) while the
  benchmark's Bollinger value that session is at or above a benchmark level.

Both are window lags over the panel, partitioned by symbol, so they reuse the
panel's partitioning. Events turn into a Buy on the event session and a Sell
a fixed number of sessions later, clamped to the last session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rule variants of the Bollinger event: (name, strict z test, benchmark level).
BOLLINGER_VARIANTS = (("a", False, 1.0), ("b", True, 1.1), ("c", True, 1.4))


def price_drop_events(panel: DataFrame, threshold: float = 5.0, price: str = "actual_close") -> DataFrame:
    """Rows of the panel where ``price`` falls through ``threshold``;
    adds ``prev_<price>``. Session 0 never fires."""
    w = Window.partitionBy("symbol").orderBy("session")
    prev = f"prev_{price}"
    return (panel.withColumn(prev, F.lag(price).over(w))
            .where((F.col(prev) >= threshold) & (F.col(price) < threshold)))


def threshold_crossings(panel: DataFrame, thresholds, price: str = "actual_close") -> DataFrame:
    """One row per (symbol, session, threshold) falling through any of
    ``thresholds``, found in a single pass over the panel."""
    w = Window.partitionBy("symbol").orderBy("session")
    prev = F.lag(price).over(w)
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    staged = panel.withColumn("__prev", prev)
    hit = F.filter(levels, lambda t: (F.col("__prev") >= t) & (F.col(price) < t))
    return staged.select("symbol", "session", "session_date",
                         F.explode(hit).alias("threshold"))


def with_prev_z(df: DataFrame, z: str = "z") -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("session")
    return df.withColumn("prev_z", F.lag(z).over(w))


def bollinger_event_flags(level: float = -2.0, variants=BOLLINGER_VARIANTS) -> dict[str, Column]:
    """``in_<name>`` flags over columns ``prev_z``, ``z`` and ``benchmark_z``."""
    base = F.col("prev_z") >= level
    flags = {}
    for name, strict, bench_level in variants:
        falls = F.col("z") < level if strict else F.col("z") <= level
        flags[f"in_{name}"] = F.coalesce(base & falls & (F.col("benchmark_z") >= bench_level),
                                         F.lit(False))
    return flags


def bollinger_events(zframe: DataFrame, benchmark_z: DataFrame, level: float = -2.0,
                     variants=BOLLINGER_VARIANTS) -> DataFrame:
    """Sessions firing under at least one variant, with ``prev_z``,
    ``benchmark_z`` and an ``in_<name>`` flag per variant.

    ``benchmark_z`` is (session, benchmark_z): one row per session, broadcast.
    """
    flags = bollinger_event_flags(level, variants)
    joined = with_prev_z(zframe).join(F.broadcast(benchmark_z), "session", "inner")
    any_flag = F.lit(False)
    for c in flags.values():
        any_flag = any_flag | c
    return joined.withColumns(flags).where(any_flag)


def events_to_orders(events: DataFrame, sessions: Column, hold: int = 5, quantity: int = 100,
                     keys=()) -> DataFrame:
    """A Buy on each event session and a Sell ``hold`` sessions later (clamped
    to the last session). Overlapping events stack; nothing is deduplicated.

    ``sessions`` is the session-date array (a bounded scalar subquery).
    Output: ``*keys``, order_date, session, symbol, side, quantity.
    """
    last = F.size(sessions) - 1
    legs = F.array(
        F.struct(F.col("session").alias("s"), F.lit("Buy").alias("side")),
        F.struct(F.least(F.col("session") + hold, last).alias("s"), F.lit("Sell").alias("side")),
    )
    exploded = events.select(*keys, "symbol", F.explode(legs).alias("leg"))
    return exploded.select(
        *keys,
        F.element_at(sessions, F.col("leg.s") + 1).alias("order_date"),
        F.col("leg.s").alias("session"),
        "symbol",
        F.col("leg.side").alias("side"),
        F.lit(quantity).cast("long").alias("quantity"),
    )
