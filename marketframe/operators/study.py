"""Event studies: the market-neutral price path around each event and its profile.

For an event on session ``s`` with a full window (``s - before >= 0`` and
``s + after <= last session``), ``n_k`` is the market-neutral return on
session ``s + k``; ``c_k`` compounds ``1 + n_j`` from ``-before`` to ``k``;
the path is ``c_k / c_0``, so it equals 1 on the event day. The profile
averages the paths per day offset, with the population deviation as error bar.

The neutral returns of the surrounding sessions are gathered with ``lag`` and
``lead`` on the per-symbol window that also detects the events, so the
window needs no join and no shuffle beyond the panel's own partitioning; the
compounding is a running product over the 41 offsets of each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_paths(neutral: DataFrame, event_col: str, last_session, before: int = 20,
                after: int = 20, value: str = "neutral", keep=()) -> DataFrame:
    """(symbol, event_date, offset, path, *keep) for every flagged row with a full window.

    ``neutral`` has symbol, session, session_date, ``value`` and the boolean
    ``event_col``.
    """
    w = Window.partitionBy("symbol").orderBy("session")
    around = [
        F.lag(value, -k).over(w) if k < 0 else (F.col(value) if k == 0 else F.lead(value, k).over(w))
        for k in range(-before, after + 1)
    ]
    events = neutral.withColumn("__around", F.array(*around)).where(
        F.col(event_col) & (F.col("session") >= before) & (F.col("session") + after <= last_session)
    )
    steps = events.select(
        "symbol", F.col("session_date").alias("event_date"), *keep,
        F.posexplode("__around").alias("__pos", "__n"),
    ).withColumn("offset", (F.col("__pos") - before).cast("int"))
    per_event = Window.partitionBy("symbol", "event_date", *keep).orderBy("offset")
    run = per_event.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = per_event.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grown = steps.withColumn("__c", F.product(F.lit(1.0) + F.col("__n")).over(run))
    path = F.try_divide(F.col("__c"), F.max(F.when(F.col("offset") == 0, F.col("__c"))).over(whole))
    return grown.select("symbol", "event_date", *keep, "offset", path.alias("path"))


def event_profile(paths: DataFrame, keys=()) -> DataFrame:
    """Mean path, population deviation and event count per day offset.

    Grouping by offset leaves only ``before + after + 1`` keys, but partial
    aggregation reduces every task's rows to one per key before the shuffle.
    """
    return paths.groupBy(*keys, "offset").agg(
        F.avg("path").alias("mean_path"),
        F.stddev_pop("path").alias("deviation"),
        F.count(F.lit(1)).alias("events"),
    )
