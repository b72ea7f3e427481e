"""What a feed of late and restated bars had told by the evening of each session.

Gaps are filled over two time axes: among the bars received by an evening, the
latest trading day up to a session counts. One sweep over a symbol's versions in
order of arrival keeps the values known so far and reads them off every evening.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from math import isnan, nan

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.functions.columns import nan_to_null


def evening_sessions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions that the feed covers on their own evening, as (session, session_date, has_previous).

    The calendar of an evening runs from the earliest to the latest trading day
    received by then; ``has_previous`` says whether it holds the session before.
    """
    days = bars.groupBy(F.to_date("received_at").alias("day")).agg(F.min("bar_date").alias("lo"), F.max("bar_date").alias("hi"))
    known = F.broadcast(calendar).join(F.broadcast(days), F.col("day") <= F.col("session_date"))
    span = known.groupBy("session", "session_date").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    before = F.lag("session_date").over(Window.orderBy("session"))
    return span.withColumn("has_previous", F.coalesce(before >= F.col("lo"), F.lit(False))).where(
        (F.col("lo") <= F.col("session_date")) & (F.col("hi") >= F.col("session_date"))).drop("lo", "hi")


def _filled(known: dict[int, float], held: list[int], at: int) -> float:
    """The value at a place, else the nearest earlier one, else the nearest later one, else 1."""
    return known[held[max(bisect_right(held, at) - 1, 0)]] if held else 1.0


def sweep(days: list[int], evenings: list[int], values: list[float], sessions: int) -> list[tuple[int, float, float]]:
    """(session, value, value of the session before) as known each evening.

    Versions come in order of arrival: the session they are about (-1 if none), the
    first evening that knows them, and the value or NaN.
    """
    known: dict[int, float] = {}
    held: list[int] = []  # the places in ``known``, in order
    done, out = 0, []
    for session in range(evenings[0] if len(evenings) else sessions, sessions):
        while done < len(evenings) and evenings[done] <= session:
            day, value = days[done], values[done]
            if day >= 0 and day in known and isnan(value):
                del known[day], held[bisect_left(held, day)]
            elif day >= 0 and not isnan(value):
                if day not in known:
                    insort(held, day)
                known[day] = value
            done += 1
        out.append((session, _filled(known, held, session), _filled(known, held, session - 1) if session else nan))
    return out


def known_each_evening(bars: DataFrame, calendar: DataFrame, field: str) -> DataFrame:
    """(symbol, session, known, known_before): ``field`` of a session and of the one before it, as known that evening.

    One row for each symbol and session from the evening on that first knows the
    symbol. A task holds one symbol's versions, about one for each session.
    """
    versions = bars.groupBy("symbol", "bar_date", "received_at").agg(F.max(nan_to_null(field)).alias("value"))
    place = F.broadcast(calendar.select(F.col("session_date").alias("bar_date"), "session"))
    before = F.lag("session_date").over(Window.orderBy("session"))
    since = F.coalesce(F.date_add(before, 1), F.col("session_date"))
    arrival = calendar.withColumn("since", since).select(
        F.col("session").alias("evening"), F.explode(F.sequence("since", "session_date")).alias("day"))
    sessions = calendar.agg(F.count("*").cast("int")).scalar()
    after = F.col("day") > calendar.agg(F.max("session_date")).scalar()
    rows = versions.withColumn("day", F.to_date("received_at")).join(place, "bar_date", "left").join(F.broadcast(arrival), "day", "left").select(
        "symbol", F.coalesce("session", F.lit(-1)).alias("session"), F.coalesce("evening", F.when(after, sessions).otherwise(0)).alias("evening"),
        F.unix_micros("received_at").alias("received"), "value", sessions.alias("sessions"))

    def of_symbol(group: pd.DataFrame) -> pd.DataFrame:
        order = group["received"].to_numpy().argsort(kind="stable")
        days, evenings, values = (group[c].to_numpy(kind)[order].tolist() for c, kind in (("session", int), ("evening", int), ("value", float)))
        table = pd.DataFrame(sweep(days, evenings, values, int(group["sessions"].iloc[0])), columns=["session", "known", "known_before"])
        table.insert(0, "symbol", group["symbol"].iloc[0])
        return table

    return rows.groupBy("symbol").applyInPandas(of_symbol, "symbol string, session int, known double, known_before double")
