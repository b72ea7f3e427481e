"""Trading calendar: the sessions of the span covered by the bar feed.

A session is a weekday between the first and last ``bar_date`` of the feed
that is not a listed holiday. The calendar is data-derived, so a weekday on
which no symbol traded is still a session, and a bar stamped on a Saturday or
a holiday never creates one.

Size: one entry per trading day of the covered span (about 252 a year),
independent of how many symbols or rows the feed holds. That bound is what
makes it safe to ship the calendar to every task as a scalar subquery or a
broadcast join side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import weekday_session_day


def session_array(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row with ``sessions``: the sorted array of session dates.

    The span is ``min``/``max`` of ``bar_date`` over the raw feed, which equals
    the span of the cleaned feed because cleaning keeps every (symbol, day).
    """
    closed = holidays.select(F.collect_set("closed_on")).scalar()
    span = bars.agg(F.min("bar_date").alias("lo"), F.max("bar_date").alias("hi"))
    weekdays = F.filter(F.sequence("lo", "hi"), weekday_session_day)
    return span.select(F.sort_array(F.array_except(weekdays, closed)).alias("sessions"))


def sessions_column(bars: DataFrame, holidays: DataFrame) -> Column:
    """The session array as a scalar-subquery column, evaluated once per query."""
    return session_array(bars, holidays).scalar()


def trading_calendar(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """``session_date``, ``session`` (0 for the first session, dense)."""
    return session_array(bars, holidays).select(
        F.posexplode("sessions").alias("session", "session_date")
    ).select("session_date", "session")


def session_of(dates: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Attach ``session`` to rows whose ``date_col`` is a session (inner join).

    The calendar side is broadcast: its size is bounded by the covered span
    (see the module note), never by the data volume.
    """
    cal = calendar.select(F.col("session_date").alias(date_col), "session")
    return dates.join(F.broadcast(cal), date_col, "inner")


def with_session(dates: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Like :func:`session_of` but keeps every row; ``session`` is NULL off-session."""
    cal = calendar.select(F.col("session_date").alias(date_col), "session")
    return dates.join(F.broadcast(cal), date_col, "left")
