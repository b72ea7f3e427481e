"""Cleaning of the raw bar feed.

The feed delivers rows in arrival order: bars can be late, repeated exactly,
or restated by a later row for the same symbol and day. The valid bar of a
(symbol, day) is the one received last; if several rows share that latest
arrival time, each price field takes the largest non-null value among them.
NaN prices are treated as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null, weekday_session_day

PRICE_FIELDS = ("open", "high", "low", "close", "volume", "actual_close")
BAR_COLUMNS = ("symbol", "bar_date") + PRICE_FIELDS + ("received_at",)


def nan_as_null(bars: DataFrame) -> DataFrame:
    """The raw rows with NaN prices replaced by NULL."""
    return bars.select(
        "symbol",
        "bar_date",
        *[nan_to_null(f).alias(f) for f in PRICE_FIELDS],
        "received_at",
    )


def clean_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, bar_date): the latest received version.

    A single grouped aggregate does the work. ``max(struct(received_at, x))``
    orders by arrival time first and, among rows of the same time, by the
    field value with NULL lowest, so it yields the largest non-null value of
    the latest version. The aggregate runs partially before the shuffle, so
    exact repeats collapse map-side. ``versions`` counts raw rows, repeats
    included.
    """
    aggs = [
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("versions"),
    ]
    for f in PRICE_FIELDS:
        latest = F.max(F.struct(F.col("received_at").alias("t"), nan_to_null(f).alias("v")))
        aggs.append(latest.getField("v").alias(f))
    return bars.groupBy("symbol", "bar_date").agg(*aggs).select(
        *BAR_COLUMNS, "versions"
    )


def on_session(date_col, closed_dates) -> "F.Column":
    """True when ``date_col`` is a weekday that is not in ``closed_dates``.

    Inside the feed's own span this is exactly "is a session": the span runs
    from the first to the last bar date, so every bar date lies within it.
    """
    return weekday_session_day(date_col) & ~F.array_contains(closed_dates, date_col)


def closed_dates(holidays: DataFrame):
    """Holiday dates as a scalar-subquery array (the table is a small fixed list)."""
    return holidays.select(F.collect_set("closed_on")).scalar()


def split_by_session(bars: DataFrame, holidays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw rows dated on a session, raw rows dated off-session)."""
    closed = closed_dates(holidays)
    flag = on_session(F.col("bar_date"), closed)
    return bars.where(flag), bars.where(~flag)


def scan_prices(prices: DataFrame, symbols=None, start=None, end=None, fields=PRICE_FIELDS,
                date_col: str = "bar_date") -> DataFrame:
    """Daily prices by symbol, inclusive date range and field.

    ``symbols`` is a list (a pushed-down ``IN`` filter) or a one-column
    DataFrame of symbols (a semi-join, left to the planner). Date bounds
    become scan filters, and only the requested fields are read. NaN is
    returned as NULL.
    """
    out = prices
    if start is not None:
        out = out.where(F.col(date_col) >= F.lit(start))
    if end is not None:
        out = out.where(F.col(date_col) <= F.lit(end))
    if isinstance(symbols, DataFrame):
        out = out.join(symbols.select("symbol"), "symbol", "left_semi")
    elif symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out.select("symbol", date_col, *[nan_to_null(f).alias(f) for f in fields])
