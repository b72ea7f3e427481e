"""Validation of order ledgers and outside fund value series.

Both inputs carry their date as three integer fields. A date is built with
``try_make_timestamp_ntz`` so an impossible date (30 February) becomes NULL
instead of failing the job under ANSI mode, and every rejected row is kept
with the first reason that applies, so valid plus rejected rows always add up
to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null
from marketframe.workspace import cut_lineage

ORDER_REASONS = ("bad_date", "off_session", "null_quantity", "unknown_symbol")
NAV_REASONS = ("bad_date", "off_session", "missing_value")

#: Traded symbols up to this number are sent to every executor (about 30 MB); orders are shuffled to more.
BROADCAST_SYMBOLS = 1_000_000
#: Parts that the orders of one symbol are dealt over if they are shuffled.
PARTS = 32


def date_from_parts(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """DATE from integer parts; NULL when the parts form no real date."""
    ts = F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), F.lit(0), F.lit(0),
                                  F.lit(0))
    return ts.cast("date")


def signed_quantity(side: str = "side", quantity: str = "quantity") -> Column:
    """``-quantity`` when the side is exactly ``Sell``; any other side text buys."""
    return F.when(F.col(side) == F.lit("Sell"), -F.col(quantity)).otherwise(F.col(quantity))


def signed_orders(ledger: DataFrame) -> DataFrame:
    """The ledger with ``signed_quantity``: negative for ``Sell``, positive otherwise."""
    return ledger.withColumn("signed_quantity", signed_quantity())


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def classify_orders(orders: DataFrame, calendar: DataFrame, traded_symbols: DataFrame) -> DataFrame:
    """Raw ledger rows with ``order_date``, ``session`` and ``reason`` (NULL when valid).

    ``calendar`` is (session_date, session): bounded by the covered span, so
    it is broadcast. ``traded_symbols`` is the distinct symbols with a clean
    bar on a session. They are counted first: up to ``BROADCAST_SYMBOLS`` go to the
    orders, which then stay where they are read. Many orders may name one symbol,
    so orders that are shuffled meet it in ``PARTS`` parts, not in one task.
    """
    cal = calendar.select(F.col("session_date").alias("order_date"), "session")
    dated = orders.withColumn("order_date", date_from_parts()).join(F.broadcast(cal), "order_date", "left")
    known = cut_lineage(traded_symbols.select("symbol", F.lit(True).alias("__known")))
    if known.count() <= BROADCAST_SYMBOLS:
        joined = dated.join(F.broadcast(known), "symbol", "left")
    else:
        part = F.pmod(F.xxhash64("portfolio_id", "year", "month", "day"), F.lit(PARTS)).cast("int")
        known = known.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        joined = dated.withColumn("__part", part).join(known, ["symbol", "__part"], "left").drop("__part")
    reason = _first_reason([
        ("bad_date", F.col("order_date").isNull()),
        ("off_session", F.col("session").isNull()),
        ("null_quantity", F.col("quantity").isNull()),
        ("unknown_symbol", F.col("__known").isNull()),
    ])
    return joined.withColumn("reason", reason).drop("__known")


def valid_orders(classified: DataFrame) -> DataFrame:
    """Valid rows as signed, dated orders."""
    return classified.where(F.col("reason").isNull()).select(
        "portfolio_id", "order_date", "session", "symbol", "side", "quantity",
        signed_quantity().alias("signed_quantity"),
    )


def rejected_orders(classified: DataFrame) -> DataFrame:
    """Rejected rows as received, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "portfolio_id", "year", "month", "day", "symbol", "side", "quantity", "reason")


def classify_navs(navs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fund rows with ``nav_date``, ``session``, ``value`` (NaN as NULL) and ``reason``."""
    cal = calendar.select(F.col("session_date").alias("nav_date"), "session")
    dated = navs.withColumns({"nav_date": date_from_parts(), "value": nan_to_null("value")})
    joined = dated.join(F.broadcast(cal), "nav_date", "left")
    reason = _first_reason([
        ("bad_date", F.col("nav_date").isNull()),
        ("off_session", F.col("session").isNull()),
        ("missing_value", F.col("value").isNull()),
    ])
    return joined.withColumn("reason", reason)


def clean_navs(classified: DataFrame) -> DataFrame:
    """One row per (fund_id, nav_date) of the valid rows: the largest value and
    the number of valid copies. Partial aggregation folds repeats map-side."""
    return classified.where(F.col("reason").isNull()).groupBy("fund_id", "nav_date", "session").agg(
        F.max("value").alias("value"), F.count(F.lit(1)).alias("copies"))


def rejected_navs(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "fund_id", "year", "month", "day", "value", "reason")
