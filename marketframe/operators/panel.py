"""The filled daily panel: one row per symbol and session.

Every symbol of the feed is aligned to every session of the calendar, also
before it lists and after it stops. Each price field is then filled on its
own: the session's clean value, else the latest earlier value of the symbol
(forward fill), else the earliest later value (backward fill, a documented
look-ahead for leading gaps), else 1.0. ``observed`` says whether a clean bar
existed that session.

Plan shape. The feed is shuffled once by (symbol, day) to pick the latest
version of each bar, with map-side partial aggregation so that repeats of a
hot key collapse before the exchange. The clean bars are then shuffled once
by symbol; a single window pass per symbol computes the filled values, and
each clean bar emits itself plus the gap sessions that follow it (the first
bar also emits the leading gap). No skeleton of all symbol-session pairs is
joined and the full-width panel is never reshuffled; its output stays hash
partitioned by symbol, so the windows of later operators run without another
exchange. A symbol's partition holds at most one row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.calendar import session_array
from marketframe.sources.bars import PRICE_FIELDS, clean_bars

PANEL_COLUMNS = ("symbol", "session_date", "session") + PRICE_FIELDS + ("observed",)


def fill_gaps(aligned: DataFrame, fields=PRICE_FIELDS, keys=("symbol",), order="session",
              default: float = 1.0) -> DataFrame:
    """Forward fill, then backward fill, then ``default``, on an aligned table.

    After a forward fill only leading gaps remain, and the first non-null
    value of the whole series is exactly the earliest later value, so the
    backward fill needs no following-rows frame (which would be quadratic).
    """
    w = Window.partitionBy(*keys).orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {
        f: F.coalesce(
            F.col(f),
            F.last(f, ignorenulls=True).over(run),
            F.first(f, ignorenulls=True).over(whole),
            F.lit(default),
        )
        for f in fields
    }
    return aligned.withColumns(filled)


def panel_from_clean(clean: DataFrame, sessions_row: DataFrame, fields=PRICE_FIELDS,
                     keep_received: bool = False) -> DataFrame:
    """Aligned and filled panel from clean bars (``symbol``, ``bar_date``,
    fields, ``received_at``) and the one-row session array.

    The calendar lookup is a broadcast join: the calendar has one row per
    session of the covered span, a bound independent of the data volume.
    """
    sessions = sessions_row.scalar()
    last_session = F.size(sessions) - 1
    calendar = sessions_row.select(F.posexplode("sessions").alias("session", "bar_date"))
    keyed = clean.join(F.broadcast(calendar), "bar_date", "left")

    # Off-session bars carry a NULL session and sort first; they never supply values.
    w = Window.partitionBy("symbol").orderBy(F.col("session").asc_nulls_first())
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    on = F.col("session").isNotNull()
    staged = {}
    for f in fields:
        value = F.when(on, F.col(f))
        back = F.coalesce(F.first(value, ignorenulls=True).over(whole), F.lit(1.0))
        staged[f"b_{f}"] = back
        staged[f"v_{f}"] = F.coalesce(value, F.last(value, ignorenulls=True).over(run), back)

    first_row = F.lag(F.lit(1)).over(w).isNull()
    no_sessions = F.count("session").over(whole) == 0
    gap_start = (
        F.when(on, F.when(F.lag("session").over(w).isNull(), F.lit(0)).otherwise(F.col("session")))
        .when(no_sessions & first_row, F.lit(0))
    )
    gap_end = (
        F.when(on, F.coalesce(F.lead("session").over(w) - 1, last_session))
        .when(no_sessions & first_row, last_session)
    )
    rows = keyed.select(
        "symbol", "session", "received_at",
        gap_start.alias("g0"), gap_end.alias("g1"),
        *[c.alias(n) for n, c in staged.items()],
    )
    expanded = rows.select("*", F.explode(F.sequence("g0", "g1")).alias("s"))
    leading = F.col("s") < F.col("session")
    observed = F.coalesce(F.col("s") == F.col("session"), F.lit(False))
    out = expanded.select(
        "symbol",
        F.element_at(sessions, F.col("s") + 1).alias("session_date"),
        F.col("s").alias("session"),
        *[F.when(leading, F.col(f"b_{f}")).otherwise(F.col(f"v_{f}")).alias(f) for f in fields],
        observed.alias("observed"),
        *([F.when(observed, F.col("received_at")).alias("received_at")] if keep_received else []),
    )
    return out


def build_panel(bars: DataFrame, holidays: DataFrame, keep_received: bool = False) -> DataFrame:
    """The filled panel from the raw feed and the holiday list.

    Columns: symbol, session_date, session, open, high, low, close, volume,
    actual_close, observed (and received_at of the clean bar when
    ``keep_received``).
    """
    clean = clean_bars(bars).drop("versions")
    return panel_from_clean(clean, session_array(bars, holidays), keep_received=keep_received)
