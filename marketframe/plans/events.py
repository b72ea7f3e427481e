"""Signal jobs: price-drop and Bollinger events, threshold sweeps, event
studies and the order ledgers generated from events.

Where a job takes ``scope``, that is any of ``symbols``, ``start`` and ``end``: the
feed is cut to them before gaps are filled (see ``plans.context.Market``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.benchmark import DEFAULT_BENCHMARK
from marketframe.operators.bollinger import bollinger
from marketframe.operators.matrix import symbol_blocks, symbol_matrix
from marketframe.operators.ordering import number_rows
from marketframe.operators.signals import (
    bollinger_event_flags,
    bollinger_events as detect_bollinger,
    events_to_orders,
    price_drop_events as detect_drops,
    threshold_crossings,
    with_prev_z,
)
from marketframe.operators.study import event_paths, event_profile
from marketframe.plans.analytics import neutral_returns
from marketframe.plans.context import Market
from marketframe.plans.reference_sql import BOLLINGER_CTE, RETURNS_CTE, with_market

ORDER_SORT = ("order_date", "symbol", "side", "quantity")


def price_drop_events(spark: SparkSession, data_dir: str, threshold: float = 5.0, **scope) -> DataFrame:
    """Sessions on which a symbol's traded close falls through ``threshold``."""
    ev = detect_drops(Market(spark, data_dir, **scope).panel(), threshold)
    return ev.select("symbol", "session_date", "session", "prev_actual_close", "actual_close")


def bollinger_z_frames(m: Market, lookback: int = 20):
    """(per-symbol z frame, benchmark z per session)."""
    z = bollinger(m.panel(), lookback).select("symbol", "session", "session_date", "close", "z")
    bench = z.where(F.col("symbol") == F.lit(m.benchmark)).select(
        "session", F.col("z").alias("benchmark_z"))
    return z, bench


def bollinger_events(spark: SparkSession, data_dir: str, lookback: int = 20,
                     benchmark: str = DEFAULT_BENCHMARK, **scope) -> DataFrame:
    """Bollinger values falling through -2 while the benchmark's is high, with a
    flag per rule variant (a: ``<= -2``, benchmark ``>= 1.0``; b: ``< -2``,
    ``>= 1.1``; c: ``< -2``, ``>= 1.4``). The benchmark is scanned too."""
    z, bench = bollinger_z_frames(Market(spark, data_dir, benchmark, **scope), lookback)
    ev = detect_bollinger(z, bench)
    return ev.select("symbol", "session_date", "prev_z", "z", "benchmark_z", "in_a", "in_b", "in_c")


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=(5.0, 6.0, 8.0, 9.0), **scope) -> DataFrame:
    """Price-drop event counts per threshold over the whole market, one pass."""
    m = Market(spark, data_dir, **scope)
    hits = threshold_crossings(m.panel(), thresholds)
    agg = hits.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("symbol").alias("symbols"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
    )
    levels = spark.createDataFrame([(float(t),) for t in thresholds],
                                   T.StructType([T.StructField("threshold", T.DoubleType())]))
    return levels.join(F.broadcast(agg), "threshold", "left").select(
        "threshold",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("symbols", F.lit(0)).cast("long").alias("symbols"),
        "first_date", "last_date",
    )


def drop_flags(m: Market, threshold: float = 5.0) -> DataFrame:
    """Neutral returns with an ``is_event`` price-drop flag (never on the benchmark).

    The flag is one lag on the same per-symbol window as the returns, so no
    join and no extra exchange is needed."""
    n = neutral_returns(m)
    w = Window.partitionBy("symbol").orderBy("session")
    prev = F.lag("actual_close").over(w)
    flag = (prev >= threshold) & (F.col("actual_close") < threshold) & (F.col("symbol") != F.lit(m.benchmark))
    return n.withColumn("is_event", F.coalesce(flag, F.lit(False)))


def event_windows(spark: SparkSession, data_dir: str, threshold: float = 5.0, before: int = 20,
                  after: int = 20, benchmark: str = DEFAULT_BENCHMARK, **scope) -> DataFrame:
    """Market-neutral cumulative path of every price-drop event, offsets -20..20."""
    m = Market(spark, data_dir, benchmark, **scope)
    return event_paths(drop_flags(m, threshold), "is_event", m.last_session, before, after)


def price_drop_event_study(spark: SparkSession, data_dir: str, threshold: float = 5.0,
                           before: int = 20, after: int = 20,
                           benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Average market-neutral path around price drops, with error bars and counts."""
    return event_profile(event_windows(spark, data_dir, threshold, before, after, benchmark))


def bollinger_study_frame(m: Market, lookback: int = 20) -> DataFrame:
    """Neutral returns with ``is_event`` = Bollinger variant (a), never on the benchmark."""
    panel = m.panel()
    z = bollinger(panel, lookback)
    bench = z.where(F.col("symbol") == F.lit(m.benchmark)).select(
        "session", F.col("z").alias("benchmark_z"))
    n = neutral_returns(m, with_prev_z(z))
    flags = bollinger_event_flags()
    joined = n.join(F.broadcast(bench), "session", "left")
    return joined.withColumn("is_event", flags["in_a"] & (F.col("symbol") != F.lit(m.benchmark)))


def bollinger_event_study(spark: SparkSession, data_dir: str, lookback: int = 20, before: int = 20,
                          after: int = 20, benchmark: str = DEFAULT_BENCHMARK, **scope) -> DataFrame:
    """Average market-neutral path around Bollinger events (variant a)."""
    m = Market(spark, data_dir, benchmark, **scope)
    paths = event_paths(bollinger_study_frame(m, lookback), "is_event", m.last_session, before, after)
    return event_profile(paths)


def list_event_study(spark: SparkSession, data_dir: str, threshold: float = 5.0, before: int = 20,
                     after: int = 20, benchmark: str = DEFAULT_BENCHMARK, **scope) -> DataFrame:
    """Price-drop profile per named symbol list; a symbol in two lists counts in both.

    Paths are computed once per event and then joined to the list memberships.
    """
    m = Market(spark, data_dir, benchmark, **scope)
    paths = event_paths(drop_flags(m, threshold), "is_event", m.last_session, before, after)
    members = m.tables.memberships.select("list_name", "symbol").distinct()
    return event_profile(paths.join(members, "symbol", "inner"), keys=("list_name",))


def event_study_by_year(spark: SparkSession, data_dir: str, threshold: float = 5.0, before: int = 20,
                        after: int = 20, benchmark: str = DEFAULT_BENCHMARK, **scope) -> DataFrame:
    """Price-drop profile per calendar year of the event, to see whether the
    signal's average path changes over time. The year is a grouping key of
    the same partial aggregate as the overall profile."""
    m = Market(spark, data_dir, benchmark, **scope)
    paths = event_paths(drop_flags(m, threshold), "is_event", m.last_session, before, after)
    dated = paths.withColumn("event_year", F.year("event_date"))
    return event_profile(dated, keys=("event_year",))


def drop_orders(m: Market, threshold: float = 5.0, hold: int = 5, quantity: int = 100) -> DataFrame:
    ev = detect_drops(m.panel(), threshold).select("symbol", "session")
    return events_to_orders(ev, m.sessions_row.scalar(), hold, quantity)


def bollinger_order_frame(m: Market, lookback: int = 20, variant: str = "a", hold: int = 5,
                          quantity: int = 100) -> DataFrame:
    z, bench = bollinger_z_frames(m, lookback)
    ev = detect_bollinger(z, bench).where(F.col(f"in_{variant}")).select("symbol", "session")
    return events_to_orders(ev, m.sessions_row.scalar(), hold, quantity)


def price_drop_orders(spark: SparkSession, data_dir: str, threshold: float = 5.0, hold: int = 5,
                      quantity: int = 100, **scope) -> DataFrame:
    """Sorted order ledger from price drops: buy on the event, sell ``hold`` sessions later."""
    orders = drop_orders(Market(spark, data_dir, **scope), threshold, hold, quantity)
    return number_rows(orders, ORDER_SORT).select("seq", *ORDER_SORT)


def bollinger_orders(spark: SparkSession, data_dir: str, lookback: int = 20, variant: str = "a",
                     hold: int = 5, quantity: int = 100, **scope) -> DataFrame:
    """Sorted order ledger from Bollinger events of one rule variant."""
    orders = bollinger_order_frame(Market(spark, data_dir, **scope), lookback, variant, hold, quantity)
    return number_rows(orders, ORDER_SORT).select("seq", *ORDER_SORT)


def event_matrix(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                 threshold: float = 5.0, **scope) -> DataFrame:
    """Session-by-symbol matrix of price-drop events, 1 or NULL, for a caller-given
    symbol list (default: the WATCHLIST members and the benchmark)."""
    from marketframe.plans.market import watchlist_symbols
    m = Market(spark, data_dir, **scope)
    if symbols is None:
        symbols = watchlist_symbols(spark, data_dir)
    panel = m.panel().where(F.col("symbol").isin(symbols))
    ev = detect_drops(panel, threshold).withColumn("event", F.lit(1))
    return symbol_matrix(ev, m.calendar, "event", symbols)


def watchlist_events(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Price-drop events of every WATCHLIST member and the benchmark, by session.

    As ``event_matrix`` while the list fits its columns; a longer list gives one
    row per session and block of symbols, with 1 or NULL for each in a map.
    """
    from marketframe.plans import market
    members = market.watchlist_members(spark, data_dir)
    if members.count() <= market.MOST_COLUMNS:
        return event_matrix(spark, data_dir, threshold=threshold)
    m = Market(spark, data_dir)
    ev = detect_drops(m.panel().join(members, "symbol", "left_semi"), threshold).withColumn("event", F.lit(1))
    return symbol_blocks(ev, m.calendar, "event", members, market.MOST_COLUMNS)


# --- Reference statements (DuckDB) of the jobs above, used by the tests. ---

# Benchmark return per session (flat when the benchmark has no bars) and neutral returns.
NEUTRAL_CTE = """
bench AS (
  SELECT c.session, CASE WHEN c.session = 0 THEN 0.0 ELSE coalesce(r.ret, 0.0) END AS benchmark_ret
  FROM cal c LEFT JOIN rets r ON r.session = c.session AND r.symbol = 'IXF'),
neutral AS (
  SELECT r.symbol, r.session, r.session_date, r.ret - b.benchmark_ret AS n, r.actual_close,
         lag(r.actual_close) OVER (PARTITION BY r.symbol ORDER BY r.session) AS prev_ac
  FROM rets r JOIN bench b USING (session))
"""

# Path of each event in ``ev(symbol, s, event_date)`` over offsets -20..20.
PATHS_CTE = """
steps AS (
  SELECT e.symbol, e.event_date, CAST(x.session - e.s AS INTEGER) AS "offset", x.n
  FROM ev e JOIN neutral x ON x.symbol = e.symbol AND x.session BETWEEN e.s - 20 AND e.s + 20),
grown AS (
  SELECT *, product(1 + n) OVER (PARTITION BY symbol, event_date ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM steps),
paths AS (
  SELECT symbol, event_date, "offset",
         c / max(CASE WHEN "offset" = 0 THEN c END) OVER (PARTITION BY symbol, event_date) AS path
  FROM grown)
"""

DROP_EVENTS_CTE = """
ev AS (
  SELECT symbol, session AS s, session_date AS event_date FROM neutral
  WHERE prev_ac >= 5 AND actual_close < 5 AND symbol <> 'IXF'
    AND session >= 20 AND session + 20 <= (SELECT last_s FROM last_session))
"""

PRICE_DROP_EVENTS_SQL = with_market() + """
SELECT symbol, session_date, session, prev_actual_close, actual_close FROM (
  SELECT symbol, session_date, session, actual_close,
         lag(actual_close) OVER (PARTITION BY symbol ORDER BY session) AS prev_actual_close
  FROM panel)
WHERE prev_actual_close >= 5 AND actual_close < 5"""

BOLLINGER_EVENTS_CTE = """
bz AS (
  SELECT b.symbol, b.session_date, b.session, lag(b.z) OVER (PARTITION BY b.symbol ORDER BY b.session) AS prev_z,
         b.z, x.z AS benchmark_z
  FROM boll b JOIN boll x ON x.session = b.session AND x.symbol = 'IXF'),
flags AS (
  SELECT *, coalesce(prev_z >= -2 AND z <= -2 AND benchmark_z >= 1.0, false) AS in_a,
            coalesce(prev_z >= -2 AND z < -2 AND benchmark_z >= 1.1, false) AS in_b,
            coalesce(prev_z >= -2 AND z < -2 AND benchmark_z >= 1.4, false) AS in_c
  FROM bz)
"""

BOLLINGER_EVENTS_SQL = with_market(BOLLINGER_CTE, BOLLINGER_EVENTS_CTE) + """
SELECT symbol, session_date, prev_z, z, benchmark_z, in_a, in_b, in_c FROM flags
WHERE in_a OR in_b OR in_c"""

THRESHOLD_SWEEP_SQL = with_market() + """,
lagged AS (
  SELECT symbol, session_date, actual_close,
         lag(actual_close) OVER (PARTITION BY symbol ORDER BY session) AS prev_ac FROM panel),
levels AS (SELECT * FROM (VALUES (5.0), (6.0), (8.0), (9.0)) t(threshold)),
hits AS (
  SELECT l.threshold, p.symbol, p.session_date FROM levels l
  JOIN lagged p ON p.prev_ac >= l.threshold AND p.actual_close < l.threshold)
SELECT CAST(l.threshold AS DOUBLE) AS threshold, count(h.symbol) AS events,
       count(DISTINCT h.symbol) AS symbols, min(h.session_date) AS first_date,
       max(h.session_date) AS last_date
FROM levels l LEFT JOIN hits h USING (threshold) GROUP BY l.threshold"""

EVENT_WINDOWS_SQL = with_market(RETURNS_CTE, NEUTRAL_CTE, DROP_EVENTS_CTE, PATHS_CTE) + """
SELECT symbol, event_date, "offset", path FROM paths"""

PRICE_DROP_EVENT_STUDY_SQL = with_market(RETURNS_CTE, NEUTRAL_CTE, DROP_EVENTS_CTE, PATHS_CTE) + """
SELECT "offset", avg(path) AS mean_path, stddev_pop(path) AS deviation, count(*) AS events
FROM paths GROUP BY "offset" """

BOLLINGER_EVENT_STUDY_SQL = with_market(RETURNS_CTE, NEUTRAL_CTE, BOLLINGER_CTE,
                                        BOLLINGER_EVENTS_CTE) + """,
ev AS (
  SELECT symbol, session AS s, session_date AS event_date FROM flags
  WHERE in_a AND symbol <> 'IXF' AND session >= 20
    AND session + 20 <= (SELECT last_s FROM last_session)),""" + PATHS_CTE + """
SELECT "offset", avg(path) AS mean_path, stddev_pop(path) AS deviation, count(*) AS events
FROM paths GROUP BY "offset" """

LIST_EVENT_STUDY_SQL = with_market(RETURNS_CTE, NEUTRAL_CTE, DROP_EVENTS_CTE, PATHS_CTE) + """,
members AS (SELECT DISTINCT list_name, symbol FROM memberships)
SELECT m.list_name, p."offset", avg(p.path) AS mean_path, stddev_pop(p.path) AS deviation,
       count(*) AS events
FROM paths p JOIN members m USING (symbol) GROUP BY m.list_name, p."offset" """

# Orders of events ``ev(symbol, session)``: Buy on the event, Sell 5 sessions later (clamped).
ORDERS_FROM_EVENTS = """
legs AS (
  SELECT symbol, session AS s, 'Buy' AS side FROM ev
  UNION ALL
  SELECT symbol, least(session + 5, (SELECT last_s FROM last_session)) AS s, 'Sell' FROM ev),
orders AS (
  SELECT c.session_date AS order_date, l.symbol, l.side, CAST(100 AS BIGINT) AS quantity
  FROM legs l JOIN cal c ON c.session = l.s)
SELECT row_number() OVER (ORDER BY order_date, symbol, side, quantity) AS seq,
       order_date, symbol, side, quantity FROM orders"""

PRICE_DROP_ORDERS_SQL = with_market() + """,
ev AS (
  SELECT symbol, session FROM (
    SELECT symbol, session, actual_close,
           lag(actual_close) OVER (PARTITION BY symbol ORDER BY session) AS prev_ac FROM panel)
  WHERE prev_ac >= 5 AND actual_close < 5),""" + ORDERS_FROM_EVENTS

BOLLINGER_ORDERS_SQL = with_market(BOLLINGER_CTE, BOLLINGER_EVENTS_CTE) + """,
ev AS (SELECT symbol, session FROM flags WHERE in_a),""" + ORDERS_FROM_EVENTS

EVENT_STUDY_BY_YEAR_SQL = with_market(RETURNS_CTE, NEUTRAL_CTE, DROP_EVENTS_CTE, PATHS_CTE) + """
SELECT CAST(year(event_date) AS INTEGER) AS event_year, "offset", avg(path) AS mean_path,
       stddev_pop(path) AS deviation, count(*) AS events
FROM paths GROUP BY year(event_date), "offset" """
