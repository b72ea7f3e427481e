"""Backtests: trade generated event orders and measure the strategy.

A backtest is the chain the ledger jobs already provide, fed with orders
that come from a signal instead of from ``ledger_orders``: events become a
Buy on the event session and a Sell a few sessions later, the orders are
valued as a ledger (cost at the panel close, running cash and holdings), and
the daily value is measured beside the benchmark over the same sessions.

Each job publishes three tables under its output folder:

* ``orders``  - the generated ledger as headerless ``year,month,day,symbol,side,quantity``
  CSV in canonical order (one folder per strategy), readable by
  :func:`marketframe.sources.csvio.read_orders_csv`;
* ``values``  - the daily value series;
* ``stats``   - strategy and benchmark statistics.

Plan shape. The panel columns a backtest needs are computed once and
checkpointed into the shared folder, so signal detection and valuation read
one written table instead of shuffling the raw feed twice. Orders are netted
per (strategy, symbol, session) before pricing, so the valuation windows hold
at most one row per session and symbol.

``scope`` is any of ``symbols``, ``start`` and ``end``: the feed is cut to them
before gaps are filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.benchmark import DEFAULT_BENCHMARK, rescale_to_first
from marketframe.operators.bollinger import bollinger
from marketframe.operators.ledger import value_ledgers
from marketframe.operators.signals import bollinger_events, events_to_orders, price_drop_events
from marketframe.operators.stats import series_stats
from marketframe.plans.context import Market
from marketframe.plans.ledgers import STATS_WITH_FINAL_SQL, VALUES_CTE
from marketframe.plans.reference_sql import BOLLINGER_CTE, with_market
from marketframe.plans.events import BOLLINGER_EVENTS_CTE
from marketframe.sources.csvio import order_line
from marketframe.sources.ledgers import signed_quantity
from marketframe.workspace import cut_lineage, output_dir, shuffle_partitions

BACKTEST_PANEL = ("symbol", "session", "session_date", "close", "actual_close")


def backtest_panel(m: Market) -> DataFrame:
    """The panel columns a backtest reads, checkpointed once for reuse."""
    return cut_lineage(m.panel().select(*BACKTEST_PANEL))


def value_generated(m: Market, orders: DataFrame, panel: DataFrame, opening_cash: DataFrame,
                    key: str = "portfolio_id") -> DataFrame:
    """(``key``, session, session_date, value) of generated orders.

    ``orders`` has ``key``, session, symbol, side and quantity;
    ``opening_cash`` is (``key``, opening_cash).
    """
    o = orders.withColumn("signed_quantity", signed_quantity())
    if key != "portfolio_id":
        o = o.withColumnRenamed(key, "portfolio_id")
        opening_cash = opening_cash.withColumnRenamed(key, "portfolio_id")
    vals = value_ledgers(o, panel, opening_cash).join(F.broadcast(m.calendar), "session", "inner")
    return vals.withColumnRenamed("portfolio_id", key) if key != "portfolio_id" else vals


def _write_ledger(orders: DataFrame, key: str, path: str) -> None:
    """Generated orders as CSV text, one folder per strategy, in canonical order.

    Range partitioning on the full sort key splits a large strategy over
    several tasks; file names follow the range order, so reading a folder's
    files in name order gives the canonical order.
    """
    sort = [key, "order_date", "symbol", "side", "quantity"]
    n = shuffle_partitions(orders.sparkSession)
    ranged = orders.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    ranged.select(key, order_line().alias("text")).write.mode("overwrite").partitionBy(key).text(path)


def _strategy_stats(values: DataFrame, bench: DataFrame, key: str) -> DataFrame:
    both = values.join(F.broadcast(bench), "session", "inner")
    return series_stats(both, [key], "session", {"": "value", "benchmark_": "bench"},
                        date_col="session_date", final_value="value")


def run_backtest(m: Market, events: DataFrame, panel: DataFrame, opening_cash: float, base: str,
                 key: str = "strategy", keys_frame: DataFrame | None = None, hold: int = 5,
                 quantity: int = 100) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Generate, write and value the orders of ``events`` (symbol, session, ``key``).

    Returns (orders, values, stats) read back from the published tables.
    """
    spark = m.spark
    orders = events_to_orders(events, m.sessions_row.scalar(), hold, quantity, keys=(key,))
    _write_ledger(orders, key, f"{base}/orders")
    orders.write.mode("overwrite").parquet(f"{base}/orders_table")
    written = spark.read.parquet(f"{base}/orders_table")
    keys_frame = keys_frame if keys_frame is not None else written.select(key).distinct()
    opening = keys_frame.select(key, F.lit(float(opening_cash)).alias("opening_cash"))
    vals = value_generated(m, written, panel, opening, key)
    vals.select(key, "session", "session_date", "value").write.mode("overwrite").parquet(
        f"{base}/values")
    values = spark.read.parquet(f"{base}/values")
    bench = panel.where(F.col("symbol") == F.lit(m.benchmark)).select("session", F.col("close").alias("bench"))
    bench = m.calendar.join(bench, "session", "left").select(
        "session", F.coalesce("bench", F.lit(1.0)).alias("bench"))
    counts = written.groupBy(key).agg(F.count(F.lit(1)).alias("orders"))
    stats = _strategy_stats(values, bench, key).join(counts, key, "inner")
    stats.write.mode("overwrite").parquet(f"{base}/stats")
    return written, values.join(F.broadcast(bench), "session", "inner"), spark.read.parquet(f"{base}/stats")


def _daily_report(values: DataFrame, key: str) -> DataFrame:
    over = rescale_to_first(values, [key], "session", "value", "bench")
    return over.select("session_date", "value", "benchmark_value")


def price_drop_backtest(spark: SparkSession, data_dir: str, threshold: float = 5.0, hold: int = 5,
                        quantity: int = 100, opening_cash: float = 50_000.0,
                        benchmark: str = DEFAULT_BENCHMARK, out_dir: str | None = None, **scope) -> DataFrame:
    """Trade every price drop of the market; daily value beside the rescaled benchmark."""
    m = Market(spark, data_dir, benchmark, **scope)
    base = output_dir(spark, "price_drop_backtest", data_dir, out_dir)
    panel = backtest_panel(m)
    events = price_drop_events(panel, threshold).select("symbol", "session", F.lit("price_drop").alias("strategy"))
    _, values, _ = run_backtest(m, events, panel, opening_cash, base, hold=hold, quantity=quantity)
    return _daily_report(values, "strategy")


def bollinger_backtest(spark: SparkSession, data_dir: str, lookback: int = 20, variant: str = "a",
                       hold: int = 5, quantity: int = 100, opening_cash: float = 100_000.0,
                       benchmark: str = DEFAULT_BENCHMARK, out_dir: str | None = None, **scope) -> DataFrame:
    """Trade Bollinger events of one rule variant; daily value beside the rescaled benchmark."""
    m = Market(spark, data_dir, benchmark, **scope)
    base = output_dir(spark, "bollinger_backtest", data_dir, out_dir)
    panel = backtest_panel(m)
    z = bollinger(panel, lookback).select("symbol", "session", "session_date", "close", "z")
    bench_z = z.where(F.col("symbol") == F.lit(benchmark)).select("session", F.col("z").alias("benchmark_z"))
    events = bollinger_events(z, bench_z).where(F.col(f"in_{variant}")).select(
        "symbol", "session", F.lit(f"bollinger_{variant}").alias("strategy"))
    _, values, _ = run_backtest(m, events, panel, opening_cash, base, hold=hold, quantity=quantity)
    return _daily_report(values, "strategy")


def list_backtests(spark: SparkSession, data_dir: str, threshold: float = 5.0, hold: int = 5,
                   quantity: int = 100, opening_cash: float = 50_000.0,
                   benchmark: str = DEFAULT_BENCHMARK, out_dir: str | None = None, **scope) -> DataFrame:
    """The price-drop backtest run on each named symbol list, one summary row per list.

    Events are detected once over the whole panel and then joined to the
    distinct list members, so a symbol in several lists trades in each.
    Every list is one ledger keyed by its name; the valuation windows are
    partitioned by (list, symbol) and by list, with one row per session.
    """
    m = Market(spark, data_dir, benchmark, **scope)
    base = output_dir(spark, "list_backtests", data_dir, out_dir)
    panel = backtest_panel(m)
    members = m.tables.memberships.select("list_name", "symbol").distinct()
    drops = price_drop_events(panel, threshold).select("symbol", "session")
    events = drops.join(members, "symbol", "inner")
    _, _, stats = run_backtest(m, events, panel, opening_cash, base, key="list_name", hold=hold,
                               quantity=quantity)
    return stats.select("list_name", "orders", "first_date", "last_date", "final_value", "sharpe",
                        "total_return", "benchmark_total_return")


# --- Reference statements (DuckDB) of the jobs above, used by the tests. ---

# Generated ledgers ``lvalid`` from events ``ev(k, symbol, session)`` (Buy, then Sell
# 5 sessions later, clamped), with their opening cash as ``portfolios``.
GENERATED_LEDGER_CTE = """
legs AS (
  SELECT k, symbol, session AS s, 100 AS q FROM ev
  UNION ALL
  SELECT k, symbol, least(session + 5, (SELECT last_s FROM last_session)), -100 FROM ev),
lvalid AS (SELECT k AS portfolio_id, s AS session, symbol, CAST(q AS BIGINT) AS signed_quantity FROM legs),
portfolios AS (SELECT DISTINCT k AS portfolio_id, {cash} AS opening_cash FROM ev)
"""

DROP_EVENTS_BY_KEY_CTE = """
lagged AS (
  SELECT symbol, session, actual_close,
         lag(actual_close) OVER (PARTITION BY symbol ORDER BY session) AS prev_ac FROM panel),
drops AS (SELECT symbol, session FROM lagged WHERE prev_ac >= 5 AND actual_close < 5)
"""

BENCH_CTE = """
bench AS (SELECT c.session, coalesce(p.close, 1.0) AS close FROM cal c
          LEFT JOIN panel p ON p.session = c.session AND p.symbol = 'IXF')
"""

DAILY_REPORT_SQL = """
SELECT v.session_date, v.value,
       b.close * first_value(v.value) OVER w / first_value(b.close) OVER w AS benchmark_value
FROM vals v JOIN bench b USING (session)
WINDOW w AS (ORDER BY v.session)"""

PRICE_DROP_BACKTEST_SQL = with_market(
    DROP_EVENTS_BY_KEY_CTE,
    "ev AS (SELECT 'x' AS k, symbol, session FROM drops)",
    GENERATED_LEDGER_CTE.format(cash=50000), VALUES_CTE, BENCH_CTE) + DAILY_REPORT_SQL

BOLLINGER_BACKTEST_SQL = with_market(
    BOLLINGER_CTE, BOLLINGER_EVENTS_CTE,
    "ev AS (SELECT 'x' AS k, symbol, session FROM flags WHERE in_a)",
    GENERATED_LEDGER_CTE.format(cash=100000), VALUES_CTE, BENCH_CTE) + DAILY_REPORT_SQL

LIST_BACKTESTS_SQL = with_market(
    DROP_EVENTS_BY_KEY_CTE,
    """members AS (SELECT DISTINCT list_name, symbol FROM memberships),
ev AS (SELECT m.list_name AS k, d.symbol, d.session FROM drops d JOIN members m USING (symbol))""",
    GENERATED_LEDGER_CTE.format(cash=50000), VALUES_CTE, BENCH_CTE,
    """vs AS (SELECT portfolio_id AS k, session AS t, session_date AS d, value AS x FROM vals),
bs AS (SELECT v.portfolio_id AS k, v.session AS t, v.session_date AS d, b.close AS x
       FROM vals v JOIN bench b USING (session)),
s1 AS (""" + STATS_WITH_FINAL_SQL.format(k="k", x="x", src="vs") + """),
s2 AS (""" + STATS_WITH_FINAL_SQL.format(k="k", x="x", src="bs") + """),
counts AS (SELECT portfolio_id AS k, count(*) AS orders FROM lvalid GROUP BY portfolio_id)""") + """
SELECT s1.k AS list_name, counts.orders, s1.first_date, s1.last_date, s1.final_value, s1.sharpe,
       s1.total_return, s2.total_return AS benchmark_total_return
FROM s1 JOIN s2 USING (k) JOIN counts USING (k)"""
