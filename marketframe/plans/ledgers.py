"""Order-ledger jobs: ingest and validation, canonical order, scope, pricing,
holdings, cash, daily values, performance against the benchmark and the
per-symbol trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators.benchmark import DEFAULT_BENCHMARK, rescale_to_first
from marketframe.operators.ledger import (
    cash_balance,
    daily_trades as net_trades,
    holdings,
    ledger_spans,
    price_orders,
    profit_by_symbol,
    value_ledgers,
)
from marketframe.operators.ordering import number_rows
from marketframe.operators.stats import max_drawdown, series_stats
from marketframe.operators.stats import rolling_sharpe as with_rolling_sharpe
from marketframe.plans.context import Market
from marketframe.plans.reference_sql import with_market
from marketframe.sources.ledgers import classify_orders, rejected_orders, valid_orders
from marketframe.workspace import cut_lineage, output_dir

ORDER_SORT = ("order_date", "symbol", "side", "quantity")


class Ledgers:
    """The valid orders of one data folder and the frames valued from them."""

    def __init__(self, market: Market):
        self.m = market
        self.tables = market.tables

    def classified(self) -> DataFrame:
        return classify_orders(self.tables.ledger_orders, self.m.calendar, self.m.traded_symbols())

    def all_valid(self) -> DataFrame:
        """Valid orders of every portfolio id found in the ledgers."""
        return valid_orders(self.classified())

    def ledger_portfolios(self) -> DataFrame:
        return self.tables.portfolios.where(F.col("kind") == "ledger")

    def orders(self) -> DataFrame:
        """Valid orders of portfolios of kind ``ledger``."""
        ids = self.ledger_portfolios().select("portfolio_id")
        return self.all_valid().join(ids, "portfolio_id", "left_semi")

    def opening_cash(self) -> DataFrame:
        return self.ledger_portfolios().select("portfolio_id", "opening_cash")

    def values(self, panel: DataFrame | None = None, orders: DataFrame | None = None,
               opening_cash: DataFrame | None = None) -> DataFrame:
        """(portfolio_id, session, session_date, value) over each ledger's span."""
        panel = panel if panel is not None else self.m.panel()
        orders = orders if orders is not None else self.orders()
        opening = opening_cash if opening_cash is not None else self.opening_cash()
        return value_ledgers(orders, panel, opening).join(F.broadcast(self.m.calendar), "session", "inner")

    def performance(self, values: DataFrame) -> DataFrame:
        """Statistics of each value series and of the benchmark on the same sessions."""
        bench = self.m.benchmark_close(out="bench").select("session", "bench")
        both = values.join(F.broadcast(bench), "session", "inner")
        return series_stats(both, ["portfolio_id"], "session",
                            {"": "value", "benchmark_": "bench"},
                            date_col="session_date", final_value="value")


def ingest_ledger_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the order ledgers, publish signed dated orders, quarantine the rest.

    Writes ``orders`` (valid rows, partitioned by order year) and
    ``quarantine`` (rejected rows as received, with the reason). The raw
    rows are classified once and checkpointed into the shared folder, so
    both outputs come from one scan and a lost executor does not re-run the
    validation joins. Returns the published orders.
    """
    book = Ledgers(Market(spark, data_dir))
    base = output_dir(spark, "ingest_ledger_orders", data_dir, out_dir)
    classified = cut_lineage(book.classified())
    (valid_orders(classified).withColumn("order_year", F.year("order_date"))
     .write.mode("overwrite").partitionBy("order_year").parquet(f"{base}/orders"))
    rejected_orders(classified).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/orders").select(
        "portfolio_id", "order_date", "session", "symbol", "side", "quantity", "signed_quantity")


def sort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger's valid orders in canonical order with a per-ledger sequence number.

    Numbering is range partitioned on (portfolio, date, symbol, side,
    quantity), so a ledger holding a large share of all orders is split
    over many tasks instead of landing in one.
    """
    orders = Ledgers(Market(spark, data_dir)).orders()
    numbered = number_rows(orders, ORDER_SORT, partition_cols=("portfolio_id",))
    return numbered.select("portfolio_id", "seq", *ORDER_SORT)


def ledger_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols per ledger with the ledger's first and last order date."""
    orders = Ledgers(Market(spark, data_dir)).orders()
    per_symbol = orders.groupBy("portfolio_id", "symbol").agg(F.count(F.lit(1)).alias("orders"))
    span = orders.groupBy("portfolio_id").agg(F.min("order_date").alias("first_date"),
                                              F.max("order_date").alias("last_date"))
    return per_symbol.join(span, "portfolio_id", "inner").select(
        "portfolio_id", "symbol", "first_date", "last_date", "orders")


def priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid order priced at its day's adjusted close, with its cash cost."""
    m = Market(spark, data_dir)
    priced = price_orders(Ledgers(m).orders(), m.panel())
    return priced.select("portfolio_id", "order_date", "symbol", "side", "quantity",
                         "signed_quantity", "price", "cost")


def daily_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day orders of a ledger netted per symbol into shares and a cash flow."""
    m = Market(spark, data_dir)
    trades = net_trades(Ledgers(m).orders(), m.panel())
    return trades.select("portfolio_id", "symbol", "trade_date", "net_shares", "cash_flow", "orders")


def ledger_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero share positions of every ledger on every session of its span."""
    m = Market(spark, data_dir)
    orders = Ledgers(m).orders()
    held = holdings(net_trades(orders, m.panel()), ledger_spans(orders))
    return held.join(F.broadcast(m.calendar), "session", "inner").select(
        "portfolio_id", "symbol", "session_date", "shares")


def ledger_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash balance of every ledger on every session of its span."""
    m = Market(spark, data_dir)
    book = Ledgers(m)
    cash = cash_balance(net_trades(book.orders(), m.panel()), book.opening_cash())
    return cash.join(F.broadcast(m.calendar), "session", "inner").select(
        "portfolio_id", "session_date", "cash")


def value_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 buckets: int = 64) -> DataFrame:
    """Daily value of every order ledger, published as a table partitioned by portfolio.

    Orders are validated as by :func:`ingest_ledger_orders` and the rejected
    rows are written to ``quarantine``; daily values go to ``values``,
    partitioned by a hash bucket of the portfolio (``portfolio_bucket``, a
    fixed number of folders however many ledgers exist) and sorted by
    portfolio and date inside each file, so a reader of one portfolio prunes
    to one folder and skips row groups by their statistics. A large bucket is
    written by as many tasks as its size needs. Returns the published values.
    """
    m = Market(spark, data_dir)
    book = Ledgers(m)
    base = output_dir(spark, "value_ledger", data_dir, out_dir)
    classified = cut_lineage(book.classified())
    rejected_orders(classified).write.mode("overwrite").parquet(f"{base}/quarantine")
    ids = book.ledger_portfolios().select("portfolio_id")
    orders = valid_orders(classified).join(ids, "portfolio_id", "left_semi")
    vals = book.values(orders=orders).select("portfolio_id", "session_date", "value")
    bucket = F.pmod(F.xxhash64("portfolio_id"), F.lit(buckets)).cast("int")
    (vals.withColumn("portfolio_bucket", bucket)
     .hint("rebalance", "portfolio_bucket")
     .sortWithinPartitions("portfolio_bucket", "portfolio_id", "session_date")
     .write.mode("overwrite").partitionBy("portfolio_bucket").parquet(f"{base}/values"))
    return spark.read.parquet(f"{base}/values").select("portfolio_id", "session_date", "value")


def ledger_performance(spark: SparkSession, data_dir: str,
                       benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Statistics of each ledger's daily value beside the benchmark's."""
    book = Ledgers(Market(spark, data_dir, benchmark))
    return book.performance(book.values())


def ledger_benchmark_overlay(spark: SparkSession, data_dir: str,
                             benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Each ledger's value beside the benchmark rescaled to the ledger's first value."""
    m = Market(spark, data_dir, benchmark)
    bench = m.benchmark_close(out="bench").select("session", "bench")
    vals = Ledgers(m).values().join(F.broadcast(bench), "session", "inner")
    over = rescale_to_first(vals, ["portfolio_id"], "session", "value", "bench")
    return over.select("portfolio_id", "session_date", "value", "benchmark_value")


def ledger_drawdowns(spark: SparkSession, data_dir: str,
                     benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Deepest fall of each ledger's daily value, beside the benchmark's deepest
    fall over the same sessions. Both are measured in one pass: the benchmark
    close is broadcast by session (one row per session)."""
    m = Market(spark, data_dir, benchmark)
    bench = m.benchmark_close(out="bench").select("session", "bench")
    vals = Ledgers(m).values().join(F.broadcast(bench), "session", "inner")
    found = max_drawdown(vals, ["portfolio_id"], "session", "value", "session_date", {"benchmark_max_drawdown": "bench"})
    return found.select("portfolio_id", "max_drawdown", "peak_date", "peak_value", "trough_date", "trough_value",
                        "benchmark_max_drawdown")


def top_ledgers_by_return(spark: SparkSession, data_dir: str, k: int = 20,
                          benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """The ``k`` ledgers with the highest total return (a top-k report).

    The ranking runs as a distributed take-ordered (each task keeps its best
    ``k``), so only ``k`` rows per task ever move; ranks are numbered on that
    bounded result.
    """
    m = Market(spark, data_dir, benchmark)
    book = Ledgers(m)
    stats = book.performance(book.values()).where(F.col("total_return").isNotNull())
    best = stats.orderBy(F.round("total_return", 9).desc(), F.col("portfolio_id").asc()).limit(k)
    names = m.tables.portfolios.select("portfolio_id", "name")
    ranked = best.join(names, "portfolio_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.round("total_return", 9).desc(),
                                                   F.col("portfolio_id").asc())))
    return ranked.select("rank", "portfolio_id", "name", "total_return", "sharpe",
                         "benchmark_total_return")


def ledger_profit_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each ledger earned or lost in each symbol, to trace its result to its trades.

    The profits of a ledger add up to its last daily value minus its first."""
    m = Market(spark, data_dir)
    return profit_by_symbol(Ledgers(m).orders(), m.panel())


def rolling_sharpe(spark: SparkSession, data_dir: str, lookback: int = 252) -> DataFrame:
    """Sharpe ratio over the last ``lookback`` sessions of every symbol's close and
    every ledger's value, to see how stable their performance is."""
    m = Market(spark, data_dir)
    closes = m.panel().select(F.lit("symbol").alias("kind"), F.col("symbol").alias("series_id"),
                              "session", "session_date", F.col("close").alias("value"))
    values = Ledgers(m).values().select(F.lit("ledger").alias("kind"), F.col("portfolio_id").cast("string").alias("series_id"),
                                        "session", "session_date", "value")
    rolled = with_rolling_sharpe(closes.unionByName(values), ["kind", "series_id"], "session", "value", lookback)
    return rolled.select("kind", "series_id", "session_date", "sharpe")


def trading_activity_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: valid orders, shares bought and sold, ledgers trading it, date range.

    Every portfolio id of the ledgers counts. Orders are first folded per
    (symbol, portfolio) map-side, so a symbol traded in a third of all rows
    reaches the final aggregate as one row per ledger.
    """
    orders = Ledgers(Market(spark, data_dir)).all_valid()
    sold_qty = F.when(F.col("side") == "Sell", F.col("quantity")).otherwise(F.lit(0))
    bought_qty = F.when(F.col("side") != "Sell", F.col("quantity")).otherwise(F.lit(0))
    per_ledger = orders.groupBy("symbol", "portfolio_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(bought_qty).alias("b"), F.sum(sold_qty).alias("s"),
        F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    return per_ledger.groupBy("symbol").agg(
        F.sum("n").alias("orders"), F.count(F.lit(1)).alias("ledgers"),
        F.sum("b").alias("bought"), F.sum("s").alias("sold"),
        F.min("d0").alias("first_date"), F.max("d1").alias("last_date"))


# --- Reference statements (DuckDB) of the jobs above, used by the tests. ---

# Valid orders of all portfolio ids (``valid``) and of ledger portfolios (``lvalid``).
VALID_ORDERS_CTE = """
traded AS (SELECT DISTINCT c.symbol FROM clean c JOIN cal ON cal.session_date = c.bar_date),
dated AS (
  SELECT o.*, CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE)
              AS order_date
  FROM ledger_orders o),
valid AS (
  SELECT d.portfolio_id, d.order_date, cal.session, d.symbol, d.side, d.quantity,
         CASE WHEN d.side = 'Sell' THEN -d.quantity ELSE d.quantity END AS signed_quantity
  FROM dated d JOIN cal ON cal.session_date = d.order_date
  WHERE d.quantity IS NOT NULL AND d.symbol IN (SELECT symbol FROM traded)),
lvalid AS (
  SELECT * FROM valid
  WHERE portfolio_id IN (SELECT portfolio_id FROM portfolios WHERE kind = 'ledger'))
"""

# Daily values of every ledger over its span.
VALUES_CTE = """
priced AS (
  SELECT v.*, p.close AS price, v.signed_quantity * p.close AS cost
  FROM lvalid v JOIN panel p ON p.symbol = v.symbol AND p.session = v.session),
spans AS (SELECT portfolio_id, min(session) AS s0, max(session) AS s1 FROM lvalid GROUP BY portfolio_id),
span_days AS (
  SELECT s.portfolio_id, c.session, c.session_date FROM spans s JOIN cal c ON c.session BETWEEN s.s0 AND s.s1),
flows AS (SELECT portfolio_id, session, sum(cost) AS cost FROM priced GROUP BY ALL),
cash AS (
  SELECT d.portfolio_id, d.session, d.session_date,
         po.opening_cash - sum(coalesce(f.cost, 0)) OVER (PARTITION BY d.portfolio_id ORDER BY d.session) AS cash
  FROM span_days d JOIN portfolios po USING (portfolio_id) LEFT JOIN flows f USING (portfolio_id, session)),
pos AS (SELECT portfolio_id, symbol, session, sum(signed_quantity) AS q FROM lvalid GROUP BY ALL),
syms AS (SELECT DISTINCT portfolio_id, symbol FROM lvalid),
hold AS (
  SELECT d.portfolio_id, s.symbol, d.session, d.session_date,
         sum(coalesce(p.q, 0)) OVER (PARTITION BY d.portfolio_id, s.symbol ORDER BY d.session) AS shares
  FROM span_days d JOIN syms s USING (portfolio_id) LEFT JOIN pos p USING (portfolio_id, symbol, session)),
vals AS (
  SELECT c.portfolio_id, c.session, c.session_date,
         c.cash + coalesce(sum(h.shares * p.close), 0) AS value
  FROM cash c LEFT JOIN hold h USING (portfolio_id, session)
  LEFT JOIN panel p ON p.symbol = h.symbol AND p.session = c.session
  GROUP BY c.portfolio_id, c.session, c.session_date, c.cash)
"""

# Statistics of series ``{src}(k, t, d, x)`` with the final value.
STATS_WITH_FINAL_SQL = """
SELECT {k}, min(d) AS first_date, max(d) AS last_date, count(*) AS sessions,
       arg_max({x}, t) AS final_value, avg(r) AS mean_return, stddev_pop(r) AS volatility,
       CASE WHEN stddev_pop(r) <> 0 THEN sqrt(252) * avg(r) / stddev_pop(r) END AS sharpe,
       arg_max({x}, t) / arg_min({x}, t) AS total_return
FROM (SELECT {k}, t, d, {x},
             CASE WHEN row_number() OVER w = 1 THEN 0.0
                  WHEN lag({x}) OVER w = 0 THEN NULL
                  ELSE {x} / lag({x}) OVER w - 1 END AS r
      FROM {src} WINDOW w AS (PARTITION BY {k} ORDER BY t))
GROUP BY {k}"""

PERFORMANCE_CTE = """
bench AS (SELECT c.session, coalesce(p.close, 1.0) AS close FROM cal c
          LEFT JOIN panel p ON p.session = c.session AND p.symbol = 'IXF'),
vs AS (SELECT portfolio_id AS k, session AS t, session_date AS d, value AS x FROM vals),
bs AS (SELECT v.portfolio_id AS k, v.session AS t, v.session_date AS d, b.close AS x
       FROM vals v JOIN bench b USING (session)),
s1 AS (""" + STATS_WITH_FINAL_SQL.format(k="k", x="x", src="vs") + """),
s2 AS (""" + STATS_WITH_FINAL_SQL.format(k="k", x="x", src="bs") + """),
perf AS (
  SELECT s1.k AS portfolio_id, s1.first_date, s1.last_date, s1.sessions, s1.final_value,
         s1.mean_return, s1.volatility, s1.sharpe, s1.total_return,
         s2.mean_return AS benchmark_mean_return, s2.volatility AS benchmark_volatility,
         s2.sharpe AS benchmark_sharpe, s2.total_return AS benchmark_total_return
  FROM s1 JOIN s2 USING (k))
"""

INGEST_LEDGER_ORDERS_SQL = with_market(VALID_ORDERS_CTE) + """
SELECT portfolio_id, order_date, session, symbol, side, quantity, signed_quantity FROM valid"""

SORT_ORDERS_SQL = with_market(VALID_ORDERS_CTE) + """
SELECT portfolio_id,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY order_date, symbol, side, quantity) AS seq,
       order_date, symbol, side, quantity
FROM lvalid"""

LEDGER_SCOPE_SQL = with_market(VALID_ORDERS_CTE) + """
SELECT x.portfolio_id, x.symbol, y.first_date, y.last_date, x.orders
FROM (SELECT portfolio_id, symbol, count(*) AS orders FROM lvalid GROUP BY portfolio_id, symbol) x
JOIN (SELECT portfolio_id, min(order_date) AS first_date, max(order_date) AS last_date
      FROM lvalid GROUP BY portfolio_id) y USING (portfolio_id)"""

PRICED_ORDERS_SQL = with_market(VALID_ORDERS_CTE) + """
SELECT v.portfolio_id, v.order_date, v.symbol, v.side, v.quantity, v.signed_quantity,
       p.close AS price, v.signed_quantity * p.close AS cost
FROM lvalid v JOIN panel p ON p.symbol = v.symbol AND p.session = v.session"""

DAILY_TRADES_SQL = with_market(VALID_ORDERS_CTE) + """
SELECT v.portfolio_id, v.symbol, v.order_date AS trade_date, sum(v.signed_quantity) AS net_shares,
       -sum(v.signed_quantity * p.close) AS cash_flow, count(*) AS orders
FROM lvalid v JOIN panel p ON p.symbol = v.symbol AND p.session = v.session
GROUP BY v.portfolio_id, v.symbol, v.order_date"""

LEDGER_HOLDINGS_SQL = with_market(VALID_ORDERS_CTE, VALUES_CTE) + """
SELECT portfolio_id, symbol, session_date, CAST(shares AS BIGINT) AS shares FROM hold WHERE shares <> 0"""

LEDGER_CASH_SQL = with_market(VALID_ORDERS_CTE, VALUES_CTE) + """
SELECT portfolio_id, session_date, cash FROM cash"""

VALUE_LEDGER_SQL = with_market(VALID_ORDERS_CTE, VALUES_CTE) + """
SELECT portfolio_id, session_date, value FROM vals"""

LEDGER_PERFORMANCE_SQL = with_market(VALID_ORDERS_CTE, VALUES_CTE, PERFORMANCE_CTE) + """
SELECT * FROM perf"""

LEDGER_BENCHMARK_OVERLAY_SQL = with_market(VALID_ORDERS_CTE, VALUES_CTE) + """,
bench AS (SELECT c.session, coalesce(p.close, 1.0) AS close FROM cal c
          LEFT JOIN panel p ON p.session = c.session AND p.symbol = 'IXF')
SELECT v.portfolio_id, v.session_date, v.value,
       b.close * first_value(v.value) OVER w / first_value(b.close) OVER w AS benchmark_value
FROM vals v JOIN bench b USING (session)
WINDOW w AS (PARTITION BY v.portfolio_id ORDER BY v.session)"""

TOP_LEDGERS_BY_RETURN_SQL = with_market(VALID_ORDERS_CTE, VALUES_CTE, PERFORMANCE_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY round(p.total_return, 9) DESC, p.portfolio_id) AS INTEGER) AS rank,
       p.portfolio_id, po.name, p.total_return, p.sharpe, p.benchmark_total_return
FROM perf p JOIN portfolios po USING (portfolio_id)
WHERE p.total_return IS NOT NULL
ORDER BY rank LIMIT 20"""

TRADING_ACTIVITY_BY_SYMBOL_SQL = with_market(VALID_ORDERS_CTE) + """
SELECT symbol, count(*) AS orders, count(DISTINCT portfolio_id) AS ledgers,
       sum(CASE WHEN side <> 'Sell' THEN quantity ELSE 0 END) AS bought,
       sum(CASE WHEN side = 'Sell' THEN quantity ELSE 0 END) AS sold,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM valid GROUP BY symbol"""

LEDGER_PROFIT_BY_SYMBOL_SQL = with_market(VALID_ORDERS_CTE) + """,
ends AS (SELECT portfolio_id, max(session) AS last_s FROM lvalid GROUP BY portfolio_id)
SELECT v.portfolio_id, v.symbol, count(*) AS orders, CAST(sum(v.signed_quantity) AS BIGINT) AS end_shares,
       round(sum(v.signed_quantity * z.close) - sum(v.signed_quantity * p.close), 6) AS profit
FROM lvalid v JOIN ends e USING (portfolio_id)
JOIN panel p ON p.symbol = v.symbol AND p.session = v.session
JOIN panel z ON z.symbol = v.symbol AND z.session = e.last_s
GROUP BY v.portfolio_id, v.symbol"""

ROLLING_SHARPE_SQL = with_market(VALID_ORDERS_CTE, VALUES_CTE) + """,
series AS (
  SELECT 'symbol' AS kind, symbol AS series_id, session, session_date, close AS x FROM panel
  UNION ALL
  SELECT 'ledger', CAST(portfolio_id AS VARCHAR), session, session_date, value FROM vals),
steps AS (
  SELECT *, row_number() OVER w AS n,
         CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE x / nullif(lag(x) OVER w, 0) - 1 END AS r
  FROM series WINDOW w AS (PARTITION BY kind, series_id ORDER BY session)),
rolled AS (
  SELECT *, avg(r) OVER w AS mean, stddev_pop(r) OVER w AS vol
  FROM steps WINDOW w AS (PARTITION BY kind, series_id ORDER BY session ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))
SELECT kind, series_id, session_date, CASE WHEN vol >= 1e-12 THEN sqrt(252) * mean / vol END AS sharpe
FROM rolled WHERE n >= 252"""

# Deepest fall of series ``{src}(k, t, d, x)``: lowest x / running max - 1, earliest trough.
DRAWDOWN_SQL = """
SELECT k, max_drawdown,
       (SELECT max(s2.d) FROM {src} s2 WHERE s2.k = w.k AND s2.t <= w.t AND s2.x = w.peak_value)
         AS peak_date,
       peak_value, trough_date, trough_value
FROM (SELECT k, t, d AS trough_date, x AS trough_value, peak AS peak_value, dd AS max_drawdown,
             row_number() OVER (PARTITION BY k ORDER BY dd, t) AS rn
      FROM (SELECT k, t, d, x, max(x) OVER w AS peak, x / nullif(max(x) OVER w, 0) - 1 AS dd
            FROM {src} WINDOW w AS (PARTITION BY k ORDER BY t
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
      WHERE dd IS NOT NULL) w
WHERE rn = 1"""

LEDGER_DRAWDOWNS_SQL = with_market(VALID_ORDERS_CTE, VALUES_CTE) + """,
bench AS (SELECT c.session, coalesce(p.close, 1.0) AS close FROM cal c
          LEFT JOIN panel p ON p.session = c.session AND p.symbol = 'IXF'),
vs AS (SELECT portfolio_id AS k, session AS t, session_date AS d, value AS x FROM vals),
bs AS (SELECT v.portfolio_id AS k, v.session AS t, v.session_date AS d, b.close AS x
       FROM vals v JOIN bench b USING (session)),
d1 AS (""" + DRAWDOWN_SQL.format(src="vs") + """),
d2 AS (""" + DRAWDOWN_SQL.format(src="bs") + """)
SELECT d1.k AS portfolio_id, d1.max_drawdown, d1.peak_date, d1.peak_value, d1.trough_date,
       d1.trough_value, d2.max_drawdown AS benchmark_max_drawdown
FROM d1 JOIN d2 USING (k)"""
