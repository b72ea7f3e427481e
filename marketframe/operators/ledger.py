"""Valuation of order ledgers.

A ledger is a bag of market orders with no key: identical rows are separate
orders. Nothing an order does depends on cash or holdings, so valuation is
a grouped sum, a running sum and a join, with no sequential loop:

* orders are first netted per (portfolio, symbol, session). After that step
  a (portfolio, symbol) series has at most one row per session, so even a
  ledger holding a third of all orders yields windows bounded by the
  calendar length;
* holdings are a running sum of net shares per (portfolio, symbol); each
  trade day emits itself plus the sessions up to the next trade day, so the
  dense holdings table is generated without joining a skeleton of all
  portfolio-symbol-session triples;
* cash is the opening cash plus the running sum of daily cash flows, spread
  over the span the same way;
* value is cash plus the market value of the holdings. Positions meet each
  symbol's closes as arrays and are summed per (portfolio, session).

A ledger's span runs from its first to its last valid order date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sessions whose closes lie in one array.
BLOCK = 32


def price_orders(orders: DataFrame, panel: DataFrame) -> DataFrame:
    """Adds ``price`` (the panel close of the symbol that session) and
    ``cost = signed_quantity * price``. Raises when an order finds no price."""
    close = panel.select("symbol", "session", F.col("close").alias("price"))
    priced = orders.join(close, ["symbol", "session"], "left")
    checked = F.when(F.col("price").isNull(),
                     F.raise_error(F.lit("order without a price on its session"))).otherwise(F.col("price"))
    return priced.withColumn("price", checked).withColumn(
        "cost", F.col("signed_quantity") * F.col("price"))


def daily_trades(orders: DataFrame, panel: DataFrame) -> DataFrame:
    """Net orders per (portfolio_id, symbol, session): ``net_shares``,
    ``cash_flow = -sum(signed_quantity * close)`` and ``orders``.

    Orders are netted before the price lookup (one close per symbol and
    session), so the join sees one row per trade day, not one per order.
    """
    net = orders.groupBy("portfolio_id", "symbol", "session").agg(
        F.sum("signed_quantity").alias("net_shares"),
        F.count(F.lit(1)).alias("orders"),
    )
    close = panel.select("symbol", "session", "session_date", "close")
    priced = net.join(close, ["symbol", "session"], "left")
    return priced.select(
        "portfolio_id", "symbol", "session", F.col("session_date").alias("trade_date"),
        "net_shares", (-(F.col("net_shares") * F.col("close"))).alias("cash_flow"), "orders",
    )


def ledger_spans(orders: DataFrame) -> DataFrame:
    """(portfolio_id, first_session, last_session) of each ledger."""
    return orders.groupBy("portfolio_id").agg(
        F.min("session").alias("first_session"), F.max("session").alias("last_session"))


def _spread(rows: DataFrame, keys, last_col: str) -> DataFrame:
    """Each row covers its session up to the session before the next row of
    its series (or ``last_col`` for the final row); adds ``s`` per covered session."""
    w = Window.partitionBy(*keys).orderBy("session")
    end = F.coalesce(F.lead("session").over(w) - 1, F.col(last_col))
    return rows.withColumn("__end", end).select(
        "*", F.explode(F.sequence("session", "__end")).alias("s")).drop("__end")


def holdings(trades: DataFrame, spans: DataFrame) -> DataFrame:
    """(portfolio_id, symbol, session, shares) on every session of the span where shares != 0."""
    w = Window.partitionBy("portfolio_id", "symbol").orderBy("session").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = trades.select("portfolio_id", "symbol", "session",
                            F.sum("net_shares").over(w).alias("shares"))
    with_end = running.join(spans, "portfolio_id", "inner")
    spread = _spread(with_end, ("portfolio_id", "symbol"), "last_session")
    return spread.where(F.col("shares") != 0).select(
        "portfolio_id", "symbol", F.col("s").alias("session"), "shares")


def cash_balance(trades: DataFrame, opening_cash: DataFrame) -> DataFrame:
    """(portfolio_id, session, cash) on every session of the span.

    ``opening_cash`` is (portfolio_id, opening_cash). The first trade day is
    the first session of the span and the last trade day its last, so the
    daily flows alone define the span.
    """
    flows = trades.groupBy("portfolio_id", "session").agg(F.sum("cash_flow").alias("flow"))
    w = Window.partitionBy("portfolio_id").orderBy("session").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = flows.join(opening_cash, "portfolio_id", "inner").select(
        "portfolio_id", "session",
        (F.col("opening_cash").cast("double") + F.sum("flow").over(w)).alias("cash"),
        F.col("session").alias("__last"),
    )
    spread = _spread(running, ("portfolio_id",), "__last")
    return spread.select("portfolio_id", F.col("s").alias("session"), "cash")


def profit_by_symbol(orders: DataFrame, panel: DataFrame) -> DataFrame:
    """(portfolio_id, symbol, orders, end_shares, profit) over each ledger's span.

    The profit is the cash left if what is still held were sold at the close of
    the ledger's last session. That sale joins the netted trades as one more row,
    so prices are looked up once.
    """
    keys = ["portfolio_id", "symbol"]
    net = orders.groupBy(*keys, "session").agg(
        F.sum("signed_quantity").alias("shares"), F.count(F.lit(1)).alias("orders"))
    last = ledger_spans(orders).select("portfolio_id", F.col("last_session").alias("session"))
    sale = net.groupBy(*keys).agg((-F.sum("shares")).alias("shares"), F.lit(0).cast("long").alias("orders"))
    flows = net.unionByName(sale.join(last, "portfolio_id"))
    close = panel.select("symbol", "session", "close")
    return flows.join(close, ["symbol", "session"]).groupBy(*keys).agg(
        F.sum("orders").alias("orders"),
        F.sum(F.when(F.col("orders") > 0, F.col("shares"))).alias("end_shares"),
        F.round(-F.sum(F.col("shares") * F.col("close")), 6).alias("profit"))


def held_days(positions: DataFrame, panel: DataFrame, columns) -> DataFrame:
    """``positions`` for each session from ``session`` to ``end``, with ``day``: the session and its price ``columns``.

    Closes are kept as arrays of ``BLOCK`` sessions, and a position meets each block that
    it reaches into. So the positions of a symbol that every ledger holds lie in many tasks,
    and no close is copied.
    """
    block = F.floor(F.col("session") / BLOCK)
    closes = panel.groupBy("symbol", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("session", *columns))).alias("closes"))
    parts = positions.withColumn("block", F.explode(F.sequence(block, F.floor(F.col("end") / BLOCK))))
    start = F.col("block") * BLOCK
    first, last = F.greatest(F.col("session"), start), F.least(F.col("end"), start + BLOCK - 1)
    days = F.slice("closes", (first - start + 1).cast("int"), (last - first + 1).cast("int"))
    return parts.join(closes, ["symbol", "block"]).select(*positions.columns, F.explode(days).alias("day"))


def value_ledgers(orders: DataFrame, panel: DataFrame, opening_cash: DataFrame,
                  prices: dict[str, str] | None = None) -> DataFrame:
    """(portfolio_id, session, value) on every session of each ledger's span.

    ``opening_cash`` is (portfolio_id, opening_cash). ``prices`` maps each value
    column to the panel column that orders and holdings are priced by; several
    are worked out in one pass.

    A position is one row for the time that its number of shares stays the same. It
    meets the symbol's closes as arrays, and its daily values are added up
    for each ledger and session before they are shuffled, so no exchange holds a
    row for each ledger, symbol and session.
    """
    prices = prices or {"value": "close"}
    net = orders.groupBy("portfolio_id", "symbol", "session").agg(F.sum("signed_quantity").alias("net"))
    position = Window.partitionBy("portfolio_id", "symbol").orderBy("session")
    shares = F.sum("net").over(position.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = net.withColumns({"shares": shares, "until": F.lead("session").over(position) - 1})
    spans = ledger_spans(orders)
    steps = steps.join(spans.select("portfolio_id", "last_session"), "portfolio_id")
    end = F.when(F.col("shares") != 0, F.coalesce("until", "last_session")).otherwise(F.col("session"))
    held = held_days(steps.select("portfolio_id", "symbol", "session", "net", "shares", end.alias("end")), panel, prices.values())

    sums = []
    for out, column in prices.items():
        price = F.col("day")[column]
        sums += [F.sum(F.col("shares") * price).alias(f"held_{out}"),
                 F.sum(F.when(F.col("day.session") == F.col("session"), F.col("net") * price)).alias(f"spent_{out}")]
    daily = held.groupBy("portfolio_id", F.col("day.session").alias("session")).agg(*sums)
    span = spans.select("portfolio_id", F.explode(F.sequence("first_session", "last_session")).alias("session"))
    so_far = Window.partitionBy("portfolio_id").orderBy("session").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def value(out: str) -> Column:
        spent = F.coalesce(F.sum(f"spent_{out}").over(so_far), F.lit(0.0))
        return (F.col("opening_cash").cast("double") - spent + F.coalesce(f"held_{out}", F.lit(0.0))).alias(out)

    whole = span.join(daily, ["portfolio_id", "session"], "left").join(opening_cash, "portfolio_id")
    return whole.select("portfolio_id", "session", *[value(out) for out in prices])
