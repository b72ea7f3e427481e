"""Ledger jobs against their reference statements, on the small and the dirty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketframe import workspace
from marketframe.plans import ledgers
from marketframe.plans.context import Market
from tests.support import assert_same, sql_frame

CASES = [
    (ledgers.ledger_drawdowns, ledgers.LEDGER_DRAWDOWNS_SQL, ["portfolio_id"]),
    (ledgers.sort_orders, ledgers.SORT_ORDERS_SQL, ["portfolio_id", "seq"]),
    (ledgers.ledger_scope, ledgers.LEDGER_SCOPE_SQL, ["portfolio_id", "symbol"]),
    (ledgers.priced_orders, ledgers.PRICED_ORDERS_SQL,
     ["portfolio_id", "order_date", "symbol", "side", "quantity"]),
    (ledgers.daily_trades, ledgers.DAILY_TRADES_SQL, ["portfolio_id", "symbol", "trade_date"]),
    (ledgers.ledger_holdings, ledgers.LEDGER_HOLDINGS_SQL, ["portfolio_id", "symbol", "session_date"]),
    (ledgers.ledger_cash, ledgers.LEDGER_CASH_SQL, ["portfolio_id", "session_date"]),
    (ledgers.ledger_performance, ledgers.LEDGER_PERFORMANCE_SQL, ["portfolio_id"]),
    (ledgers.ledger_benchmark_overlay, ledgers.LEDGER_BENCHMARK_OVERLAY_SQL,
     ["portfolio_id", "session_date"]),
    (ledgers.top_ledgers_by_return, ledgers.TOP_LEDGERS_BY_RETURN_SQL, ["rank"]),
    (ledgers.ledger_profit_by_symbol, ledgers.LEDGER_PROFIT_BY_SYMBOL_SQL, ["portfolio_id", "symbol"]),
    (ledgers.rolling_sharpe, ledgers.ROLLING_SHARPE_SQL, ["kind", "series_id", "session_date"]),
    (ledgers.trading_activity_by_symbol, ledgers.TRADING_ACTIVITY_BY_SYMBOL_SQL, ["symbol"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql_frame(data_dir, sql), keys, rel=1e-6, abs_=1e-6)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_tables_match_reference(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    out = f"{scratch}/ingest"
    published = ledgers.ingest_ledger_orders(spark, data_dir, out_dir=out)
    assert_same(published, sql_frame(data_dir, ledgers.INGEST_LEDGER_ORDERS_SQL),
                ["portfolio_id", "order_date", "symbol", "side", "quantity"])
    rejected = spark.read.parquet(f"{out}/quarantine")
    raw = spark.read.parquet(f"{data_dir}/ledger_orders.parquet").count()
    assert published.count() + rejected.count() == raw
    assert_same(ledgers.value_ledger(spark, data_dir, out_dir=f"{scratch}/values"),
                sql_frame(data_dir, ledgers.VALUE_LEDGER_SQL), ["portfolio_id", "session_date"])


def test_first_value_equals_opening_cash(spark, small_dir):
    perf = ledgers.ledger_benchmark_overlay(spark, small_dir)
    first = perf.groupBy("portfolio_id").agg(F.min_by("value", "session_date").alias("v0"))
    cash = spark.read.parquet(f"{small_dir}/portfolios.parquet").select("portfolio_id", "opening_cash")
    bad = first.join(cash, "portfolio_id").where(F.abs(F.col("v0") - F.col("opening_cash")) > 1e-6)
    assert bad.count() == 0


def test_repeated_order_counts_twice(spark, small_dir, scratch):
    """Doubling every order row doubles every position."""
    src = f"{scratch}/doubled"
    for name in ("bars", "holidays", "portfolios"):
        os.makedirs(src, exist_ok=True)
        os.symlink(f"{small_dir}/{name}.parquet", f"{src}/{name}.parquet")
    orders = spark.read.parquet(f"{small_dir}/ledger_orders.parquet")
    orders.unionAll(orders).write.parquet(f"{src}/ledger_orders.parquet")
    once = ledgers.ledger_holdings(spark, small_dir)
    twice = ledgers.ledger_holdings(spark, src)
    joined = once.join(twice.withColumnRenamed("shares", "s2"), ["portfolio_id", "symbol", "session_date"],
                       "full")
    assert joined.where(~(F.col("s2") == 2 * F.col("shares")) | F.col("s2").isNull()
                        | F.col("shares").isNull()).count() == 0


def test_shuffles_start_with_more_partitions_for_a_larger_input(spark, scratch, monkeypatch):
    session = spark.newSession()
    session.range(1000).selectExpr("id AS portfolio_id").write.parquet(f"{scratch}/ledger_orders.parquet")
    least = workspace.shuffle_partitions(session)
    Market(session, scratch)
    assert workspace.shuffle_partitions(session) == least
    monkeypatch.setattr(workspace, "SHUFFLE_BYTES", 20)
    Market(session, scratch)
    raised = workspace.shuffle_partitions(session)
    assert raised > 4 * least
    plan = session.range(9).selectExpr("id % 3 AS k").groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert f", {raised})" in plan
    monkeypatch.setattr(workspace, "SHUFFLE_BYTES", 100)
    Market(session, scratch)
    assert workspace.shuffle_partitions(session) == raised
