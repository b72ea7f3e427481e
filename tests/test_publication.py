"""Published sets: whole or not at all, one per data folder, read while their inputs stay the same."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketframe.plans import analytics, ledgers, market
from marketframe.publication import current_set, publish
from marketframe.workspace import job_dir
from tests.support import assert_same


@pytest.fixture()
def own_folder(spark, small_dir, scratch) -> str:
    """A copy of the small tables whose bars the test may change."""
    for name in ("holidays", "memberships", "portfolios", "allocations", "ledger_orders", "fund_navs"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{small_dir}/bars.parquet").write.parquet(f"{scratch}/bars.parquet")
    return scratch


def test_the_last_complete_set_is_current(spark, scratch):
    assert current_set(spark, scratch) is None
    for i in range(12):
        assert publish(spark, f"{scratch}/run-{11 - i}", "a.b") == current_set(spark, scratch)


def test_two_data_folders_do_not_disturb_each_other(spark, small_dir, odd_dir):
    first = market.ingest_bars(spark, small_dir)
    expected = first.count()
    market.ingest_bars(spark, odd_dir)
    market.ingest_bars(spark, small_dir)
    assert first.count() == expected


def test_jobs_read_the_published_panel_until_the_feed_changes(spark, own_folder):
    def reads_feed() -> bool:
        plan = ledgers.ledger_performance(spark, own_folder)._jdf.queryExecution().optimizedPlan().toString()
        return "received_at" in plan or "bar_date" in plan

    assert reads_feed()
    market.market_panel(spark, own_folder)
    assert current_set(spark, job_dir(spark, "market_panel", own_folder))
    assert not reads_feed()
    assert_same(ledgers.ledger_performance(spark, own_folder), sql_frame_of(own_folder, ledgers.LEDGER_PERFORMANCE_SQL), ["portfolio_id"], rel=1e-6, abs_=1e-6)
    spark.read.parquet(f"{own_folder}/bars.parquet").limit(1).write.mode("append").parquet(f"{own_folder}/bars.parquet")
    assert reads_feed()


def sql_frame_of(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("holidays", "memberships", "portfolios", "allocations", "ledger_orders", "fund_navs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute(f"CREATE VIEW bars AS SELECT * FROM read_parquet('{folder}/bars.parquet/*.parquet')")
    return con.execute(sql).df()


def test_prices_outside_the_range_change_nothing(spark, own_folder):
    scope = {"symbols": [r.symbol for r in spark.read.parquet(f"{own_folder}/bars.parquet").select("symbol").distinct().limit(3).collect()],
             "start": dt.date(2011, 1, 3), "end": dt.date(2011, 6, 30)}
    before = sorted(analytics.bollinger_report(spark, own_folder, **scope).collect())
    bars = spark.read.parquet(f"{own_folder}/bars.parquet")
    other = bars.where("bar_date < '2011-01-03' or bar_date > '2011-06-30'").selectExpr(
        "symbol", "bar_date", "open", "high", "low", "close * 3 as close", "volume", "actual_close", "received_at + interval 9 days as received_at")
    rows = other.collect()
    spark.createDataFrame(rows, bars.schema).write.mode("append").parquet(f"{own_folder}/bars.parquet")
    assert before and sorted(analytics.bollinger_report(spark, own_folder, **scope).collect()) == before
    assert {r.symbol for r in before} <= {*scope["symbols"], "IXF"}
