"""Backtests against reference statements, plus the laws of generated ledgers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketframe.plans import backtests
from tests.support import assert_same, sql_frame

CASES = [
    (backtests.price_drop_backtest, backtests.PRICE_DROP_BACKTEST_SQL, ["session_date"]),
    (backtests.bollinger_backtest, backtests.BOLLINGER_BACKTEST_SQL, ["session_date"]),
    (backtests.list_backtests, backtests.LIST_BACKTESTS_SQL, ["list_name"]),
]


@pytest.fixture(scope="session")
def mid_dir(small_dir) -> str:
    """sf0.01 has price drops under 5; the smallest tables have none."""
    return os.path.join(os.path.dirname(small_dir), "sf0.01")


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_backtest_matches_reference(spark, request, which, job, sql, keys, scratch):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir, out_dir=f"{scratch}/bt")
    assert_same(got, sql_frame(data_dir, sql), keys, rel=1e-6, abs_=1e-6)


def test_generated_ledger_laws(spark, mid_dir, scratch):
    """The written ledger reads back, nets to zero per symbol, and the first
    value equals the opening cash."""
    base = f"{scratch}/bt"
    daily = backtests.price_drop_backtest(spark, mid_dir, out_dir=base)
    first = daily.orderBy("session_date").first()
    assert first.value == pytest.approx(50_000.0)
    ledger = spark.read.text(f"{base}/orders")
    lines = ledger.select(F.split("value", ",").alias("f"))
    signed = F.when(F.col("f")[4] == "Sell", -F.col("f")[5].cast("long")).otherwise(F.col("f")[5].cast("long"))
    net = lines.groupBy(F.col("f")[3].alias("symbol")).agg(F.sum(signed).alias("net"))
    assert net.where(F.col("net") != 0).count() == 0
    table = spark.read.parquet(f"{base}/orders_table")
    assert lines.count() == table.count()
    stats = spark.read.parquet(f"{base}/stats").first()
    assert stats.orders == table.count()
    assert stats.final_value == pytest.approx(daily.orderBy(F.desc("session_date")).first().value)
