"""Small operators on rows the tests build, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketframe.operators.evenings import sweep
from marketframe.operators.ledger import held_days
from marketframe.operators.stats import drawdown_recovery, max_drawdown, rolling_sharpe
from marketframe.sources import ledgers as sources
from marketframe.sources.bars import scan_prices
from marketframe.sources.ledgers import classify_orders, signed_orders


def test_scan_prices_filters_and_nulls_nan(spark):
    d = dt.date
    rows = [("AAA", d(2011, 1, 3), 10.0, float("nan")), ("AAA", d(2011, 1, 4), 11.0, 11.5),
            ("BBB", d(2011, 1, 4), None, 3.0), ("CCC", d(2011, 1, 5), 5.0, 5.0)]
    bars = spark.createDataFrame(rows, "symbol string, bar_date date, close double, actual_close double")
    got = scan_prices(bars, ["AAA", "BBB"], d(2011, 1, 3), d(2011, 1, 4),
                      fields=("close", "actual_close")).orderBy("symbol", "bar_date").collect()
    assert [(r.symbol, r.bar_date, r.close, r.actual_close) for r in got] == [
        ("AAA", d(2011, 1, 3), 10.0, None), ("AAA", d(2011, 1, 4), 11.0, 11.5),
        ("BBB", d(2011, 1, 4), None, 3.0)]
    members = spark.createDataFrame([("CCC",)], "symbol string")
    assert scan_prices(bars, members, fields=("close",)).count() == 1


def test_signed_orders_only_exact_sell_sells(spark):
    rows = [("Buy", 10), ("Sell", 10), ("SELL", 10), (" Sell", 10), ("Hold", 10), ("Sell", None)]
    got = signed_orders(spark.createDataFrame(rows, "side string, quantity long")).collect()
    assert [r.signed_quantity for r in got] == [10, -10, 10, 10, 10, None]


def test_max_drawdown_brute_force(spark):
    series = {"up": [1.0, 2.0, 3.0], "dip": [5.0, 4.0, 6.0, 3.0, 3.0, 7.0],
              "flat": [2.0, 2.0], "nulls": [None, 4.0, None, 2.0]}
    rows = [(k, i, dt.date(2011, 1, 3) + dt.timedelta(days=i), v)
            for k, vs in series.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, t int, d date, x double")
    got = {r.k: r for r in max_drawdown(df, ["k"], "t", "x", "d").collect()}
    for k, vs in series.items():
        peak, best = None, None
        for i, v in enumerate(vs):
            if v is None:
                continue
            if peak is None or v >= peak[0]:
                peak = (v, i)
            dd = v / peak[0] - 1
            if best is None or dd < best[0]:
                best = (dd, i, peak)
        assert math.isclose(got[k].max_drawdown, best[0], abs_tol=1e-12)
        assert got[k].trough_date == dt.date(2011, 1, 3) + dt.timedelta(days=best[1])
        assert got[k].peak_date == dt.date(2011, 1, 3) + dt.timedelta(days=best[2][1])
    assert got["up"].max_drawdown == 0.0


def test_drawdown_recovery_finds_the_first_row_back_at_the_peak(spark):
    series = {"back": [5.0, 6.0, 3.0, 5.0, 6.0, 9.0], "never": [5.0, 4.0, 4.5], "up": [1.0, 2.0],
              "tie": [4.0, 2.0, 4.0, 2.0], "zero": [0.0, 0.0]}
    start = dt.date(2011, 1, 3)
    rows = [(k, i, start + dt.timedelta(days=i), v) for k, vs in series.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, t int, d date, x double")
    got = {r.k: tuple(r)[1:] for r in drawdown_recovery(df, ["k"], "t", "x", "d").collect()}

    def day(i):
        return start + dt.timedelta(days=i)

    assert got["back"] == (-0.5, 6.0, day(2), day(4), 2)
    assert got["never"][1:] == (5.0, day(1), None, None)
    assert got["tie"] == (-0.5, 4.0, day(1), day(2), 1)
    assert got["up"] == got["zero"] == (0.0, None, None, None, None)


def test_rolling_sharpe_equals_each_window_and_does_not_read_it_anew(spark):
    values = [(k, i, None if i % 7 == 3 else 5.0 if k == "flat" else 10.0 + (i * i) % 11) for k in ("a", "flat") for i in range(23)]
    got = rolling_sharpe(spark.createDataFrame(values, "k string, i int, v double"), ["k"], "i", "v", lookback=5)
    found = {(r.k, r.i): r.sharpe for r in got.collect()}
    assert sorted(found) == [(k, i) for k in ("a", "flat") for i in range(4, 23)]
    series = [v for k, _, v in values if k == "a"]
    returns = [0.0] + [None if None in (x, y) else y / x - 1 for x, y in zip(series, series[1:])]
    for i in range(4, 23):
        window = [r for r in returns[i - 4 : i + 1] if r is not None]
        assert found["a", i] == pytest.approx(math.sqrt(252) * statistics.mean(window) / statistics.pstdev(window))
        assert found["flat", i] is None
    assert "RowFrame, -4, currentrow" not in got._jdf.queryExecution().toString()


def test_evenings_of_a_symbol_that_stopped_trading_take_little_time():
    start = time.perf_counter()
    found = sweep([0], [0], [7.0], 300_000)
    assert found[1] == (1, 7.0, 7.0) and len(found) == 300_000
    assert time.perf_counter() - start < 10


def test_orders_of_one_symbol_are_checked_in_several_tasks(spark):
    days = [dt.date(2011, 1, 3) + dt.timedelta(days=i) for i in range(28)]
    orders = spark.createDataFrame([(p, d.year, d.month, d.day, s, "Buy", 1) for p in range(9) for d in days for s in ("AAA", "NONE")],
                                   "portfolio_id long, year int, month int, day int, symbol string, side string, quantity long")
    calendar = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "session_date date, session int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        checked = classify_orders(orders, calendar, spark.createDataFrame([("AAA",)], "symbol string"))
        found = checked.groupBy("symbol", "reason", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {(r.symbol, r.reason) for r in found} == {("AAA", None), ("NONE", "unknown_symbol")}
    assert sum(r["count"] for r in found) == 2 * 9 * 28
    assert max(r["count"] for r in found) < 9 * 28 / 2


def test_traded_symbols_are_sent_to_the_orders(spark, monkeypatch):
    orders = spark.createDataFrame([(1, 2011, 1, 3, s, "Buy", 1) for s in ("AAA", "NONE", None)],
                                   "portfolio_id long, year int, month int, day int, symbol string, side string, quantity long")
    calendar = spark.createDataFrame([(dt.date(2011, 1, 3), 0)], "session_date date, session int")
    for most in (1, 0):
        monkeypatch.setattr(sources, "BROADCAST_SYMBOLS", most)
        checked = sources.classify_orders(orders, calendar, spark.createDataFrame([("AAA",)], "symbol string"))
        assert {(r.symbol, r.reason) for r in checked.collect()} == {("AAA", None), ("NONE", "unknown_symbol"), (None, "unknown_symbol")}
        plan = checked._jdf.queryExecution().executedPlan().toString()
        assert ("SortMergeJoin" not in plan and "hashpartitioning" not in plan) or not most


def test_positions_of_one_symbol_meet_its_closes_in_several_tasks(spark):
    closes = spark.createDataFrame([("AAA", i, 100.0 + i) for i in range(400)], "symbol string, session int, close double")
    held = [(p, "AAA", first, first + p) for p in range(70) for first in range(0, 320, 40)]
    positions = spark.createDataFrame(held, "portfolio_id int, symbol string, session int, end int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = held_days(positions, closes, ["close"]).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    days = sorted((p, first, day, 100.0 + day) for p, _, first, end in held for day in range(first, end + 1))
    assert sorted((r.portfolio_id, r.session, r.day.session, r.day.close) for r in found) == days
    assert max(Counter(r.task for r in found).values()) < len(days) / 2
