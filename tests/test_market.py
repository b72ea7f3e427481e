"""Market-data jobs against their reference statements, on the small and the dirty tables."""

from __future__ import annotations

import pytest

from marketframe.plans import analytics, events, market
from tests.support import assert_same, sql_frame

CASES = [
    (market.trading_sessions, market.TRADING_SESSIONS_SQL, ["session_date"]),
    (market.bar_restatements, market.BAR_RESTATEMENTS_SQL, ["symbol", "bar_date"]),
    (market.bar_quality_report, market.BAR_QUALITY_REPORT_SQL, ["symbol"]),
    (market.universe_members, market.UNIVERSE_MEMBERS_SQL, ["list_name", "symbol"]),
    (analytics.daily_returns, analytics.DAILY_RETURNS_SQL, ["symbol", "session_date"]),
    (analytics.normalized_prices, analytics.NORMALIZED_PRICES_SQL, ["symbol", "session_date"]),
    (analytics.symbol_performance, analytics.SYMBOL_PERFORMANCE_SQL, ["symbol"]),
    (analytics.bollinger_report, analytics.BOLLINGER_REPORT_SQL, ["symbol", "session_date"]),
    (analytics.band_crossings, analytics.BAND_CROSSINGS_SQL, ["symbol", "session_date", "band"]),
    (analytics.market_neutral_returns, analytics.MARKET_NEUTRAL_RETURNS_SQL,
     ["symbol", "session_date"]),
    (analytics.list_index_performance, analytics.LIST_INDEX_PERFORMANCE_SQL, ["list_name"]),
    (analytics.symbol_drawdowns, analytics.SYMBOL_DRAWDOWNS_SQL, ["symbol"]),
    (analytics.drawdown_recoveries, analytics.DRAWDOWN_RECOVERIES_SQL, ["symbol"]),
    (analytics.portfolio_bollinger_report, analytics.PORTFOLIO_BOLLINGER_REPORT_SQL,
     ["portfolio_id", "symbol", "session_date"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql_frame(data_dir, sql), keys, rel=1e-6, abs_=1e-6)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_tables_match_reference(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    assert_same(market.market_panel(spark, data_dir, out_dir=f"{scratch}/panel"),
                sql_frame(data_dir, market.MARKET_PANEL_SQL), ["symbol", "session_date"])
    assert_same(market.ingest_bars(spark, data_dir, out_dir=f"{scratch}/bars"),
                sql_frame(data_dir, market.INGEST_BARS_SQL), ["symbol", "bar_date"])


def test_matrix_refuses_a_list_too_wide_for_a_report(spark, small_dir, monkeypatch):
    monkeypatch.setattr(market, "MOST_COLUMNS", 0)
    with pytest.raises(ValueError, match="WATCHLIST"):
        market.close_matrix(spark, small_dir)


def test_long_watchlists_are_reported_in_blocks(spark, small_dir, monkeypatch):
    for report, matrix in ((market.watchlist_closes, market.close_matrix), (events.watchlist_events, events.event_matrix)):
        wide = matrix(spark, small_dir)
        symbols = wide.columns[1:]
        expected = {(r.session_date, s): r[s] for r in wide.collect() for s in symbols}
        assert report(spark, small_dir).columns == wide.columns
        with monkeypatch.context() as limit:
            limit.setattr(market, "MOST_COLUMNS", 1)
            rows = report(spark, small_dir).collect()
        found = [((r.session_date, s), v) for r in rows for s, v in r["values"].items()]
        assert len(found) == len(expected) and dict(found) == expected


def test_close_matrix_holds_the_panel(spark, small_dir):
    long = {(r.session_date, r.symbol): r.close for r in market.market_panel(spark, small_dir).collect()}
    wide = market.close_matrix(spark, small_dir)
    symbols = [c for c in wide.columns if c != "session_date"]
    rows = wide.collect()
    assert len(rows) == market.trading_sessions(spark, small_dir).count()
    assert all(r[s] == long.get((r.session_date, s)) for r in rows for s in symbols)
