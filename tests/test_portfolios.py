"""Model-portfolio and outside-fund jobs against reference statements, and the
grid search against a brute-force search in pandas."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.operators.allocation import searchable
from marketframe.plans import allocations, market
from tests.support import sql_frame


def _stats(index: np.ndarray):
    prev = index[:-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.concatenate([[0.0], np.where(prev == 0, np.nan, index[1:] / prev - 1)])
    r = r[~np.isnan(r)]
    mean = r.mean()
    vol = r.std()
    sharpe = math.sqrt(252) * mean / vol if vol != 0 else None
    return sharpe, mean, vol, index[-1] / index[0]


def brute_force_grid(data_dir: str, steps: int = 10, span=None):
    """Every candidate of every eligible model portfolio, scored in pandas, over its own range or over ``span``."""
    panel = sql_frame(data_dir, market.MARKET_PANEL_SQL)
    ports = sql_frame(data_dir, """
        SELECT portfolio_id, eval_start, eval_end FROM portfolios
        WHERE kind = 'model' AND eval_start IS NOT NULL AND eval_end IS NOT NULL""")
    weights = sql_frame(data_dir, "SELECT DISTINCT * FROM allocations WHERE weight IS NOT NULL")
    out = {}
    for p in ports.itertuples():
        syms = sorted(set(weights.loc[weights.portfolio_id == p.portfolio_id, "symbol"]))
        if not 2 <= len(syms) <= 6:
            continue
        first, last = span or (p.eval_start, p.eval_end)
        days = panel[(panel.session_date >= first) & (panel.session_date <= last)]
        dates = sorted(days.session_date.unique())
        if not dates:
            continue
        cols = []
        for s in syms:
            series = days[days.symbol == s].set_index("session_date")["close"].reindex(dates)
            series = series.fillna(1.0) if series.isna().all() else series
            cols.append(series.to_numpy() / series.iloc[0])
        scored = []
        for units in itertools.product(range(steps + 1), repeat=len(syms)):
            if sum(units) != steps:
                continue
            idx = sum(u / steps * c for u, c in zip(units, cols))
            sharpe, mean, vol, total = _stats(idx)
            if sharpe is not None:
                scored.append((round(sharpe, 9), units, sharpe, total))
        scored.sort(key=lambda x: (-x[0], x[1]))
        out[p.portfolio_id] = scored
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_grid_search_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = brute_force_grid(data_dir)
    best = {r.portfolio_id: r for r in allocations.optimize_allocation(spark, data_dir).collect()}
    for pid, scored in expected.items():
        winner = scored[0] if scored and scored[0][2] > 0 else None
        if winner is None:
            assert pid not in best
        else:
            assert tuple(best[pid].units) == winner[1]
            assert math.isclose(best[pid].sharpe, winner[2], rel_tol=1e-6)
    assert set(best) <= set(expected)
    top = allocations.allocation_top_k(spark, data_dir).collect()
    for r in top:
        want = expected[r.portfolio_id][r.rank - 1]
        assert tuple(r.units) == want[1]
        assert math.isclose(r.sharpe, want[2], rel_tol=1e-6, abs_tol=1e-9)
    assert len(top) == sum(min(10, len(v)) for v in expected.values())


def test_search_gathers_prices_of_small_portfolios_only(spark):
    sizes = {1: 1, 2: 2, 3: 6, 4: 7, 5: 3000}
    rows = [(p, f"S{i}") for p, n in sizes.items() for i in range(n)]
    kept = searchable(spark.createDataFrame(rows, "portfolio_id long, symbol string"))
    assert {r.portfolio_id: r["count"] for r in kept.groupBy("portfolio_id").count().collect()} == {2: 2, 3: 6}


def test_optimized_index_starts_at_one(spark, small_dir):
    vs = allocations.optimized_vs_benchmark(spark, small_dir)
    first = vs.groupBy("portfolio_id").agg(F.min_by(F.struct("index_value", "benchmark_value"),
                                                    "session_date").alias("f"))
    for r in first.collect():
        assert math.isclose(r.f.index_value, 1.0, rel_tol=1e-9)
        assert math.isclose(r.f.benchmark_value, 1.0, rel_tol=1e-9)
    assert vs.select("portfolio_id").distinct().count() == \
        allocations.optimize_allocation(spark, small_dir).count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_walk_forward_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = {(r.portfolio_id, r.fit_year): r for r in allocations.walk_forward_allocations(spark, data_dir).collect()}
    bench = sql_frame(data_dir, market.MARKET_PANEL_SQL).query("symbol == 'IXF'").sort_values("session")
    grids = {y: brute_force_grid(data_dir, span=(pd.Timestamp(y, 1, 1), pd.Timestamp(y, 12, 31))) for y in (2010, 2011, 2012)}
    expected = 0
    for year in (2010, 2011):
        close = bench[bench.session_date.dt.year == year + 1]["close"]
        for pid, scored in grids[year].items():
            if not scored or scored[0][2] <= 0:
                assert (pid, year) not in found
                continue
            expected += 1
            row, (_, units, sharpe, _) = found[pid, year], scored[0]
            later = {u: (s, total) for _, u, s, total in grids[year + 1][pid]}
            assert row.label.startswith("portfolio (") and row.label.count(":") == len(units)
            assert [float(x.split(":")[1]) for x in row.label[11:-1].split(",")] == [u / 10 for u in units]
            assert math.isclose(row.fit_sharpe, sharpe, rel_tol=1e-6)
            assert math.isclose(row.benchmark_total_return, close.iloc[-1] / close.iloc[0], rel_tol=1e-9)
            assert (row.next_sharpe is None) == (units not in later)
            if units in later:
                assert math.isclose(row.next_sharpe, later[units][0], rel_tol=1e-6, abs_tol=1e-9)
                assert math.isclose(row.next_total_return, later[units][1], rel_tol=1e-9)
    assert len(found) == expected > 0
