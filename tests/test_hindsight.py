"""What was known when: against panels built anew for each evening, and valuations of first versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketframe.plans import hindsight, ledgers
from marketframe.sources.tables import BARS, HOLIDAYS
from tests.support import assert_same, duck

UTC = dt.timezone.utc


def made_up_feed(seed: int) -> list[tuple]:
    """Bars of four symbols around a price of 5: late, restated, repeated, missing, without price and off session."""
    rng, rows = random.Random(seed), []
    for symbol, listed in (("AAA", 0), ("BBB", 0), ("CCC", 12), ("IXF", 0)):
        for i in range(listed, 50):
            day = dt.date(2011, 3, 1) + dt.timedelta(days=i)
            if rng.random() < (0.1 if day.weekday() < 5 else 0.9):
                continue
            for _ in range(rng.choice((1, 1, 1, 2, 3))):
                price = rng.choice((None, float("nan"), *[4 + 2 * rng.random() for _ in range(12)]))
                late = rng.choice((0, 0, 0, 1, 2, 9))
                received = dt.datetime(day.year, day.month, day.day, rng.choice((0, 22)), tzinfo=UTC) + dt.timedelta(days=late)
                rows += [(symbol, day, 1.0, 1.0, 1.0, 1.0, 1.0, price, received)] * rng.choice((1, 1, 2))
    return rows


def panel(rows: list[tuple], closed: set[dt.date]) -> dict[str, dict[dt.date, float]]:
    """The filled traded closes that these rows give, by symbol and session."""
    days = [r[1] for r in rows]
    span = [min(days) + dt.timedelta(days=i) for i in range((max(days) - min(days)).days + 1)] if rows else []
    sessions = [d for d in span if d.weekday() < 5 and d not in closed]
    out = {}
    for symbol in {r[0] for r in rows}:
        latest = {}
        for _, day, *_, price, received in [r for r in rows if r[0] == symbol]:
            known = None if price is None or price != price else price
            time, values = latest.get(day, (received, []))
            latest[day] = (received, [known]) if received > time else (time, values + [known] * (received == time))
        clean = {d: max((v for v in latest[d][1] if v is not None), default=None) for d in sessions if d in latest}
        held = [d for d in sessions if clean.get(d) is not None]
        out[symbol] = {}
        for d in sessions:
            near = [h for h in held if h <= d][-1:] or held[:1]
            out[symbol][d] = clean[near[0]] if near else 1.0
    return out


@pytest.mark.parametrize("seed", range(3))
def test_same_day_signals_equal_a_panel_for_each_evening(spark, scratch, seed):
    rows, closed = made_up_feed(seed), {dt.date(2011, 3, 17)}
    spark.createDataFrame(rows, BARS).write.parquet(f"{scratch}/bars.parquet")
    spark.createDataFrame([(d, "made up") for d in closed], HOLIDAYS).write.parquet(f"{scratch}/holidays.parquet")

    def drops(prices: dict[dt.date, float], day: dt.date) -> bool:
        before = [d for d in prices if d < day]
        return day in prices and bool(before) and prices[before[-1]] >= 5 > prices[day]

    final, expected = panel(rows, closed), set()
    for symbol, prices in final.items():
        for day in prices:
            evening = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(days=1)
            seen = panel([r for r in rows if r[-1] < evening], closed).get(symbol, {})
            flags = drops(seen, day), drops(prices, day)
            if any(flags):
                expected.add((symbol, day, *flags, seen.get(day), prices[day]))
    found = [tuple(r) for r in hindsight.same_day_signals(spark, scratch).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_restatement_impact_equals_two_valuations(spark, request, which):
    data_dir = request.getfixturevalue(which)
    frames = []
    for version in ("count(*) OVER () > 0", "received_at = min(received_at) OVER (PARTITION BY symbol, bar_date)"):
        con = duck(data_dir)
        con.execute(f"CREATE OR REPLACE VIEW bars AS SELECT * FROM read_parquet('{data_dir}/bars.parquet') QUALIFY {version}")
        frames.append((con.execute(ledgers.VALUE_LEDGER_SQL).df(), con.execute(ledgers.PRICED_ORDERS_SQL).df()))
    con = duck(data_dir)
    for name, frame in zip(("final", "final_orders", "reported", "reported_orders"), [f for pair in frames for f in pair], strict=True):
        con.register(name, frame)
    expected = con.execute("""
        SELECT f.portfolio_id, coalesce(any_value(o.n), 0) AS repriced_orders,
               count(*) FILTER (WHERE abs(f.value - r.value) > 0.005) AS changed_sessions,
               arg_max(r.value, session_date) AS reported_final_value, arg_max(f.value, session_date) AS final_value
        FROM final f JOIN reported r USING (portfolio_id, session_date)
        LEFT JOIN (SELECT a.portfolio_id, sum(a.n) AS n
                   FROM (SELECT portfolio_id, order_date, symbol, any_value(price) AS price, count(*) AS n FROM final_orders GROUP BY ALL) a
                   JOIN (SELECT portfolio_id, order_date, symbol, any_value(price) AS price FROM reported_orders GROUP BY ALL) b
                   USING (portfolio_id, order_date, symbol)
                   WHERE a.price <> b.price GROUP BY a.portfolio_id) o USING (portfolio_id)
        GROUP BY f.portfolio_id""").df()
    assert_same(hindsight.ledger_restatement_impact(spark, data_dir), expected, ["portfolio_id"], rel=1e-6, abs_=1e-5)
