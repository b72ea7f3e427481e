"""Streaming and incremental jobs: final tables equal the batch jobs over the
same rows, across stops, restarts and files arriving out of order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketframe.plans import analytics, market
from marketframe.streaming.alerts import bollinger_alerts_stream
from marketframe.streaming.bars import bars_stream_upsert
from marketframe.streaming.panel import PanelStore, incremental_panel_update
from tests.support import assert_same, duck, sql_frame


def split_table(data_dir: str, name: str, parts: int, order: str | None = None) -> list:
    """The table cut into ``parts`` row ranges (by ``order`` when given)."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    if order:
        table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def drop_files(pieces, folder: str, prefix: str, which) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in which:
        pq.write_table(pieces[i], f"{folder}/{prefix}-{i:03d}.parquet")


@pytest.mark.parametrize("reverse", [False, True])
def test_bar_upsert_survives_restart(spark, odd_dir, scratch, reverse):
    pieces = split_table(odd_dir, "bars", 4, order="received_at")
    if reverse:
        pieces = pieces[::-1]
    src, out = f"{scratch}/src", f"{scratch}/state"
    drop_files(pieces, src, "bars", [0, 1])
    bars_stream_upsert(spark, odd_dir, out_dir=out, source_dir=src, source_glob="bars-*.parquet",
                       max_files_per_trigger=1)
    drop_files(pieces, src, "bars", [2, 3])
    got = bars_stream_upsert(spark, odd_dir, out_dir=out, source_dir=src,
                             source_glob="bars-*.parquet", max_files_per_trigger=1)
    expected = sql_frame(odd_dir, market.INGEST_BARS_SQL)
    assert_same(got, expected, ["symbol", "bar_date"])
    again = bars_stream_upsert(spark, odd_dir, out_dir=out, source_dir=src,
                               source_glob="bars-*.parquet")
    assert_same(again, expected, ["symbol", "bar_date"])


def panel_received_through(data_dir: str, day: dt.date):
    """Reference panel over the rows received up to ``day`` (UTC)."""
    con = duck(data_dir)
    cut = day + dt.timedelta(days=1)
    con.execute(f"CREATE OR REPLACE VIEW bars AS SELECT * FROM read_parquet('{data_dir}/bars.parquet') "
                f"WHERE received_at < TIMESTAMP '{cut.isoformat()} 00:00:00'")
    return con.execute(market.MARKET_PANEL_SQL).df()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_incremental_panel_matches_rebuild(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    days = sorted({ts.date() for ts in pq.read_table(f"{data_dir}/bars.parquet")
                   .column("received_at").to_pylist()})
    stop = days[len(days) // 2]
    out = f"{scratch}/state"
    mid = incremental_panel_update(spark, data_dir, out_dir=out, through=stop)
    assert_same(mid, panel_received_through(data_dir, stop), ["symbol", "session_date"])
    final = incremental_panel_update(spark, data_dir, out_dir=out)
    assert_same(final, sql_frame(data_dir, market.MARKET_PANEL_SQL), ["symbol", "session_date"])


def test_alert_stream_matches_batch_crossings(spark, odd_dir, scratch):
    pieces = split_table(odd_dir, "bars", 3, order="received_at")
    src, out = f"{scratch}/src", f"{scratch}/state"
    drop_files(pieces, src, "bars", [0, 1])
    bollinger_alerts_stream(spark, odd_dir, out_dir=out, source_dir=src, source_glob="bars-*.parquet",
                            max_files_per_trigger=1)
    drop_files(pieces, src, "bars", [2])
    got = bollinger_alerts_stream(spark, odd_dir, out_dir=out, source_dir=src,
                                  source_glob="bars-*.parquet")
    assert_same(got.drop("as_of"), sql_frame(odd_dir, analytics.BAND_CROSSINGS_SQL),
                ["symbol", "session_date", "band"])
    as_of = sql_frame(odd_dir, "WITH " + market.CLEAN_BARS_CTE + "," + market.CALENDAR_CTE + """
        SELECT c.symbol, cal.session AS s, c.received_at FROM clean c JOIN cal ON cal.session_date = c.bar_date""")
    latest = {}
    for r in as_of.itertuples():
        latest.setdefault(r.symbol, {})[r.s] = r.received_at
    sessions = sql_frame(odd_dir, "WITH " + market.CALENDAR_CTE + " SELECT session_date, session FROM cal")
    number = {d.date() if hasattr(d, "date") else d: s for d, s in
              zip(sessions.session_date, sessions.session)}
    for r in got.collect():
        s = number[r.session_date]
        window = [latest.get(r.symbol, {}).get(k) for k in range(s - 19, s + 1)]
        window = [w for w in window if w is not None]
        assert r.as_of.replace(tzinfo=None) == max(window).to_pydatetime().replace(tzinfo=None)


def test_stopped_batch_is_applied_in_full(spark, odd_dir, scratch, monkeypatch):
    """A stop between the writes of a batch hides the batch; the next run applies it whole."""
    out = f"{scratch}/state"
    half = dt.date(2011, 6, 30)
    incremental_panel_update(spark, odd_dir, out_dir=out, through=half)
    write = PanelStore._write

    def stop(self, df, name, batch_key):
        if name == "carry":
            raise KeyboardInterrupt
        write(self, df, name, batch_key)

    monkeypatch.setattr(PanelStore, "_write", stop)
    with pytest.raises(KeyboardInterrupt):
        incremental_panel_update(spark, odd_dir, out_dir=out)
    monkeypatch.undo()
    store = PanelStore(spark, f"{out}/state=0", None)
    assert_same(store.panel(), panel_received_through(odd_dir, half), ["symbol", "session_date"])
    final = incremental_panel_update(spark, odd_dir, out_dir=out)
    assert_same(final, sql_frame(odd_dir, market.MARKET_PANEL_SQL), ["symbol", "session_date"])


BAR = "symbol string, bar_date date, open double, high double, low double, close double, volume double, actual_close double, received_at timestamp"


def test_days_hold_late_rows_gaps_and_first_values(spark, scratch):
    """Day by day: a field first reported late, a symbol delivered later on an applied day, and a long closure."""
    def bar(symbol, day, close, volume, received):
        return (symbol, day, close, close, close, close, volume, close, received)

    first, later = dt.date(2012, 1, 24), dt.date(2012, 2, 14)

    def at(day, hour):
        return dt.datetime(day.year, day.month, day.day, hour)

    parts = [
        [bar("A", first, 1.0, None, at(first, 18)), bar("B", first, 5.0, 7.0, at(first, 18))],
        [bar("C", first, 9.0, 1.0, at(first, 20))],
        [bar("A", later, 2.0, 30.0, at(later, 18))],
    ]
    closed = [(first + dt.timedelta(days=i), "made up") for i in range(1, 21)]
    spark.createDataFrame(closed, "closed_on date, reason string").write.parquet(f"{scratch}/holidays.parquet")
    for rows in parts:
        spark.createDataFrame(rows, BAR).write.mode("append").parquet(f"{scratch}/bars.parquet")
        panel = incremental_panel_update(spark, scratch, out_dir=f"{scratch}/state", period="day")
    got = {(r.symbol, r.session): (r.close, r.volume, r.observed) for r in panel.collect()}
    assert got == {
        ("A", 0): (1.0, 30.0, True), ("A", 1): (2.0, 30.0, True), ("B", 0): (5.0, 7.0, True),
        ("B", 1): (5.0, 7.0, False), ("C", 0): (9.0, 1.0, True), ("C", 1): (9.0, 1.0, False),
    }
