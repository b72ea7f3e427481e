"""Signal jobs against their reference statements, on the small and the dirty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketframe.plans import events
from tests.support import assert_same, sql_frame

CASES = [
    (events.event_study_by_year, events.EVENT_STUDY_BY_YEAR_SQL, ["event_year", "offset"]),
    (events.price_drop_events, events.PRICE_DROP_EVENTS_SQL, ["symbol", "session_date"]),
    (events.bollinger_events, events.BOLLINGER_EVENTS_SQL, ["symbol", "session_date"]),
    (events.threshold_sweep, events.THRESHOLD_SWEEP_SQL, ["threshold"]),
    (events.event_windows, events.EVENT_WINDOWS_SQL, ["symbol", "event_date", "offset"]),
    (events.price_drop_event_study, events.PRICE_DROP_EVENT_STUDY_SQL, ["offset"]),
    (events.bollinger_event_study, events.BOLLINGER_EVENT_STUDY_SQL, ["offset"]),
    (events.list_event_study, events.LIST_EVENT_STUDY_SQL, ["list_name", "offset"]),
    (events.price_drop_orders, events.PRICE_DROP_ORDERS_SQL, ["seq"]),
    (events.bollinger_orders, events.BOLLINGER_ORDERS_SQL, ["seq"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql_frame(data_dir, sql), keys, rel=1e-6, abs_=1e-6)


def test_event_paths_are_one_on_the_event_day(spark, small_dir):
    paths = events.event_windows(spark, small_dir)
    assert paths.where((F.col("offset") == 0) & (F.abs(F.col("path") - 1) > 1e-12)).count() == 0


def test_generated_orders_net_to_zero(spark, small_dir):
    orders = events.price_drop_orders(spark, small_dir)
    signed = F.when(F.col("side") == "Buy", F.col("quantity")).otherwise(-F.col("quantity"))
    assert orders.groupBy("symbol").agg(F.sum(signed).alias("net")).where("net != 0").count() == 0


def test_stricter_variant_is_a_subset(spark, small_dir):
    ev = events.bollinger_events(spark, small_dir)
    assert ev.where(F.col("in_c") & ~F.col("in_b")).count() == 0
    assert ev.where(F.col("in_b") & ~F.col("in_a")).count() == 0


def test_event_matrix_holds_only_events(spark, small_dir):
    drops = events.price_drop_events(spark, small_dir)
    symbols = sorted({r.symbol for r in drops.select("symbol").distinct().collect()})[:3] or ["IXF"]
    matrix = events.event_matrix(spark, small_dir, symbols)
    assert matrix.columns == ["session_date", *symbols]
    ones = sum(matrix.where(F.col(f"`{s}`") == 1).count() for s in symbols)
    assert ones == drops.where(F.col("symbol").isin(symbols)).count()
