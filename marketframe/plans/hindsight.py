"""Jobs about what was known when: signals on the day itself, valuations before restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null
from marketframe.operators.evenings import evening_sessions, known_each_evening
from marketframe.operators.ledger import value_ledgers
from marketframe.operators.panel import panel_from_clean
from marketframe.plans.context import Market
from marketframe.plans.ledgers import Ledgers
from marketframe.workspace import cut_lineage


def same_day_signals(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Price drops that a trader could have seen on the day, beside those in the final panel.

    Late and restated bars add signals afterwards and take others back. One row for
    each symbol and session that is a drop in at least one of the two, with the
    traded close as known that evening (null if nothing was) and as it is now.
    """
    m = Market(spark, data_dir)
    calendar = cut_lineage(m.calendar)
    on_evening = F.broadcast(evening_sessions(m.bars, calendar))
    known = known_each_evening(m.bars, calendar, "actual_close").join(on_evening.select("session", "has_previous"), "session")
    seen = F.col("has_previous") & (F.col("known_before") >= threshold) & (F.col("known") < threshold)
    known = known.select("symbol", "session", "known", seen.alias("on_the_day"))

    before = F.lag("actual_close").over(Window.partitionBy("symbol").orderBy("session"))
    final = m.panel().select("symbol", "session", "session_date", "actual_close",
                             F.coalesce((before >= threshold) & (F.col("actual_close") < threshold), F.lit(False)).alias("in_final"))
    both = final.join(known, ["symbol", "session"], "left").withColumn("on_the_day", F.coalesce("on_the_day", F.lit(False)))
    return both.where("on_the_day or in_final").select(
        "symbol", "session_date", "on_the_day", "in_final", F.col("known").alias("same_day_actual_close"),
        F.col("actual_close").alias("final_actual_close"))


def both_closes(m: Market) -> DataFrame:
    """The panel with two closes: ``close`` from the latest version of each bar, ``reported_close`` from the first.

    One aggregate over the feed finds both versions, and one pass fills both.
    """
    def version(time) -> F.Column:
        return F.max(F.struct(time.alias("t"), nan_to_null("close").alias("v")))["v"]

    received = F.unix_micros("received_at")
    bars = m.bars.groupBy("symbol", "bar_date").agg(
        F.max("received_at").alias("received_at"), version(received).alias("close"), version(-received).alias("reported_close"))
    return panel_from_clean(bars, m.sessions_row, fields=("close", "reported_close"))


def ledger_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far restated prices moved each ledger's valuation from what was first reported.

    Counts the orders whose price was restated and the sessions whose value moved by
    more than half a cent, and gives both final values. Ledgers without opening
    cash have no values.
    """
    m = Market(spark, data_dir)
    book = Ledgers(m)
    panel, orders = cut_lineage(both_closes(m)), cut_lineage(book.orders())
    moved = panel.where(~F.col("close").eqNullSafe(F.col("reported_close"))).select("symbol", "session")
    repriced = orders.join(moved, ["symbol", "session"]).groupBy("portfolio_id").agg(F.count("*").alias("repriced_orders"))
    values = value_ledgers(orders, panel, book.opening_cash(), {"final": "close", "reported": "reported_close"})
    impact = values.groupBy("portfolio_id").agg(
        F.count_if(F.abs(F.col("final") - F.col("reported")) > 0.005).alias("changed_sessions"),
        F.max_by("reported", "session").alias("reported_final_value"), F.max_by("final", "session").alias("final_value"))
    return impact.join(repriced, "portfolio_id", "left").select(
        "portfolio_id", F.coalesce("repriced_orders", F.lit(0)).alias("repriced_orders"), "changed_sessions",
        "reported_final_value", "final_value")
