"""Streaming Bollinger alerts: band crossings kept current as bars arrive.

Each micro-batch of the bar stream is applied to a maintained panel
(:class:`marketframe.streaming.panel.PanelStore`), which reports, per symbol,
the first session whose filled values changed. Alerts can change from that
session onward only, so the batch recomputes Bollinger values from
``lookback`` sessions before it (enough for a full window and the previous
value the crossing test compares with) and emits the crossings at or after
it. Each alert carries ``as_of``, the latest arrival time among the clean
bars of its window.

The alert table is an upserted log: every micro-batch writes the symbols and
start sessions it recomputed (``regions``) and the alerts it found
(``log``), both in folders named after the micro-batch. An alert is current
unless a later micro-batch recomputed its symbol from a session at or before
it, so a late or restated bar retracts the alerts it invalidates. The
current table is compacted into ``alerts`` after each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.bollinger import band_crossings, bollinger
from marketframe.sources.tables import BARS, read_table
from marketframe.streaming.common import file_stream, read_or_empty, source_path, state_dir
from marketframe.streaming.panel import PanelStore
from marketframe.workspace import cut_lineage

ALERT_COLUMNS = ("symbol", "session_date", "band", "z", "as_of")

LOG_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("session_date", T.DateType()),
    T.StructField("session", T.IntegerType()), T.StructField("band", T.StringType()),
    T.StructField("z", T.DoubleType()), T.StructField("as_of", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
REGION_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])


def region_alerts(store: PanelStore, region: DataFrame, lookback: int = 20, width: float = 1.0,
                  level: float = 1.0) -> DataFrame:
    """Crossings at sessions >= start for each (symbol, start) of ``region``."""
    panel = store.panel().select("symbol", "session_date", "session", "close")
    frame = panel.join(region, "symbol", "inner").where(F.col("session") >= F.col("start") - lookback)
    received = store.clean().select("symbol", F.col("bar_date").alias("session_date"), "received_at")
    frame = frame.join(received, ["symbol", "session_date"], "left")
    roll = Window.partitionBy("symbol").orderBy("session").rowsBetween(-(lookback - 1), Window.currentRow)
    b = band_crossings(bollinger(frame, lookback, width), level).withColumn(
        "as_of", F.max("received_at").over(roll))
    bands = F.filter(F.array(F.when(F.col("upper_cross"), F.lit("upper")),
                             F.when(F.col("lower_cross"), F.lit("lower"))), lambda x: x.isNotNull())
    hits = b.where((F.col("session") >= F.col("start")) & (F.col("upper_cross") | F.col("lower_cross")))
    return hits.select("symbol", "session_date", "session", F.explode(bands).alias("band"), "z", "as_of")


def current_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Logged alerts not superseded by a later recomputation of their symbol."""
    log = read_or_empty(spark, f"{base}/log", LOG_SCHEMA)
    regions = read_or_empty(spark, f"{base}/regions", REGION_SCHEMA)
    later = (log["symbol"] == regions["symbol"]) & (regions["start"] <= log["session"]) & (
        regions["batch_id"] > log["batch_id"])
    return log.join(regions, later, "left_anti").select(*ALERT_COLUMNS)


def bollinger_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source_dir: str | None = None, source_glob: str | None = None,
                            max_files_per_trigger: int | None = None, lookback: int = 20,
                            width: float = 1.0, level: float = 1.0) -> DataFrame:
    """Run the bar stream over every file not yet read, then return the current alerts."""
    source = source_path(source_dir or data_dir, source_glob, "bars")
    base = state_dir(spark, "bollinger_alerts_stream", source, out_dir)
    store = PanelStore(spark, f"{base}/store", read_table(spark, data_dir, "holidays"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(batch)
        region = store.apply(rows, batch_id)
        if region is None:
            return
        region = cut_lineage(region)
        region.withColumn("start", F.col("start").cast("int")).write.mode("overwrite").parquet(
            f"{base}/regions/batch_id={batch_id}")
        region_alerts(store, region, lookback, width, level).write.mode("overwrite").parquet(
            f"{base}/log/batch_id={batch_id}")

    stream = file_stream(spark, BARS, source, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{base}/_checkpoints/bars")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current_alerts(spark, base).write.mode("overwrite").parquet(f"{base}/alerts")
    return spark.read.parquet(f"{base}/alerts").select(*ALERT_COLUMNS)
