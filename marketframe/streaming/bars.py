"""Streaming ingest of the bar feed: an upserted table of the latest bar per key.

The feed is read as a file stream. Rows dated on a weekend or holiday go to
a quarantine sink. The others feed a stateful streaming aggregate keyed by
(symbol, bar_date) whose state is the latest version seen so far: the
greatest arrival time, for each price field the largest non-null value among
the rows of that time, and the number of raw rows. The aggregate runs in
update mode, so each micro-batch emits only the keys it changed, with their
full current state; ``foreachBatch`` writes those rows into a change log
folder named after the micro-batch. A replayed micro-batch rewrites its own
folder, so a restart neither loses nor double-counts rows, and a row that
arrives after a newer version of its key cannot win, because the state keeps
the greatest arrival time.

The current table is the newest change of every key; the job writes it to
``table`` after each run. The log itself is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null, weekday_session_day
from marketframe.sources.bars import BAR_COLUMNS, PRICE_FIELDS
from marketframe.sources.tables import BARS, read_table
from marketframe.streaming.common import file_stream, read_or_empty, source_path, state_dir

CLEAN_COLUMNS = BAR_COLUMNS + ("versions",)


def session_flagged(stream: DataFrame, holidays: DataFrame) -> DataFrame:
    """Adds ``on_session``: a weekday that is not a holiday (stream-static join,
    the holiday list is small and broadcast)."""
    closed = holidays.select(F.col("closed_on").alias("bar_date")).distinct() \
        .withColumn("__closed", F.lit(True))
    flagged = stream.join(F.broadcast(closed), "bar_date", "left")
    on = weekday_session_day(F.col("bar_date")) & F.col("__closed").isNull()
    return flagged.withColumn("on_session", on).drop("__closed")


def latest_versions(rows: DataFrame) -> DataFrame:
    """Running latest version per (symbol, bar_date), as a streaming aggregate."""
    aggs = [F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("versions")]
    for f in PRICE_FIELDS:
        latest = F.max(F.struct(F.col("received_at").alias("t"), nan_to_null(f).alias("v")))
        aggs.append(latest.getField("v").alias(f))
    return rows.groupBy("symbol", "bar_date").agg(*aggs).select(*CLEAN_COLUMNS)


def current_table(spark: SparkSession, changes_path: str) -> DataFrame:
    """Newest logged change of every key."""
    log = read_or_empty(spark, changes_path, _changes_schema(spark))
    row = F.struct(*[F.col(c) for c in CLEAN_COLUMNS])
    return log.groupBy("symbol", "bar_date").agg(F.max_by(row, "batch_id").alias("r")).select("r.*")


def _changes_schema(spark: SparkSession):
    from pyspark.sql import types as T
    fields = [f for f in BARS.fields] + [T.StructField("versions", T.LongType()),
                                         T.StructField("batch_id", T.LongType())]
    return T.StructType(fields)


def bars_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       source_dir: str | None = None, source_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the bar stream over every file not yet read, then return the current table.

    ``source_dir``/``source_glob`` name the feed files (default: the bar
    table of ``data_dir``); ``data_dir`` supplies the holiday list.
    """
    source = source_path(source_dir or data_dir, source_glob, "bars")
    base = state_dir(spark, "bars_stream_upsert", source, out_dir)
    holidays = read_table(spark, data_dir, "holidays")
    stream = file_stream(spark, BARS, source, max_files_per_trigger)
    flagged = session_flagged(stream, holidays)

    quarantine = (flagged.where(~F.col("on_session")).drop("on_session")
                  .withColumn("reason", F.lit("off_session"))
                  .writeStream.format("parquet")
                  .option("checkpointLocation", f"{base}/_checkpoints/quarantine")
                  .trigger(availableNow=True).start(f"{base}/quarantine"))

    def log_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{base}/changes/batch_id={batch_id}")

    upsert = (latest_versions(flagged.where(F.col("on_session")))
              .writeStream.outputMode("update").foreachBatch(log_changes)
              .option("checkpointLocation", f"{base}/_checkpoints/upsert")
              .trigger(availableNow=True).start())
    quarantine.awaitTermination()
    upsert.awaitTermination()

    current_table(spark, f"{base}/changes").write.mode("overwrite").parquet(f"{base}/table")
    return spark.read.parquet(f"{base}/table").select(*CLEAN_COLUMNS)
