"""Incremental maintenance of the filled panel as bars arrive.

A batch holds rows received since the last one. What it changes is added to
three logs in the job's folder, each batch in folders of its own:

* ``clean``: the batch's latest version of every (symbol, bar_date) in it. The
  current version of a bar is the latest over all batches, by the same rule.
* ``panel``: the panel rows that the batch adds or changes. The current row of
  a (symbol, session) is the one of the newest batch.
* ``carry``: each symbol's last known value of every field, all symbols anew.

New sessions of a symbol are filled from its carry row alone. Only symbols with
a bar on or before the last known session, with the first value ever of a
field, or without a carry row are computed again, each from all its bars. If
the calendar grows at its start, session numbers shift and all symbols are.

A progress record is written last. Readers only see batches up to the newest
record, and a batch that was stopped halfway is written again in full, so a
stop at any point loses nothing and counts nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import nan_to_null, weekday_session_day
from marketframe.operators.panel import PANEL_COLUMNS, panel_from_clean
from marketframe.sources.bars import BAR_COLUMNS, PRICE_FIELDS
from marketframe.sources.tables import BARS, read_table, table_path
from marketframe.streaming.common import state_dir
from marketframe.workspace import cut_lineage, exists

DAY_MICROS = 86_400_000_000
EPOCH = dt.date(1970, 1, 1)


def received_day(col: str = "received_at"):
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(DAY_MICROS)).cast("int"))


def day_start(day: dt.date) -> F.Column:
    """Midnight UTC of ``day`` as a timestamp literal (constant folded, so a
    comparison with ``received_at`` reaches the Parquet scan as a filter)."""
    return F.timestamp_micros(F.lit((day - EPOCH).days * DAY_MICROS))


def batch_versions(rows: DataFrame, versions: F.Column) -> DataFrame:
    """Latest version per key (same rule as the clean feed), with the number of raw rows."""
    aggs = [F.max("received_at").alias("received_at"), versions.alias("versions")]
    for f in PRICE_FIELDS:
        latest = F.max(F.struct(F.col("received_at").alias("t"), nan_to_null(f).alias("v")))
        aggs.append(latest.getField("v").alias(f))
    return rows.groupBy("symbol", "bar_date").agg(*aggs)


def sessions_between(spark: SparkSession, lo: dt.date, hi: dt.date, holidays: DataFrame) -> DataFrame:
    """One row with ``sessions``: weekdays in [lo, hi] that are not holidays."""
    closed = holidays.select(F.collect_set("closed_on")).scalar()
    weekdays = F.filter(F.sequence(F.lit(lo), F.lit(hi)), weekday_session_day)
    return spark.range(1).select(F.sort_array(F.array_except(weekdays, closed)).alias("sessions"))


LOGGED_BARS = T.StructType([*BARS.fields, T.StructField("versions", T.LongType())])
CARRY = T.StructType([T.StructField("symbol", T.StringType()), *[T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS]])
PANEL = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("session_date", T.DateType()),
    T.StructField("session", T.IntegerType()), *[T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS],
    T.StructField("observed", T.BooleanType()),
])
PROGRESS = T.StructType([
    T.StructField("batch_key", T.LongType()), T.StructField("lo", T.DateType()),
    T.StructField("hi", T.DateType()), T.StructField("received_at", T.TimestampType()),
])


class PanelStore:
    """The logs of one job folder."""

    def __init__(self, spark: SparkSession, base: str, holidays: DataFrame):
        self.spark = spark
        self.base = base
        self.holidays = holidays

    def _log(self, name: str, schema: T.StructType, through: int) -> DataFrame:
        """All batches of a log up to ``through``, with their ``batch``."""
        path = f"{self.base}/{name}"
        if not exists(path, self.spark):
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        return self.spark.read.schema(full).parquet(path).where(F.col("batch") <= through)

    def _write(self, df: DataFrame, name: str, batch_key: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.base}/{name}/batch={batch_key}")

    def last_progress(self, before: int | None = None):
        """Record of the last completed batch (with a key below ``before`` if given), or None."""
        last = (1 << 62) if before is None else before - 1
        return self._log("progress", PROGRESS, last).orderBy(F.desc("batch_key")).first()

    def _through(self) -> int:
        done = self.last_progress()
        return done.batch_key if done else -1

    def clean(self, through: int | None = None) -> DataFrame:
        """Latest version of every bar received so far."""
        log = self._log("clean", LOGGED_BARS, self._through() if through is None else through)
        return batch_versions(log, F.sum("versions")).select(*BAR_COLUMNS, "versions")

    def panel(self) -> DataFrame:
        """The filled panel after the last completed batch."""
        log = self._log("panel", PANEL, self._through())
        row = F.max_by(F.struct(*PANEL_COLUMNS), "batch").alias("r")
        return log.groupBy("symbol", "session").agg(row).select("r.*")

    def apply(self, rows: DataFrame, batch_key: int) -> DataFrame | None:
        """Apply one batch of raw rows; ``batch_key`` grows with every batch.

        Returns (symbol, start): for each symbol whose panel rows changed, the
        first session written (None when nothing changed)."""
        self._write(batch_versions(rows, F.count(F.lit(1))), "clean", batch_key)
        batch = self._log("clean", LOGGED_BARS, batch_key).where(F.col("batch") == batch_key)
        span = batch.agg(F.min("bar_date").alias("lo"), F.max("bar_date").alias("hi"),
                         F.max("received_at").alias("received_at")).first()
        if span.lo is None:
            return None
        prev = self.last_progress(before=batch_key)
        lo = min(span.lo, prev.lo) if prev else span.lo
        hi = max(span.hi, prev.hi) if prev else span.hi
        sessions_row = cut_lineage(sessions_between(self.spark, lo, hi, self.holidays))
        clean = self.clean(batch_key)
        if prev is None or lo < prev.lo:
            again, old_hi = clean.select("symbol").distinct(), lo - dt.timedelta(days=1)
            carry = self.spark.createDataFrame([], CARRY)
        else:
            carry = self._log("carry", CARRY, prev.batch_key).where(F.col("batch") == prev.batch_key).drop("batch")
            again, old_hi = self._to_recompute(batch, carry, prev.hi), prev.hi
        again = cut_lineage(again)

        whole = clean.join(again, "symbol", "left_semi")
        recomputed = panel_from_clean(whole.select(*BAR_COLUMNS), sessions_row)
        steady = carry.join(again, "symbol", "left_anti")
        extended = self._extend(steady, batch, sessions_row, old_hi)
        self._write(recomputed.select(*PANEL_COLUMNS).unionByName(extended.select(*PANEL_COLUMNS)), "panel", batch_key)
        self._write(self._last_values(whole, sessions_row).unionByName(
            self._carried(steady, batch, sessions_row)), "carry", batch_key)
        record = self.spark.createDataFrame([(batch_key, lo, hi, span.received_at)], PROGRESS)
        self._write(record, "progress", batch_key)
        written = self._log("panel", PANEL, batch_key).where(F.col("batch") == batch_key)
        return written.groupBy("symbol").agg(F.min("session").alias("start"))

    @staticmethod
    def _to_recompute(batch: DataFrame, carry: DataFrame, old_hi: dt.date) -> DataFrame:
        """Symbols whose earlier panel rows the batch can change, and new ones."""
        seen = batch.groupBy("symbol").agg(
            F.min("bar_date").alias("first"), *[F.count(f).alias(f"n_{f}") for f in PRICE_FIELDS])
        joined = seen.join(carry.withColumn("known", F.lit(True)), "symbol", "left")
        change = F.col("known").isNull() | (F.col("first") <= F.lit(old_hi))
        for f in PRICE_FIELDS:
            change = change | (F.col(f).isNull() & (F.col(f"n_{f}") > 0))
        return joined.where(change).select("symbol")

    @staticmethod
    def _last_values(clean: DataFrame, sessions_row: DataFrame) -> DataFrame:
        """Carry rows from bars: every field's last non-null value on a session."""
        days = sessions_row.select(F.explode("sessions").alias("bar_date")).withColumn("on", F.lit(True))
        on = clean.join(F.broadcast(days), "bar_date", "left")
        last = [F.max_by(f, F.when(F.col("on") & F.col(f).isNotNull(), F.col("bar_date"))).alias(f) for f in PRICE_FIELDS]
        return on.groupBy("symbol").agg(*last)

    def _carried(self, carry: DataFrame, batch: DataFrame, sessions_row: DataFrame) -> DataFrame:
        """Carry rows moved on by a batch that only holds later bars."""
        new = self._last_values(batch, sessions_row)
        new = new.select("symbol", *[F.col(f).alias(f"n_{f}") for f in PRICE_FIELDS])
        return carry.join(new, "symbol", "left").select(
            "symbol", *[F.coalesce(f"n_{f}", f).alias(f) for f in PRICE_FIELDS])

    @staticmethod
    def _extend(carry: DataFrame, batch: DataFrame, sessions_row: DataFrame, old_hi: dt.date) -> DataFrame:
        """Rows of the sessions after ``old_hi``, filled forward from the carry rows."""
        calendar = sessions_row.select(F.posexplode("sessions").alias("session", "session_date"))
        fresh = F.broadcast(calendar.where(F.col("session_date") > F.lit(old_hi)))
        values = batch.join(fresh, F.col("bar_date") == F.col("session_date")).select(
            "symbol", "session", *PRICE_FIELDS, F.lit(True).alias("observed"))
        known = carry.select("symbol", *[F.col(f).alias(f"c_{f}") for f in PRICE_FIELDS])
        spread = known.withColumn("one", F.lit(1)).join(fresh.withColumn("one", F.lit(1)), "one")
        rows = spread.join(values, ["symbol", "session"], "left")
        run = Window.partitionBy("symbol").orderBy("session").rowsBetween(Window.unboundedPreceding, 0)
        return rows.select(
            "symbol", "session_date", "session", F.coalesce("observed", F.lit(False)).alias("observed"),
            *[F.coalesce(F.last(f, ignorenulls=True).over(run), f"c_{f}", F.lit(1.0)).alias(f) for f in PRICE_FIELDS])


def incremental_panel_update(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             period: str = "year", through: dt.date | None = None) -> DataFrame:
    """Bring the stored panel up to date with the bar table, and return it.

    A run applies all rows received after the last one it has applied, oldest
    first, in a batch for each calendar ``period`` of their arrival ("day",
    "month", "quarter", "year"). A job that runs daily so applies a day at a
    time; rows received later on a day already applied come with the next run.
    ``through`` stops after that received day.
    """
    bars = read_table(spark, data_dir, "bars")
    base = state_dir(spark, "incremental_panel_update", table_path(data_dir, "bars"), out_dir)
    store = PanelStore(spark, base, read_table(spark, data_dir, "holidays"))
    prev = store.last_progress()
    if prev:
        bars = bars.where(F.col("received_at") > F.lit(prev.received_at))
    if through is not None:
        bars = bars.where(F.col("received_at") < day_start(through + dt.timedelta(days=1)))
    day = received_day()
    # One row for each period of the covered span, however many bars it has.
    starts = bars.groupBy(F.trunc(day, period).alias("p") if period != "day" else day.alias("p")).agg(
        F.max("received_at").alias("last")).orderBy("p").collect()
    key, after = prev.batch_key if prev else -1, None
    for start in starts:
        rows = bars.where(F.col("received_at") <= F.lit(start["last"]))
        if after is not None:
            rows = rows.where(F.col("received_at") > F.lit(after))
        key, after = key + 1, start["last"]
        store.apply(rows, key)
    return store.panel()
