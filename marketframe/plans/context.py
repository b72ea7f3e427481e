"""Shared inputs of the jobs: the tables of one data folder and the frames
every job derives from them (calendar, clean bars, panel)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.benchmark import DEFAULT_BENCHMARK, benchmark_series
from marketframe.operators.calendar import session_array
from marketframe.operators.panel import PANEL_COLUMNS, panel_from_clean
from marketframe.publication import PublishedSet, current_set, inputs_state
from marketframe.sources.bars import clean_bars, closed_dates, on_session
from marketframe.sources.tables import Tables, table_path
from marketframe.workspace import fit_shuffles, job_dir

#: Panel rows of a bucket, about; there are eight buckets at least.
BUCKET_ROWS = 4_000_000


def panel_inputs(spark: SparkSession, data_dir: str) -> str:
    """The state of the files that the panel is made from."""
    return inputs_state(spark, [table_path(data_dir, "bars"), table_path(data_dir, "holidays")])


def store_panel(panel: DataFrame, sessions_row: DataFrame, rows: int, run: str) -> str:
    """Write the panel, bucketed by symbol, and its calendar into the folder ``run``.

    Rows of a symbol lie in one bucket, in order of session, so windows over
    symbols read the table without an exchange. Returns the number of buckets.
    """
    buckets = max(8, rows // BUCKET_ROWS)
    sessions_row.write.parquet(f"{run}/sessions")
    (panel.repartition(buckets, "symbol").write.bucketBy(buckets, "symbol").sortBy("symbol", "session")
     .option("path", f"{run}/panel").saveAsTable(_table_name(run)))
    return str(buckets)


def _table_name(run: str) -> str:
    return "marketframe_panel_" + run.rsplit("-", 1)[1]


def read_panel(spark: SparkSession, run: str, buckets: str) -> DataFrame:
    """The panel in the folder ``run``; a new session is told of its buckets first."""
    name = _table_name(run)
    if not spark.catalog.tableExists(name):
        columns = spark.read.parquet(f"{run}/panel").schema.toDDL()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (symbol) "
                  f"SORTED BY (symbol, session) INTO {buckets} BUCKETS LOCATION '{run}/panel'")
    return spark.table(name).select(*PANEL_COLUMNS)


class Market:
    """Lazily built frames over one data folder.

    If the ``market_panel`` job has published a panel and neither bars nor holidays
    have changed since, calendar and panel are read from there; otherwise they are
    built from the feed. ``symbols`` (with the benchmark), ``start`` and ``end``
    (inclusive) cut the feed before gaps are filled, so prices outside the
    range change nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, benchmark: str = DEFAULT_BENCHMARK,
                 symbols: Sequence[str] | None = None, start: dt.date | None = None,
                 end: dt.date | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.benchmark = benchmark
        self.symbols, self.start, self.end = symbols, start, end
        fit_shuffles(spark, [table_path(data_dir, "bars"), table_path(data_dir, "ledger_orders")])

    @cached_property
    def stored(self) -> PublishedSet | None:
        """The published panel, if it was made from the feed as it is now."""
        if self.symbols is not None or self.start or self.end:
            return None
        found = current_set(self.spark, job_dir(self.spark, "market_panel", self.data_dir))
        same = found and found.inputs.split(".")[0] == panel_inputs(self.spark, self.data_dir)
        return found if same else None

    @cached_property
    def _in_range(self) -> DataFrame:
        bars = self.tables.bars
        if self.start:
            bars = bars.where(F.col("bar_date") >= F.lit(self.start))
        return bars.where(F.col("bar_date") <= F.lit(self.end)) if self.end else bars

    @property
    def bars(self) -> DataFrame:
        if self.symbols is None:
            return self._in_range
        return self._in_range.where(F.col("symbol").isin([*self.symbols, self.benchmark]))

    @property
    def holidays(self) -> DataFrame:
        return self.tables.holidays

    @property
    def sessions_row(self) -> DataFrame:
        if self.stored:
            return self.stored.table(self.spark, "sessions")
        return session_array(self._in_range, self.holidays)

    @property
    def calendar(self) -> DataFrame:
        """(session, session_date) for every session."""
        return self.sessions_row.select(F.posexplode("sessions").alias("session", "session_date"))

    @property
    def last_session(self):
        return F.size(self.sessions_row.scalar()) - 1

    def clean(self) -> DataFrame:
        return clean_bars(self.bars)

    def panel(self) -> DataFrame:
        if self.stored:
            return read_panel(self.spark, self.stored.path, self.stored.inputs.split(".")[1])
        return panel_from_clean(self.clean().drop("versions"), self.sessions_row)

    def traded_symbols(self) -> DataFrame:
        """Symbols with a clean bar on some session."""
        if self.stored:
            return self.panel().where("observed").select("symbol").distinct()
        return self.bars.where(on_session(F.col("bar_date"), closed_dates(self.holidays))).select("symbol").distinct()

    def benchmark_close(self, panel: DataFrame | None = None, out: str = "bench") -> DataFrame:
        """(session, session_date, ``out``): the benchmark's panel close."""
        return benchmark_series(panel if panel is not None else self.panel(), self.calendar,
                                self.benchmark, "close", out)
