"""Jobs over the raw bar feed: calendar, ingest, panel, feed audits, universes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.benchmark import DEFAULT_BENCHMARK
from marketframe.operators.matrix import symbol_blocks, symbol_matrix
from marketframe.plans.context import Market, panel_inputs, read_panel, store_panel
from marketframe.plans.reference_sql import CALENDAR_CTE, CLEAN_BARS_CTE, with_market
from marketframe.sources.bars import (
    BAR_COLUMNS,
    PRICE_FIELDS,
    closed_dates,
    nan_as_null,
    on_session,
)
from marketframe.publication import new_run, publish
from marketframe.workspace import job_dir, output_dir


def trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session of the covered span, numbered from 0, with its date parts."""
    cal = Market(spark, data_dir).calendar
    d = F.col("session_date")
    return cal.select("session_date", "session", F.year(d).alias("year"),
                      F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


def market_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the filled daily panel from the feed and publish it for all other jobs.

    The table is bucketed by symbol. Jobs over the same data folder read it instead
    of the feed until bars or holidays change. The returned frame reads the
    written table.
    """
    run = new_run(out_dir.rstrip("/") if out_dir else job_dir(spark, "market_panel", data_dir))
    inputs = panel_inputs(spark, data_dir)
    m = Market(spark, data_dir)
    m.stored = None
    buckets = store_panel(m.panel(), m.sessions_row, m.bars.count(), run)
    publish(spark, run, f"{inputs}.{buckets}")
    return read_panel(spark, run, buckets)


def ingest_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the clean bar table and quarantine off-session rows.

    Writes ``clean`` (one row per symbol and session date, latest version,
    NaN as NULL, ``versions`` = raw rows of the key) and ``quarantine`` (raw
    rows dated on a weekend or holiday, as received). Both are overwritten on
    a rerun. Returns the clean table as written.
    """
    m = Market(spark, data_dir)
    base = output_dir(spark, "ingest_bars", data_dir, out_dir)
    closed = closed_dates(m.holidays)
    clean = m.clean().where(on_session(F.col("bar_date"), closed))
    quarantine = m.bars.where(~on_session(F.col("bar_date"), closed))
    clean.sortWithinPartitions("symbol", "bar_date").write.mode("overwrite").parquet(f"{base}/clean")
    quarantine.withColumn("reason", F.lit("off_session")).write.mode("overwrite").parquet(
        f"{base}/quarantine")
    return spark.read.parquet(f"{base}/clean").select(*BAR_COLUMNS, "versions")


def bar_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days the feed restated: first and final close and their change.

    A version is a distinct row (NaN read as NULL); only keys whose versions
    differ in arrival time are reported.
    """
    bars = nan_as_null(Market(spark, data_dir).bars)
    versions = bars.distinct()
    neg_t = F.lit(0) - F.unix_micros("received_at")
    per_key = versions.groupBy("symbol", "bar_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max(F.struct(neg_t.alias("t"), F.col("close").alias("c"))).getField("c").alias("first_close"),
        F.max(F.struct(F.col("received_at").alias("t"), F.col("close").alias("c"))).getField("c")
        .alias("last_close"),
    )
    restated = per_key.where(F.col("first_received") < F.col("last_received"))
    return restated.withColumn(
        "close_change",
        F.when(F.col("first_close") != 0, F.col("last_close") / F.col("first_close") - 1),
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: gaps, repeats, restatements, late and incomplete bars of the raw feed.

    The raw rows are first collapsed to distinct rows with a multiplicity
    (map-side, so repeated rows of a hot key never reach one task), then to
    symbol-days, then to symbols.
    """
    m = Market(spark, data_dir)
    closed = closed_dates(m.holidays)
    sessions = m.sessions_row.scalar()
    late_cut = (F.unix_date("bar_date") + 2).cast("long") * F.lit(86_400_000_000)
    distinct_rows = m.bars.groupBy(*BAR_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
    ).withColumn("late", F.unix_micros("received_at") >= late_cut)
    field_max = [
        F.max(F.struct(F.col("received_at").alias("t"), F.nanvl(F.col(f), F.lit(None).cast("double"))
                       .alias("v"))).getField("v").alias(f)
        for f in PRICE_FIELDS
    ]
    per_key = distinct_rows.groupBy("symbol", "bar_date").agg(
        F.sum("n").alias("raw"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.min("received_at") < F.max("received_at")).alias("restated"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(F.lit(0))).alias("late"),
        *field_max,
    ).withColumn("on", on_session(F.col("bar_date"), closed))
    incomplete = F.greatest(*[F.col(f).isNull() for f in PRICE_FIELDS])
    per_symbol = per_key.groupBy("symbol").agg(
        F.min(F.when(F.col("on"), F.col("bar_date"))).alias("first_date"),
        F.max(F.when(F.col("on"), F.col("bar_date"))).alias("last_date"),
        F.sum("raw").alias("raw_rows"),
        F.count(F.when(F.col("on"), F.lit(1))).alias("sessions_present"),
        (F.sum("raw") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count(F.when(F.col("restated"), F.lit(1))).alias("restated_keys"),
        F.sum(F.when(~F.col("on"), F.col("raw")).otherwise(F.lit(0))).alias("off_session_rows"),
        F.sum("late").alias("late_rows"),
        F.count(F.when(F.col("on") & incomplete, F.lit(1))).alias("incomplete_bars"),
    )
    span = F.array_position(sessions, F.col("last_date")) - F.array_position(sessions, F.col("first_date")) + 1
    missing = F.coalesce(span - F.col("sessions_present"), F.lit(0)).cast("long")
    return per_symbol.select(
        "symbol", "first_date", "last_date", "raw_rows", "sessions_present",
        missing.alias("sessions_missing"), "repeated_rows", "restated_keys",
        "off_session_rows", F.col("late_rows").cast("long").alias("late_rows"), "incomplete_bars",
    )


def universe_members(spark: SparkSession, data_dir: str,
                     benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Members of every named list plus the benchmark, flagged by whether they have bars."""
    m = Market(spark, data_dir)
    mem = m.tables.memberships.select("list_name", "symbol")
    with_bench = mem.unionByName(
        mem.select("list_name").distinct().withColumn("symbol", F.lit(benchmark))
    ).distinct()
    traded = m.bars.select("symbol").distinct().withColumn("has_bars", F.lit(True))
    return with_bench.join(traded, "symbol", "left").select(
        "list_name", "symbol",
        (F.col("symbol") == F.lit(benchmark)).alias("is_benchmark"),
        F.coalesce(F.col("has_bars"), F.lit(False)).alias("has_bars"),
    )


#: Columns that a matrix report may have when its symbols come from a list.
MOST_COLUMNS = 1000


def watchlist_symbols(spark: SparkSession, data_dir: str, list_name: str = "WATCHLIST",
                      benchmark: str = DEFAULT_BENCHMARK) -> list[str]:
    """Members of one named list plus the benchmark, sorted, to be the columns of a matrix report.

    Raises ValueError for a list of more than ``MOST_COLUMNS`` symbols, which
    is too wide for a report.
    """
    mem = Market(spark, data_dir).tables.memberships
    rows = mem.where(F.col("list_name") == list_name).select("symbol").distinct().take(MOST_COLUMNS + 1)
    if len(rows) > MOST_COLUMNS:
        raise ValueError(f"{list_name} has more than {MOST_COLUMNS} symbols; name those to report")
    return sorted({r.symbol for r in rows} | {benchmark})


def close_matrix(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                 column: str = "close") -> DataFrame:
    """Session-by-symbol table of one panel column for a caller-given symbol list
    (default: the WATCHLIST members and the benchmark)."""
    m = Market(spark, data_dir)
    if symbols is None:
        symbols = watchlist_symbols(spark, data_dir)
    panel = m.panel().where(F.col("symbol").isin(symbols))
    return symbol_matrix(panel, m.calendar, column, symbols)


def watchlist_members(spark: SparkSession, data_dir: str, list_name: str = "WATCHLIST",
                      benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Members of one named list plus the benchmark, each once, as a table for lists of any length."""
    mem = Market(spark, data_dir).tables.memberships
    listed = mem.where((F.col("list_name") == list_name) & F.col("symbol").isNotNull()).select("symbol")
    return listed.union(spark.range(1).select(F.lit(benchmark))).distinct()


def watchlist_closes(spark: SparkSession, data_dir: str, column: str = "close") -> DataFrame:
    """One panel column of every WATCHLIST member and the benchmark, by session.

    As ``close_matrix`` up to ``MOST_COLUMNS`` symbols; a longer list gives one
    row per session and block of symbols, with the values in a map.
    """
    members = watchlist_members(spark, data_dir)
    if members.count() <= MOST_COLUMNS:
        return close_matrix(spark, data_dir, column=column)
    m = Market(spark, data_dir)
    return symbol_blocks(m.panel().join(members, "symbol", "left_semi"), m.calendar, column, members, MOST_COLUMNS)


# --- Reference statements (DuckDB) of the jobs above, used by the tests. ---


TRADING_SESSIONS_SQL = "WITH " + CALENDAR_CTE + """
SELECT session_date, session, CAST(year(session_date) AS INTEGER) AS year,
       CAST(month(session_date) AS INTEGER) AS month, CAST(day(session_date) AS INTEGER) AS day
FROM cal"""

MARKET_PANEL_SQL = with_market() + """
SELECT symbol, session_date, session, open, high, low, close, volume, actual_close, observed
FROM panel"""

INGEST_BARS_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT symbol, bar_date, open, high, low, close, volume, actual_close, received_at, versions
FROM clean
WHERE isodow(bar_date) <= 5 AND bar_date NOT IN (SELECT closed_on FROM holidays)"""

BAR_RESTATEMENTS_SQL = "WITH " + CLEAN_BARS_CTE + """,
versions AS (SELECT DISTINCT symbol, bar_date, open, high, low, close, volume, actual_close,
                    received_at FROM raw_bars),
keys AS (
  SELECT symbol, bar_date, count(*) AS versions, min(received_at) AS first_received,
         max(received_at) AS last_received
  FROM versions GROUP BY symbol, bar_date HAVING min(received_at) < max(received_at)),
firsts AS (
  SELECT k.symbol, k.bar_date, max(v.close) AS first_close FROM keys k
  JOIN versions v ON v.symbol = k.symbol AND v.bar_date = k.bar_date AND v.received_at = k.first_received
  GROUP BY k.symbol, k.bar_date),
lasts AS (
  SELECT k.symbol, k.bar_date, max(v.close) AS last_close FROM keys k
  JOIN versions v ON v.symbol = k.symbol AND v.bar_date = k.bar_date AND v.received_at = k.last_received
  GROUP BY k.symbol, k.bar_date)
SELECT k.symbol, k.bar_date, k.versions, k.first_received, k.last_received, f.first_close,
       l.last_close,
       CASE WHEN f.first_close <> 0 THEN l.last_close / f.first_close - 1 END AS close_change
FROM keys k JOIN firsts f USING (symbol, bar_date) JOIN lasts l USING (symbol, bar_date)"""

BAR_QUALITY_REPORT_SQL = "WITH " + CLEAN_BARS_CTE + "," + CALENDAR_CTE + """,
raw_stats AS (
  SELECT symbol, count(*) AS raw_rows,
         count(*) FILTER (WHERE isodow(bar_date) > 5 OR bar_date IN (SELECT closed_on FROM holidays))
           AS off_session_rows,
         count(*) FILTER (WHERE epoch_us(received_at) >=
           (date_diff('day', DATE '1970-01-01', bar_date) + 2) * 86400000000) AS late_rows
  FROM bars GROUP BY symbol),
distinct_rows AS (
  SELECT symbol, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM bars) GROUP BY symbol),
restated AS (
  SELECT symbol, count(*) AS restated_keys FROM (
    SELECT symbol, bar_date FROM bars GROUP BY symbol, bar_date
    HAVING min(received_at) < max(received_at)) GROUP BY symbol),
present AS (
  SELECT c.symbol, min(c.bar_date) AS first_date, max(c.bar_date) AS last_date,
         count(*) AS sessions_present,
         count(*) FILTER (WHERE c.open IS NULL OR c.high IS NULL OR c.low IS NULL OR c.close IS NULL
                          OR c.volume IS NULL OR c.actual_close IS NULL) AS incomplete_bars,
         max(s2.session) - min(s1.session) + 1 AS span_sessions
  FROM clean c JOIN cal s1 ON s1.session_date = c.bar_date
  JOIN cal s2 ON s2.session_date = c.bar_date
  GROUP BY c.symbol)
SELECT r.symbol, p.first_date, p.last_date, r.raw_rows, coalesce(p.sessions_present, 0) AS sessions_present,
       coalesce(p.span_sessions - p.sessions_present, 0) AS sessions_missing,
       r.raw_rows - d.n_distinct AS repeated_rows, coalesce(x.restated_keys, 0) AS restated_keys,
       r.off_session_rows, r.late_rows, coalesce(p.incomplete_bars, 0) AS incomplete_bars
FROM raw_stats r JOIN distinct_rows d USING (symbol)
LEFT JOIN restated x USING (symbol) LEFT JOIN present p USING (symbol)"""

UNIVERSE_MEMBERS_SQL = """
WITH members AS (
  SELECT DISTINCT list_name, symbol FROM memberships
  UNION SELECT DISTINCT list_name, 'IXF' FROM memberships)
SELECT list_name, symbol, symbol = 'IXF' AS is_benchmark,
       symbol IN (SELECT symbol FROM bars) AS has_bars
FROM members"""
