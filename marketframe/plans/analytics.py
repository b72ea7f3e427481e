"""Per-symbol analytics over the filled panel: returns, performance,
Bollinger indicators, market-neutral returns, list indices and quantiles.

Where a job takes ``scope``, that is any of ``symbols``, ``start`` and ``end``: the
feed is cut to them before gaps are filled (see ``plans.context.Market``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators.benchmark import DEFAULT_BENCHMARK, benchmark_returns
from marketframe.operators.bollinger import band_crossings as crossings
from marketframe.operators.bollinger import bollinger
from marketframe.operators.panel import fill_gaps
from marketframe.operators.returns import cumulative_growth, daily_returns as with_returns
from marketframe.operators.returns import normalize
from marketframe.operators.stats import drawdown_recovery, max_drawdown, series_stats
from marketframe.plans.context import Market
from marketframe.plans.reference_sql import BOLLINGER_CTE, RETURNS_CTE, with_market


def daily_returns(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Daily simple return of every symbol's adjusted close on every session."""
    panel = Market(spark, data_dir, **scope).panel()
    return with_returns(panel).select("symbol", "session_date", "session", "close", "ret")


def normalized_prices(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Close over first close, beside the running product of daily growth
    (the two agree up to rounding)."""
    panel = with_returns(Market(spark, data_dir, **scope).panel())
    return cumulative_growth(normalize(panel)).select(
        "symbol", "session_date", "normalized", "cumulative")


def symbol_performance(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Sharpe ratio, volatility, mean daily return and total return per symbol."""
    panel = Market(spark, data_dir, **scope).panel()
    return series_stats(panel, ["symbol"], "session", {"": "close"}, date_col="session_date")


def bollinger_frame(m: Market, lookback: int = 20, width: float = 1.0, level: float = 1.0) -> DataFrame:
    return crossings(bollinger(m.panel(), lookback, width), level)


def bollinger_report(spark: SparkSession, data_dir: str, lookback: int = 20, width: float = 1.0,
                     level: float = 1.0, **scope) -> DataFrame:
    """Bollinger mean, bands, value and crossing flags per symbol and session."""
    b = bollinger_frame(Market(spark, data_dir, **scope), lookback, width, level)
    return b.select("symbol", "session_date", "close", "mean", "std", "upper", "lower", "z",
                    "upper_cross", "lower_cross")


def crossing_rows(b: DataFrame, extra=()) -> DataFrame:
    """One row per band crossed: (symbol, session_date, band, z, *extra)."""
    bands = F.filter(
        F.array(F.when(F.col("upper_cross"), F.lit("upper")),
                F.when(F.col("lower_cross"), F.lit("lower"))),
        lambda x: x.isNotNull(),
    )
    return (b.where(F.col("upper_cross") | F.col("lower_cross"))
            .select("symbol", "session_date", F.explode(bands).alias("band"), "z", *extra))


def band_crossings(spark: SparkSession, data_dir: str, lookback: int = 20, width: float = 1.0,
                   level: float = 1.0, **scope) -> DataFrame:
    """Only the sessions where a Bollinger value enters or leaves a band."""
    return crossing_rows(bollinger_frame(Market(spark, data_dir, **scope), lookback, width, level))


def neutral_returns(m: Market, panel: DataFrame | None = None) -> DataFrame:
    """Panel with ``ret``, ``benchmark_ret`` and ``neutral = ret - benchmark_ret``.

    The benchmark returns are one row per session and are broadcast.
    """
    panel = panel if panel is not None else m.panel()
    rets = with_returns(panel)
    bench = benchmark_returns(panel, m.calendar, m.benchmark)
    return rets.join(F.broadcast(bench), "session", "inner").withColumn(
        "neutral", F.col("ret") - F.col("benchmark_ret"))


def market_neutral_returns(spark: SparkSession, data_dir: str,
                           benchmark: str = DEFAULT_BENCHMARK, **scope) -> DataFrame:
    """Each symbol's daily return minus the benchmark's on the same session."""
    m = Market(spark, data_dir, benchmark, **scope)
    n = neutral_returns(m).where(F.col("symbol") != F.lit(benchmark))
    return n.select("symbol", "session_date", "ret", "benchmark_ret", "neutral")


def list_index_performance(spark: SparkSession, data_dir: str,
                           benchmark: str = DEFAULT_BENCHMARK, **scope) -> DataFrame:
    """Equal-weight buy-and-hold index of each symbol list beside the benchmark.

    Members are the distinct listed symbols with bars. The index of a session
    is the mean of the members' close over first close, so weights are set
    once and never rebalanced. Per (list, session) the index is a partial
    aggregate; the benchmark close joins by session (broadcast, one row per
    session).
    """
    m = Market(spark, data_dir, benchmark, **scope)
    panel = normalize(m.panel()).select("symbol", "session", "session_date", "normalized")
    members = m.tables.memberships.select("list_name", "symbol").distinct()
    joined = panel.join(members, "symbol", "inner")
    index = joined.groupBy("list_name", "session", "session_date").agg(
        F.avg("normalized").alias("index_value"))
    counts = members.join(m.bars.select("symbol").distinct(), "symbol", "inner") \
        .groupBy("list_name").agg(F.count(F.lit(1)).alias("members"))
    bench = m.benchmark_close(out="bench").select("session", "bench")
    both = index.join(F.broadcast(bench), "session", "inner")
    stats = series_stats(both, ["list_name"], "session",
                         {"": "index_value", "benchmark_": "bench"})
    return stats.join(counts, "list_name", "inner").select(
        "list_name", "members", "mean_return", "volatility", "sharpe", "total_return",
        "benchmark_sharpe", "benchmark_total_return")


def daily_return_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000, **scope) -> DataFrame:
    """Approximate 1st, 5th, 50th and 95th percentiles of each symbol's daily returns.

    Only returns between two observed sessions count. ``percentile_approx``
    keeps a bounded sketch per symbol and merges partial sketches across
    tasks; ``accuracy`` 10,000 bounds the rank error by 0.01% of n.
    """
    panel = Market(spark, data_dir, **scope).panel()
    w = Window.partitionBy("symbol").orderBy("session")
    rets = with_returns(panel).withColumn("prev_observed", F.lag("observed").over(w))
    valid = rets.where(F.col("observed") & F.col("prev_observed") & F.col("ret").isNotNull())
    q = F.percentile_approx("ret", [0.01, 0.05, 0.5, 0.95], accuracy)
    out = valid.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("symbol", "n", *[F.col("q")[i].alias(n) for i, n in
                                       enumerate(["p01", "p05", "p50", "p95"])])


def symbol_drawdowns(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Deepest peak-to-trough fall of every symbol's adjusted close, with its
    peak and trough sessions (see :func:`marketframe.operators.stats.max_drawdown`).
    The panel is already partitioned by symbol, so the running window needs
    no further exchange."""
    panel = Market(spark, data_dir, **scope).panel()
    dd = max_drawdown(panel, ["symbol"], "session", "close", "session_date")
    return dd.select("symbol", "max_drawdown", "peak_date", F.col("peak_value").alias("peak_close"),
                     "trough_date", F.col("trough_value").alias("trough_close"))


def drawdown_recoveries(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """When each symbol's close first regained the peak before its deepest fall, or that it never did."""
    found = drawdown_recovery(Market(spark, data_dir, **scope).panel(), ["symbol"], "session", "close", "session_date")
    return found.select("symbol", "max_drawdown", F.col("peak_value").alias("peak_close"), "trough_date",
                        "recovery_date", F.col("rows_to_recover").cast("int").alias("sessions_to_recover"))


def portfolio_bollinger_report(spark: SparkSession, data_dir: str, lookback: int = 20, width: float = 1.0,
                               level: float = 1.0) -> DataFrame:
    """Bollinger report of each model portfolio's symbols over its own evaluation range.

    Prices are cut to the range before gaps are filled, so those outside it change
    nothing. Portfolios with the same range share the work on a common symbol.
    """
    m = Market(spark, data_dir)
    models = m.tables.portfolios.where(F.col("kind") == "model").select("portfolio_id", "eval_start", "eval_end")
    wanted = m.tables.allocations.select("portfolio_id", "symbol").distinct().join(models.distinct(), "portfolio_id")
    series = ["symbol", "eval_start", "eval_end"]
    days = F.posexplode(m.sessions_row.scalar()).alias("session", "session_date")
    aligned = wanted.select(series).distinct().select(*series, days)
    aligned = aligned.where(F.col("session_date").between(F.col("eval_start"), F.col("eval_end")))
    closes = m.clean().select("symbol", F.col("bar_date").alias("session_date"), "close")
    filled = fill_gaps(aligned.join(closes, ["symbol", "session_date"], "left"), ["close"], series)
    report = crossings(bollinger(filled, lookback, width, series), level, series)
    return wanted.join(report, series).select(
        "portfolio_id", "symbol", "session_date", "close", "mean", "std", "upper", "lower", "z", "upper_cross", "lower_cross")


# --- Reference statements (DuckDB) of the jobs above, used by the tests. ---


# Statistics of a series table ``s(k, t, x)``: returns, mean, population deviation,
# Sharpe, growth factor. ``{src}`` is a CTE name, ``{k}`` the key and ``{x}`` the value.
SERIES_STATS_SQL = """
SELECT {k}, avg(r) AS mean_return, stddev_pop(r) AS volatility,
       CASE WHEN stddev_pop(r) <> 0 THEN sqrt(252) * avg(r) / stddev_pop(r) END AS sharpe,
       arg_max({x}, t) / arg_min({x}, t) AS total_return,
       min(d) AS first_date, max(d) AS last_date, count(*) AS sessions
FROM (SELECT {k}, t, d, {x},
             CASE WHEN row_number() OVER w = 1 THEN 0.0
                  WHEN lag({x}) OVER w = 0 THEN NULL
                  ELSE {x} / lag({x}) OVER w - 1 END AS r
      FROM {src} WINDOW w AS (PARTITION BY {k} ORDER BY t))
GROUP BY {k}"""

DAILY_RETURNS_SQL = with_market(RETURNS_CTE) + """
SELECT symbol, session_date, session, close, ret FROM rets"""

NORMALIZED_PRICES_SQL = with_market(RETURNS_CTE) + """
SELECT symbol, session_date,
       close / nullif(first_value(close) OVER w, 0) AS normalized,
       product(1 + ret) OVER w AS cumulative
FROM rets
WINDOW w AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SYMBOL_PERFORMANCE_SQL = with_market(
    "s AS (SELECT symbol, session AS t, session_date AS d, close FROM panel)") + """
SELECT symbol, first_date, last_date, sessions, mean_return, volatility, sharpe, total_return
FROM (""" + SERIES_STATS_SQL.format(k="symbol", x="close", src="s") + ")"

BOLLINGER_REPORT_SQL = with_market(BOLLINGER_CTE) + """,
flags AS (
  SELECT *, z >= 1.0 AS up, z <= -1.0 AS down FROM boll)
SELECT symbol, session_date, close, mean, std, mean + std AS upper, mean - std AS lower, z,
       coalesce(up <> lag(up) OVER w, false) AS upper_cross,
       coalesce(down <> lag(down) OVER w, false) AS lower_cross
FROM flags WINDOW w AS (PARTITION BY symbol ORDER BY session)"""

PORTFOLIO_BOLLINGER_REPORT_SQL = with_market() + """,
wanted AS (
  SELECT DISTINCT a.portfolio_id, a.symbol, p.eval_start, p.eval_end
  FROM allocations a JOIN portfolios p USING (portfolio_id) WHERE p.kind = 'model' AND a.symbol IS NOT NULL),
ranged AS (
  SELECT w.portfolio_id, w.symbol, c.session, c.session_date, b.close AS raw
  FROM wanted w JOIN cal c ON c.session_date BETWEEN w.eval_start AND w.eval_end
  LEFT JOIN clean b ON b.symbol = w.symbol AND b.bar_date = c.session_date),
filled AS (
  SELECT *, coalesce(last_value(raw IGNORE NULLS) OVER (PARTITION BY portfolio_id, symbol ORDER BY session ROWS UNBOUNDED PRECEDING),
                     first_value(raw IGNORE NULLS) OVER (PARTITION BY portfolio_id, symbol ORDER BY session
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
                     1.0) AS close
  FROM ranged),
rolled AS (
  SELECT *, count(*) OVER w = 20 AS complete, avg(close) OVER w AS m, stddev_samp(close) OVER w AS sd,
         max(close) OVER w > min(close) OVER w AS varies
  FROM filled WINDOW w AS (PARTITION BY portfolio_id, symbol ORDER BY session ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
valued AS (
  SELECT *, CASE WHEN complete THEN m END AS mean, CASE WHEN complete THEN sd END AS std,
         CASE WHEN complete AND varies THEN (close - m) / sd ELSE 0.0 END AS z
  FROM rolled)
SELECT portfolio_id, symbol, session_date, close, mean, std, mean + std AS upper, mean - std AS lower, z,
       coalesce((z >= 1) <> (lag(z) OVER w >= 1), false) AS upper_cross,
       coalesce((z <= -1) <> (lag(z) OVER w <= -1), false) AS lower_cross
FROM valued WINDOW w AS (PARTITION BY portfolio_id, symbol ORDER BY session)"""

BAND_CROSSINGS_SQL = """
WITH report AS (""" + BOLLINGER_REPORT_SQL + """)
SELECT symbol, session_date, 'upper' AS band, z FROM report WHERE upper_cross
UNION ALL
SELECT symbol, session_date, 'lower' AS band, z FROM report WHERE lower_cross"""

MARKET_NEUTRAL_RETURNS_SQL = with_market(RETURNS_CTE) + """,
bench AS (
  SELECT c.session, CASE WHEN c.session = 0 THEN 0.0
                         ELSE coalesce(r.ret, 0.0) END AS benchmark_ret
  FROM cal c LEFT JOIN rets r ON r.session = c.session AND r.symbol = 'IXF')
SELECT r.symbol, r.session_date, r.ret, b.benchmark_ret, r.ret - b.benchmark_ret AS neutral
FROM rets r JOIN bench b USING (session) WHERE r.symbol <> 'IXF'"""

LIST_INDEX_PERFORMANCE_SQL = with_market() + """,
members AS (SELECT DISTINCT list_name, symbol FROM memberships
            WHERE symbol IN (SELECT symbol FROM bars)),
norm AS (SELECT symbol, session, session_date,
                close / first_value(close) OVER (PARTITION BY symbol ORDER BY session) AS nv
         FROM panel),
idx AS (SELECT m.list_name AS k, n.session AS t, n.session_date AS d, avg(n.nv) AS x
        FROM members m JOIN norm n USING (symbol) GROUP BY ALL),
bench AS (SELECT c.session, coalesce(p.close, 1.0) AS close FROM cal c
          LEFT JOIN panel p ON p.session = c.session AND p.symbol = 'IXF'),
bidx AS (SELECT i.k, i.t, i.d, b.close AS x FROM idx i JOIN bench b ON b.session = i.t),
s1 AS (""" + SERIES_STATS_SQL.format(k="k", x="x", src="idx") + """),
s2 AS (""" + SERIES_STATS_SQL.format(k="k", x="x", src="bidx") + """),
cnt AS (SELECT list_name AS k, count(*) AS members FROM members GROUP BY list_name)
SELECT s1.k AS list_name, cnt.members, s1.mean_return, s1.volatility, s1.sharpe, s1.total_return,
       s2.sharpe AS benchmark_sharpe, s2.total_return AS benchmark_total_return
FROM s1 JOIN s2 USING (k) JOIN cnt USING (k)"""

DRAWDOWN_RECOVERIES_SQL = with_market() + """,
peaks AS (
  SELECT symbol, session, session_date, close, max(close) OVER (PARTITION BY symbol ORDER BY session) AS peak
  FROM panel),
falls AS (SELECT *, CASE WHEN peak > 0 THEN close / peak - 1 ELSE 0.0 END AS fall FROM peaks),
worst AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY round(fall, 9), session) AS rn FROM falls)
SELECT w.symbol, min(w.fall) AS max_drawdown, min(CASE WHEN w.fall < 0 THEN w.peak END) AS peak_close,
       min(CASE WHEN w.fall < 0 THEN w.session_date END) AS trough_date, min(p.session_date) AS recovery_date,
       CAST(min(p.session) - min(w.session) AS INTEGER) AS sessions_to_recover
FROM worst w LEFT JOIN panel p ON w.fall < 0 AND p.symbol = w.symbol AND p.session > w.session AND p.close >= w.peak
WHERE rn = 1 GROUP BY w.symbol"""

SYMBOL_DRAWDOWNS_SQL = with_market() + """,
dd AS (
  SELECT symbol, session, session_date, close,
         max(close) OVER w AS peak,
         close / nullif(max(close) OVER w, 0) - 1 AS drawdown
  FROM panel WINDOW w AS (PARTITION BY symbol ORDER BY session
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
worst AS (
  SELECT symbol, session, session_date AS trough_date, close AS trough_close, peak AS peak_close,
         drawdown AS max_drawdown,
         row_number() OVER (PARTITION BY symbol ORDER BY drawdown, session) AS rn
  FROM dd WHERE drawdown IS NOT NULL)
SELECT w.symbol, w.max_drawdown,
       (SELECT max(p.session_date) FROM panel p
        WHERE p.symbol = w.symbol AND p.session <= w.session AND p.close = w.peak_close) AS peak_date,
       w.peak_close, w.trough_date, w.trough_close
FROM worst w WHERE rn = 1"""
