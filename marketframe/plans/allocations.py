"""Model-portfolio jobs: daily index of given weights, their statistics, and
the grid search for the allocation in tenths with the best Sharpe ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import plain_decimal_text
from marketframe.operators.allocation import (
    best_candidate,
    index_array,
    normalized_closes,
    price_matrix,
    range_sessions,
    score_candidates,
    score_units,
    searchable,
    top_candidates,
    weighted_index,
)
from marketframe.operators.benchmark import DEFAULT_BENCHMARK
from marketframe.operators.stats import series_stats
from marketframe.plans.context import Market
from marketframe.plans.reference_sql import with_market
from marketframe.workspace import cut_lineage


class Models:
    """Model portfolios of one data folder, their weights and price matrices."""

    def __init__(self, market: Market):
        self.m = market
        self.tables = market.tables

    def portfolios(self) -> DataFrame:
        p = self.tables.portfolios
        return p.where((F.col("kind") == "model") & F.col("eval_start").isNotNull()
                       & F.col("eval_end").isNotNull()).select("portfolio_id", "eval_start", "eval_end")

    def weights(self) -> DataFrame:
        """(portfolio_id, symbol, weight): distinct non-null rows, summed per symbol."""
        rows = self.tables.allocations.where(F.col("weight").isNotNull()).distinct()
        ids = self.portfolios().select("portfolio_id")
        return rows.join(ids, "portfolio_id", "left_semi").groupBy("portfolio_id", "symbol").agg(
            F.sum("weight").alias("weight"))

    def days(self) -> DataFrame:
        return range_sessions(self.portfolios(), self.m.calendar)

    def norm(self) -> DataFrame:
        return normalized_closes(self.weights().select("portfolio_id", "symbol"), self.days(), self.m.panel())

    def matrix(self, panel: DataFrame) -> DataFrame:
        """Prices of the portfolios that the grid search takes, one row each."""
        holdings = searchable(self.weights().select("portfolio_id", "symbol"))
        return price_matrix(normalized_closes(holdings, self.days(), panel))

    def index(self) -> DataFrame:
        return weighted_index(self.norm(), self.weights())

    def scored(self, steps: int = 10) -> DataFrame:
        return score_candidates(self.matrix(self.m.panel()), steps)


def portfolio_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily buy-and-hold index of every model portfolio over its evaluation range."""
    idx = Models(Market(spark, data_dir)).index()
    return idx.select("portfolio_id", "session_date", "index_value")


def _weight_text(w):
    """The weight as Spark prints a double, but never in exponent form."""
    return F.when((w != 0) & (F.abs(w) < 1e-3), plain_decimal_text(w, 17)).otherwise(w.cast("string"))


def evaluate_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each model portfolio's given weights, with a readable label."""
    models = Models(Market(spark, data_dir))
    weights = models.weights()
    labels = weights.groupBy("portfolio_id").agg(
        F.sum("weight").alias("weight_sum"),
        F.sort_array(F.collect_list(F.struct("symbol", "weight"))).alias("__w"),
    ).select(
        "portfolio_id", "weight_sum",
        F.array_join(F.transform("__w", lambda x: F.concat(x["symbol"], F.lit(":"),
                                                           _weight_text(x["weight"]))), ",")
        .alias("label"),
    )
    stats = series_stats(models.index(), ["portfolio_id"], "session", {"": "index_value"},
                         date_col="session_date")
    return labels.join(stats, "portfolio_id", "inner").select(
        "portfolio_id", "label", "weight_sum", "sessions", "mean_return", "volatility", "sharpe",
        "total_return")


def optimize_allocation(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Per model portfolio, the allocation in ``1/steps`` units of its symbols
    with the highest positive Sharpe ratio over its evaluation range."""
    best = best_candidate(Models(Market(spark, data_dir)).scored(steps))
    return best.select("portfolio_id", "symbols", "units", "sharpe", "mean_return", "volatility",
                       "total_return")


def allocation_top_k(spark: SparkSession, data_dir: str, k: int = 10, steps: int = 10) -> DataFrame:
    """The ``k`` best grid allocations per model portfolio (negative Sharpe kept)."""
    top = top_candidates(Models(Market(spark, data_dir)).scored(steps), k)
    return top.select("portfolio_id", F.col("rank").cast("int").alias("rank"), "units", "sharpe",
                      "total_return")


def walk_forward_allocations(spark: SparkSession, data_dir: str, steps: int = 10,
                             benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Whether the best allocation of one calendar year still pays in the next.

    For each model portfolio and year the grid is searched over that year alone; the
    winner is bought afresh on the next year's first session and held to its last.
    Years without a positive winner, or without sessions in the next year, give no
    row.

    Portfolio and year together are the key of the search. Each chunk of candidates
    gives only those that may win, so the scores of the whole grid never leave
    the tasks.
    """
    m = Market(spark, data_dir, benchmark)
    models, panel = Models(m), m.panel()
    year = F.year("session_date").alias("year")
    bench = m.benchmark_close(panel, "bench").groupBy(year).agg(
        F.min("session_date").alias("eval_start"), F.max("session_date").alias("eval_end"),
        F.try_divide(F.max_by("bench", "session"), F.min_by("bench", "session")).alias("benchmark_total_return"))
    years = F.broadcast(cut_lineage(bench))
    key = F.struct("portfolio_id", "year").alias("portfolio_id")
    ranges = models.portfolios().select("portfolio_id").join(years).select(key, "eval_start", "eval_end")
    held = searchable(models.weights().select("portfolio_id", "symbol")).join(years).select(key, "symbol")
    matrix = cut_lineage(price_matrix(normalized_closes(held, range_sessions(ranges, m.calendar), panel)))

    best = best_candidate(score_candidates(matrix, steps, best_only=True))
    following = F.struct(F.col("portfolio_id.portfolio_id"), (F.col("portfolio_id.year") + 1).alias("year"))
    winners = best.select(following.alias("portfolio_id"), F.array("units").alias("cands"), F.col("sharpe").alias("fit_sharpe"))
    winners = cut_lineage(winners)
    later = score_units(winners.join(matrix, "portfolio_id"), steps)
    parts = F.zip_with("symbols", "units", lambda s, u: F.format_string("%s:%.1f", s, u / F.lit(float(steps))))
    return later.join(winners.select("portfolio_id", "fit_sharpe"), "portfolio_id").withColumn("year", F.col("portfolio_id.year")).join(
        years, "year").select(
        F.col("portfolio_id.portfolio_id"), (F.col("year") - 1).alias("fit_year"),
        F.concat(F.lit("portfolio ("), F.array_join(parts, ","), F.lit(")")).alias("label"), "fit_sharpe",
        F.col("sharpe").alias("next_sharpe"), F.col("total_return").alias("next_total_return"), "benchmark_total_return")


def optimized_vs_benchmark(spark: SparkSession, data_dir: str, steps: int = 10,
                           benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Daily index of each optimized allocation beside the benchmark, both 1 on the first session."""
    m = Market(spark, data_dir, benchmark)
    models = Models(m)
    panel = m.panel()
    matrix = models.matrix(panel)
    best = best_candidate(score_candidates(matrix, steps)).select("portfolio_id", "units")
    path = best.join(matrix, "portfolio_id", "inner").select(
        "portfolio_id", F.arrays_zip(F.col("dates").alias("session_date"),
                                     index_array(F.col("prices"), F.col("units"), steps)
                                     .alias("index_value")).alias("z"))
    daily = path.select("portfolio_id", F.inline("z"))
    bench_rows = models.portfolios().select("portfolio_id", F.lit(benchmark).alias("symbol"))
    bench = normalized_closes(bench_rows, models.days(), panel).select(
        "portfolio_id", "session_date", F.col("norm").alias("benchmark_value"))
    return daily.join(bench, ["portfolio_id", "session_date"], "inner").select(
        "portfolio_id", "session_date", "index_value", "benchmark_value")


# --- Reference statements (DuckDB) of the jobs above, used by the tests. ---

MODELS_CTE = """
models AS (SELECT portfolio_id, eval_start, eval_end FROM portfolios
           WHERE kind = 'model' AND eval_start IS NOT NULL AND eval_end IS NOT NULL),
weights AS (
  SELECT portfolio_id, symbol, sum(weight) AS weight
  FROM (SELECT DISTINCT * FROM allocations WHERE weight IS NOT NULL)
  WHERE portfolio_id IN (SELECT portfolio_id FROM models) GROUP BY portfolio_id, symbol),
days AS (SELECT m.portfolio_id, c.session, c.session_date FROM models m
         JOIN cal c ON c.session_date BETWEEN m.eval_start AND m.eval_end),
norm AS (
  SELECT w.portfolio_id, w.symbol, d.session, d.session_date,
         coalesce(p.close, 1.0) / first_value(coalesce(p.close, 1.0)) OVER (
           PARTITION BY w.portfolio_id, w.symbol ORDER BY d.session) AS norm
  FROM weights w JOIN days d USING (portfolio_id)
  LEFT JOIN panel p ON p.symbol = w.symbol AND p.session = d.session),
idx AS (
  SELECT n.portfolio_id, n.session, n.session_date, sum(w.weight * n.norm) AS index_value
  FROM norm n JOIN weights w USING (portfolio_id, symbol) GROUP BY ALL)
"""

PORTFOLIO_INDEX_DAILY_SQL = with_market(MODELS_CTE) + """
SELECT portfolio_id, session_date, index_value FROM idx"""

EVALUATE_ALLOCATIONS_SQL = with_market(MODELS_CTE) + """,
r AS (SELECT portfolio_id, session, index_value,
             CASE WHEN row_number() OVER w = 1 THEN 0.0
                  WHEN lag(index_value) OVER w = 0 THEN NULL
                  ELSE index_value / lag(index_value) OVER w - 1 END AS r
      FROM idx WINDOW w AS (PARTITION BY portfolio_id ORDER BY session)),
st AS (SELECT portfolio_id, count(*) AS sessions, avg(r) AS mean_return, stddev_pop(r) AS volatility,
              CASE WHEN stddev_pop(r) <> 0 THEN sqrt(252) * avg(r) / stddev_pop(r) END AS sharpe,
              arg_max(index_value, session) / arg_min(index_value, session) AS total_return
       FROM r GROUP BY portfolio_id),
lab AS (SELECT portfolio_id, sum(weight) AS weight_sum,
               string_agg(symbol || ':' || CAST(weight AS VARCHAR), ',' ORDER BY symbol) AS label
        FROM weights GROUP BY portfolio_id)
SELECT l.portfolio_id, l.label, l.weight_sum, s.sessions, s.mean_return, s.volatility, s.sharpe,
       s.total_return
FROM lab l JOIN st s USING (portfolio_id)"""
