"""Buy-and-hold allocations: given weights and a grid search over weights.

An allocation puts ``weight_i`` of the start value into symbol ``i`` once,
on the first session of an evaluation range; its index on session ``t`` is
``sum_i weight_i * close_i(t) / close_i(first)``. Nothing is rebalanced.

For the grid search every candidate is one row. The closes of a portfolio's
symbols are first gathered into a small matrix (one array of normalised
closes per symbol, bounded by the number of sessions in the range and at
most six symbols), and each candidate's index, daily returns and statistics
are computed by NumPy over chunks of candidates. The work therefore grows
with candidates times sessions without ever materialising one row per
candidate and session.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import ANNUALIZATION

#: Fewest and most symbols of a portfolio whose grid is searched.
MIN_ASSETS, MAX_ASSETS = 2, 6


def range_sessions(portfolios: DataFrame, calendar: DataFrame) -> DataFrame:
    """(portfolio_id, session, session_date) for every session in
    [eval_start, eval_end]. The calendar is broadcast (bounded by the span)."""
    cal = F.broadcast(calendar.select("session", "session_date"))
    return portfolios.join(
        cal, (F.col("session_date") >= F.col("eval_start")) & (F.col("session_date") <= F.col("eval_end")),
        "inner").select("portfolio_id", "session", "session_date")


def normalized_closes(holdings: DataFrame, days: DataFrame, panel: DataFrame) -> DataFrame:
    """(portfolio_id, symbol, session, session_date, norm): close over the
    close on the range's first session; 1.0 for a symbol without bars.

    ``holdings`` is (portfolio_id, symbol); ``days`` comes from :func:`range_sessions`.
    """
    close = panel.select("symbol", "session", "close")
    grid = holdings.join(days, "portfolio_id", "inner")
    priced = grid.join(close, ["symbol", "session"], "left").withColumn(
        "close", F.coalesce(F.col("close"), F.lit(1.0)))
    run = Window.partitionBy("portfolio_id", "symbol").orderBy("session").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return priced.withColumn("norm", F.try_divide(F.col("close"), F.first("close").over(run)))


def weighted_index(norm: DataFrame, weights: DataFrame) -> DataFrame:
    """(portfolio_id, session, session_date, index_value) = sum of weight * norm."""
    return norm.join(weights, ["portfolio_id", "symbol"], "inner").groupBy(
        "portfolio_id", "session", "session_date").agg(
        F.sum(F.col("weight") * F.col("norm")).alias("index_value"))


def searchable(holdings: DataFrame) -> DataFrame:
    """The (portfolio_id, symbol) rows of portfolios small enough for the grid search.

    Counted before any price is gathered, so a portfolio of thousands of
    symbols costs no more than its holdings.
    """
    sized = holdings.groupBy("portfolio_id").agg(F.count("*").alias("n")).where(
        F.col("n").between(MIN_ASSETS, MAX_ASSETS))
    return holdings.join(sized, "portfolio_id", "left_semi")


def price_matrix(norm: DataFrame) -> DataFrame:
    """One row per portfolio: ``symbols`` (sorted), ``dates`` and ``prices``
    (one array of normalised closes per symbol, in ``symbols`` order)."""
    per_symbol = norm.groupBy("portfolio_id", "symbol").agg(
        F.sort_array(F.collect_list(F.struct("session", "session_date", "norm"))).alias("series"))
    per_symbol = per_symbol.select(
        "portfolio_id", "symbol",
        F.col("series.session_date").alias("dates"), F.col("series.norm").alias("norms"))
    return per_symbol.groupBy("portfolio_id").agg(
        F.sort_array(F.collect_list(F.struct("symbol", "norms", "dates"))).alias("cols")
    ).select(
        "portfolio_id",
        F.col("cols.symbol").alias("symbols"),
        F.col("cols")[0]["dates"].alias("dates"),
        F.col("cols.norms").alias("prices"),
    )


def unit_grid(portfolios: DataFrame, steps: int = 10) -> DataFrame:
    """Every vector of non-negative integer ``units`` summing to ``steps``,
    one unit per symbol, for each (portfolio_id, n) row: C(steps + n - 1, n - 1)
    candidates (3,003 for six symbols in tenths)."""
    grid = portfolios.select("portfolio_id", "n", F.array().cast("array<int>").alias("units"))
    for _ in range(MAX_ASSETS - 1):
        used = F.aggregate("units", F.lit(0), lambda acc, x: acc + x)
        choices = F.when(F.size("units") < F.col("n") - 1, F.sequence(F.lit(0), F.lit(steps) - used))
        grid = grid.select("portfolio_id", "n", "units",
                           F.explode_outer(choices).alias("__u")).select(
            "portfolio_id", "n",
            F.when(F.col("__u").isNull(), F.col("units"))
            .otherwise(F.concat("units", F.array(F.col("__u").cast("int")))).alias("units"))
    used = F.aggregate("units", F.lit(0), lambda acc, x: acc + x)
    return grid.select("portfolio_id", F.concat("units", F.array((F.lit(steps) - used).cast("int")))
                       .alias("units"))


def index_array(prices: Column, units: Column, steps: int = 10) -> Column:
    """Element-wise ``sum_i units_i / steps * prices_i``."""
    zero = F.transform(prices[0], lambda p: F.lit(0.0))
    pairs = F.arrays_zip(units.alias("u"), prices.alias("p"))
    return F.aggregate(
        pairs, zero,
        lambda acc, up: F.zip_with(acc, up["p"], lambda a, p: a + up["u"] / F.lit(float(steps)) * p))


SCORE_COLUMNS = ("symbols array<string>, units array<int>, mean_return double, volatility double, "
                 "sharpe double, total_return double")
#: Sharpe ratios closer than this to a chunk's best may tie with it.
TIE = 2e-9


def _score_chunks(batches, steps: int, best_only: bool = False):
    """Score candidate chunks with NumPy: one matrix pass per chunk.

    With ``best_only`` a chunk gives its best candidate and those that may tie with it.

    Each input row is one chunk of a portfolio's candidates (``cands``, an
    array of unit vectors) beside that portfolio's normalised closes
    (``prices``, one array per symbol). The index of every candidate is built
    as ``sum_i units_i / steps * prices_i`` symbol by symbol (the same order
    of additions as the definition), then returns and statistics follow as
    whole-array operations.
    """
    import numpy as np
    import pandas as pd

    for pdf in batches:
        for row in pdf.itertuples(index=False):
            prices = np.array([np.asarray(p, dtype=float) for p in row.prices])
            units = np.array([np.asarray(u, dtype=np.int64) for u in row.cands])
            idx = np.zeros((units.shape[0], prices.shape[1]))
            for i in range(prices.shape[0]):
                idx = idx + (units[:, i:i + 1] / float(steps)) * prices[i]
            with np.errstate(divide="ignore", invalid="ignore"):
                prev = idx[:, :-1]
                step = np.where(prev == 0, np.nan, idx[:, 1:] / np.where(prev == 0, 1.0, prev) - 1.0)
            rets = np.concatenate([np.zeros((idx.shape[0], 1)), step], axis=1)
            valid = ~np.isnan(rets)
            n = valid.sum(axis=1)
            mean = np.where(valid, rets, 0.0).sum(axis=1) / n
            dev = np.where(valid, rets - mean[:, None], 0.0)
            vol = np.sqrt((dev * dev).sum(axis=1) / n)
            with np.errstate(divide="ignore", invalid="ignore"):
                sharpe = np.where(vol != 0, ANNUALIZATION * mean / np.where(vol != 0, vol, 1.0), np.nan)
                total = np.where(idx[:, 0] != 0, idx[:, -1] / np.where(idx[:, 0] != 0, idx[:, 0], 1.0),
                                 np.nan)
            table = pd.DataFrame({
                "portfolio_id": [row.portfolio_id] * len(units),
                "symbols": [list(row.symbols)] * len(units),
                "units": [list(map(int, u)) for u in units],
                "mean_return": mean, "volatility": vol,
                "sharpe": pd.Series(sharpe).where(~np.isnan(sharpe), None),
                "total_return": pd.Series(total).where(~np.isnan(total), None),
            })
            yield table[sharpe >= np.nanmax(sharpe, initial=-np.inf) - TIE] if best_only else table


def score_units(work: DataFrame, steps: int = 10, best_only: bool = False) -> DataFrame:
    """Scores of the unit vectors in ``cands`` over ``prices``, for rows (portfolio_id, symbols, prices, cands)."""
    key = work.schema["portfolio_id"].dataType.simpleString()
    work = work.select("portfolio_id", "symbols", "prices", "cands")
    return work.mapInPandas(lambda it: _score_chunks(it, steps, best_only), f"portfolio_id {key}, {SCORE_COLUMNS}")


def score_candidates(matrix: DataFrame, steps: int = 10, chunk: int = 256, best_only: bool = False) -> DataFrame:
    """(portfolio_id, symbols, units, mean_return, volatility, sharpe, total_return)
    for every grid candidate of portfolios with 2 to 6 symbols.

    Candidates are generated in Spark and grouped into chunks of about
    ``chunk`` per portfolio (so a group is bounded by the chunk size, never by
    the grid). Each chunk meets its portfolio's price matrix in a join and is
    scored in an Arrow-batched NumPy pass; the chunks are spread over a fixed
    number of tasks, which adaptive execution does not merge. With ``best_only`` only
    the candidates that may win leave a chunk. ``portfolio_id`` may be of any type.
    """
    spark = matrix.sparkSession
    eligible = matrix.withColumn("n", F.size("symbols")).where(
        F.col("n").between(MIN_ASSETS, MAX_ASSETS))
    cands = unit_grid(eligible.select("portfolio_id", "n"), steps)
    n_chunks = F.array(*[F.lit(math.ceil(math.comb(steps + n - 1, n - 1) / chunk)) for n in range(1, MAX_ASSETS + 1)])
    chunked = cands.withColumn("chunk", F.pmod(F.xxhash64("units"), F.element_at(n_chunks, F.size("units")))).groupBy(
        "portfolio_id", "chunk").agg(F.collect_list("units").alias("cands"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = chunked.join(eligible.select("portfolio_id", "symbols", "prices"), "portfolio_id", "inner") \
        .repartition(tasks, "portfolio_id", "chunk")
    return score_units(work, steps, best_only)


def best_candidate(scored: DataFrame) -> DataFrame:
    """The candidate with the highest Sharpe ratio (rounded to 9 decimals),
    ties to the smallest units, kept only when that Sharpe is positive.

    A grouped ``max`` of a struct ordered by (rounded Sharpe, negated units):
    negating every unit reverses the lexicographic order of equal-length
    arrays, so the maximum picks the smallest units among ties. It runs as a
    partial aggregate, with no sort of the candidates.
    """
    key = F.struct(
        F.round("sharpe", 9).alias("k1"),
        F.transform("units", lambda u: -u).alias("k2"),
        F.col("symbols"), F.col("units"), F.col("sharpe"), F.col("mean_return"),
        F.col("volatility"), F.col("total_return"))
    best = scored.where(F.col("sharpe").isNotNull()).groupBy("portfolio_id").agg(F.max(key).alias("b"))
    return best.select("portfolio_id", "b.symbols", "b.units", "b.sharpe", "b.mean_return",
                       "b.volatility", "b.total_return").where(F.col("sharpe") > 0)


def top_candidates(scored: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1..k per portfolio by rounded Sharpe descending, then units ascending.

    The window holds one portfolio's candidates, at most a few thousand rows.
    """
    w = Window.partitionBy("portfolio_id").orderBy(F.round("sharpe", 9).desc(), F.col("units").asc())
    return (scored.where(F.col("sharpe").isNotNull()).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))
