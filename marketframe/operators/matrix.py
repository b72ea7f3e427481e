"""Date-by-symbol matrices, the wide layout of charts and spreadsheets.

Only an explicit, caller-given symbol list is pivoted: the column set must be
known when the plan is built, and a pivot over a data-dependent list would
need an extra pass to discover it. A list too long for columns is laid out in
blocks of symbols, with the values in a map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symbol_matrix(df: DataFrame, calendar: DataFrame, column: str, symbols: list[str],
                  date_col: str = "session_date") -> DataFrame:
    """One row per session, one column per symbol holding ``column`` (NULL where absent)."""
    wide = df.groupBy(date_col).pivot("symbol", list(symbols)).agg(F.max(column))
    return calendar.select(date_col).join(wide, date_col, "left")


def symbol_blocks(df: DataFrame, calendar: DataFrame, column: str, symbols: DataFrame, size: int,
                  date_col: str = "session_date") -> DataFrame:
    """One row per session and block of about ``size`` symbols, for lists of any length.

    ``values`` maps every symbol of the block to ``column`` (NULL where absent);
    ``symbols`` holds distinct ones in its column ``symbol``.
    """
    blocks = max(1, -(-symbols.count() // max(1, size)))
    dealt = symbols.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    cells = df.groupBy("symbol", date_col).agg(F.max(column).alias("value"))
    grid = dealt.crossJoin(F.broadcast(calendar.select(date_col))).join(cells, ["symbol", date_col], "left")
    return grid.groupBy(date_col, "block").agg(
        F.map_from_entries(F.collect_list(F.struct("symbol", "value"))).alias("values"))
