"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps type inference off the hot path and makes
a drifted file fail loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("actual_close", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

HOLIDAYS = T.StructType(
    [T.StructField("closed_on", T.DateType()), T.StructField("reason", T.StringType())]
)

MEMBERSHIPS = T.StructType(
    [T.StructField("list_name", T.StringType()), T.StructField("symbol", T.StringType())]
)

PORTFOLIOS = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("opening_cash", T.LongType()),
        T.StructField("eval_start", T.DateType()),
        T.StructField("eval_end", T.DateType()),
    ]
)

ALLOCATIONS = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

LEDGER_ORDERS = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("quantity", T.LongType()),
    ]
)

FUND_NAVS = T.StructType(
    [
        T.StructField("fund_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "bars": BARS,
    "holidays": HOLIDAYS,
    "memberships": MEMBERSHIPS,
    "portfolios": PORTFOLIOS,
    "allocations": ALLOCATIONS,
    "ledger_orders": LEDGER_ORDERS,
    "fund_navs": FUND_NAVS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
