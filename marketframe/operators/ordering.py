"""Consecutive sequence numbers in a global sort order, computed in parallel.

``row_number()`` over a window without partitions, or partitioned by a ledger
whose size is skewed, funnels all (or a third of all) rows through one task.
Instead the rows are range partitioned on the full sort key, so a large ledger
is split over many tasks, and sorted within each partition. Each row's index
inside its partition comes from ``monotonically_increasing_id`` (partition id
in the upper bits, position in the lower 33). A tiny table of per-partition
segment sizes gives every segment its offset, and the numbers follow as
``offset + index``. The ranged data is checkpointed once into the shared
folder, because range bounds come from sampling and must not change between
the two passes that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.workspace import cut_lineage, shuffle_partitions


def number_rows(df: DataFrame, order_cols, partition_cols=(), out: str = "seq",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order_cols`` order within each ``partition_cols`` group.

    Rows equal on every sort column get consecutive numbers in arbitrary order.
    """
    part = list(partition_cols)
    keys = part + list(order_cols)
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    tagged = ranged.withColumns({
        "__pid": pid,
        "__idx": F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33),
    })
    tagged = cut_lineage(tagged)
    segments = tagged.groupBy("__pid", *part).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__idx").alias("__first"))
    before = Window.partitionBy(*part).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    numbered = tagged.join(segments, ["__pid", *part], "inner").withColumn(
        out, F.col("__offset") + F.col("__idx") - F.col("__first") + 1)
    return numbered.drop("__pid", "__idx", "__first", "__offset")
