"""Shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.tables import stored

#: Rows that are numbered by one task at a time, on average.
ROWS_PER_BLOCK = 50_000


def shard_of(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard that a record's key belongs to, from 0.

    Each shard draws a number in (0, 1) from the key and its own index and
    scores ``-weight / ln(draw)``; the highest score wins. A shard's share of
    the keys follows its weight, and a shard added at the end takes records
    only into itself. A null key is a key like any other.
    """
    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.lit(float(weight)) / F.ln(draw)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def assign_shards(rows: DataFrame, keys: Sequence[str], weights: Sequence[float]) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard.

    Slots of a shard run from 0 without gaps. Rows are numbered within blocks
    of a shard and then moved up by the rows of the blocks before, so no task
    holds a whole shard. Repeated rows each get a slot of their own; an empty
    table gives an empty result. Columns named ``shard`` or ``slot`` are
    replaced; others may have any name and type.
    """
    rows = rows.drop("shard", "slot")
    hashable = [F.col(f"`{f.name}`") for f in rows.schema if "map<" not in f.dataType.simpleString()]
    packed = stored(rows.select(F.struct("*").alias("row"), shard_of(keys, weights).alias("shard"), F.xxhash64(*hashable).alias("order")))
    blocks = max(1, packed.count() // (ROWS_PER_BLOCK * len(weights)))
    packed = packed.withColumn("block", F.pmod("order", F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = packed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order")) - 1
    placed = packed.withColumn("place", place).join(starts, ["shard", "block"])
    return placed.select("row.*", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))


def shard_index(documents: DataFrame, shards: int) -> DataFrame:
    """Where every document is stored, without its text.

    Gives doc_id, size (bytes of the text as UTF-8 plus 8; a null text has
    none), text_crc32, law, shard, slot and grown_shard, the shard it would
    have with one shard more.
    """
    weights = [1.0] * shards
    index = documents.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(["doc_id"], [*weights, 1.0]).alias("grown_shard"),
    )
    return assign_shards(index, ["doc_id"], weights).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
