"""Benchmark passages in training documents, found by spaced seeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.shingles import word_hashes
from marketframe.llm.tables import id_set, stored

#: Word offsets that each seed reads; the offsets left out may hold any word.
MASKS = ((0, 1, 2, 4, 6, 7, 9), (0, 2, 3, 5, 8, 9))
#: A shorter one for items below ``OVERLAP`` words; it finds 93 % or more at the allowed number of changes.
SHORT_MASKS = ((0, 1, 3, 5),)
#: Items below ``SPAN`` words are looked up by all their words, those below ``LEAST`` not at all.
SPAN, LEAST = 10, 5
#: Words of a benchmark text that must line up with the document, or all of a shorter one.
OVERLAP = 20
#: Share of those words that must be equal.
EQUAL = 0.8
#: Seeds up to this number are sent to every executor (about 60 MB); more are joined by shuffling.
BROADCAST_SEEDS = 500_000


def masks_for(words: int) -> Sequence[tuple[int, ...]]:
    """The masks that find an item of so many words."""
    return MASKS if words >= OVERLAP else SHORT_MASKS if words >= SPAN else [tuple(range(words))]


def seeds(words: Column, masks: Sequence[tuple[int, ...]]) -> Column:
    """For each place of a text, a hash for each mask; null where the mask does not fit in."""
    def window(i: Column) -> Column:
        fits = [F.when(i + mask[-1] < F.size(words), F.xxhash64(F.lit(str(mask)), *[F.get(words, i + o) for o in mask])) for mask in masks]
        return F.array(*fits)

    return F.transform(F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)), window)


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, start_word, item_words and equal_words: where the
    benchmark text would begin in the document, its length, and how many of its
    words stand at their place. One row for each document and item, the best
    place; documents without a passage give no row.

    Documents and items that share a seed are aligned at it. They count if
    ``OVERLAP`` words in a row, or the whole of a shorter item, are equal but
    for one word in five; items below ``SPAN`` words must be equal. Items below
    ``LEAST`` words, null texts and rows without an id match nothing; repeated rows
    change nothing; other columns are ignored.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).filter("item_id is not null")
    items = items.filter(F.size("item") >= LEAST).distinct()
    sizes = [r.n for r in items.select(F.least(F.size("item"), F.lit(OVERLAP)).alias("n")).distinct().collect()]
    masks = sorted({mask for n in sizes or [OVERLAP] for mask in masks_for(n)})
    own = F.coalesce(*[F.when(F.least(F.size("item"), F.lit(OVERLAP)) == n, seeds(F.col("item"), masks_for(n))) for n in sizes or [OVERLAP]])
    known = items.select("item_id", F.posexplode(own).alias("at", "pair")).select("item_id", "at", F.explode("pair").alias("seed")).filter("seed is not null").distinct()
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    texts = documents.select("doc_id", "text").filter("doc_id is not null")
    words = texts.select("doc_id", F.array(word_hashes(F.col("text"))).alias("w"))
    windows = words.select("doc_id", F.posexplode(F.transform("w", lambda w: seeds(w, masks))[0]).alias("i", "pair"))
    found = windows.select("doc_id", "i", F.explode("pair").alias("seed")).join(known, "seed")
    places = found.select("doc_id", "item_id", (F.col("i") - F.col("at")).alias("start")).distinct()
    places = stored(places)

    near = texts.join(id_set(places.select("doc_id")), "doc_id", "left_semi").join(places, "doc_id").join(items, "item_id")
    near = near.select("doc_id", "item_id", "start", "item", F.array(word_hashes(F.col("text"))).alias("w"))
    equal = F.transform(
        "w",
        lambda w: F.transform(
            "item",
            lambda x, j: F.when((j + F.col("start") >= 0) & (F.get(w, F.greatest(j + F.col("start"), F.lit(0))) == x), 1).otherwise(0),
        ),
    )[0]
    near = near.select("doc_id", "item_id", "start", F.size("item").alias("n"), F.array(equal).alias("equal"))
    length = F.least("n", F.lit(OVERLAP))

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda s, x: s + x)

    enough = F.exists(
        "equal",
        lambda e: F.exists(F.sequence(F.lit(1), F.col("n") - length + 1), lambda s: total(F.slice(e, s, length)) >= EQUAL * length),
    )
    return (
        near.filter(enough)
        .select("doc_id", "item_id", F.struct(F.transform("equal", total)[0].alias("equal"), (-F.col("start")).alias("first"), "n").alias("best"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("best").alias("best"))
        .select("doc_id", "item_id", (-F.col("best.first")).alias("start_word"), F.col("best.n").alias("item_words"), F.col("best.equal").alias("equal_words"))
    )
