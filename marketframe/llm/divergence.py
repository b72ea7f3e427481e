"""How the sources of a language differ in their words, worked out on digests of the words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.tables import id_set, stored

#: Counts that one task compares at a time.
CELLS = 2_000_000


def digest(term: Column) -> Column:
    """The fixed-width number that stands for a term in every shuffle."""
    return F.xxhash64(term)


def terms(text: Column) -> Column:
    """Runs of letters A-Z and characters beyond ASCII, with A-Z in lower case."""
    low = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(low, r"[\x00-\x60\x7B-\x7F]+"), lambda t: t != "")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each batch by group and key: first within each row, then over the rows of a group."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("keys")
        values, ends = keys.flatten().to_numpy(), np.cumsum(keys.value_lengths().to_numpy())
        found: dict[tuple[str, str], list] = {}
        for lang, source, row in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), np.split(values, ends[:-1]), strict=True):
            found.setdefault((lang, source), []).append(np.unique(row, return_counts=True))
        for (lang, source), parts in found.items():
            key, place, docs = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True, return_counts=True)
            n = np.bincount(place, np.concatenate([c for _, c in parts]), len(key)).astype(np.int64)
            names = {c: pa.DictionaryArray.from_arrays(np.zeros(len(key), np.int32), [v]).dictionary_decode() for c, v in (("lang", lang), ("source", source))}
            yield pa.RecordBatch.from_pydict({**names, "key": key, "n": n, "docs": docs})


def _counted(texts: DataFrame, keys: Column) -> DataFrame:
    """(lang, source, key, n, docs): occurrences of each of ``keys`` (numbers), and rows that hold it."""
    parts = texts.select("lang", "source", keys.alias("keys")).mapInArrow(_count_batches, "lang string, source string, key long, n long, docs long")
    return parts.groupBy("lang", "source", "key").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _kept(counts: DataFrame, keys: list[str], least: int) -> DataFrame:
    """The rows of ``counts`` whose term is in ``least`` rows or more of its language."""
    held = counts.groupBy("lang", *keys).agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least)
    return counts.join(held.select("lang", *keys), ["lang", *keys])


def count_terms(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the kept terms as (lang, source, digest, split, n), and their names as (digest, split, term).

    Only digests are shuffled with the counts. The smallest and the largest string
    of each kept digest then tell whether several terms share it. Those terms are
    counted again by their strings and told apart by ``split``, which is 0 for all
    others.
    """
    counts = stored(_counted(texts, F.transform(terms(F.col("text")), digest)))
    counts = stored(_kept(counts, ["key"], least)).withColumnRenamed("key", "digest")
    spelled = texts.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).withColumn("digest", digest(F.col("term")))
    spelled = spelled.join(id_set(counts.select("digest")), "digest", "left_semi").distinct()
    spelled = stored(spelled)
    names = stored(spelled.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    one, shared = F.lit(0).alias("split"), names.filter("term < last").select("digest")
    plain = names.filter("term = last").select("digest", one, "term")
    if shared.isEmpty():
        return counts.select("lang", "source", "digest", one, "n"), plain

    place = F.row_number().over(Window.partitionBy("digest").orderBy("term"))
    split = stored(spelled.join(shared, "digest", "left_semi").select("digest", place.alias("split"), "term"))
    number = split.select("term", "digest", "split", F.row_number().over(Window.orderBy("digest", "split")).cast("long").alias("key"))
    number = stored(number)
    rows = texts.select("lang", "source", F.monotonically_increasing_id().alias("row"), F.explode(terms(F.col("text"))).alias("term"))
    rows = rows.join(number.select("term", "key"), "term").groupBy("lang", "source", "row").agg(F.collect_list("key").alias("keys"))
    again = _kept(stored(_counted(rows, F.col("keys"))), ["key"], least).join(number, "key")
    counted = again.select("lang", "source", "digest", "split", "n")
    return counts.join(shared, "digest", "left_anti").select("lang", "source", "digest", one, "n").union(counted), plain.union(split)


def _share(n: Column | int) -> Column:
    """The smoothed share of a term that occurs ``n`` times among ``total``: 1 + 10**9 * (n + 2) // (total + 2 * kept).

    Divides by hand, three digits at a time, so that large counts do not overflow.
    """
    rest, whole, share = F.lit(n) + 2, F.nullif(F.col("total") + 2 * F.col("kept"), F.lit(0)), F.lit(0).cast("long")
    for _ in range(3):
        rest = rest.cast("long") * 1000
        share, rest = share * 1000 + F.call_function("div", rest, whole), rest % whole
    return 1 + F.coalesce(share, F.lit(0).cast("long"))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language, summed over the terms of a block.

    A row without a digest gives a source's share of the terms that it does not hold.
    """
    base, held = rows[rows["split"] < 0].sort_values("source"), rows[rows["split"] >= 0]
    sources = base["source"].to_numpy()
    term = held.groupby(["digest", "split"]).ngroup().to_numpy()
    share = np.repeat(base["p"].to_numpy()[:, None], term.max(initial=-1) + 1, axis=1)
    share[pd.Index(sources).get_indexer(held["source"]), term] = held["p"].to_numpy()
    parts = []
    for source, p in zip(sources, share, strict=True):
        value = ((share - p) ** 2 // (share + p)).sum(axis=1)
        parts.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "source": source, "item": sources, "value": value})[sources != source])
    return pd.concat(parts)


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each other source of the language is, over all its kept terms.

    The terms of a language are dealt over blocks. Each block sums up its own
    distances, so that only one row for each pair of sources leaves it.
    """
    sizes = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.count("*") * F.max("kept") / CELLS)).alias("blocks"))
    groups = groups.join(sizes, "lang")
    block = F.pmod(F.xxhash64("digest", "split"), F.col("blocks")).alias("block")
    held = counts.join(groups, ["lang", "source"]).select("lang", block, "source", "digest", "split", _share(F.col("n")).alias("p"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    absent = groups.select("lang", each, "source", F.lit(0).cast("long").alias("digest"), F.lit(-1).alias("split"), _share(0).alias("p"))
    summed = held.union(absent).groupBy("lang", "block").applyInPandas(_compare, "lang string, source string, item string, value long")
    return summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least: int = 10, most: int = 10) -> DataFrame:
    """How far the sources of each language differ, and by which words.

    Returns lang, source, part, item, value and rank. In part ``pair``, ``item`` is
    each other source of the language and ``value`` the distance between their
    smoothed term shares, summed over all terms that ``least`` documents of the
    language hold. In part ``term``, items are the ``most`` terms by which the
    source stands out from its language. Higher values come first, then smaller
    items.

    Null texts have no terms; a null lang or source counts as an empty one. Each
    row is a document, so repeated rows count as often as they occur. A source
    without kept terms still has its pairs. Other columns are ignored; an empty
    table gives an empty result.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts, names = count_terms(texts, least)
    terms_of = stored(counts.groupBy("lang", "digest", "split").agg(F.sum("n").alias("lang_n")))
    langs = terms_of.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0, ["total", "lang_total", "kept"]))

    ordered = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    pairs = _pairs(counts, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ordered.orderBy(F.desc("value"), "item")).alias("rank"))
    shares = counts.join(groups, ["lang", "source"]).join(terms_of, ["lang", "digest", "split"])
    shares = shares.withColumn("p", _share(F.col("n"))).withColumn("total", F.col("lang_total")).withColumn("q", _share(F.col("lang_n")))
    shares = stored(shares.select("lang", "source", "digest", "split", "p", "q")).filter("p > q")
    valued = shares.select("lang", "source", "digest", "split", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    top = valued.withColumn("rank", F.rank().over(ordered)).filter(F.col("rank") <= most).drop("rank")
    named = top.join(names, ["digest", "split"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    named = named.withColumn("rank", F.row_number().over(ordered.orderBy(F.desc("value"), "item"))).filter(F.col("rank") <= most)
    return pairs.union(named)
