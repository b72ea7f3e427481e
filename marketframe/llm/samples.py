"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The part of ``folds`` that a row belongs to, from its key written as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def sample_by_label(rows: DataFrame, most: int, longest: int, labels: DataFrame | None = None) -> DataFrame:
    """At most about ``most`` rows of each label, chosen by a hash of text length and id.

    Only texts of 1 to ``longest`` characters are taken, so that the sample's
    size is bounded; of a label that has none so short, the shortest are. ``rows`` has doc_id, text and label. With ``labels`` (doc_id,
    label; each id once) the label comes from there: only ids and lengths are
    joined to it, and texts stay where they are read until they are chosen.
    """
    length = F.length("text")
    rows = rows.filter(length > 0)
    known = rows.withColumn("length", length) if labels is None else rows.select("doc_id", length.alias("length")).join(labels, "doc_id")
    known = known.filter("label is not null")
    limits = known.groupBy("label").agg(F.greatest(F.lit(longest), F.min("length")).alias("longest"))
    known = known.join(F.broadcast(limits), "label").filter("length <= longest").drop("longest")
    share = known.groupBy("label").agg((F.lit(float(most)) / F.count("*")).alias("share"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "length", F.lit("sample")), 11) / float(1 << 53)
    chosen = known.join(F.broadcast(share), "label").filter(draw < F.col("share")).drop("share")
    if labels is None:
        return chosen.drop("length")
    texts = rows.select("doc_id", "text", length.alias("length"))
    return texts.join(F.broadcast(chosen.distinct()), ["doc_id", "length"]).drop("length")
