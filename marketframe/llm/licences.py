"""Licence statements in documents, found by their rarest words."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A licence statement: what it is called, its words, and those that must all be there."""

    label: str
    text: str
    key: str


#: Phrases that name a licence by themselves.
PHRASES = (
    Template("gpl", "gnu general public license", "gnu general public license"),
    Template("apache", "apache license", "apache license"),
    Template("cc-by", "cc by", "cc by"),
    Template("mit", "mit license", "mit license"),
)

#: Longer statements, which tell the version or the licence without its name.
STATEMENTS = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2 0"),
)

#: Share of a statement's weight that must stand in place.
MATCH = 0.8


def licence_words(text: Column) -> Column:
    """Words of a text: letters, digits and all characters beyond ASCII, A-Z in lower case."""
    low = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def word_weights(documents: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of the templates, over all documents."""
    held = F.array_intersect(licence_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counts = documents.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("w")).groupBy("w").count().collect()
    seen = {r["w"]: r["count"] for r in counts}
    return {w: math.log((1 + seen.get("", 0)) / (1 + seen.get(w, 0))) + 1 for w in vocabulary}


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licence statements of every document.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and
    last_word (smallest and largest start of a phrase, null without one),
    base_labels and labels (sorted, joined by commas; empty without any), and
    score, the largest share of a template that was found.

    Each template is filed under its rarest word in this corpus. Where that word
    stands in a document, the template's other words are looked up at their
    distance from it. A template counts if its key words all stand in place and
    hold, with the others found, ``MATCH`` of its weight. A null text has no
    words; rows are handled one by one, so repeated rows and ids give as many
    rows, and extra columns are ignored.
    """
    templates = [*PHRASES, *STATEMENTS]
    idf = word_weights(documents, sorted({w for t in templates for w in t.text.split()}))
    words = documents.select("doc_id", licence_words(F.col("text")).alias("w"))

    rarest = [max(t.text.split(), key=idf.get) for t in templates]
    indexed = F.filter(F.transform("w", lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: x["w"].isin(*sorted(set(rarest))))
    spots = words.select("doc_id", F.size("w").cast("long").alias("n_words"), indexed.alias("spots"), "w")

    def found(number: int) -> Column:
        template, anchor = templates[number], rarest[number]
        parts, whole = template.text.split(), sum(idf[w] for w in template.text.split())
        before = len(re.split(re.escape(template.key), template.text)[0].split())
        key = range(before, before + len(template.key.split()))

        def place(spot: Column) -> Column:
            start = spot["i"] - parts.index(anchor)
            there = [(start + i >= 0) & F.coalesce(F.get("w", F.greatest(start + i, F.lit(0))) == p, F.lit(False)) for i, p in enumerate(parts)]
            share = sum((F.when(x, idf[p] / whole).otherwise(0.0) for x, p in zip(there, parts, strict=True)), F.lit(0.0))
            must = there[key[0]]
            for i in key[1:]:
                must = must & there[i]
            return F.struct(F.lit(template.label).alias("label"), F.lit(number < len(PHRASES)).alias("base"), start.cast("long").alias("start"), F.when(must, F.least(share, F.lit(1.0))).otherwise(0.0).alias("share"))

        return F.transform(F.filter("spots", lambda s: s["w"] == anchor), place)

    every = F.when(F.size("spots") > 0, F.concat(*[found(i) for i in range(len(templates))]))
    matched = spots.select("doc_id", "n_words", F.filter(every, lambda x: x["share"] >= MATCH).alias("m"))
    matched = matched.select("doc_id", "n_words", F.coalesce("m", F.filter("m", lambda x: F.lit(False)), F.array().cast(matched.schema["m"].dataType)).alias("m"))
    matched = matched.select("doc_id", "n_words", "m", F.filter("m", lambda x: x["base"]).alias("b"))

    def joined(name: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{name}.label"))), ",")

    return matched.select(
        "doc_id", "n_words", F.size("b").cast("long").alias("n_base"),
        F.array_min("b.start").alias("first_word"), F.array_max("b.start").alias("last_word"),
        joined("b").alias("base_labels"), joined("m").alias("labels"),
        F.coalesce(F.array_max("m.share"), F.lit(0.0)).alias("score"),
    )
