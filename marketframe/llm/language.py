"""Language identification by prediction by partial matching, in NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.samples import sample_by_label

#: Longest context in bytes.
ORDER = 3
#: Byte classes: A-Z as a-z, digits as one, control characters and white space as a space.
_CLASSES = np.arange(256)
_CLASSES[65:91] += 32
_CLASSES[48:58] = 48
_CLASSES[:33] = 32
#: Bytes of a text that are worked on at a time; memory does not grow with its length.
PIECE = 1 << 16


class Trees(NamedTuple):
    """Context trees of all languages with frozen counts.

    ``known`` are the longest contexts kept, as sorted numbers; ``costs`` gives
    the code length in bits of each next symbol after each of them (and, first,
    after all others) for each language. ``short`` does so after two bytes.
    """

    languages: list[str]
    symbols: np.ndarray
    nodes: np.ndarray
    costs: np.ndarray


def _code_lengths(counts: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Bits of each symbol after a context, given the bits after the next shorter one.

    A context with ``n`` symbols of ``d`` kinds codes a symbol seen ``c`` times
    with chance c / (n + d). With chance d / (n + d) it escapes to the shorter
    context, where the symbols that it has seen itself are left out.
    """
    n, kinds, seen = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True), counts > 0
    left = np.where(seen, 0, np.exp2(-parent)).sum(axis=-1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        direct = -np.log2(counts / (n + kinds))
        escape = parent - np.log2(kinds / (n + kinds)) + np.log2(np.maximum(left, 1e-12))
    return np.where(n == 0, parent, np.where(seen, direct, escape))


def build_trees(grams: pd.DataFrame) -> Trees:
    """Trees from counts of (label, gram): each gram is ``ORDER`` + 1 byte classes in one number.

    Without counts there are no languages.
    """
    if grams.empty:
        return Trees([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    languages = sorted(grams["label"].unique())
    gram = grams["gram"].to_numpy(dtype=np.int64)
    parts = np.stack([gram >> 8 * (ORDER - i) & 255 for i in range(ORDER + 1)])
    used = np.unique(parts)
    size = len(used) + 1
    symbols = np.zeros(256, dtype=np.int64)
    symbols[used] = np.arange(1, size)
    parts = symbols[parts]
    language = np.searchsorted(languages, grams["label"].to_numpy())
    weight = grams["n"].to_numpy(dtype=float)

    bits = np.full((1, len(languages), size), np.log2(size))
    nodes = np.zeros(1, dtype=np.int64)
    for order in range(ORDER + 1):
        context = np.zeros(len(gram), dtype=np.int64)
        for i in range(ORDER - order, ORDER):
            context = context * size + parts[i]
        kept, inverse = np.unique(context, return_inverse=True)
        counts = np.zeros((len(kept), len(languages), size))
        np.add.at(counts, (inverse, language, parts[ORDER]), weight)
        shorter = kept % size ** max(order - 1, 0)
        parent = bits[nodes[shorter]] if order else bits
        lengths = _code_lengths(counts, parent)
        grown = np.zeros(size**order, dtype=np.int64)
        if order:
            grown = nodes[np.arange(size**order) % size ** (order - 1)]
            grown[kept] = len(bits) + np.arange(len(kept))
            bits = np.concatenate([bits, lengths])
        else:
            bits = lengths
        nodes = grown
    costs = np.ascontiguousarray(bits.transpose(0, 2, 1)).reshape(-1, len(languages)).astype(np.float32)
    return Trees([str(x) for x in languages], symbols, nodes.astype(np.int32), costs)


def code_lengths(text: bytes, trees: Trees) -> np.ndarray:
    """Bits that each language needs for the whole text."""
    size, total = int(trees.symbols.max()) + 1, np.zeros(len(trees.languages))
    for start in range(0, len(text), PIECE):
        piece = b" " * ORDER + text[:PIECE] if not start else text[start - ORDER : start + PIECE]
        symbol = trees.symbols[_CLASSES[np.frombuffer(piece, dtype=np.uint8)]]
        context = (symbol[:-3] * size + symbol[1:-2]) * size + symbol[2:-1]
        total += trees.costs.take(trees.nodes.take(context) * np.int64(size) + symbol[3:], axis=0).sum(axis=0, dtype=np.float64)
    return total


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each run of ``ORDER`` + 1 byte classes occurs in the texts of each label."""
    def count(batches):
        for rows in batches:
            for label, texts in rows.groupby("label")["text"]:
                classes = _CLASSES[np.frombuffer(b"".join(b" " * ORDER + bytes(t) for t in texts), dtype=np.uint8)]
                gram = classes[:-3] << 24 | classes[1:-2] << 16 | classes[2:-1] << 8 | classes[3:]
                values, n = np.unique(gram, return_counts=True)
                yield pd.DataFrame({"label": label, "gram": values, "n": n})

    parts = labelled.select("label", F.col("text").cast("binary").alias("text")).mapInPandas(count, "label string, gram long, n long")
    return parts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, most: int = 1000, longest: int = 20_000) -> Trees:
    """Learn from at most about ``most`` texts of each language, of up to ``longest`` characters if it has such.

    ``labelled`` has doc_id, text and label, the language.
    """
    grams = count_grams(sample_by_label(labelled, most, longest)).toPandas().sort_values(["label", "gram"])
    return build_trees(grams)


def identify_language(documents: DataFrame, trees: Trees) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``.

    The language whose frozen trees give the whole text the shortest code wins;
    on a tie, the first by name. ``score`` is its share of the chances that the
    languages give to an average stretch of 32 bytes. A text that is null or has
    no letter is ``und`` with score 0, as are all without a learned language.
    Repeated rows get equal results; columns of the same names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if text is None or not trees.languages:
                out.append(("und", 0.0))
                continue
            bits = code_lengths(bytes(text), trees)
            best = int(bits.argmin())
            out.append((trees.languages[best], float(1 / np.exp2((bits[best] - bits) * min(1, 32 / len(text))).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    found = documents.withColumn("_found", identify(lettered))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
