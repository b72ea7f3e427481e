"""Text quality from a convolutional network over bytes, in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.samples import sample_by_label

#: Bytes that a filter sees at once, and the step from one chunk to the next.
WIDTH = 8
STRIDE = 4
FILTERS = 12
#: A byte that repeats the one this far back is marked, for the nearest such distance.
LAGS = tuple(range(3, 17))
#: Bytes of a text that are worked on at a time; memory does not grow with its length.
PIECE = 1 << 16


class Network(NamedTuple):
    """Filter weights for each place and byte value, and the layer that joins the filters."""

    filters: np.ndarray
    bias: np.ndarray
    top: np.ndarray
    top_bias: float


def _symbols(text: bytes) -> np.ndarray:
    """Bytes of the text, 256 higher where four bytes repeat those shortly before."""
    raw = np.frombuffer(text, dtype=np.uint8)
    symbols = raw.astype(np.int16)
    if len(raw) > LAGS[0] + 4:
        wide = raw.astype(np.uint32)
        quads = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
        repeats = np.zeros(len(quads), dtype=bool)
        for lag in LAGS:
            repeats[lag:] |= quads[lag:] == quads[:-lag]
        symbols[: len(repeats)] += 256 * repeats
    return symbols


def chunks(text: bytes) -> Iterator[np.ndarray]:
    """The overlapping chunks of the whole text, a piece at a time: one row for each place in a chunk.

    Zero bytes fill up the last chunk.
    """
    text = text.ljust(WIDTH + max(0, -(-(len(text) - WIDTH) // STRIDE)) * STRIDE, b"\0")
    for start in range(0, max(1, len(text) - WIDTH + 1), PIECE):
        symbols = _symbols(text[start : start + PIECE + WIDTH - STRIDE])
        yield np.lib.stride_tricks.sliding_window_view(symbols, WIDTH)[::STRIDE].T


def pooled(pieces: Iterable[np.ndarray], filters: np.ndarray) -> np.ndarray:
    """Each filter's largest response over all chunks."""
    return np.max([_responses(piece, filters).max(axis=0) for piece in pieces], axis=0)


def _responses(piece: np.ndarray, filters: np.ndarray) -> np.ndarray:
    response = filters[0].take(piece[0], axis=0)
    for place in range(1, WIDTH):
        response += filters[place].take(piece[place], axis=0)
    return response


def _winners(pieces: list[np.ndarray], filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``pooled``, and the chunk that wins for each filter: one column for each filter."""
    best, chunk = np.full(filters.shape[2], -np.inf, dtype=np.float32), np.zeros((WIDTH, filters.shape[2]), dtype=np.int16)
    for piece in pieces:
        response = _responses(piece, filters)
        at = response.argmax(axis=0)
        value = response[at, np.arange(len(at))]
        chunk = np.where(value > best, piece[:, at], chunk)
        best = np.maximum(best, value)
    return best, chunk


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, seed: int = 7) -> Network:
    """Fit the network by gradient steps (Adam) on whole texts.

    Only the chunk that wins the pooling of a filter is changed, so a step costs
    little more than scoring. Both labels weigh the same.
    """
    rng = np.random.default_rng(seed)
    filters = rng.normal(0, 0.1, (WIDTH, 512, FILTERS)).astype(np.float32)
    bias, top, top_bias = np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1)
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    held = [filters, bias, top, top_bias]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in held]
    places, columns = np.arange(WIDTH)[:, None], np.arange(FILTERS)
    pieces = [list(chunks(text)) for text in texts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), 32):
            grads = [np.zeros_like(x) for x in held]
            batch = order[start : start + 32]
            for i in batch:
                value, chunk = _winners(pieces[i], filters)
                hidden = np.maximum(value + bias, 0)
                error = weight[i] * (1 / (1 + np.exp(-np.clip(hidden @ top + top_bias[0], -30, 30))) - labels[i]) / len(batch)
                back = error * top * (hidden > 0)
                grads[0][places, chunk, columns] += back
                grads[1] += back
                grads[2] += error * hidden
                grads[3] += error
            step += 1
            for x, g, (m, v) in zip(held, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                x -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(filters, bias, top, float(top_bias[0]))


def fit_quality(labelled: DataFrame, labels: DataFrame | None = None, most: int = 1500, longest: int = 20_000) -> Network:
    """Fit on at most about ``most`` texts of each label, none above ``longest`` characters.

    ``labelled`` has doc_id, text and label (1: good); the label may be in a table
    of its own, ``labels`` (doc_id, label). Without rows the network gives every
    text one half.
    """
    rows = sample_by_label(labelled, most, longest, labels).select("doc_id", "label", F.col("text").cast("binary").alias("text")).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    if rows["label"].nunique() < 2:
        return Network(np.zeros((WIDTH, 512, FILTERS), np.float32), np.zeros(FILTERS), np.zeros(FILTERS), float(rows["label"].mean() * 8 - 4) if len(rows) else 0.0)
    return train([bytes(t) for t in rows["text"]], rows["label"].to_numpy())


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """``documents`` with ``score``, the chance from 0 to 1 that a text is good.

    The filters pass over overlapping chunks of the whole text, however long.
    Null and empty texts are scored as a chunk of zero bytes. Repeated rows get
    equal scores; other columns stay, but for one named ``score``, which is
    replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        def one(text: bytes | None) -> float:
            hidden = np.maximum(pooled(chunks(bytes(text or b"")), network.filters) + network.bias, 0)
            return float(1 / (1 + np.exp(-np.clip(hidden @ network.top + network.top_bias, -30, 30))))

        return texts.map(one, na_action=None)

    return documents.withColumn("score", score(F.col("text").cast("binary")))
