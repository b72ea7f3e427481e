"""Choosing documents that look like a target, by importance weights of hashed word features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators.ordering import number_rows

#: Features are counted in so many buckets.
BUCKETS = 10_000
#: Longest span that is hashed in one step; longer ones are folded block by block.
BLOCK = 128
#: Features that are hashed at a time; memory does not grow with the text's features.
BATCH = 1 << 16

_ONES = np.uint32(0xFFFFFFFF)


def _position_table() -> np.ndarray:
    """What each byte value adds to a CRC-32, by its distance from the end of the span."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    rows = [table]
    for _ in range(BLOCK - 1):
        rows.append(rows[-1] >> 8 ^ table[rows[-1] & 255])
    return np.stack(rows)


_TABLE = _position_table()


def _length_constants() -> np.ndarray:
    """The CRC-32 of so many zero bytes: what a span's length adds by itself."""
    state, out = _ONES, [np.uint32(0)]
    for _ in range(BLOCK):
        state = state >> np.uint32(8) ^ _TABLE[0][state & np.uint32(255)]
        out.append(state ^ _ONES)
    return np.array(out, dtype=np.uint32)


_LENGTHS = _length_constants()


def _folded(span: np.ndarray) -> int:
    """The CRC-32 of a long span: the state so far is added to the first bytes of the next block."""
    state, rest = _ONES, span
    while len(rest):
        block, rest = rest[:BLOCK].copy(), rest[BLOCK:]
        if len(block) < 4:
            for byte in block:
                state = state >> np.uint32(8) ^ _TABLE[0][(state ^ byte) & np.uint32(255)]
            break
        block[:4] ^= np.array([state], dtype="<u4").view(np.uint8)
        state = np.bitwise_xor.reduce(_TABLE[np.arange(len(block) - 1, -1, -1), block])
    return int(state ^ _ONES)


def span_checksums(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``raw``, none of which is empty.

    A CRC is linear: it is the XOR of what each byte adds at its distance from
    the end, and of a constant for the length.
    """
    size = ends - starts
    long = np.flatnonzero(size > BLOCK)
    first = np.where(size > BLOCK, ends - 1, starts)
    taken = ends - first
    offsets = np.cumsum(taken) - taken
    distance = np.repeat(offsets + taken - 1, taken) - np.arange(int(taken.sum()))
    added = _TABLE.ravel().take((distance << 8) + raw.take(np.repeat(ends - 1, taken) - distance))
    found = np.bitwise_xor.reduceat(added, offsets) ^ _LENGTHS[taken] if len(size) else np.zeros(0, np.uint32)
    for i in long:
        found[i] = _folded(raw[starts[i] : ends[i]])
    return found


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def feature_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all words and pairs of neighbouring words in a text, a batch at a time.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case; a pair is joined by one space.
    """
    raw = _LOWER[np.frombuffer(text, dtype=np.uint8)]
    inside = _IN_WORD[raw]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    raw, inside = np.where(inside, raw, np.uint8(32))[keep], inside[keep]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    for i in range(0, len(starts), BATCH):
        yield span_checksums(raw, starts[i : i + BATCH], ends[i : i + BATCH]) % BUCKETS
        first, last = starts[i : i + BATCH], ends[i + 1 : i + BATCH + 1]
        yield span_checksums(raw, first[: len(last)], last) % BUCKETS


def count_features(texts: DataFrame) -> DataFrame:
    """(bucket, n): how many features of all texts fall into each bucket; empty ones are left out."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for rows in batches:
            for text in rows["text"]:
                for found in feature_buckets(bytes(text or b"")):
                    total += np.bincount(found, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    parts = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """How much likelier the target is to hold each bucket than the documents: 1000 times the log ratio, floored."""
    def counts(texts: DataFrame) -> np.ndarray:
        out = np.zeros(BUCKETS)
        for row in count_features(texts).collect():
            out[row.bucket] = row.n
        return out

    have, want = counts(documents), counts(target)
    return np.floor(1000 * np.log((want + 1) * (have.sum() + BUCKETS) / ((have + 1) * (want.sum() + BUCKETS)))).astype(np.int64)


def _weigher(gains: np.ndarray) -> Callable:
    @F.pandas_udf("n_words long, n_features long, total long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            features = total = 0
            for found in feature_buckets(bytes(text or b"")):
                features += len(found)
                total += int(gains[found].sum())
            out.append(((features + 1) // 2, features, total))
        return pd.DataFrame(out, columns=["n_words", "n_features", "total"])

    return weigh


def _noise(key: str, seed: int) -> Column:
    """1000 times a Gumbel draw from a row's key, floored."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    draw = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(draw)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, those likelier that resemble ``target``.

    Both tables have a ``text``; ``documents`` also a doc_id. Returns doc_id,
    n_features, weight, score and rank for each row. A document's weight is the
    mean gain of its features, floored. With a Gumbel draw added, taking the highest
    scores is sampling without replacement by weight. Documents of ``least`` words
    or more can be drawn; ``rank`` numbers those drawn from 1, the smaller doc_id
    first on a tie, and is null for all others.

    A null or empty text has no features and weight 0. Rows that repeat a doc_id
    have the same noise and are drawn one by one. Other columns are ignored.
    """
    weigh = _weigher(bucket_gains(documents, target))
    found = documents.select("doc_id", weigh(F.col("text").cast("binary")).alias("f")).select("doc_id", "f.*")
    mean = F.when(F.col("n_features") > 0, F.floor((F.col("total") - F.pmod("total", "n_features")) / F.col("n_features"))).otherwise(0)
    scored = found.select("doc_id", "n_features", "n_words", mean.cast("long").alias("weight"))
    scored = scored.withColumn("score", (F.col("weight") + _noise("doc_id", seed)).cast("long"))
    ordered = scored.select("doc_id", "n_features", "weight", "score", (F.col("n_words") < least).alias("short"), (-F.col("score")).alias("order"))
    numbered = number_rows(ordered, ["short", "order", "doc_id"], out="place")
    drawn = numbered.groupBy().agg(F.floor(F.count_if(~F.col("short")) * percent / 100).alias("drawn"))
    rank = F.when(~F.col("short") & (F.col("place") <= F.col("drawn")), F.col("place")).cast("long")
    return numbered.join(F.broadcast(drawn)).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
