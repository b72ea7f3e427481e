"""Tokenizer, resampling and source audit against plain Python versions, on rows that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketframe.llm import bytepairs, divergence, resampling

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, ids string, n long, value string, split string"


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("ab Éa cd Ef g2 hüte 日本 xyz".split()) + rng.choice(["", "s", "-x", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts of all lengths in two languages and three sources, with nulls, repeated rows and odd characters."""
    found = [(i, made_up(i, i % 60), "ab"[i % 2], ("s", "t", None)[i % 3]) for i in range(240)]
    found += [(300, None, "a", "s"), (301, "", None, None), (302, made_up(5, 5000), "a", "t"), (7, made_up(7, 7), "b", "t")]
    found += [(303, "it's  I'LL\r\n\t <|endoftext|> ===\x00\x85　 😀é ١٢ ", "c", "only"), (304, "x" * 700 + " " * 90 + "Y", "c", "other")]
    return [(*row, "kept", 1, "v", "w") for row in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, docs, rows, rank_file):
    with open(rank_file, "rb") as file:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    ranks = bytepairs.read_ranks(spark, rank_file)
    for most in (0, 5, 10_000):
        found = bytepairs.decode(bytepairs.encode(docs, ranks, most), ranks).select("doc_id", "text", "ids", "bytes").collect()
        assert len(found) == len(rows)
        assert all(r.ids == library.encode_ordinary(r.text or "") and bytes(r.bytes).decode() == (r.text or "") for r in found)
    for row in bytepairs.token_digests(docs, ranks).join(docs.select("doc_id", "text"), "doc_id").filter("doc_id != 7").collect():
        ids = np.array(library.encode_ordinary(row.text or ""), dtype="<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert bytepairs.encode(docs.limit(0), ranks).count() == 0


def test_rank_files_with_gaps_are_refused(spark, tmp_path):
    (tmp_path / "ranks").write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % (i + (i > 9)) for i in range(256)))
    with pytest.raises(ValueError):
        bytepairs.read_ranks(spark, str(tmp_path / "ranks"))


def test_checksums_of_spans_of_all_lengths():
    raw = np.random.default_rng(1).integers(0, 256, 2000, dtype=np.uint8)
    starts = np.arange(0, 700)
    found = resampling.span_checksums(raw, starts, starts + 1 + starts)
    assert found.tolist() == [zlib.crc32(raw[i : 2 * i + 1].tobytes()) for i in starts]


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def test_resampling_equals_a_plain_version(spark, docs, rows, monkeypatch):
    target = [(1, made_up(900, 50)), (2, None), (3, "hüte hüte")]
    have, want = Counter(), Counter()
    for row in rows:
        have.update(features(row[1])[1])
    for _, text in target:
        want.update(features(text)[1])
    s, t = have.total(), want.total()
    expected = []
    for doc_id, text, *_ in rows:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((want[b] + 1) * (s + 10_000) / ((have[b] + 1) * (t + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        draw = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected.append((words < 20, -(weight + math.floor(-1000 * math.log(-math.log(draw)))), doc_id, len(found), weight))
    expected.sort()
    drawn = sum(not e[0] for e in expected) * 25 // 100
    expected = [(e[2], e[3], e[4], -e[1], i + 1 if i < drawn else None) for i, e in enumerate(expected)]
    monkeypatch.setattr(resampling, "BATCH", 7)
    benchmark = spark.createDataFrame(target, "item_id long, text string")
    found = [tuple(r) for r in resampling.resample(docs, benchmark).collect()]
    assert drawn and sorted(found, key=str) == sorted(expected, key=str)
    assert resampling.resample(docs.limit(0), benchmark).count() == 0


def audit(rows: list[tuple], least: int, most: int) -> set[tuple]:
    held, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or ""].update(set(words))
        counts[lang or ""][source or ""].update(words)
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(count: Counter) -> list[int]:
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        share, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, mine in share.items():
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(mine, share[o], strict=True)), o.encode()) for o in share if o != source]
            words = [(-((p - q) ** 2 // (p + q)), t.encode()) for t, p, q in zip(kept, mine, whole, strict=True) if sources[source][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:most])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("digests", [None, 5])
def test_source_audit_equals_a_plain_version(docs, rows, monkeypatch, digests):
    if digests:
        monkeypatch.setattr(divergence, "digest", lambda term: F.pmod(F.xxhash64(term), F.lit(digests)))
        monkeypatch.setattr(divergence, "CELLS", 10)
    found = [tuple(r) for r in divergence.audit_sources(docs, 10, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == audit(rows, 10, 4)
    assert divergence.audit_sources(docs.limit(0)).count() == 0
