"""Corpus operators on small tables that the tests make up, odd rows among them."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from marketframe.llm import contamination, language, licences, mixing, neardup, passages, quality, sharding, toxicity
from marketframe.llm.samples import sample_by_label

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, share string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ti", "vu") for b in ("ban", "del", "fir", "gos", "hum", "jat")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Plain texts, copies, near copies, a shared passage, and rows with null, empty, short and long texts."""
    base = {i: prose(i, 80 + i) for i in range(12)}
    near = {20 + i: " ".join(w if j != 10 * i else "changed" for j, w in enumerate(base[0].split())) for i in range(1, 6)}
    passage = prose(99, 60)
    rows = [*base.items(), *near.items(), (30, base[3]), (31, base[3]), (32, f"{prose(40, 70)} {passage} {prose(41, 30)}")]
    rows += [(33, f"{prose(42, 20)} {passage}"), (40, None), (41, ""), (42, " \n"), (43, "one two"), (44, "one two"), (None, base[5])]
    return [*rows, (50, prose(7000, 9000)), (5, base[5])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i is None else "ab"[i % 2], 0, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    rows = [(i, shingles(t)) for i, t in texts if i is not None]
    links, parent = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        x, y = rows[a][1], rows[b][1]
        if x and y and len(x & y) >= 0.8 * len(x | y):
            links[a] += 1
            links[b] += 1
            old, new = parent[b], parent[a]
            parent = [new if p == old else p for p in parent]
    first = {p: min(rows[i][0] for i in range(len(rows)) if parent[i] == p) for p in parent}
    expected = sorted((r[0], first[p], n) for r, p, n in zip(rows, parent, links, strict=True))
    found = neardup.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found if r.doc_id is not None) == expected
    assert [(r.class_id, r.n_links, r.kept) for r in found if r.doc_id is None] == [(None, 0, True)]
    assert neardup.near_duplicates(empty).count() == 0


def test_near_duplicate_groups_are_split_without_losing_links(docs, monkeypatch):
    whole = sorted(map(tuple, neardup.near_duplicates(docs.filter("doc_id > 0")).collect()))
    monkeypatch.setattr(neardup, "BLOCK", 2)
    assert sorted(map(tuple, neardup.near_duplicates(docs.filter("doc_id > 0")).collect())) == whole


def test_prefixes_are_shortened_until_the_recall_is_met():
    length = neardup.prefix_length(0.8)
    assert 1 - (1 - 0.8**length) ** neardup.TREES >= neardup.RECALL > 1 - (1 - 0.8 ** (length + 1)) ** neardup.TREES


def test_repeated_passages(docs, empty):
    found = {}
    for row in passages.repeated_passages(docs).collect():
        found.setdefault(row.doc_id, []).append((row.start_word, row.n_words, row.other_id))
    assert found[32] == [(70, 60, 33)] and found[33] == [(20, 60, 32)]
    assert found[30][0][:2] == (0, 83) and found[30][0][2] in (3, 31)
    assert {0, 21, 22, 23, 24, 25} <= set(found)
    assert not set(found) & {1, 2, 4, 6, 7, 8, 9, 10, 11, 40, 41, 42, 43, 44, 50, None}
    assert passages.repeated_passages(empty).count() == 0


def test_passages_are_found_beside_texts_that_only_quote_their_start(spark):
    passage, rows = prose(600, 60).split(), []
    for i in range(40):
        held = passage if i < 2 else passage[:30] if i % 2 else passage[30:]
        rows.append((i, " ".join([prose(700 + i, 30), *held, prose(800 + i, 30)])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, 30, 60, 1, 0), (1, 30, 60, 0, 0)]


def test_passages_with_two_changed_words_are_found(spark):
    rows = []
    for i in range(60):
        passage = prose(1000 + i, 60).split()
        changed = [w if j not in (20, 40) else "changed" for j, w in enumerate(passage)]
        rows += [(2 * i, " ".join([prose(1100 + i, 30), *passage])), (2 * i + 1, " ".join([*changed, prose(1200 + i, 30)]))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(i, i ^ 1) for i in range(120)}


def test_passages_changed_step_by_step_stay_in_one_class(spark):
    words, rows = prose(1300, 60).split(), []
    for i in range(10):
        # Texts up to two steps apart share enough of the passage, others do not.
        rows.append(((3 * i + 1) % 10, " ".join([prose(1400 + i, 30), *words, prose(1500 + i, 30)])))
        words[6 * i + 2] = "changed"
    rows.append((99, prose(1600, 120)))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in found} == {(i, 0) for i in range(10)}


def test_matches_lose_no_link():
    rng = np.random.default_rng(8)
    values, texts = rng.integers(0, 2**63, 56, dtype=np.uint64), []
    for i in range(10):
        texts.append(values.copy())
        values[5 * i : 5 * i + 5] = rng.integers(0, 2**63, 5, dtype=np.uint64)
    texts = [texts[i] for i in (1, 6, 0, 2, 3, 4, 5, 7, 8, 9)]
    root = list(range(10))
    for text, _, _, other in passages.matches(texts, 46, 0.8):
        root = [root[text] if r == root[other] else r for r in root]
    assert len(set(root)) == 1


def test_compact_windows_cover_every_stretch_once():
    values = np.array([random.Random(3).randrange(1000) for _ in range(40)], dtype=np.uint64)
    windows = list(passages.compact_windows(values, 6))
    for first in range(40):
        for last in range(first + 5, 40):
            inside = [c for c, a, b in windows if a <= first <= c <= last <= b]
            assert inside == [first + int(values[first : last + 1].argmin())]


def test_leaked_passages(spark, docs, texts, empty):
    shared = texts[1][1].split()
    swapped = [w if i % 9 else "other" for i, w in enumerate(shared[20:60])]
    items = [(1, " ".join(shared[10:40])), (2, " ".join(swapped)), (3, prose(500, 30)), (4, None), (5, "too short"), (1, " ".join(shared[10:40]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, contamination.leaked_passages(docs, benchmark).collect()))
    assert found == [(1, 1, 10, 30, 30), (1, 2, 20, 40, 35)]
    assert contamination.leaked_passages(empty, benchmark).count() == 0
    # Short items: whole ones of five to nine words, and longer ones with two or three changed words.
    short = {10 + n: " ".join("other" if n >= 10 and i in (3, n - 3) else w for i, w in enumerate(shared[30 : 30 + n])) for n in (4, 5, 8, 9, 11, 12, 15, 19)}
    found = contamination.leaked_passages(docs, spark.createDataFrame(list(short.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(1, i, 30) for i in short if i != 14}
    assert contamination.leaked_passages(docs, benchmark.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, empty):
    rng = random.Random(1)
    rows = [(i, prose(i, rng.choice((3, 10, 200))), None, s, 0, "", "") for i, s in enumerate(["a"] * 300 + ["b"] * 40 + [None] * 90)]
    rows += [(1000, None, None, "a", 0, "", ""), (1001, "", None, "c", 0, "", "")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(mixed) == len(rows)
    size = {s: sum(r.size for r in mixed if r.source == s) for s in ("a", "b", "c", None)}
    total, weights = sum(size.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    target, capped = {}, set()
    while True:
        rest = total - sum(3 * size[s] for s in capped)
        target = {s: 3 * size[s] if s in capped else rest * w / sum(weights[x] for x in weights if x not in capped) for s, w in weights.items()}
        over = {s for s in weights if s not in capped and target[s] > 3 * size[s]}
        if not over:
            break
        capped |= over
    for source, words in target.items():
        mine = [r for r in mixed if r.source == source]
        assert all(r.target == pytest.approx(words) and r.taken == r.copies * r.size <= 3 * r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - words) <= (200 if source == "b" else 20)
    assert mixing.mix_sources(empty).count() == 0


def test_shards_move_rows_only_into_the_new_one(docs, empty):
    index = sharding.shard_index(docs, 4).collect()
    assert len(index) == docs.count()
    assert all(r.grown_shard in (r.shard, 4) for r in index) and any(r.grown_shard == 4 for r in index)
    for shard in range(4):
        slots = sorted(r.slot for r in index if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {(r.size, r.text_crc32) for r in index if r.doc_id == 40} == {(8, None)}
    assert sharding.shard_index(empty, 4).count() == 0


def test_shares_follow_the_weights(spark):
    counts = spark.range(20_000).select(sharding.shard_of(["id"], [1, 3]).alias("s")).groupBy("s").count().collect()
    assert dict(map(tuple, counts))[1] == pytest.approx(15_000, rel=0.03)


def test_licence_statements(spark, empty):
    rows = [
        (1, "x y GNU General  Public-License z, MIT license", None), (2, None, None), (3, "apache, then license", None),
        (4, "Licensed under the Apache License, Version 2.0. apache license", None), (5, "Licence: CC BY-NC 4.0; licensed under cc by nc 4.0", None),
    ]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()}
    assert tuple(found[1])[:7] == (1, 9, 2, 2, 7, "gpl,mit", "gpl,mit")
    assert tuple(found[2]) == (2, 0, 0, None, None, "", "", 0.0)
    assert found[3].n_base == 0
    assert tuple(found[4])[2:7] == (2, 3, 8, "apache", "apache,apache-2.0")
    assert found[5].n_base == 2 and "cc-by-nc-4.0" in found[5].labels
    assert licences.scan_licences(empty).count() == 0


def test_language_of_held_out_texts(spark):
    # Two invented languages: the syllables of one are those of the other turned round.
    rows = [(i, prose(i, 30) if i % 2 else prose(i, 30)[::-1], "aa" if i % 2 else "bb") for i in range(60)]
    trees = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, label string"))
    new = [(i, prose(900 + i, 8) if i % 2 else prose(900 + i, 8)[::-1]) for i in range(40)]
    new += [(100, None), (101, ""), (102, "12 34!"), (103, prose(5, 30_000))]
    found = {r.doc_id: r for r in language.identify_language(spark.createDataFrame(new, "doc_id long, text string"), trees).collect()}
    assert all(found[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(40)) and found[103].lang_pred == "aa"
    assert [tuple(found[i])[2:] for i in (100, 101, 102)] == [("und", 0.0)] * 3


def test_languages_without_short_texts_are_learned(spark):
    rows = [(1, prose(1, 4000), "aa"), (2, prose(2, 4000)[::-1], "bb"), (3, prose(3, 30), "aa")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = language.identify_language(labelled, language.fit_languages(labelled)).collect()
    assert [r.lang_pred for r in sorted(found)] == ["aa", "bb", "aa"]
    nothing = language.fit_languages(labelled.limit(0))
    assert {(r.lang_pred, r.score) for r in language.identify_language(labelled, nothing).collect()} == {("und", 0.0)}


def test_quality_chunks_hold_every_byte():
    for size in range(40):
        text = bytes(range(1, size + 1))
        held = np.concatenate([piece.ravel() % 256 for piece in quality.chunks(text)])
        assert set(text) <= set(held.tolist())


def test_code_lengths_are_those_of_a_code(spark):
    rows = spark.createDataFrame([(1, prose(1, 200), "aa")], "doc_id long, text string, label string")
    trees = language.fit_languages(rows)
    chances = np.exp2(-trees.costs.reshape(-1, int(trees.symbols.max()) + 1, 1).astype(float)).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-3)


def test_quality_of_held_out_texts(spark):
    # Bad texts are made up as prose with marks after each word.
    def text(i: int) -> str:
        return prose(i, 25) if i % 2 else prose(i, 25).replace(" ", "%%% ")

    rows = spark.createDataFrame([(i, text(i), i % 2) for i in range(200)], "doc_id long, text string, label int")
    new = spark.createDataFrame([(i, text(1000 + i)) for i in range(40)] + [(90, None), (91, "")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in quality.score_quality(new, quality.fit_quality(rows)).collect()}
    assert sum((found[i] >= 0.5) == bool(i % 2) for i in range(40)) >= 38
    assert 0 <= found[90] == found[91] <= 1


def test_toxicity_of_held_out_texts(spark):
    # The insults are made up: a whole word, and words with a common beginning.
    def text(i: int) -> str:
        insult = ("zorgle", f"blatzig{WORDS[i % 40]}")[i // 2 % 2]
        return f"{prose(i, 20)}. {prose(i + 5000, 5)} {insult if i % 2 else ''} {prose(i + 9000, 5)}."

    rows = spark.createDataFrame([(i, text(i), i % 2) for i in range(300)], "doc_id long, text string, label int")
    grammar = toxicity.fit_toxicity(rows)
    new = spark.createDataFrame([(i, text(1000 + i)) for i in range(40)] + [(90, None), (91, "")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(new, grammar).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(40))
    assert found[90] == found[91] < 0.5


def test_clauses_weigh_insults_by_their_place():
    grammar = toxicity.Grammar({"zorgle": 1.0}, 1.0, 0.0)
    scanner = toxicity.lexicon_scanner(grammar)
    said = ("a zorgle", "you zorgle", "not a zorgle", "they said he is a zorgle", "will kill. you", "will kill you", "mazorgle")
    assert [toxicity.text_weight(t, grammar, scanner) for t in said] == [1.0, 1.2, 0.7, 0.7, 0, toxicity.THREAT, 0]


def test_sample_is_the_same_with_labels_in_their_own_table(spark):
    rows = [(i, prose(i, 1 + i % 30), i % 2) for i in range(400)] + [(3, prose(3, 4), 1), (500, None, 1), (501, "", 0), (502, "a b", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = labelled.select("doc_id", "label").distinct()
    one = sample_by_label(labelled, 50, 200).select("doc_id", "text", "label").collect()
    two = sample_by_label(labelled.withColumn("length", labelled.label), 50, 200, labels).select("doc_id", "text", "label").collect()
    assert sorted(one) == sorted(two) and 60 <= len(one) <= 140
