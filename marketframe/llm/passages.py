"""Passages that occur in several documents, by compact windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.graph import components
from marketframe.llm.shingles import SHINGLE, shingle_hashes, word_hashes
from marketframe.llm.tables import id_set, stored

#: Shingles in a row that two texts must share to meet.
RUN = 6
#: Stretches that one task compares, on average.
BLOCK = 500


def _nearest(smaller: np.ufunc, values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it to which it is not ``smaller``; -1 if there is none.

    A place skips all that the one before it has skipped, so few steps are left for most.
    """
    before = np.arange(-1, len(values) - 1)
    left = np.arange(1, len(values))
    while len(left):
        left = left[smaller(values[left], values[before[left]])]
        before[left] = before[before[left]]
        left = left[before[left] >= 0]
    return before


def compact_windows(values: np.ndarray, least: int) -> np.ndarray:
    """The Cartesian tree of ``values``, as rows of (place of the smallest, first, last).

    All stretches between first and last that hold the place have the same
    smallest value there. Nodes narrower than ``least`` are left out.
    """
    first = _nearest(np.less, values) + 1
    last = len(values) - 2 - _nearest(np.less_equal, values[::-1])[::-1]
    place = np.flatnonzero(last - first + 1 >= least)
    return np.column_stack([place, first[place], last[place]])


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The compact windows of texts (node, words), cut to what lies within ``RUN`` of the key.

    Many texts are cut at once. Shingles that reach into the next text become zero, the
    smallest value, so that no other window holds them.
    """
    for rows in batches:
        for start in range(0, len(rows), BLOCK):
            texts = rows.iloc[start : start + BLOCK]
            sizes = texts["words"].map(len).to_numpy()
            ends = np.cumsum(sizes)
            shingles = shingle_hashes(np.concatenate(texts["words"].to_list()))
            for i in range(1, SHINGLE):
                shingles[ends[:-1] - i] = 0
            place, first, last = compact_windows(shingles, RUN).T
            real = shingles[place] != 0
            place, first, last = place[real], first[real], last[real]
            text = np.searchsorted(ends, place, "right")
            begin = (ends - sizes)[text]
            yield pd.DataFrame({
                "key": shingles[place].view(np.int64), "node": texts["node"].to_numpy()[text],
                "first": np.maximum(first, place - RUN + 1) - begin, "last": np.minimum(last, place + RUN - 1) - begin,
            })


def _inside(shared: np.ndarray, least: int, similarity: float) -> np.ndarray:
    """Which places lie in some stretch of ``least`` or more with ``similarity`` shared."""
    inside = np.zeros(len(shared) + 1, dtype=np.int64)
    if np.count_nonzero(shared) >= similarity * least - 1e-6:
        level = np.concatenate([[0], np.cumsum(shared - similarity)])
        highest = np.maximum.accumulate(level[::-1])
        end = len(shared) - np.searchsorted(highest, level - 1e-6)
        first = np.flatnonzero(end - np.arange(len(level)) >= least)
        inside += np.bincount(first, minlength=len(inside)) - np.bincount(end[first], minlength=len(inside))
    return np.cumsum(inside)[:-1] > 0


def hopeful(shared: np.ndarray, least: int, similarity: float) -> np.ndarray:
    """Which shared shingles lie in some stretch of ``least`` or more with ``similarity`` shared."""
    return shared & _inside(shared, least, similarity)


def spans(shared: np.ndarray, least: int, similarity: float) -> list[tuple[int, int]]:
    """All stretches of ``least`` shingles or more of which ``similarity`` are shared, as (first, end).

    Those that overlap are joined; shingles at the ends that are not shared are left out.
    """
    turns = np.flatnonzero(np.diff(_inside(shared, least, similarity), prepend=False, append=False))
    if not len(turns):
        return []
    at = np.flatnonzero(shared)
    firsts, ends = at[np.searchsorted(at, turns[::2])], at[np.searchsorted(at, turns[1::2]) - 1] + 1
    return list(zip(firsts.tolist(), ends.tolist(), strict=True))


def _stretches(least: int, similarity: float):
    """Keeps the stretches of a text that may hold a passage, once for each first text of a key in them.

    A changed word spoils ``SHINGLE`` - 1 shingles or more, and may leave a run too
    short to be met beside it; so much less than ``similarity`` is asked for.
    """
    share = max(0.0, similarity - (RUN - 1) * (1 - similarity) / (SHINGLE - 1))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = [np.zeros((0, 4), dtype=np.int64)]
            for node, size, lead, first, last in rows[["node", "size", "leads", "firsts", "lasts"]].itertuples(index=False):
                covered = np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(last + 1, minlength=size + 1))[:size] > 0
                at = np.flatnonzero(hopeful(covered, least, share))
                if not len(at):
                    continue
                gaps = np.flatnonzero(np.diff(at) > least)
                begin = np.maximum(0, at[np.concatenate([[0], gaps + 1])] - least // 2)
                end = np.minimum(size, at[np.concatenate([gaps, [len(at) - 1]])] + 1 + least // 2)
                part = np.searchsorted(begin, first, "right") - 1
                inside = (part >= 0) & (last < end[part])
                lead, part = np.unique(np.column_stack([lead[inside], part[inside]]), axis=0).T
                out.append(np.column_stack([lead, np.full(len(lead), node), begin[part], end[part]]))
            yield pd.DataFrame(np.concatenate(out), columns=["lead", "node", "first", "end"])

    return stretches


def matches(texts: list[np.ndarray], least: int, similarity: float, nodes: np.ndarray | None = None) -> Iterator[tuple[int, int, int, int]]:
    """Passages that ``texts``, given as shingles, share: (text, first, end, other text).

    Two texts are compared if they share enough shingles, unless links found
    before join them already and explain all that both may share. So every link
    lies within a component of those returned. Texts of one of the ``nodes`` are
    parts of the same text and not compared with each other.
    """
    count = len(texts)
    nodes = np.arange(count) if nodes is None else np.unique(nodes, return_inverse=True)[1]
    owners = np.repeat(np.arange(count), [len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    flat = np.unique(np.concatenate(texts), return_inverse=True)[1]
    order = np.argsort(flat, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(flat))])
    holders = nodes[owners[order]]
    shared = (np.minimum.reduceat(holders, bounds[:-1]) < np.maximum.reduceat(holders, bounds[:-1]))[flat]
    parts = [slice(a, b) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    wanted = np.concatenate([hopeful(shared[part], least, similarity) for part in parts])
    root, done, held = nodes.copy(), np.zeros(count, dtype=bool), np.zeros(len(bounds), dtype=bool)

    def common(one: slice, two: slice) -> np.ndarray:
        held[flat[two]] = True
        both = held[flat[one]]
        held[flat[two]] = False
        return both

    for lead, own in enumerate(parts):
        if not wanted[own].any() and root[lead] == np.bincount(root).argmax():
            continue
        done[lead] = True
        asked, at = np.unique(flat[own][shared[own]], return_index=True)
        sizes = bounds[asked + 1] - bounds[asked]
        met = order[np.arange(sizes.sum()) + np.repeat(bounds[asked] - np.cumsum(sizes) + sizes, sizes)]
        fresh = wanted[met] | np.repeat(wanted[own][shared[own]][at], sizes)
        enough = np.bincount(owners[met], minlength=count) >= int(similarity * least)
        useful = (np.bincount(owners[met], fresh, minlength=count) > 0) | (root != root[lead])
        for other in np.flatnonzero(enough & useful & ~done & (nodes != nodes[lead])):
            there, here = common(parts[other], own), common(own, parts[other])
            if root[other] == root[lead] and not (wanted[parts[other]] & there).any() and not (wanted[own] & here).any():
                continue
            linked = [(int(other), a, b, lead) for a, b in spans(there, least, similarity)]
            linked += [(lead, a, b, int(other)) for a, b in spans(here, least, similarity)]
            for text, a, b, _ in linked:
                wanted[starts[text] + a : starts[text] + b] = False
            if linked:
                root[root == root[other]] = root[lead]
            yield from linked


def _comparer(least: int, similarity: float):
    """Compares the stretches of each group with each other."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("lead", sort=False):
            group = group.drop_duplicates(["node", "first"])
            nodes, firsts = group["node"].to_numpy(), group["first"].to_numpy()
            if (nodes == nodes[0]).all():
                continue
            texts = [shingle_hashes(words) for words in group["words"]]
            out.extend((nodes[i], firsts[i] + a, firsts[i] + b, nodes[j]) for i, a, b, j in matches(texts, least, similarity, nodes))
        return pd.DataFrame(out, columns=["node", "first", "end", "other"]).astype("int64")

    return compare


def _halved(word: Column) -> Column:
    """The lower half of a word's hash: enough to compare runs of words, at half the size."""
    return (word.bitwiseAND(0xFFFFFFFF) - F.lit(0x80000000)).cast("int")


def _without_inner_groups(pairs: DataFrame) -> DataFrame:
    """``pairs`` (lead, node, first) without groups whose stretches all meet in the group of a smaller lead too."""
    tops = pairs.groupBy(F.col("node").alias("lead")).agg(F.min("lead").alias("top")).filter("top < lead")
    held = pairs.select(F.col("lead").alias("top"), "node", "first", F.lit(1).alias("held"))
    inner = pairs.join(tops, "lead").join(held, ["top", "node", "first"], "left").groupBy("lead").agg(F.count("*").alias("n"), F.count("held").alias("held"))
    return pairs.join(inner.filter("n = held").select("lead"), "lead", "left_anti")


def repeated_passages(documents: DataFrame, words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``words`` words or more that another document holds too.

    Returns doc_id, start_word, n_words, other_id (a document that holds the
    passage) and class_id (the smallest doc_id that shared passages lead to), one
    row for each passage; overlapping ones are joined. Documents without such a
    passage give no row. Any two documents that share a passage have one class_id.

    Each text's five-word shingles are cut into compact windows: the nodes of the
    Cartesian tree of their hashes. ``RUN`` shingles in a row have the same
    smallest one wherever they stand, so the windows around them meet under that
    key. Stretches of text that are dense with such windows are compared with
    the others under their keys; a passage counts if ``similarity`` of its
    shingles are in the other text.

    Equal texts are compared once, and each is a passage if long enough. Null
    texts and rows without an id give nothing; repeated rows count as copies.
    """
    least = words - SHINGLE + 1
    texts = documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
    hashed = texts.select("doc_id", word_hashes(F.col("text")).alias("words"))
    hashed = hashed.select("doc_id", F.xxhash64("words").alias("node"), "words").filter(F.size("words") >= words)
    named = stored(hashed.select("doc_id", "node", F.size("words").alias("n")))
    units = named.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("copies"), F.first("n").alias("n"))
    units = stored(units)

    windows = hashed.select("node", "words").mapInPandas(_windows, "key long, node long, first int, last int")
    under = Window.partitionBy("key")
    met = windows.withColumns({"lead": F.min("node").over(under), "most": F.max("node").over(under)}).filter("lead < most")
    places = met.groupBy("node").agg(F.collect_set(F.struct("lead", "first", "last")).alias("windows"))
    places = places.join(units.select("node", (F.col("n") - SHINGLE + 1).alias("size")), "node")
    places = places.select("node", "size", F.col("windows.lead").alias("leads"), F.col("windows.first").alias("firsts"), F.col("windows.last").alias("lasts"))
    pairs = stored(places.mapInPandas(_stretches(least, similarity), "lead long, node long, first long, end long"))
    pairs = stored(_without_inner_groups(pairs))
    tasks = max(1, pairs.count() // BLOCK)

    parts = stored(pairs.select("node", "first", "end").distinct().join(units.select("node", "doc_id"), "node"))
    cut = parts.join(texts.join(id_set(parts.select("doc_id")), "doc_id", "left_semi"), "doc_id")
    cut = cut.withColumn("words", word_hashes(F.col("text"))).filter(F.xxhash64("words") == F.col("node"))
    cut = stored(cut.select("node", "first", F.transform(F.slice("words", F.col("first").cast("int") + 1, (F.col("end") - F.col("first")).cast("int") + SHINGLE - 1), _halved).alias("words")))
    dealt = pairs.select("lead", "node", "first").join(cut, ["node", "first"]).withColumn("task", F.pmod(F.xxhash64("lead"), F.lit(tasks)))
    found = stored(dealt.groupBy("task").applyInPandas(_comparer(least, similarity), "node long, first long, end long, other long"))

    classes = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = units.select("node", "doc_id").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first_ids = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(first_ids, "component").select("node", "class_id")

    ids = units.select(F.col("node").alias("other"), F.col("doc_id").alias("other_id"))
    found = found.join(ids, "other").select("node", "first", (F.col("end") + SHINGLE - 1).alias("end"), "other_id")
    copied = units.filter("copies > 1").select("node", F.lit(0).cast("long").alias("first"), F.col("n").cast("long").alias("end"), F.explode(F.array("doc_id", "last_id")).alias("other_id"))
    in_order = Window.partitionBy("node").orderBy("first", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = found.union(copied).withColumn("new", F.when(before >= F.col("first"), 0).otherwise(1))
    run = fresh.withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    passages = run.groupBy("node", "run").agg(F.min("first").alias("start_word"), F.max("end").alias("end"), F.min("other_id").alias("other_id"), F.max("other_id").alias("last_other"))
    other = F.when(F.col("other_id") == F.col("doc_id"), F.col("last_other")).otherwise(F.col("other_id"))
    return named.select("doc_id", "node").join(passages, "node").join(classes, "node").select(
        "doc_id", "start_word", (F.col("end") - F.col("start_word")).alias("n_words"), other.alias("other_id"), "class_id"
    )
