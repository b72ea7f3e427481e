"""Near-duplicate texts: a MinHash LSH forest with exact verification."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.graph import components, linked_rows
from marketframe.llm.shingles import fingerprint, shingle_hashes, word_hashes
from marketframe.llm.tables import id_set, stored

TREES = 24
DEPTH = 8
#: Share of the pairs at the similarity asked for that must meet in a tree.
RECALL = 0.9995
#: Texts of a group that are compared by one task; larger groups are compared block by block.
BLOCK = 1000


def prefix_length(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """How many levels of a tree two texts must share.

    Starts at the full depth and shortens the prefix until a pair at
    ``similarity`` shares one in some tree with a chance of ``recall``.
    """
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _sketcher(length: int):
    """A function from word hashes to the text's fingerprint and its prefix in every tree."""
    factors = np.random.default_rng(20).integers(0, 2**63, TREES * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(words: np.ndarray) -> list[int] | None:
        shingles = np.unique(shingle_hashes(words))
        if not len(shingles):
            return None
        lowest = np.full(len(factors), np.iinfo(np.uint64).max)
        for i in range(0, len(shingles), 2048):
            lowest = np.minimum(lowest, (shingles[i : i + 2048, None] * factors).min(axis=0))
        keys = np.arange(TREES, dtype=np.uint64)
        for level in lowest.reshape(TREES, length).T:
            keys = (keys ^ level) * factors[0]
            keys ^= keys >> np.uint64(31)
        return [fingerprint(shingles), *keys.view(np.int64).tolist()]

    return sketch


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of ``sets``."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = count > 1
    place = np.cumsum(common) - 1
    held = common[column]
    row, column = row[held], place[column[held]]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), min(4096, int(common.sum()) - start)), dtype=np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _verifier(similarity: float):
    """A function that finds the links within the groups, or pairs of blocks, of a task."""
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, left, right), group in rows.groupby(["component", "left", "right"], sort=False):
            sets, kept, seen = [], [], set()
            for i, (node, words) in enumerate(zip(group["node"], group["words"], strict=True)):
                shingles = np.unique(shingle_hashes(words))
                if node not in seen and len(shingles) and fingerprint(shingles) == node:
                    seen.add(node)
                    sets.append(shingles)
                    kept.append(i)
            if len(sets) < 2:
                continue
            group = group.iloc[kept]
            shared, size = _shared(sets), np.array([len(s) for s in sets])
            near = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-6
            np.fill_diagonal(near, False)
            if left != right:
                block = group["block"].to_numpy()
                near &= block[:, None] != block[None, :]
            out.extend(linked_rows(near, group["node"].to_numpy(), group["copies"].to_numpy()))
        return pd.DataFrame(out, columns=["node", "links", "root"]).astype("int64")

    return verify


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Groups of texts whose sets of five-word shingles are alike.

    Returns doc_id, class_id (the smallest doc_id that links lead to), n_links
    (other documents with a Jaccard similarity of ``similarity`` or more) and
    kept (whether this document stands for its class), one row for each row.

    Texts with the same shingles are compared once. Every text is filed in
    ``TREES`` trees under prefixes of its MinHash signature; texts that share a
    prefix form a group, and within a group all pairs are compared by their
    shingles. Groups are never listed as pairs: tasks count links and pass on
    one edge for each text, and a group above ``BLOCK`` texts is split over
    tasks by pairs of blocks.

    Words are lower case, between white space; a text of fewer than five is one
    shingle. Null texts, texts without words and rows without an id link with
    nothing; their class_id is their doc_id. Repeated rows link with each other.
    """
    sketcher = _sketcher(prefix_length(similarity))

    @F.pandas_udf("array<long>")
    def sketch(words: pd.Series) -> pd.Series:
        return words.map(sketcher)

    filed = documents.select("doc_id", F.when(F.col("doc_id").isNotNull(), sketch(word_hashes(F.col("text")))).alias("s"))
    filed = stored(filed.select("doc_id", F.get("s", F.lit(0)).alias("node"), F.slice("s", 2, TREES).alias("keys")))
    units = filed.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("keys").alias("keys")
    )
    units = stored(units)

    leaves = units.select("node", F.explode("keys").alias("key"))
    shared = leaves.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    groups = components(leaves.join(shared, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = stored(groups.join(sizes, "component").join(units.select("node", "doc_id", "copies"), "node"))
    tasks = max(1, members.count() * 2 // BLOCK)
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = members.withColumn("other", other).select(
        "node", "doc_id", "copies", "component", "block", "blocks",
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
    )
    task = F.when(F.col("blocks") > 1, F.xxhash64("component", "left", "right")).otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks)))
    texts = documents.select("doc_id", "text").join(id_set(members.select("doc_id")), "doc_id", "left_semi")
    dealt = texts.join(paired.withColumn("task", task), "doc_id").repartition("task")
    dealt = dealt.select("task", "component", "left", "right", "block", "node", "copies", word_hashes(F.col("text")).alias("words"))
    links = stored(dealt.groupBy("task").applyInPandas(_verifier(similarity), "node long, links long, root long"))

    classes = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = units.select("node", "doc_id", "copies").join(classes, "node", "left").join(counts, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    named = named.join(first, "component").select("node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    found = filed.select("doc_id", "node").join(named, "node", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return found.select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept"),
    )
