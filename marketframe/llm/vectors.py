"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.graph import components, linked_rows
from marketframe.llm.tables import stored

#: Leading principal dimensions that order the vectors and bound the blocks.
LEAD = 6
#: Vectors of a block, the unit that tasks join.
BLOCK = 1000
#: Intervals of this many vectors are compared outright.
LEAF = 64
#: Vectors that the principal dimensions are fitted on. They decide the speed, not the result.
SAMPLE = 5000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled by their largest component first, so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def principal_axes(units: DataFrame) -> dict[int, np.ndarray]:
    """The ``LEAD`` directions of largest spread, for each vector length in a sample of ``SAMPLE``."""
    rows = units.orderBy(F.xxhash64("node", F.lit("axes"))).limit(SAMPLE).select("vector").toPandas()["vector"]
    axes = {}
    for size in {len(v) for v in rows}:
        sample = _unit(np.stack([v for v in rows if len(v) == size]))
        axes[size] = np.linalg.eigh(np.cov(sample.T).reshape(size, size) if len(sample) > 1 else np.eye(size))[1][:, ::-1][:, :LEAD]
    return axes


def _placed(axes: dict[int, np.ndarray], reach: float):
    """Adds each vector's leading coordinates and its grid cell to the rows."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            lead = []
            for vector in rows["vector"]:
                unit = _unit(np.asarray(vector, dtype=float)[None])
                at = (unit @ axes.get(len(vector), np.eye(len(vector))[:, :LEAD]))[0]
                lead.append(np.pad(at, (0, LEAD - len(at))))
            yield rows.assign(lead=lead, cell=[np.floor(x / reach).astype(np.int32) for x in lead])

    return place


def _in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers runs of at most ``BLOCK`` sorted rows of the same label and length."""
    block, filled, last = TaskContext.get().partitionId() << 32, 0, None
    for rows in batches:
        numbers, places = [], []
        for group in zip(rows["label"], rows["size"], strict=True):
            if filled == BLOCK or group != last:
                block, filled, last = block + 1, 0, group
            filled += 1
            numbers.append(block)
            places.append(filled)
        yield rows.drop(columns="cell").assign(block=numbers, place=places)


def grid_join(a: np.ndarray, b: np.ndarray, lead_a: np.ndarray, lead_b: np.ndarray, cosine: float, reach: float, near: np.ndarray) -> None:
    """Marks in ``near`` the pairs of two sorted sequences that are alike.

    Halves the longer sequence until both are short, and turns back where the
    leading coordinates alone keep the two further apart than ``reach``.
    """
    gap = np.maximum(lead_a.min(axis=0) - lead_b.max(axis=0), lead_b.min(axis=0) - lead_a.max(axis=0)).clip(0)
    if gap @ gap > reach * reach:
        return
    if max(len(a), len(b)) <= LEAF:
        near |= a @ b.T >= cosine
    elif len(a) >= len(b):
        h = len(a) // 2
        grid_join(a[:h], b, lead_a[:h], lead_b, cosine, reach, near[:h])
        grid_join(a[h:], b, lead_a[h:], lead_b, cosine, reach, near[h:])
    else:
        h = len(b) // 2
        grid_join(a, b[:h], lead_a, lead_b[:h], cosine, reach, near[:, :h])
        grid_join(a, b[h:], lead_a, lead_b[h:], cosine, reach, near[:, h:])


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Groups of vectors of one label that point the same way.

    ``vectors`` has vec_id, embedding and label. Returns vec_id, n_links (other
    vectors of the label with a cosine of ``cosine`` or more, in double
    precision), component_id (the smallest vec_id that links lead to) and kept
    (whether that is the vector itself), one row for each row.

    Equal vectors are joined once. The others are sorted by grid cells as wide
    as the largest distance of a link and cut into blocks; pairs of blocks whose
    bounds are within that distance go to tasks, which join them recursively and
    hand on counts and one edge for each vector, never pairs.

    Rows whose id, label or vector is null and vectors without a direction link
    with nothing, nor do vectors of different lengths. Repeated rows link with
    each other. Other columns are ignored.
    """
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    doubles = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + 0.0)
    rows = vectors.select("vec_id", "label", doubles.alias("vector"))
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
    rows = stored(rows.select("vec_id", "label", "vector", F.when(fit, F.xxhash64("label", "vector")).alias("node")))
    units = stored(
        rows.filter("node is not null").groupBy("node").agg(
            F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
    )

    sized = units.select("node", "label", F.size("vector").alias("size"), "copies", "vector")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sized.schema)
    placed = sized.mapInPandas(_placed(principal_axes(units), reach), f"{kinds}, lead array<double>, cell array<int>")
    ordered = placed.repartitionByRange("label", "size", "cell", "node").sortWithinPartitions("label", "size", "cell", "node")
    blocks = stored(ordered.mapInPandas(_in_blocks, f"{kinds}, lead array<double>, block long, place long"))

    bounds = [F.struct(F.min(F.col("lead")[i]).alias("low"), F.max(F.col("lead")[i]).alias("high")) for i in range(LEAD)]
    boxes = blocks.groupBy("block", "label", "size").agg(F.array(*bounds).alias("box"))

    def cells(wider: int) -> Column:
        low, high = F.col("box")[0]["low"], F.col("box")[0]["high"]
        return F.explode(F.sequence(F.floor(low / reach) - wider, F.floor(high / reach) + wider)).alias("cell")

    left = boxes.select("label", "size", F.col("block").alias("a"), F.col("box").alias("box_a"), cells(1))
    right = boxes.select("label", "size", F.col("block").alias("b"), F.col("box").alias("box_b"), cells(0))
    gaps = F.zip_with("box_a", "box_b", lambda x, y: F.greatest(x["low"] - y["high"], y["low"] - x["high"], F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g)
    pairs = left.join(right, ["label", "size", "cell"]).filter((F.col("a") <= F.col("b")) & (apart <= reach * reach)).select("a", "b").distinct()
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))

    def join(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(["block", "place"])
        unit, lead = _unit(np.stack(pair["vector"])), np.stack(pair["lead"])
        cut = int((pair["block"] == pair["a"]).sum())
        near = np.zeros((len(pair), len(pair)), dtype=bool)
        if cut == len(pair):
            grid_join(unit, unit, lead, lead, cosine, reach, near)
            np.fill_diagonal(near, False)
        else:
            grid_join(unit[:cut], unit[cut:], lead[:cut], lead[cut:], cosine, reach, near[:cut, cut:])
            near |= near.T
        return pd.DataFrame(linked_rows(near, pair["node"].to_numpy(), pair["copies"].to_numpy()), columns=["node", "links", "root"])

    dealt = sides.join(blocks.select("block", "place", "node", "copies", "vector", "lead"), "block")
    links = stored(dealt.groupBy("a", "b").applyInPandas(join, "node long, links long, root long"))

    found = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = units.select("node", "copies", "first_id").join(found, "node", "left").join(counts, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(first, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    result = rows.select("vec_id", "node").join(named, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
