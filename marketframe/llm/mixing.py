"""Mixing sources to target weights by dependent rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.tables import stored

#: Documents whose fractions one group of the reduction tree settles, on average.
FAN_IN = 64
#: Documents above this share of their source are settled before all others.
LARGE = 0.002


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sources`` holds source and source_size. Sources in code point order, null
    last, take ``weights`` in turn and share the sum of all sizes by them. No
    target is above ``most`` times its source's size; what is over goes to the
    others by weight. With the sources in order of ``most * size / weight``
    those that reach their limit come first, so running sums find the level of
    the rest: the highest that its own source can take.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("top", F.col("source_size") * float(most))
    by_limit = Window.orderBy(F.col("top") / F.col("w"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("top").over(earlier), F.lit(0.0))) / F.sum("w").over(later)
    leveled = weighed.withColumn("level", level)
    held = leveled.withColumn("level", F.max(F.when(F.col("level") * F.col("w") <= F.col("top"), F.col("level"))).over(everything))
    return held.select("source", "source_size", F.least(F.coalesce(F.col("level") * F.col("w"), F.col("top")), "top").alias("target"))


def _settle(units: DataFrame, group: Sequence[Column], level: int) -> DataFrame:
    """One level of the tree: each group's fractions are settled but for one.

    Units (id, size, share) meet in pairs. The pair moves words from one to the
    other, keeping their sum, until one share is 0 or 1; which way is drawn so
    that each share keeps its mean. The other unit goes on to the next pair.
    Returns the settled units with ``share`` 0 or 1 and ``open`` false, and one
    open unit for each group.
    """
    unit = F.struct("share", "size", "id")
    keyed = units.select("source", *[g.alias(f"g{i}") for i, g in enumerate(group)], unit.alias("u"))
    grouped = keyed.groupBy("source", *[f"g{i}" for i in range(len(group))]).agg(
        F.array_sort(F.collect_list("u"), lambda x, y: F.when(x["size"] > y["size"], -1).when(x["size"] < y["size"], 1).when(x["id"] < y["id"], -1).when(x["id"] > y["id"], 1).otherwise(0)).alias("us")
    )

    def meet(state: Column, new: Column) -> Column:
        old = state["last"]
        up = F.least((1 - old["share"]) * old["size"], new["share"] * new["size"])
        down = F.least(old["share"] * old["size"], (1 - new["share"]) * new["size"])
        draw = (F.shiftrightunsigned(F.xxhash64(old["id"], new["id"], F.lit(level)), 11) + 0.5) / float(1 << 53)

        def moved(step: Column) -> Column:
            def settled(x: Column, move: Column) -> Column:
                share = x["share"] + move / x["size"]
                rounded = F.when(share < 1e-9, 0.0).when(share > 1 - 1e-9, 1.0).otherwise(share)
                return F.struct(rounded.alias("share"), x["size"].alias("size"), x["id"].alias("id"))

            a, b = settled(old, step), settled(new, -step)
            done = (a["share"] == 0) | (a["share"] == 1)
            return F.struct(F.when(done, a).otherwise(b).alias("done"), F.when(done, b).otherwise(a).alias("last"))

        step = F.when(draw * (up + down) < down, up).otherwise(-down)
        return F.transform(F.array(moved(step)), lambda m: F.struct(m["last"].alias("last"), F.concat(state["done"], F.array(m["done"])).alias("done")))[0]

    first = F.col("us")[0]
    empty = F.filter(F.slice("us", 1, 1), lambda _: F.lit(False))
    folded = grouped.select(
        "source",
        F.aggregate(F.slice("us", F.lit(2), F.greatest(F.size("us") - 1, F.lit(0))), F.struct(first.alias("last"), empty.alias("done")), meet).alias("s"),
    )
    marked = F.concat(
        F.transform("s.done", lambda u: F.struct(u.alias("u"), F.lit(False).alias("open"))),
        F.array(F.struct(F.col("s.last").alias("u"), F.lit(True).alias("open"))),
    )
    return folded.select("source", F.explode(marked).alias("m")).select(
        "source", "m.u.id", "m.u.size", "m.u.share", "m.open"
    )


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How often the mix takes each document, so that sources meet their targets.

    Returns doc_id, source, size, source_size, target, copies and taken (copies
    times size), one row for each doc_id of a source. Every document of a source
    has the same expected number of copies, target / source_size. Its whole part
    is taken outright; the fractions are rounded by pivotal sampling in a tree of
    groups of about ``FAN_IN`` documents, each of which hands one open document
    to the next level. Documents above ``LARGE`` of their source, of which there are
    few, are settled first; the others then take what is left of the target. So a
    source misses its target by less than the size of its last open document, which
    is none of the large ones, unless these alone are most of the source. Draws come
    from hashes of ids, so reruns agree.

    Rows that repeat a doc_id within a source are taken together, and so are
    those without an id. Documents without words are taken never. Other columns
    are ignored; an empty table gives an empty result.
    """
    sized = stored(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = stored(source_targets(sources.drop("n"), weights, most).join(sources.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    largest = targets.agg(F.max("n")).first()[0] or 0
    goal = targets.select(F.col("source").alias("s"), "source_size", "target", "n")
    units = sized.join(goal, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    is_large = F.col("size") > F.col("source_size") * LARGE
    payload = F.struct("doc_id", "whole", "source_size", "target", "n")

    def waiting_at(rows: DataFrame, rate: Column) -> DataFrame:
        part = rate - F.floor(rate)
        near = F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part)
        rows = rows.withColumns({"whole": F.when(F.col("size") > 0, F.floor(rate)).otherwise(0), "share": F.when(F.col("size") > 0, near).otherwise(0.0)})
        return rows.select("source", F.col("size").cast("double").alias("size"), "share", payload.alias("id"))

    def tossed(rows: DataFrame) -> DataFrame:
        draw = (F.shiftrightunsigned(F.xxhash64("id.doc_id", F.lit("last")), 11) + 0.5) / float(1 << 53)
        return rows.withColumn("share", F.when(F.col("share").isin(0.0, 1.0), F.col("share")).otherwise((draw < F.col("share")).cast("double")))

    large = waiting_at(units.filter(is_large), F.col("target") / F.col("source_size"))
    large = stored(tossed(_settle(large, [F.lit(0)], -1)).select("source", "id", "size", "share"))
    used = large.groupBy("source").agg(F.sum("size").alias("large_size"), F.sum((F.col("id.whole") + F.col("share")) * F.col("size")).alias("used"))
    used = F.broadcast(used.withColumnRenamed("source", "s"))
    small = units.filter(~is_large).join(used, F.col("source").eqNullSafe(F.col("s")), "left")
    left = (F.col("target") - F.coalesce("used", F.lit(0.0))) / F.nullif(F.col("source_size") - F.coalesce("large_size", F.lit(0.0)), F.lit(0.0))
    waiting = waiting_at(small, F.least(F.greatest(F.coalesce(left, F.lit(0.0)), F.lit(0.0)), F.lit(float(most))))
    whole = (F.col("share") == 0) | (F.col("share") == 1)
    done, waiting, level = [large, waiting.filter(whole)], waiting.filter(~whole), 0
    while True:
        groups = F.ceil(F.col("id.n") / float(FAN_IN ** (level + 1)))
        tree = stored(_settle(waiting, [F.pmod(F.xxhash64("id.doc_id"), groups)], level))
        level += 1
        done.append(tree.filter("not open").drop("open"))
        waiting = tree.filter("open").drop("open")
        if FAN_IN**level >= largest:
            break
    done.append(tossed(waiting))
    settled = done[0].select("source", "id", "size", "share")
    for table in done[1:]:
        settled = settled.unionByName(table.select("source", "id", "size", "share"))
    copies = (F.col("id.whole") + F.col("share")).cast("long")
    return settled.select(
        "id.doc_id", "source", F.col("size").cast("long").alias("size"), "id.source_size", "id.target",
        copies.alias("copies"), (copies * F.col("size").cast("long")).alias("taken"),
    )
