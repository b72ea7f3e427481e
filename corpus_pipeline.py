"""From raw documents to the shards of a training mix.

Toxic documents go, one document of each near-duplicate group stays, documents
with benchmark passages go, the sources are mixed to their target weights, and
what is left is put into shards. Each stage takes the documents that the stage
before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.contamination import leaked_passages
from marketframe.llm.mixing import mix_sources
from marketframe.llm.neardup import near_duplicates
from marketframe.llm.sharding import assign_shards
from marketframe.llm.tables import id_set, read_documents, read_labels, stored
from marketframe.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 24


def row_key() -> Column:
    """A row's own key: its id may be null or repeated with another text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose key is in ``rejected`` (doc_id)."""
    key = rejected.select(F.xxhash64("doc_id").alias("_key"))
    return docs.withColumn("_key", F.xxhash64(row_key())).join(id_set(key), "_key", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance to be toxic is below one half, by a grammar learned from the labels.

    Null and empty texts stay, as do repeated rows and all columns.
    """
    grammar = fit_toxicity(docs, read_labels(spark, sf_dir, "toxic"))
    return score_toxicity(docs, grammar, "_toxicity").filter("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate class; rows that repeat an id and its text stay once.

    Null texts and texts without words are no duplicates of others.
    """
    keyed = docs.select(row_key().alias("doc_id"), "text")
    left = without(docs, near_duplicates(keyed).filter("not kept"))
    if keyed.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return left
    return left.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark, also among those that repeat an id or have none."""
    return without(docs, leaked_passages(docs.select(row_key().alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: never, once, or repeated.

    Rows that share an id and a source are taken together. Texts without words are
    never taken.
    """
    taken = mix_sources(docs).filter("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").cast("int").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    repeated = docs.join(taken, same).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
    return repeated.select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their place in it; those without an id share one shard."""
    return assign_shards(docs, ["doc_id"], [1.0] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; each result is written and read back."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
