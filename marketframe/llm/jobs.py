"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.bytepairs import read_ranks, token_digests
from marketframe.llm.contamination import leaked_passages
from marketframe.llm.divergence import audit_sources
from marketframe.llm.language import fit_languages, identify_language
from marketframe.llm.licences import scan_licences
from marketframe.llm.mixing import mix_sources
from marketframe.llm.neardup import near_duplicates
from marketframe.llm.passages import repeated_passages
from marketframe.llm.quality import fit_quality, score_quality
from marketframe.llm.resampling import resample
from marketframe.llm.samples import fold
from marketframe.llm.sharding import shard_index
from marketframe.llm.tables import read_documents, read_labels
from marketframe.llm.toxicity import fit_toxicity, score_toxicity
from marketframe.llm.vectors import near_vectors


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources at weights 1, 2, 3 takes from each document, at most three times its size."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document, to keep or drop it by what its licence allows."""
    return scan_licences(read_documents(spark, data_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, which would spoil an evaluation."""
    return leaked_passages(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of 24 that holds each document, and its place there."""
    return shard_index(read_documents(spark, data_dir), 24)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with its number of links."""
    return near_duplicates(read_documents(spark, data_dir))


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every vector, with its number of links."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that other documents hold too, to cut all but one of them."""
    return repeated_passages(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is well written, learned from two thirds of the labels."""
    held_out = fold("doc_id", 3) == 1
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    network = fit_quality(texts, read_labels(spark, data_dir, "quality").filter(~held_out))
    scored = score_quality(texts, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that name theirs."""
    documents, held_out = read_documents(spark, data_dir), fold("doc_id", 5) == 0
    named = documents.select("doc_id", "text", F.col("lang").alias("label"))
    found = identify_language(documents.select("doc_id", "text"), fit_languages(named.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labels."""
    held_out = fold("doc_id", 5) == 0
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    grammar = fit_toxicity(texts, read_labels(spark, data_dir, "toxic").filter(~held_out))
    scored = score_toxicity(texts, grammar)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of what they decode to.

    ``tokenizer_dir`` holds the rank file; by default it is the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(read_documents(spark, data_dir), ranks)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark texts."""
    return resample(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of a language differ in their words, and by which words."""
    return audit_sources(read_documents(spark, data_dir))
