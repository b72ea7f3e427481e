"""Tables that the operators read, and those they keep between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.workspace import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet into the shared folder and read back.

    Cuts the lineage: work behind it is done once, and a lost executor reads
    the files again instead of repeating it. The files stay until the shared
    folder is cleaned, because later reads may still need them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Ids up to this number are sent to every executor (about 50 MB); more are joined by shuffling.
BROADCAST_IDS = 2_000_000


def id_set(ids: DataFrame) -> DataFrame:
    """Distinct rows of ``ids`` to filter a table of texts by.

    Counted first: if there are few, the texts stay where they are read.
    """
    ids = stored(ids.distinct())
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def named_labels(labels: DataFrame, name: str) -> DataFrame:
    """The 0/1 column ``name`` of ``labels`` as (doc_id, label), each id once; 0 where rows disagree."""
    known = labels.select("doc_id", F.col(name).alias("label")).filter(F.col("label").isin(0, 1))
    return known.groupBy("doc_id").agg(F.min("label").alias("label"))


def read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``named_labels`` of the ``labels`` table of a data folder."""
    return named_labels(spark.read.parquet(f"{data_dir}/labels.parquet"), name)
