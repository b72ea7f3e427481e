"""Sets of tables that readers see whole or not at all.

A run writes its tables into a folder of its own. When all are complete, it
creates one empty file whose name points to that folder; the last name is the
current set. A run that stops halfway leaves no such file, so readers stay with
the set before, and a reader that has begun keeps the folder it began with.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.workspace import create_file, file_names


class PublishedSet(NamedTuple):
    """The folder of one complete run, and the state of the inputs that it was made from."""

    path: str
    inputs: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{name}")


def new_run(base: str) -> str:
    """A folder below ``base`` that no other run writes to."""
    return f"{base}/run-{uuid.uuid4().hex}"


def publish(spark: SparkSession, run: str, inputs: str = "") -> PublishedSet:
    """Make the tables in the folder ``run`` the current set of its base."""
    base, name = run.rsplit("/", 1)
    names = file_names(spark, f"{base}/current")
    number = int(names[-1].split(".")[0]) + 1 if names else 0
    create_file(spark, f"{base}/current/{number:012d}.{name}.{inputs}")
    return PublishedSet(run, inputs)


def current_set(spark: SparkSession, base: str) -> PublishedSet | None:
    """The set that was published last below ``base``."""
    names = file_names(spark, f"{base}/current")
    if not names:
        return None
    _, run, inputs = names[-1].split(".", 2)
    return PublishedSet(f"{base}/{run}", inputs)


def inputs_state(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file below ``paths`` is added, replaced or removed.

    Only names, sizes and times of the files are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    number = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count("*").alias("files"), F.xxhash64(F.sum(number)).alias("state")).first()
    return f"{found.files}-{found.state & (1 << 64) - 1:016x}"
