"""Where jobs write the tables they publish.

Jobs write into a shared folder that every executor can reach. The cluster
names it in ``spark.checkpoint.dir``; that folder also receives
``DataFrame.checkpoint()`` output, which cuts long lineages so that a lost
executor re-reads a written table instead of recomputing from the raw scan.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Bytes of input files for each partition that a shuffle starts with.
SHUFFLE_BYTES = 4 << 20
_STARTS_WITH = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _configured_dir(spark: SparkSession) -> str | None:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder under
    the system temp directory; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    path = _configured_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="marketframe-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and from its root, the same from every working folder."""
    found, fs = _hadoop_path(spark, path)
    return found.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle of this session starts with."""
    return int(spark.conf.get(_STARTS_WITH, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def fit_shuffles(spark: SparkSession, paths: list[str]) -> None:
    """Let the session's shuffles start with a partition for each ``SHUFFLE_BYTES`` of the files below ``paths``.

    Adaptive execution joins small partitions but does not split those of a window or
    an aggregate, so with a fixed number the memory of a task grows with the input. The
    number is only ever raised; it holds for what the session runs later, too.
    """
    found = [_hadoop_path(spark, path) for path in paths]
    size = sum(fs.getContentSummary(path).getLength() for path, fs in found if fs.exists(path))
    if size // SHUFFLE_BYTES > shuffle_partitions(spark):
        spark.conf.set(_STARTS_WITH, str(size // SHUFFLE_BYTES))


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of one job over one data folder, inside the shared folder."""
    key = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/marketframe/{job}/{key}"


def output_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Where one run of a job writes its tables: ``out_dir`` if given, else a new folder.

    Without ``out_dir`` no run touches what another has written, so a table that
    is still being read stays whole. Old runs may be removed when nobody reads
    them any more.
    """
    return out_dir.rstrip("/") if out_dir else f"{job_dir(spark, job, data_dir)}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def exists(path: str, spark: SparkSession) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    found, fs = _hadoop_path(spark, path)
    return bool(fs.exists(found))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what lies in ``folder``; none if it does not exist."""
    found, fs = _hadoop_path(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(found)) if fs.exists(found) else []


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; readers see it or they do not."""
    found, fs = _hadoop_path(spark, path)
    if not fs.createNewFile(found):
        raise FileExistsError(path)
