"""Session helpers: the shared working folder and table loading."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def parallelism(spark: SparkSession) -> int:
    """Cores available to the session (the shuffle partition count where unknown)."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` so that every executor can reach it,
    or else from the folder given to ``SparkContext.setCheckpointDir``; the
    session must name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote session: only its configuration is visible
    if sc is not None:
        path = path or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder for job outputs")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/barlens/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def open_writers(spark: SparkSession, number: int) -> Iterator[None]:
    """Let each task of the writes inside keep ``number`` partition folders open.

    Spark otherwise sorts a task's rows by folder first, which holds or spills
    all of them. A task with more folders sorts only the rows that come after.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(number))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of every query inside as soon as it has ended.

    Spark otherwise keeps them until the driver happens to collect its garbage,
    so a job of many steps holds the shuffles of all of them on disk.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
