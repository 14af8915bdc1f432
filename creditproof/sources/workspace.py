"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from creditproof.session import run_in_parallel

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Where none is named, a single-machine session gets a temporary folder. A cluster gets an error,
    because its executors could not see such a folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="creditproof-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if provided, otherwise a unique path in the shared directory."""
    return (
        f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
        if chosen is None
        else chosen
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory to avoid recomputation downstream."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_temp_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared directory. The table is deleted on application exit.

    This costs more than :func:`materialize`, but the table is compact, supports column pruning, and gives the
    optimizer accurate size statistics. Iterative self-joins need those, or their size estimates square on each
    iteration. Upstream shuffle files are cleaned up immediately, so a long job needs disk for one step at a time.
    """
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    previous_cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.mode("errorifexists").parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup_setting)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(
    spark: SparkSession, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and :func:`materialize` independent DataFrames in parallel, and return them keyed by name."""
    jobs = [lambda build=build: materialize(build()) for build in builders.values()]
    return dict(zip(builders, run_in_parallel(spark, jobs)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, on any Hadoop-compatible file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write ``content`` to a new file and return its fully qualified URI. The file must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
