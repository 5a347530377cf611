"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from mastgrid.session import session_defaults

Materializer = Callable[[DataFrame], DataFrame]

# Spark local property holding the temp directory of the active short_lived block. Inherited by child threads.
_TEMP_DIR_KEY = "mastgrid.shortLivedFolder"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="mastgrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent = spark.sparkContext.getLocalProperty(_TEMP_DIR_KEY) or get_checkpoint_dir(
        spark
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared scratch directory, truncating its lineage."""
    if rows.sparkSession.sparkContext.getLocalProperty(_TEMP_DIR_KEY):
        return materialize_as_parquet(rows)
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Return the materialized DataFrame, followed by the values of small aggregates observed in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates))
    return materialize(rows.observe(observation, *metrics)), *observation.get.values()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count."""
    return materialize_with_metrics(rows, count("*"))


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize as Parquet. Slower than :func:`materialize`, but gives accurate size statistics for join planning."""
    return _write_and_reload_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write deletes its shuffle files as soon as it finishes."""
    return session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stored(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize_as_parquet`, but also delete the upstream shuffle files to free disk space."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize_as_parquet(rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` for a job's intermediate results, which are deleted on exit."""
    with _temp_dir(spark) as temp_dir:

        def store(rows: DataFrame) -> DataFrame:
            with eager_shuffle_cleanup(rows.sparkSession):
                return _write_and_reload_parquet(rows, f"{temp_dir}/{uuid.uuid4().hex}")

        yield store


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Redirect everything this thread materializes in the block to a temp directory that is deleted on exit."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_TEMP_DIR_KEY)
    with _temp_dir(spark) as temp_dir:
        sc.setLocalProperty(_TEMP_DIR_KEY, temp_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_TEMP_DIR_KEY, previous_dir)


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write a DataFrame with ``write_fn`` and return the row count observed in the same pass."""
    observation = Observation()
    write_fn(rows.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


@contextmanager
def _temp_dir(spark: SparkSession) -> Iterator[str]:
    temp_dir = new_scratch_path(spark, "work")
    try:
        yield temp_dir
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_reload_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
