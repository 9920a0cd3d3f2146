"""Working storage that every executor can reach, below the session's ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokehouse import folders
from spokehouse.session import overridden

# Writes a DataFrame under the given name and returns it as read back from storage.
Materializer = Callable[[DataFrame, str], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    In local mode, falls back to a temporary directory. On a cluster it must be set explicitly,
    since executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/spokehouse/{purpose}-{uuid.uuid4().hex}"
    return folders.qualify_path(spark, path)


def create_scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create an empty database in scratch storage and return its name."""
    name = f"spokehouse_{purpose}_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{path}}",
        path=new_scratch_path(spark, purpose),
    )
    return name


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    The result survives executor loss, and Spark plans joins using its actual size.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, purpose))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it completes.

    A job that materializes its steps then only needs enough disk space for its largest step.
    """
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Like ``materialize``, but for intermediate results needed only within a ``with`` block.

    Results are written to a new directory that is deleted on exit. The block also runs under
    ``eager_shuffle_cleanup``.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        with eager_shuffle_cleanup(spark):
            yield lambda rows, name: _store(rows, f"{scratch_dir}/{name}")
    finally:
        fs, hadoop_path = folders.get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationState:
    """Checkpoints the state of an iterative job, keeping only the latest iteration."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._steps = 0

    def step(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize the next state and collect aggregate ``metrics`` in the same pass."""
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        materialized = _store(rows, f"{self._folder}/{self._steps}")
        if self._steps:
            self._discard_previous_step()
        self._steps += 1
        return materialized, observation.get if metrics else {}

    def _discard_previous_step(self) -> None:
        fs, previous_path = folders.get_fs_and_path(
            self._spark, f"{self._folder}/{self._steps - 1}"
        )
        fs.delete(previous_path, True)


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
