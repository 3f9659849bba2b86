"""Intermediate tables stored in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lanewise.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], files.TemporaryFolder] = {}
_scoped_folder: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits or the application ends.
    """
    scratch_dir = _scoped_folder.get() or _application_folder(spark)
    return files.join(scratch_dir.path, f"{prefix}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Required for long-running jobs."""
    scratch_dir = files.TemporaryFolder(spark, _application_folder(spark).path)
    token = _scoped_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it supports column
    pruning and has a known size, which determines the downstream join or sort strategy.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs), prefix), observation.get


def checkpoint(spark: SparkSession, cached_rdd: RDD) -> None:
    """Checkpoint an RDD to shared storage, truncating its lineage once the next job computes it."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_application_folder(spark).path)
    cached_rdd.checkpoint()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp dir."""
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return configured_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")


def _application_folder(spark: SparkSession) -> files.TemporaryFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = files.TemporaryFolder(spark, checkpoint_dir)
    return _application_folders[key]
