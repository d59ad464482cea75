"""Intermediate tables on shared cluster storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardline.sources import files
from wardline.sources.parquet_files import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends, or else as long as the application.
    """
    if scope_dir := _scope.get():
        return files.make_unique_path(scope_dir, label)
    return files.temporary_folder(
        spark, _get_checkpoint_dir(spark), f"wardline-{label}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this block on exit. Required for long-running jobs."""
    with files.scoped_folder(
        spark, _get_checkpoint_dir(spark), "wardline-scope"
    ) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch Parquet table to compute it once and truncate its lineage.

    Unlike `checkpoint()`, Parquet supports column pruning and predicate pushdown for downstream
    reads, and gives the planner accurate size statistics.
    """
    return write_parquet(df, f"{new_scratch_dir(df.sparkSession, label)}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
