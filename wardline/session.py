"""SparkSession setup for the CLI, plus configuration and concurrency helpers for any session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import RLock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# These can only be set at session startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows planning of the wide visit table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load overflows the default codegen cache of 100 classes, so every batch would
    # recompile them and run them without JIT optimization.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, each stream would recompile the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}
# These only affect performance, never results.
TUNING_CONFIG = {
    # Whole-stage codegen over the 50 visit columns can produce methods too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is below this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches per department and year exceed the default of 128 groups, after which Spark falls
    # back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}

_config_lock = RLock()


def create_session_builder(app_name: str = "wardline") -> SparkSession.Builder:
    return SparkSession.builder.appName(app_name).config(map=STARTUP_CONFIG)


def apply_tuning_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = TUNING_CONFIG
) -> SparkSession:
    """Apply `defaults` for config keys that neither the cluster nor the caller has set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session config. Streams started in the block keep the overrides."""
    with _config_lock:
        original_config = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_config.items():
                spark.conf.set(key, value)


@contextmanager
def fewer_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> Iterator[None]:
    """Temporarily cap the number of shuffle partitions at `max_partitions`."""
    with _config_lock:
        with settings(
            spark,
            {
                SHUFFLE_PARTITIONS_KEY: min(
                    get_shuffle_partitions(spark), max_partitions
                )
            },
        ):
            yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to avoid leaving cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run `action` concurrently for each name (e.g. each table) and return the results by name."""
    actions = {name: partial(action, name) for name in names}
    return dict(zip(actions, run_concurrently(spark, *actions.values()), strict=True))
