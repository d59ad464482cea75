"""File utilities that work on any Hadoop file system Spark is configured for."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Data files, partition directories, and artifacts of completed or interrupted writes.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_SUCCESS,_temporary,.spark-staging-*,.*.crc}"
# Marker, metadata and staging files created by writers and operating systems.
_MARKER_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|(spark_|common_)?metadata|(started|committed)_.*)"
    r"|\.(.*\.crc|spark-staging-.*|DS_Store)"
)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().toString() if sorted_statuses else None


def list_hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """List the files and directories under `path` that Spark readers silently skip.

    Spark skips names starting with `_` or `.`. Marker files such as `_SUCCESS` are not listed.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        return [path] if hadoop_path.getName()[0] in "_." else []
    parent_glob, hidden_paths = escape_glob(path.rstrip("/")), []
    while find_last_matching_path(spark, parent_glob):
        hidden_paths += glob_paths(spark, f"{parent_glob}/[_.]*")
        parent_glob += "/[^_.]*"
    return [
        entry
        for entry in hidden_paths
        if not _MARKER_FILE_PATTERN.fullmatch(entry.rpartition("/")[2])
    ]


def require_path_exists(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"input path does not exist: {path}")


def require_non_overlapping_paths(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise if the paths overlap, as writing would destroy the input or mix results into it."""
    source_dir, target_dir = (
        f"{qualify_path(spark, path)}/" for path in (source, target)
    )
    if source_dir.startswith(target_dir) or target_dir.startswith(source_dir):
        raise ValueError(f"output {target} overlaps input {source}")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the directory contains anything other than the output of a previous Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    spark_output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_SPARK_OUTPUT_GLOB)
    if len(fs.listStatus(hadoop_path)) > len(
        fs.listStatus(hadoop_path, spark_output_filter)
    ):
        raise FileExistsError(
            f"{path} is not the output of an earlier run, so it is not replaced"
        )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, creating parent directories and overwriting any existing target file."""
    target_fs, target_path = _get_fs_and_path(spark, target)
    if target_fs.isDirectory(target_path):
        raise IsADirectoryError(f"expected a file name, found the folder {target}")
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        target_fs,
        target_path,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def make_unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"


def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted on application exit."""
    path = make_unique_path(parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scoped_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete it when the block exits."""
    path = temporary_folder(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
