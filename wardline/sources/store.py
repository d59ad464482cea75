"""A Parquet table store with atomic multi-table commits.

A load writes several tables and can be interrupted between any two. Data is therefore written to
immutable directories (parts), and a load commits by adding a small manifest that lists each table's
parts. Readers use the latest manifest, so they never see uncommitted files.
A store supports one writer at a time and never deletes data.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.schema import to_ddl
from wardline.session import run_concurrently_by_name
from wardline.sources import files

MAX_PARTS = 32
FILE_NAME_COLUMN = "_metadata.file_name"


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, partition columns, and part directories with their row counts.

    `superseded` maps the files in those parts that have since been rewritten to their row counts.
    """

    columns: Mapping[str, str]
    partition_by: Sequence[str]
    parts: Mapping[str, int]
    superseded: Mapping[str, int] = field(default_factory=dict)


class TableStore:
    """The tables under `root` as of the latest manifest, plus this instance's uncommitted changes.

    `progress` holds metadata committed with the tables, such as which batches have been loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("the target folder for the tables is not configured")
        self.spark = spark
        self.root = root.rstrip("/")
        self._open()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self, name: str, partition_filter: Callable[[int], bool] | None = None
    ) -> DataFrame:
        """Read a table. Pruning with `partition_filter` requires one integer partition column."""
        if name not in self:
            raise FileNotFoundError(f"no table {name} has been loaded into {self.root}")
        return self._scan(name, self.tables[name], partition_filter)

    def row_count(self, name: str) -> int:
        metadata = self.tables.get(name)
        return (
            sum(metadata.parts.values()) - sum(metadata.superseded.values())
            if metadata
            else 0
        )

    def quarantine_folder(self) -> str:
        """Return the next load's quarantine directory, separate from those of previous loads."""
        return f"{self.root}/_quarantine/{self.version + 1:010d}"

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the changes made in this block atomically, or roll them back if it fails."""
        try:
            yield
            state = {
                "version": self.version + 1,
                "progress": self.progress,
                "tables": self.tables,
            }
            manifest_path = f"{self.root}/_manifests/{self.version + 1:010d}.json"
            files.create_text(
                self.spark, manifest_path, json.dumps(state, default=asdict)
            )
        finally:
            self._open()

    def replace(
        self, name: str, df: DataFrame, hidden_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and return the written rows. Later reads omit `hidden_columns`."""
        new_metadata = self._write(name, df)
        self.tables[name] = replace(
            new_metadata, columns=dict(df.drop(*hidden_columns).dtypes)
        )
        return self._scan(name, new_metadata)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently_by_name(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        metadata = self.tables.get(
            name, TableMetadata(dict(df.dtypes), partition_by, {})
        )
        if metadata.columns != dict(df.dtypes):
            raise ValueError(
                f"the new rows of {name} have other columns than the stored ones"
            )
        new_metadata = self._write(name, df, metadata.partition_by)
        self.tables[name] = replace(
            metadata, parts={**metadata.parts, **new_metadata.parts}
        )
        return self._scan(name, new_metadata)

    def take(self, name: str) -> DataFrame:
        """Remove a table from the store and return its rows for rewriting."""
        return self._scan(name, self.tables.pop(name))

    def take_small_parts(self, name: str) -> DataFrame | None:
        """Remove the table's `MAX_PARTS // 2` smallest parts and return their rows for rewriting.

        Return None, removing nothing, if the table has at most `MAX_PARTS` parts or has
        superseded files.
        """
        metadata = self.tables[name]
        if len(metadata.parts) <= MAX_PARTS or metadata.superseded:
            return None
        parts_by_size = sorted(metadata.parts.items(), key=lambda part: part[1])
        self.tables[name] = replace(
            metadata, parts=dict(parts_by_size[MAX_PARTS // 2 :])
        )
        return self._scan(
            name, replace(metadata, parts=dict(parts_by_size[: MAX_PARTS // 2]))
        )

    def take_files(
        self, name: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Supersede files with a row matching `row_filter` and return all their rows for rewriting.

        The table must be unpartitioned.
        """
        metadata = self.tables[name]
        table_df = self.read(name).withColumn("_file", F.col(FILE_NAME_COLUMN))
        matched_files = [
            file
            for (file,) in row_filter(table_df).select("_file").distinct().collect()
        ]
        rewrite_df = table_df.where(F.col("_file").isin(matched_files))
        row_counts = dict(rewrite_df.groupBy("_file").count().collect())
        self.tables[name] = replace(
            metadata, superseded={**metadata.superseded, **row_counts}
        )
        return rewrite_df.drop("_file")

    def merge_small_parts(self) -> None:
        """Compact the smallest parts into one for each table with more than `MAX_PARTS` parts."""
        for name, metadata in self.tables.items():
            if (small_parts_df := self.take_small_parts(name)) is not None:
                self.append(
                    name, small_parts_df.hint("rebalance", *metadata.partition_by)
                )

    def unused_folders(self) -> list[str]:
        """List orphaned part directories left by rewrites and interrupted loads.

        Only delete them while no job is using the store.
        """
        active_parts = {
            part for metadata in self.tables.values() for part in metadata.parts
        }
        part_dirs = files.glob_paths(self.spark, f"{self.root}/*/part=*")
        return [
            path for path in part_dirs if path.rpartition("/")[2] not in active_parts
        ]

    def _open(self) -> None:
        manifest_path = files.find_last_matching_path(
            self.spark, f"{self.root}/_manifests/*.json"
        )
        state = (
            json.loads(files.read_text(self.spark, manifest_path))
            if manifest_path
            else {}
        )
        self.version: int = state.get("version", 0)
        self.progress: dict[str, Any] = state.get("progress", {})
        self.tables = {
            name: TableMetadata(**metadata)
            for name, metadata in state.get("tables", {}).items()
        }

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> TableMetadata:
        part = f"part={self.version + 1:010d}-{uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(observation, F.expr("count(*) AS total"))
        observed_df.write.partitionBy(*partition_by).parquet(
            f"{self.root}/{name}/{part}"
        )
        return TableMetadata(
            dict(df.dtypes), partition_by, {part: observation.get["total"]}
        )

    def _scan(
        self,
        name: str,
        metadata: TableMetadata,
        partition_filter: Callable[[int], bool] | None = None,
    ) -> DataFrame:
        table_dir = f"{self.root}/{name}"
        paths = [f"{table_dir}/{part}" for part in metadata.parts]
        if partition_filter:
            parts_glob = (
                f"{files.escape_glob(table_dir)}/{{{','.join(metadata.parts)}}}"
            )
            partition_dirs = files.glob_paths(self.spark, f"{parts_glob}/*=*")
            paths = [
                files.escape_glob(path)
                for path in partition_dirs
                if partition_filter(int(path.split("=")[-1]))
            ]
        df = (
            self.spark.read.schema(to_ddl(metadata.columns))
            .option("basePath", table_dir)
            .parquet(*paths)
        )
        if metadata.superseded:
            df = df.where(~F.col(FILE_NAME_COLUMN).isin(*metadata.superseded))
        return df.drop("part")
