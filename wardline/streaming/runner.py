"""Read landing directories as streams and write streams to a table store."""

import logging
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wardline.schema import ISSUE_LOG_COLUMNS, VISITS_SCHEMA, to_ddl
from wardline.session import run_concurrently_by_name
from wardline.sources import csv_files, files
from wardline.sources.extracts import HIDDEN_FILE_REASON
from wardline.sources.scratch import scratch_scope
from wardline.sources.store import TableStore

log = logging.getLogger(__name__)

SOURCE_FILE_COLUMN = "source_file"
INCOMING_VISIT_COLUMNS = {**VISITS_SCHEMA.numbered_columns, "received_at": "timestamp"}
# Process all available files, then stop. For a long-running job, pass a trigger such as
# {"processingTime": "5 minutes"}.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

Trigger = Mapping[str, bool | str]


def visit_stream(
    spark: SparkSession, landing: str, batch_files: int | None = None
) -> DataFrame:
    """Stream raw visit records from Parquet files in `landing`, adding `SOURCE_FILE_COLUMN`."""
    reader = _create_stream_reader(spark, landing, batch_files).schema(
        to_ddl(INCOMING_VISIT_COLUMNS)
    )
    return reader.parquet(landing).withColumn(
        SOURCE_FILE_COLUMN, F.col("_metadata.file_path")
    )


def missing_columns(
    spark: SparkSession, source_files: Iterable[str]
) -> dict[str, list[str]]:
    """Return the required columns missing from each file, which a stream would fill with nulls."""

    def find_missing_columns(source_file: str) -> list[str]:
        file_columns = spark.read.parquet(
            files.escape_glob(unquote(source_file))
        ).columns
        return sorted({"row_id", *VISITS_SCHEMA.required}.difference(file_columns))

    return run_concurrently_by_name(spark, find_missing_columns, source_files)


def warn_about_hidden_files(spark: SparkSession, landing: str) -> None:
    """Warn about hidden files in `landing` that streams skip. They may be in-progress uploads."""
    for path in files.list_hidden_paths(spark, landing):
        log.warning("%s is not read: %s", path, HIDDEN_FILE_REASON)


def ledger_stream(
    spark: SparkSession, landing: str, batch_files: int | None = None
) -> DataFrame:
    """Stream issue ledger entries from Parquet files in `landing`."""
    return (
        _create_stream_reader(spark, landing, batch_files)
        .schema(to_ddl(ISSUE_LOG_COLUMNS))
        .parquet(landing)
    )


def line_stream(
    spark: SparkSession, landing: str, batch_files: int | None = None
) -> DataFrame:
    """Stream lines from CSV files in `landing`. A file is never split across micro-batches."""
    reader = _create_stream_reader(spark, landing, batch_files).options(
        **csv_files.LINE_OPTIONS
    )
    return csv_files.locate_lines(reader.text(landing))


def write_stream_to_store(
    stream_df: DataFrame,
    target: str,
    apply_batch: Callable[[TableStore, DataFrame], object],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store at `target` in one transaction.

    The checkpoint is kept inside the store. After a restart, Spark may replay the last batch. In
    append mode the replay is skipped if its batch ID was already committed. In complete mode it is
    reapplied, because Spark only saves the aggregation state when the batch is consumed.
    """
    root = TableStore(stream_df.sparkSession, target).root

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, root)
        if output_mode == "append" and batch_id == store.progress.get("batch_id"):
            return
        with scratch_scope(batch_df.sparkSession), store.transaction():
            apply_batch(store, batch_df)
            store.merge_small_parts()
            store.progress["batch_id"] = batch_id

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def _create_stream_reader(
    spark: SparkSession, landing: str, batch_files: int | None
) -> DataStreamReader:
    """Create a file stream reader for the `landing` directory.

    `maxFileAge` is raised because, by default, Spark ignores files that are moved in with a
    modification time over a week old.
    """
    files.require_path_exists(spark, landing)
    warn_about_hidden_files(spark, landing)
    rate_limit_options = {"maxFilesPerTrigger": batch_files} if batch_files else {}
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit_options
    )
