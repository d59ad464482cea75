"""Ingest CSV deliveries as they arrive, processing each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.operators import deliveries
from wardline.session import run_concurrently_by_name
from wardline.sources import files
from wardline.sources.store import TableStore
from wardline.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    write_stream_to_store,
)

RAW_TABLE = "raw_visits"
QUARANTINE_TABLE = "quarantine"
LOAD_LOG_TABLE = "load_log"
LOAD_LOG_COLUMNS = (
    "file_name string, accepted boolean, loaded bigint, quarantined bigint"
)


def keep_raw_visits(
    lines: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Ingest a `line_stream`, appending parsed rows, rejected lines and one log row per file.

    `line_id` keeps increasing across micro-batches, so it orders all lines by arrival.
    """
    return write_stream_to_store(lines, target, _ingest_batch, trigger)


def read_load_log(spark: SparkSession, target: str) -> DataFrame:
    """Return each file's header status (`accepted`) and `loaded` and `quarantined` line counts."""
    files.require_path_exists(spark, target)
    store = TableStore(spark, target)
    if LOAD_LOG_TABLE not in store:
        return spark.createDataFrame([], LOAD_LOG_COLUMNS)
    return store.read(LOAD_LOG_TABLE)


def _ingest_batch(store: TableStore, batch_df: DataFrame) -> None:
    # Each previously ingested line is a raw row, a quarantined line or, for headers, a log row.
    line_id_offset = sum(
        map(store.row_count, (RAW_TABLE, QUARANTINE_TABLE, LOAD_LOG_TABLE))
    )
    delivery = deliveries.parse_files(batch_df, after=line_id_offset)
    valid_df = delivery.usable_rows()
    loaded_counts_df = valid_df.groupBy("file_name").agg(F.count("*").alias("loaded"))
    load_log_df = delivery.headers.join(
        loaded_counts_df, "file_name", "left"
    ).selectExpr(
        "file_name",
        "accepted",
        "coalesce(loaded, 0) AS loaded",
        "data_lines - coalesce(loaded, 0) AS quarantined",
    )
    rows_by_table = {
        RAW_TABLE: valid_df,
        QUARANTINE_TABLE: delivery.unusable_lines(),
        LOAD_LOG_TABLE: load_log_df,
    }
    run_concurrently_by_name(
        store.spark,
        lambda table: store.append(table, rows_by_table[table]),
        rows_by_table,
    )
