"""Read input tables from Parquet, CSV exports or CSV deliveries."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.deliveries import Delivery, parse_files
from wardline.schema import (
    VISITS_SCHEMA,
    WAREHOUSE_TABLES,
    ExtractSchema,
    MissingColumnsError,
)
from wardline.session import run_concurrently_by_name
from wardline.sources import csv_files, files
from wardline.sources.parquet_files import write_parquet
from wardline.sources.store import TableStore

log = logging.getLogger(__name__)

INPUT_FORMATS = ("delivery", "export", "parquet")
HIDDEN_FILE_REASON = "a name that starts with _ or . hides a file from Spark"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<table>.parquet` under `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_warehouse(
    spark: SparkSession, path: str, *tables: str
) -> dict[str, DataFrame]:
    """Read warehouse tables (all six by default) from a store or a directory of `wh_` tables."""
    store = TableStore(spark, path)

    def read_warehouse_table(table: str) -> DataFrame:
        return (
            store.read(table)
            if store.version
            else read_table(spark, path, f"wh_{table}")
        )

    return run_concurrently_by_name(
        spark, read_warehouse_table, tables or WAREHOUSE_TABLES
    )


def read_extract(
    spark: SparkSession,
    path: str,
    quarantine_dir: str,
    input_format: str = "delivery",
    schema: ExtractSchema = VISITS_SCHEMA,
) -> DataFrame:
    """Read an extract, including `row_id`, from a file or directory. The format is never inferred.

    A `delivery` is external CSV. Rows are numbered in file order, and invalid lines and files go to
    `quarantine_dir`. If no file has a complete header, an error is raised and nothing is written.
    An `export` is CSV written by this library and round-trips exactly. `export` and `parquet`
    inputs already contain `row_id`, and are rejected if they have hidden files Spark would skip.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(f"the input format must be one of {', '.join(INPUT_FORMATS)}")
    files.require_path_exists(spark, path)
    hidden_paths = files.list_hidden_paths(spark, path)
    if hidden_paths and (input_format != "delivery" or hidden_paths == [path]):
        raise ValueError(f"cannot read {', '.join(hidden_paths)}: {HIDDEN_FILE_REASON}")
    if input_format == "parquet":
        return spark.read.parquet(path)
    if input_format == "export":
        column_types = schema.numbered_columns
        header_columns = csv_files.read_header(spark, path)
        return csv_files.read_csv(
            spark,
            path,
            {name: column_types.get(name, "string") for name in header_columns},
        )

    files.require_non_overlapping_paths(spark, path, quarantine_dir)
    delivery = parse_files(csv_files.read_lines(spark, path), schema)
    best_header = delivery.headers.orderBy("missing_columns").first()
    if best_header is None or not best_header.accepted:
        raise MissingColumnsError(
            best_header.missing_columns.split(",") if best_header else schema.required
        )
    return delivery_to_extract(
        quarantine_invalid_rows(delivery, quarantine_dir, hidden_paths)
    )


def quarantine_invalid_rows(
    delivery: Delivery, quarantine_dir: str, hidden_paths: Sequence[str] = ()
) -> DataFrame:
    """Write a delivery's rejected input to `quarantine_dir` and return the valid rows.

    Rejected lines are recorded under `lines`, rejected or hidden files under `files`, with reasons.
    """
    spark = delivery.lines.sparkSession
    skipped_files_df = delivery.rejected_files().unionByName(
        report_hidden_files(spark, hidden_paths), True
    )
    rejects = {"lines": delivery.unusable_lines(), "files": skipped_files_df}
    run_concurrently_by_name(
        spark,
        lambda name: write_parquet(rejects[name], f"{quarantine_dir}/{name}"),
        rejects,
    )
    log.info("refused lines and files are in %s", quarantine_dir)
    return delivery.usable_rows()


def report_hidden_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Log a warning for each hidden file Spark cannot read, and return `file_name` and `reason`."""
    for path in paths:
        log.warning("%s is not read: %s", path, HIDDEN_FILE_REASON)
    file_name_col = F.explode(F.lit(list(paths)).cast("array<string>"))
    return spark.range(1, numPartitions=1).select(
        file_name_col.alias("file_name"), F.lit(HIDDEN_FILE_REASON).alias("reason")
    )


def delivery_to_extract(delivery_df: DataFrame) -> DataFrame:
    """Convert delivery rows to an extract, using `line_id` as `row_id` to preserve line order."""
    return delivery_df.withColumnRenamed("line_id", "row_id").drop("file_name")
