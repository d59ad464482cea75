"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.cleaning import clean
from wardline.sources.extracts import read_table, read_warehouse


def raw_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits_raw")


def cleaned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(raw_visits(spark, data_dir))


def trimmed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits_trimmed")


def visit_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_panels")


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_csv_lines")


def issue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issue_ledger")


def dx_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dx_catalog")


def procedure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "procedure_catalog")


def warehouse_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the given warehouse tables, or all six if none are specified."""
    return read_warehouse(spark, data_dir, *table_names)
