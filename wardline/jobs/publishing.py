"""Publish raw extracts, test extracts with injected defects and the data quality report."""

from pyspark.sql import DataFrame

from wardline.operators import injection, ledger
from wardline.operators.cleaning import conform
from wardline.operators.skew import repartition_if_underparallelized
from wardline.schema import VISITS_SCHEMA
from wardline.session import run_concurrently
from wardline.sources import csv_files
from wardline.sources.parquet_files import write_parquet
from wardline.sources.scratch import materialize

FILE_FORMATS = ("csv", "parquet")


def resolve_output_path(path: str, file_format: str) -> str:
    """Return the output path, replacing a `.csv` suffix with `.parquet` for Parquet output."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(FILE_FORMATS)}, not {file_format}"
        )
    if file_format == "parquet" and path.endswith(".csv"):
        return f"{path.removesuffix('.csv')}.parquet"
    return path


def publish_extract(
    raw_df: DataFrame, path: str, file_format: str = "csv"
) -> DataFrame:
    """Write `row_id` and the data columns, overwriting existing output, and read them back.

    Fails before writing if a required column is missing.
    """
    target_path = resolve_output_path(path, file_format)
    extract_df = repartition_if_underparallelized(conform(raw_df))
    if file_format == "parquet":
        return write_parquet(extract_df, target_path)
    csv_files.write_csv(extract_df, target_path)
    return csv_files.read_csv(
        raw_df.sparkSession, target_path, VISITS_SCHEMA.numbered_columns
    )


def publish_quality_report(ledger_df: DataFrame, report_path: str) -> DataFrame:
    """Write the text report for an issue ledger and return the underlying report DataFrame."""
    report_df = materialize(ledger.issue_report(ledger_df), "report")
    csv_files.write_one_file(ledger.report_lines(report_df), report_path, "text")
    return report_df


def publish_test_extract(
    raw_df: DataFrame,
    path: str,
    ledger_path: str,
    report_path: str,
    file_format: str = "csv",
    settings: injection.Settings = injection.Settings(),
) -> DataFrame:
    """Inject every defect type into `raw_df` and write the extract, ledger and text report.

    Returns each injector's output row count and number of injected defects.
    """
    target_path = resolve_output_path(path, file_format)
    corrupted_df = injection.inject_all_defects(
        repartition_if_underparallelized(conform(raw_df)), settings
    )
    ledger_df = injection.as_ledger(corrupted_df)
    run_concurrently(
        raw_df.sparkSession,
        lambda: publish_extract(corrupted_df, target_path, file_format),
        lambda: publish_quality_report(
            write_parquet(ledger_df, ledger_path), report_path
        ),
    )
    return injection.run_summary(corrupted_df)
