"""Reporting jobs that write each report as CSV to its own subdirectory of the output directory."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import profiling, rates
from wardline.operators.cleaning import clean
from wardline.schema import SOCIAL_FACTOR_COLUMNS, VISITS_SCHEMA, require_columns
from wardline.session import run_concurrently_by_name
from wardline.sources import csv_files
from wardline.sources.scratch import materialize

# The cleaned visit columns used by the readmission reports.
REPORTED_COLUMNS = (
    "row_id",
    "research_id",
    "age",
    "insurance_type",
    "department",
    "admit_type",
    "admit_date",
    "admit_time",
    "discharge_date",
    "length_of_stay_days",
    "primary_dx_code",
    "secondary_dx_codes",
    "readmitted_30day",
    "days_to_readmission",
    *SOCIAL_FACTOR_COLUMNS,
)


def profile_extract(raw_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Validate that a raw extract has the required columns and write its profiling reports."""
    require_columns(raw_df, ["row_id", *VISITS_SCHEMA.required])
    report_builders = {
        "summary": lambda: profiling.summarize(raw_df),
        "missing_values": lambda: profiling.most_missing(raw_df),
        "records_per_patient": lambda: profiling.records_per_patient(raw_df).orderBy(
            "visits"
        ),
        "categories": lambda: profiling.category_distributions(raw_df, clean(raw_df)),
        "range_warnings": lambda: profiling.range_warnings(raw_df),
    }
    return _write_reports(raw_df.sparkSession, report_builders, output_dir)


def report_readmissions(
    raw_df: DataFrame, dx_catalog_df: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Clean an extract once and write the data for each standard readmission chart."""
    visits_df = materialize(clean(raw_df).select(*REPORTED_COLUMNS), "visits")
    report_builders = {
        "top_diagnoses": lambda: rates.top_diagnoses(visits_df, dx_catalog_df),
        "by_insurance": lambda: rates.relative_risk_by_group(
            visits_df, "insurance_type"
        ),
        "by_social_factors": lambda: rates.rates_by_social_factors(visits_df),
        "by_department_and_age": lambda: rates.rates_by_department_and_age(visits_df),
        "by_month": lambda: rates.monthly_rates(visits_df),
        "stay_lengths": lambda: rates.stays_by_outcome(visits_df),
        "return_days": lambda: rates.return_day_histogram(visits_df),
        "return_diagnoses": lambda: rates.return_relations(visits_df),
        "admission_times": lambda: rates.admissions_by_hour(visits_df),
    }
    return _write_reports(raw_df.sparkSession, report_builders, output_dir)


def _write_reports(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Overwrite each report's directory and return the written DataFrames by name."""

    def write_report(name: str) -> DataFrame:
        report_df = report_builders[name]()
        csv_files.write_csv(report_df, f"{output_dir}/{name}")
        return csv_files.read_csv(spark, f"{output_dir}/{name}", dict(report_df.dtypes))

    return run_concurrently_by_name(spark, write_report, report_builders)
