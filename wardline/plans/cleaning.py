"""Queries for CSV ingestion and visit cleaning, covering the full job and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.cleaning import export_cleaned, export_preview, read_cleaned
from wardline.operators import audit, cleaning, deliveries
from wardline.operators.imputation import impute_with_medians
from wardline.operators.rules import Step, apply_steps
from wardline.plans.inputs import (
    cleaned_visits,
    delivered_lines,
    dx_catalog,
    raw_visits,
)
from wardline.schema import MEASUREMENT_COLUMNS
from wardline.sources.extracts import quarantine_invalid_rows, delivery_to_extract
from wardline.sources.scratch import new_scratch_dir


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned, de-identified visits used by all analyses to CSV and read them back."""
    output_dir = new_scratch_dir(spark, "output")
    export_cleaned(raw_visits(spark, data_dir), output_dir)
    return read_cleaned(spark, output_dir)


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the source CSV files as one dataset, export it to CSV and read it back."""
    output_dir = new_scratch_dir(spark, "output")
    delivery = deliveries.parse_lines(delivered_lines(spark, data_dir))
    export_cleaned(
        delivery_to_extract(
            quarantine_invalid_rows(delivery, f"{output_dir}/quarantine")
        ),
        output_dir,
    )
    return read_cleaned(spark, output_dir)


def clean_visits_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the first 1,000 cleaned visits."""
    return export_preview(raw_visits(spark, data_dir), new_scratch_dir(spark, "output"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's missing and unknown columns, and whether it can be loaded."""
    return deliveries.read_headers(delivered_lines(spark, data_dir)).selectExpr(
        "file_name",
        "missing_columns",
        "unknown_columns",
        "optional_columns AS sparse_labs",
        "data_lines",
        "accepted",
    )


def csv_read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source files into typed raw records, quarantining invalid rows."""
    delivery = deliveries.parse_lines(delivered_lines(spark, data_dir))
    return quarantine_invalid_rows(delivery, new_scratch_dir(spark, "quarantine"))


def dedupe_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record retained and the duplicates dropped per patient and admission date."""
    return audit.repeats_per_visit(raw_visits(spark, data_dir))


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each record's department, gender and payer."""
    return _run_cleaning_step(
        spark, data_dir, cleaning.categories(), "department", "gender", "insurance_type"
    )


def clean_dates_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's dates and derive length of stay, age and birth year."""
    columns = (
        "admit_date",
        "discharge_date",
        "length_of_stay_days",
        "age",
        "birth_year",
    )
    return _run_cleaning_step(spark, data_dir, cleaning.stay_and_age_step(), *columns)


def clean_clinical_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's vital signs and labs with implausible values set to null."""
    return _run_cleaning_step(
        spark, data_dir, cleaning.measures(), *MEASUREMENT_COLUMNS
    )


def clean_charges_and_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each record's charge and null out invalid satisfaction scores and ED visit counts."""
    charge_columns = ("total_charges_usd", "charge_sign_corrected")
    score_columns = ("patient_satisfaction_score", "ed_visits_past_6mo")
    return _run_cleaning_step(
        spark,
        data_dir,
        cleaning.charges_and_scores_step(),
        *charge_columns,
        *score_columns,
    )


def clean_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each record's readmission, mortality and discharge disposition fields."""
    readmission_columns = (
        "readmitted_30day",
        "days_to_readmission",
        "readmission_days_missing",
    )
    discharge_columns = ("inpatient_mortality", "discharge_disposition")
    return _run_cleaning_step(
        spark,
        data_dir,
        cleaning.outcomes_step(),
        *readmission_columns,
        *discharge_columns,
    )


def deidentify_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's research id and three-digit ZIP prefix."""
    return _run_cleaning_step(
        spark, data_dir, cleaning.deidentification_step(), "research_id", "zip_code"
    )


def cleaning_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows or values affected by each cleaning rule."""
    return audit.counters(raw_visits(spark, data_dir))


def impute_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vitals, routine labs and satisfaction scores in cleaned visits with medians."""
    return impute_with_medians(
        cleaned_visits(spark, data_dir), dx_catalog(spark, data_dir)
    )


def _run_cleaning_step(
    spark: SparkSession, data_dir: str, step: Step, *columns: str
) -> DataFrame:
    """Apply one cleaning step without deduplicating; select `row_id` and any `columns` present."""
    records = apply_steps(cleaning.missing_to_null(raw_visits(spark, data_dir)), step)
    return records.selectExpr(
        "row_id", *(name for name in columns if name in records.columns)
    )
