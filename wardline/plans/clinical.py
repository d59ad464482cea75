"""Queries on the diagnoses, procedures, medications and measurements of cleaned visits."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import anomalies, codes, itemsets
from wardline.plans.inputs import (
    cleaned_visits,
    dx_catalog,
    procedure_catalog,
    visit_panels,
)


def medication_cohort(
    spark: SparkSession, data_dir: str, drug: str = "Quenzaformil"
) -> DataFrame:
    """Return the patients who received the given medication."""
    return codes.find_patients_by_medication(cleaned_visits(spark, data_dir), drug)


def visit_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visit and medication. The six warehouse tables omit this data."""
    return codes.explode_medications(cleaned_visits(spark, data_dir))


def procedure_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each procedure code and description pair and validate it against the catalog."""
    visits = cleaned_visits(spark, data_dir)
    return codes.procedure_usage(visits, procedure_catalog(spark, data_dir))


def patient_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each patient's diagnoses and medications into ordered, deduplicated lists."""
    return codes.code_history(cleaned_visits(spark, data_dir))


def clinical_profile_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vital sign and lab by diagnosis, including how often it is measured."""
    return codes.measures_by_diagnosis(
        cleaned_visits(spark, data_dir), dx_catalog(spark, data_dir)
    )


def invalid_dx_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnosis codes that are not in the catalog and suggest likely corrections."""
    return codes.find_invalid_codes(
        cleaned_visits(spark, data_dir), dx_catalog(spark, data_dir)
    )


def repair_dx_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits whose primary code is not in the catalog, with the corrected code."""
    visits = cleaned_visits(spark, data_dir)
    return (
        codes.restore_primary_codes(visits, dx_catalog(spark, data_dir))
        .where("dx_evidence <> 'recorded'")
        .select("row_id", "recorded_dx_code", "primary_dx_code", "dx_evidence")
    )


def comorbidity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each expected comorbidity's observed rate with its catalog probability."""
    return codes.comorbidity_rates(
        cleaned_visits(spark, data_dir), dx_catalog(spark, data_dir)
    )


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four diagnoses that co-occur in a visit."""
    visits = cleaned_visits(spark, data_dir)
    return itemsets.frequent_diagnosis_sets(visits, dx_catalog(spark, data_dir))


def medication_indication_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each drug is given with and without a diagnosis it is indicated for."""
    visits = cleaned_visits(spark, data_dir)
    return codes.medication_indications(visits, dx_catalog(spark, data_dir))


def clinical_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect visits whose in-range measurements are jointly anomalous for the diagnosis and age."""
    visits = cleaned_visits(spark, data_dir)
    return anomalies.detect_anomalous_visits(visits, dx_catalog(spark, data_dir))


def panel_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect panels of vitals and labs that are univariate or multivariate outliers."""
    return anomalies.detect_anomalous_panels(
        visit_panels(spark, data_dir), dx_catalog(spark, data_dir)
    )
