"""Data quality queries: raw extract profiling, issue ledger reports and post-cleaning defects."""

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs import publishing
from wardline.operators import defects, ledger, profiling, sketches
from wardline.operators.cleaning import clean
from wardline.operators.summaries import union_by_name
from wardline.plans.inputs import cleaned_visits, dx_catalog, issue_ledger, raw_visits
from wardline.schema import VISITS_SCHEMA
from wardline.session import run_concurrently_by_name
from wardline.sources.scratch import new_scratch_dir


def raw_extract_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extract as CSV and Parquet, then read each back and return per-column totals."""
    raw = raw_visits(spark, data_dir)
    path = f"{new_scratch_dir(spark, 'output')}/visits.csv"

    def publish(file_format: str) -> DataFrame:
        published = publishing.publish_extract(raw, path, file_format)
        totals = profiling.content_totals(published, VISITS_SCHEMA.columns)
        return totals.selectExpr(f"'{file_format}' AS file_format", "*")

    return union_by_name(
        run_concurrently_by_name(spark, publish, publishing.FILE_FORMATS).values()
    )


def quality_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's issue types by frequency, with five examples of each."""
    report_file = f"{new_scratch_dir(spark, 'output')}/quality_report.txt"
    return publishing.publish_quality_report(issue_ledger(spark, data_dir), report_file)


def ledger_vs_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged issues the cleaning rules detected and which they missed."""
    return ledger.cleaner_coverage(
        issue_ledger(spark, data_dir), raw_visits(spark, data_dir)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the extract's size, patient count, outcome rates and duplicate rows."""
    return profiling.summarize(raw_visits(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 columns with the most missing values."""
    return profiling.most_missing(raw_visits(spark, data_dir))


def visits_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of record counts per patient."""
    return profiling.records_per_patient(raw_visits(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the department and payer distributions before and after cleaning."""
    raw = raw_visits(spark, data_dir)
    return profiling.category_distributions(raw, clean(raw))


def vital_range_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw vital signs outside the expected source ranges and their effect on the mean."""
    return profiling.range_warnings(raw_visits(spark, data_dir))


def residual_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report defects remaining after cleaning, within visits and across a patient's timeline."""
    return defects.residual_defects(
        cleaned_visits(spark, data_dir), dx_catalog(spark, data_dir)
    )


def repair_swapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct swapped dates or names in the raw records and return the affected rows."""
    flags = ("dates_swapped", "names_swapped")
    return (
        defects.unswap_fields(raw_visits(spark, data_dir))
        .where(" OR ".join(flags))
        .selectExpr(
            "row_id", *flags, "admit_date", "discharge_date", "first_name", "last_name"
        )
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients who remain identifiable by gender, birth year and ZIP prefix."""
    return defects.anonymity_classes(cleaned_visits(spark, data_dir))


def research_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for hash collisions that give different patients the same research id."""
    return defects.research_id_collisions(raw_visits(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts by department and year, with subtotals."""
    return sketches.distinct_patients(raw_visits(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of charges, length of stay, vitals and labs by department."""
    return sketches.measure_quantiles(cleaned_visits(spark, data_dir))


def approx_placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, birth dates and ZIP codes frequent enough to be likely placeholders."""
    return sketches.frequent_values(raw_visits(spark, data_dir))
