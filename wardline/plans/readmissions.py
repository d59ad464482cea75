"""Queries that derive 30-day readmissions, validate them against recorded flags and report rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.study import run_study
from wardline.operators import rates, timeline
from wardline.operators.episodes import assign_episodes
from wardline.plans.inputs import cleaned_visits, dx_catalog, raw_visits
from wardline.sources.scratch import new_scratch_dir

EXTRACT_END = date(2024, 12, 31)


def readmission_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recorded and derived readmission rates by risk factor."""
    return run_study(raw_visits(spark, data_dir), new_scratch_dir(spark, "study"))[
        "rates"
    ]


def readmission_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's per-patient sequence number and readmission flag."""
    return timeline.link_visits(cleaned_visits(spark, data_dir))


def readmission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between derived readmissions and the recorded flags and day counts."""
    return rates.agreement(timeline.with_next_visit(cleaned_visits(spark, data_dir)))


def index_return_audit(
    spark: SparkSession, data_dir: str, extract_end: date = EXTRACT_END
) -> DataFrame:
    """Match each visit flagged as readmitted to its readmission, or report why none matches."""
    return timeline.audit_returns(cleaned_visits(spark, data_dir), extract_end)


def readmission_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each discharge with every admission of the same patient in the next 30 days."""
    return timeline.return_pairs(cleaned_visits(spark, data_dir))


def return_diagnosis_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down readmissions by diagnosis: same condition, comorbidity or other."""
    return rates.return_relations(cleaned_visits(spark, data_dir))


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visit to an episode: a group of visits connected by 30-day readmissions."""
    return assign_episodes(cleaned_visits(spark, data_dir))


def top_readmission_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten diagnoses with the highest readmission rates."""
    return rates.top_diagnoses(
        cleaned_visits(spark, data_dir), dx_catalog(spark, data_dir)
    )


def readmission_rate_by_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payer's readmission rate with that of all other payers."""
    return rates.relative_risk_by_group(
        cleaned_visits(spark, data_dir), "insurance_type"
    )


def readmission_rate_by_social_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates by primary care access, living alone and transportation, with subtotals."""
    return rates.rates_by_social_factors(cleaned_visits(spark, data_dir))


def stay_length_vs_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay by readmission outcome."""
    return rates.stays_by_outcome(cleaned_visits(spark, data_dir))


def readmission_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of days from discharge to recorded readmission."""
    return rates.return_day_histogram(cleaned_visits(spark, data_dir))


def readmission_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by department and age band."""
    return rates.rates_by_department_and_age(cleaned_visits(spark, data_dir))


def readmission_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's readmission rate with the baseline for that calendar month."""
    return rates.monthly_rates(cleaned_visits(spark, data_dir))


def admission_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions by type, weekday and hour."""
    return rates.admissions_by_hour(cleaned_visits(spark, data_dir))
