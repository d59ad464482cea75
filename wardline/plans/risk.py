"""Queries that estimate risk and charges using fixed formulas and models trained on the visits."""

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.training import train_and_score
from wardline.operators import models, odds, scoring
from wardline.plans.inputs import cleaned_visits, dx_catalog, procedure_catalog
from wardline.sources.scratch import new_scratch_dir


def readmission_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visit's 30-day readmission risk using the additive formula."""
    scored = _score_visits(spark, data_dir)
    return scored.selectExpr("row_id", "severity", "readmission_points / 100 AS risk")


def mortality_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visit's inpatient mortality risk using the additive formula."""
    scored = _score_visits(spark, data_dir)
    return scored.selectExpr("row_id", "severity", "mortality_points / 100 AS risk")


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both risk scores with the recorded outcomes at each risk level."""
    return scoring.calibration(_score_visits(spark, data_dir))


def provider_readmission_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's risk-adjusted ratio of observed to expected readmissions."""
    return scoring.observed_to_expected(
        _score_visits(spark, data_dir), "attending_provider_id"
    )


def expected_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each visit's list price with the billed amount."""
    visits = cleaned_visits(spark, data_dir)
    return scoring.expected_charges(visits, procedure_catalog(spark, data_dir))


def expected_stay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected length of stay by department and severity."""
    return scoring.stay_ratios(
        cleaned_visits(spark, data_dir), dx_catalog(spark, data_dir)
    )


def seasonal_diagnosis_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each diagnosis's share of visits per calendar month with its expected seasonal share."""
    return scoring.seasonal_shares(
        cleaned_visits(spark, data_dir), dx_catalog(spark, data_dir)
    )


def readmission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each visit's readmission probability from features available at discharge."""
    return _predict_outcome(spark, data_dir, "readmitted_30day")


def mortality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each visit's mortality probability from admission data, vital signs and labs."""
    return _predict_outcome(spark, data_dir, "inpatient_mortality")


def charge_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each visit's typical charge and flag outliers as likely data entry errors."""
    visits = cleaned_visits(spark, data_dir)
    return models.flag_charge_outliers(visits, procedure_catalog(spark, data_dir))


def readmission_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each risk factor's readmission odds ratio, adjusted for the other factors."""
    return odds.odds_ratios(cleaned_visits(spark, data_dir))


def _score_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_risk_points(
        cleaned_visits(spark, data_dir), dx_catalog(spark, data_dir)
    )


def _predict_outcome(spark: SparkSession, data_dir: str, outcome: str) -> DataFrame:
    visits = cleaned_visits(spark, data_dir)
    catalog = dx_catalog(spark, data_dir)
    model_path = f"{new_scratch_dir(spark, 'model')}/{outcome}"
    return train_and_score(visits, catalog, outcome, model_path).predictions
