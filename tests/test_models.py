"""Tests for ML models: holdout accuracy and absence of holdout label leakage."""

import math
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from tests.support import (
    collect_by_key,
    create_dataframe,
    collect_records,
    collect_sorted_rows,
    visit,
)
from wardline.jobs import training
from wardline.operators import anomalies, models, odds
from wardline.operators.cleaning import clean
from wardline.plans import clinical, risk
from wardline.plans.inputs import (
    cleaned_visits,
    dx_catalog,
    procedure_catalog,
    visit_panels,
)

HOLDOUT_CONDITION = f"admit_date >= DATE '{models.TEST_PERIOD_START}'"
ODDS_TERMS = {
    "intercept": "1",
    "age_over_65": "age > 65",
    "uninsured": "insurance_type = 'Uninsured'",
    "medicaid": "insurance_type = 'Medicaid'",
    "short_stay": "length_of_stay_days < 2",
    "long_stay": "length_of_stay_days > 14",
    "no_pcp": "NOT has_pcp",
    "lives_alone": "lives_alone",
    "no_transportation": "NOT has_transportation",
    "ed_visits": "ed_visits_past_6mo",
}


def area_under_roc(predictions):
    ranks = predictions.probability.rank()
    positives = predictions.label == 1
    return (ranks[positives].mean() - (positives.sum() + 1) / 2) / (~positives).sum()


@pytest.mark.parametrize(
    ("outcome", "least_area", "most_bias"),
    [("readmitted_30day", 0.64, 0.02), ("inpatient_mortality", 0.78, 0.01)],
)
def test_holdout_auc_and_calibration(
    spark, large_dir, tmp_path, outcome, least_area, most_bias
):
    visits_df = cleaned_visits(spark, large_dir)
    catalog = dx_catalog(spark, large_dir)
    evaluation = training.train_and_score(
        visits_df, catalog, outcome, str(tmp_path / "model")
    )
    holdout_pdf = pd.DataFrame(
        collect_records(evaluation.predictions.where("data_split = 'test'"))
    )

    auc = area_under_roc(holdout_pdf)
    assert auc >= least_area
    assert abs(holdout_pdf.probability.mean() - holdout_pdf.label.mean()) <= most_bias
    assert evaluation.test_metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert evaluation.test_metrics["test_rows"] == len(holdout_pdf)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (risk.readmission_model, "readmitted_30day"),
        (risk.mortality_model, "inpatient_mortality"),
    ],
)
def test_classifiers_score_edge_cases_without_holdout_leakage(
    spark, awkward_dir, tmp_path, query, outcome
):
    visits_df = cleaned_visits(spark, awkward_dir)
    catalog = dx_catalog(spark, awkward_dir)
    probabilities = dict(
        collect_sorted_rows(query(spark, awkward_dir), "row_id", "probability")
    )
    assert (
        len(probabilities)
        == visits_df.where(f"admit_date IS NOT NULL AND {outcome} IN (0, 1)").count()
    )
    assert all(0 < probability < 1 for probability in probabilities.values())

    flipped_df = visits_df.withColumn(
        outcome, F.expr(f"IF({HOLDOUT_CONDITION}, 1 - {outcome}, {outcome})")
    )
    training.train_and_score(flipped_df, catalog, outcome, str(tmp_path / "model"))
    predictions = collect_by_key(
        training.score(visits_df.drop(outcome), catalog, str(tmp_path / "model"))
    )
    assert {
        row_id: predictions[row_id]["probability"] for row_id in probabilities
    } == pytest.approx(probabilities)


def test_charge_model_predicts_typical_charges_and_flags_few_outliers(
    spark, medium_dir
):
    bills = collect_records(
        risk.charge_outlier_model(spark, medium_dir).where("data_split = 'test'")
    )
    ratios = [bill["total_charges_usd"] / bill["predicted_usd"] for bill in bills]
    assert median(abs(math.log(ratio)) for ratio in ratios) <= 0.30
    assert [bill["suspect"] for bill in bills] == [ratio > 10 for ratio in ratios]
    assert 0.005 <= mean(bill["suspect"] for bill in bills) <= 0.04


def test_charge_model_scores_edge_cases_without_holdout_leakage(spark, awkward_dir):
    visits_df = cleaned_visits(spark, awkward_dir)
    catalog = procedure_catalog(spark, awkward_dir)
    tripled_charges = F.expr(f"total_charges_usd * IF({HOLDOUT_CONDITION}, 3, 1)")
    predictions, perturbed_predictions = (
        dict(
            collect_sorted_rows(
                models.flag_charge_outliers(df, catalog), "row_id", "predicted_usd"
            )
        )
        for df in (
            visits_df,
            visits_df.withColumn("total_charges_usd", tripled_charges),
        )
    )
    assert (
        len(predictions)
        == visits_df.where("admit_date IS NOT NULL AND total_charges_usd > 0").count()
    )
    assert all(prediction > 0 for prediction in predictions.values())
    assert perturbed_predictions == pytest.approx(predictions)


def test_odds_ratios_match_visit_level_logistic_regression(spark, medium_dir):
    term_exprs = (
        f"CAST({sql} AS DOUBLE) AS {term}" for term, sql in ODDS_TERMS.items()
    )
    visits_df = cleaned_visits(spark, medium_dir).selectExpr(
        "readmitted_30day AS label", *term_exprs
    )
    complete_cases_df = spark.createDataFrame(
        visits_df.where("label IN (0, 1)").dropna().toArrow()
    )
    feature_columns = [term for term in ODDS_TERMS if term != "intercept"]
    training_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(complete_cases_df)
    model = GeneralizedLinearRegression(family="binomial", tol=1e-10).fit(training_df)
    coefficients = [model.intercept, *model.coefficients]
    *feature_std_errors, intercept_std_error = model.summary.coefficientStandardErrors

    estimates_pdf = pd.DataFrame(
        collect_records(risk.readmission_odds_ratios(spark, medium_dir))
    )
    assert list(estimates_pdf.term) == list(ODDS_TERMS) and set(
        estimates_pdf.visits
    ) == {complete_cases_df.count()}
    assert list(estimates_pdf.odds_ratio) == pytest.approx(list(np.exp(coefficients)))
    assert list(estimates_pdf.std_error) == pytest.approx(
        [intercept_std_error, *feature_std_errors]
    )


def test_odds_ratios_are_null_when_a_factor_never_occurs(spark):
    records = [visit(1), visit(2, readmitted_30day=1), visit(3, has_pcp=None)]
    estimates_df = odds.odds_ratios(clean(create_dataframe(spark, records)))
    assert set(
        collect_sorted_rows(estimates_df, "visits", "odds_ratio", "std_error")
    ) == {(2, None, None)}


def test_detects_multivariate_anomalies_with_individually_normal_measures(
    spark, awkward_dir
):
    rng = np.random.default_rng(11)

    def make_visit(row_id, code="A10", glucose=100, **overrides):
        pressure_noise, diastolic_noise, glucose_noise = rng.standard_normal(3)
        measures = {
            "bp_systolic": 120 + 15 * pressure_noise,
            "bp_diastolic": 80 + 10 * pressure_noise + 2 * diastolic_noise,
            "glucose_mg_dl": None if row_id % 7 == 3 else glucose + 10 * glucose_noise,
        }
        return visit(row_id, primary_dx_code=code, **measures | overrides)

    records = [
        *map(make_visit, range(1_000)),
        *(make_visit(n, "B20", 250) for n in range(1_000, 2_000)),
    ]
    injected = [
        make_visit(-1, bp_systolic=140.0, bp_diastolic=67.0),
        make_visit(-2, "A10", 250),
    ]
    visits_df = clean(create_dataframe(spark, records + injected))
    detected = collect_by_key(
        anomalies.detect_anomalous_visits(visits_df, dx_catalog(spark, awkward_dir))
    )

    assert detected.keys() >= {-1, -2} and len(detected) <= 10
    assert (
        abs(detected[-1]["leading_z"]) < 2.5
        and detected[-1]["pattern"] == "combination"
    )
    assert detected[-2]["leading_measure"] == "glucose_mg_dl"
    assert detected[-2]["pattern"] == "single_measure"

    extreme_outliers = [
        make_visit(n, bp_systolic=300.0, bp_diastolic=20.0) for n in range(3_000, 3_020)
    ]
    miscoded = make_visit(-3, "B207", 250)
    visits_df = clean(
        create_dataframe(spark, [*records, *injected, *extreme_outliers, miscoded])
    )
    detected = collect_by_key(
        anomalies.detect_anomalous_visits(visits_df, dx_catalog(spark, awkward_dir))
    )
    assert detected.keys() >= {-1, -2, *range(3_000, 3_020)} and -3 not in detected


def test_detects_mild_multivariate_anomalies_injected_into_panels(spark, large_dir):
    panels_df = visit_panels(spark, large_dir)
    catalog = dx_catalog(spark, large_dir)
    baseline_anomalies = collect_by_key(
        anomalies.detect_anomalous_panels(panels_df, catalog)
    )
    assert len(baseline_anomalies) < 0.03 * panels_df.count()

    # Synthetic anomalies: high systolic with low diastolic pressure, each within its normal range.
    pressures_df = panels_df.groupBy("primary_dx_code").agg(
        F.percentile(F.nanvl("bp_systolic", F.lit(None)), 0.97).alias("bp_systolic"),
        F.percentile(F.nanvl("bp_diastolic", F.lit(None)), 0.03).alias("bp_diastolic"),
        F.count("*").alias("peers"),
    )
    injected_df = (
        panels_df.where("pmod(xxhash64(row_id), 100) = 0")
        .where(~F.col("row_id").isin(*baseline_anomalies))
        .drop("bp_systolic", "bp_diastolic")
        .join(pressures_df.where("peers >= 200").drop("peers"), "primary_dx_code")
        .withColumn("row_id", -1 - F.col("row_id"))
    )
    detected = collect_by_key(
        anomalies.detect_anomalous_panels(panels_df.unionByName(injected_df), catalog)
    )
    patterns = [
        anomaly["pattern"] for row_id, anomaly in detected.items() if row_id < 0
    ]
    assert (
        injected_df.count() > 200
        and patterns.count("combination") > 0.8 * injected_df.count()
    )
    assert (
        len(detected.keys() - baseline_anomalies.keys()) - len(patterns)
        < 0.001 * panels_df.count()
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_anomaly_rate_is_low(request, spark, data):
    data_dir = request.getfixturevalue(data)
    detected = collect_by_key(clinical.clinical_anomaly_detection(spark, data_dir))
    assert len(detected) < 0.03 * cleaned_visits(spark, data_dir).count()
    assert all(3 < anomaly["score"] < math.inf for anomaly in detected.values())
