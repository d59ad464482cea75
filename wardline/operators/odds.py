"""Adjusted odds ratios for readmission risk factors.

All factors are binary except for one count from 0 to 20, so Spark aggregates any number of visits
to at most 3,024 combinations. Their counts are sufficient statistics for the likelihood.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.rates import filter_labelled

TERMS = {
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
MAX_NEWTON_STEPS = 25
STEP_TOLERANCE = 1e-10


def odds_ratios(visits: DataFrame) -> DataFrame:
    """Estimate odds ratios and standard errors with an unpenalized logistic regression.

    Only complete cases are used. Both results are null if the likelihood has no unique finite
    maximum, for example when a factor never occurs.
    """
    combinations = (
        filter_labelled(visits)
        .groupBy(
            *(F.expr(f"CAST({sql} AS INT) AS {term}") for term, sql in TERMS.items())
        )
        .agg(
            F.count("*").alias("visits"), F.sum("readmitted_30day").alias("readmitted")
        )
        .dropna()
        .collect()
    )
    table = np.array(combinations, dtype=float).reshape(-1, len(TERMS) + 2)
    design = table[:, :-2]
    trials = table[:, -2]
    successes = table[:, -1]
    coefficients, std_errors = _maximize_likelihood(design, trials, successes)
    estimates = pa.table(
        {
            "term": list(TERMS),
            "visits": [int(trials.sum())] * len(TERMS),
            "odds_ratio": pa.array(np.exp(coefficients), from_pandas=True),
            "std_error": pa.array(std_errors, from_pandas=True),
        }
    )
    return visits.sparkSession.createDataFrame(estimates)


def _maximize_likelihood(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients and standard errors from Newton's method, or NaNs on non-convergence."""
    num_terms = design.shape[1]
    coefficients = np.zeros(num_terms)
    for _ in range(MAX_NEWTON_STEPS):
        probability = (1 + np.tanh(design @ coefficients / 2)) / 2
        fisher_info = design.T @ (
            design * (trials * probability * (1 - probability))[:, None]
        )
        if np.linalg.matrix_rank(fisher_info) < num_terms:
            break
        covariance = np.linalg.inv(fisher_info)
        step = covariance @ design.T @ (successes - trials * probability)
        if np.abs(step).max() < STEP_TOLERANCE:
            return coefficients, np.sqrt(np.diag(covariance))
        coefficients += step / max(1.0, np.abs(step).max() / 2)
    return np.full(num_terms, np.nan), np.full(num_terms, np.nan)
