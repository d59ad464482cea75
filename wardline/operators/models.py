"""Readmission, mortality and charge models trained on cleaned visits.

Visits admitted before a cutoff date form the training set and the rest form the test set.
Categories are one-hot encoded against fixed values, so model size is independent of cardinality
and unseen values are handled safely.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numbers import clamped
from wardline.operators import scoring
from wardline.operators.cleaning import MAX_CHARGE_USD
from wardline.operators.rates import filter_labelled
from wardline.operators.regression import TrainingSet
from wardline.schema import MEASUREMENT_COLUMNS, SOCIAL_FACTOR_COLUMNS
from wardline.sources.scratch import materialize

TEST_PERIOD_START = date(2024, 1, 1)
# Charges above this multiple of the predicted charge are flagged as data entry errors.
SUSPECT_FACTOR = 10
SCORE_BINS = 10_000


@dataclass(frozen=True)
class Features:
    """A model's allowed input columns and the SQL expressions for its numeric and boolean terms.

    `coarse` means the terms have low cardinality, so many visits share the same feature vector.
    """

    inputs: tuple[str, ...]
    terms: tuple[str, ...]
    coarse: bool = False


def _one_hot_terms(column: str, *values: str) -> list[str]:
    return [f"{column} = '{value}'" for value in values]


_SEVERITIES = _one_hot_terms("severity", "medium", "high", "critical")
_ADMISSION_TYPES = _one_hot_terms(
    "admit_type", "Emergency", "Urgent", "Trauma", "Transfer"
)

# Features available at discharge.
READMISSION_FEATURES = Features(
    inputs=(
        "age",
        "severity",
        "high_risk",
        "insurance_type",
        "length_of_stay_days",
        "visit_number",
        "inpatient_mortality",
        "ed_visits_past_6mo",
        *SOCIAL_FACTOR_COLUMNS,
    ),
    terms=(
        "age DIV 10",
        "age > 65",
        "age > 80",
        *_SEVERITIES,
        "high_risk",
        *_one_hot_terms("insurance_type", "Uninsured", "Medicaid", "Medicare"),
        "length_of_stay_days < 2",
        "length_of_stay_days > 14",
        "visit_number > 1",
        "inpatient_mortality <=> 1",
        "ln(1 + ed_visits_past_6mo)",
        *SOCIAL_FACTOR_COLUMNS,
    ),
    coarse=True,
)
# Features available at admission, plus vital signs and labs.
MORTALITY_FEATURES = Features(
    inputs=(
        "age",
        "severity",
        "high_risk",
        "department",
        "admit_type",
        *MEASUREMENT_COLUMNS,
    ),
    terms=(
        "age",
        "age > 70",
        "age > 85",
        *_SEVERITIES,
        "high_risk",
        "department = 'ICU'",
        *_ADMISSION_TYPES,
        *MEASUREMENT_COLUMNS,
    ),
)
OUTCOME_FEATURES = {
    "readmitted_30day": READMISSION_FEATURES,
    "inpatient_mortality": MORTALITY_FEATURES,
}
# Label (log markup over list price) and features of the charge model. Logarithms are rounded to
# steps much smaller than the spread of charges, which keeps the terms low-cardinality.
CHARGE_MARKUP = "rint(10 * (ln(total_charges_usd) - ln(list_price))) / 10"
CHARGE_TERMS = (
    *_one_hot_terms("department", *scoring.BASE_CHARGES),
    *_ADMISSION_TYPES,
    "length_of_stay_days IS NULL",
    "rint(4 * ln(1 + length_of_stay_days))",
    "rint(4 * ln(list_price))",
)


def split_by_admission(
    visits: DataFrame, test_start: date = TEST_PERIOD_START
) -> DataFrame:
    """Add `data_split` (train or test) by admission date, dropping visits without that date."""
    data_split = F.when(F.col("admit_date") < F.lit(test_start), "train").otherwise(
        "test"
    )
    return visits.where("admit_date IS NOT NULL").withColumn("data_split", data_split)


def outcome_examples(
    visits: DataFrame,
    dx_catalog: DataFrame,
    outcome: str,
    test_start: date = TEST_PERIOD_START,
) -> DataFrame:
    """Return visits with a known `outcome` as `label`, projected to the model's input columns."""
    labelled_visits = scoring.with_severity(
        filter_labelled(visits, outcome), dx_catalog
    )
    return split_by_admission(labelled_visits, test_start).selectExpr(
        "row_id", "data_split", f"{outcome} AS label", *OUTCOME_FEATURES[outcome].inputs
    )


def fit_classifier(examples: DataFrame, features: Features) -> SQLTransformer:
    """Fit an L2-regularized logistic regression on the training split.

    Smaller training sets get stronger regularization. The returned transformer adds the
    `probability` of label 1 to rows that have the feature input columns.
    """
    train = TrainingSet(
        examples.where("data_split = 'train'"), "label", features.terms, features.coarse
    )
    regression = LogisticRegression(
        regParam=10 / (train.size + 10), tol=1e-5, maxIter=100
    )
    log_odds = train.fit(regression, prior_labels=(0, 1)).sql(features.terms)
    return SQLTransformer(
        statement=f"SELECT *, 1 / (1 + exp(-({log_odds}))) AS probability FROM __THIS__"
    )


def held_out_metrics(predictions: DataFrame) -> Mapping[str, float | None]:
    """Compute test set discrimination and calibration metrics. ROC AUC uses `SCORE_BINS` bins."""
    bins = (
        predictions.where("data_split = 'test'")
        .groupBy(F.floor(F.col("probability") * SCORE_BINS).alias("bin"))
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
            F.expr("sum(probability) AS predicted"),
            F.expr("sum(pow(probability - label, 2)) AS squared_error"),
        )
        .withColumn("outranked", F.sum("negatives").over(Window.orderBy("bin")))
    )
    row_count_expr = "sum(positives + negatives)"
    metrics = bins.selectExpr(
        f"coalesce({row_count_expr}, 0) AS test_rows",
        "try_divide(sum(positives * (outranked - negatives / 2)),"
        " double(sum(positives)) * sum(negatives)) AS area_under_roc",
        f"sum(positives) / {row_count_expr} AS mean_label",
        f"sum(predicted) / {row_count_expr} AS mean_probability",
        f"sum(squared_error) / {row_count_expr} AS brier_score",
    )
    return metrics.first().asDict()


def flag_charge_outliers(
    visits: DataFrame,
    procedure_catalog: DataFrame,
    test_start: date = TEST_PERIOD_START,
) -> DataFrame:
    """Predict each billed visit's charge and flag charges far above the prediction as suspect.

    The markup is fitted by least squares. Outliers bias that fit upward, so the model is refitted
    without training rows that have large residuals. With no training rows, it predicts list price.
    """
    billed = scoring.with_procedure_cost(
        visits.where("total_charges_usd > 0"), procedure_catalog
    )
    split_visits = materialize(split_by_admission(billed, test_start), "charges")
    is_train = F.col("data_split") == "train"
    median_stay = (
        split_visits.where(is_train).agg(F.median("length_of_stay_days")).first()[0]
    )
    imputed_stay = F.coalesce(
        "length_of_stay_days", F.lit(median_stay or scoring.DEFAULT_EXPECTED_STAY)
    )
    priced = split_visits.withColumn(
        "list_price", F.greatest(scoring.list_price(imputed_stay), F.lit(1.0))
    )

    train = TrainingSet(
        priced.where(is_train), CHARGE_MARKUP, CHARGE_TERMS, coarse=True
    )
    regression = LinearRegression(solver="normal", regParam=1e-4)
    initial_fit = train.fit(regression, prior_labels=(0,))
    is_inlier = F.abs(train.residual(initial_fit)) < math.log(SUSPECT_FACTOR)
    markup = train.fit(regression, prior_labels=(0,), where=is_inlier).sql(CHARGE_TERMS)

    predicted = clamped(
        F.col("list_price") * F.exp("markup"), 0.01, float(MAX_CHARGE_USD)
    )
    return (
        priced.withColumn("markup", F.expr(markup))
        .select(
            "row_id",
            "data_split",
            "total_charges_usd",
            predicted.alias("predicted_usd"),
        )
        .withColumn(
            "suspect",
            F.col("total_charges_usd") > SUSPECT_FACTOR * F.col("predicted_usd"),
        )
    )
