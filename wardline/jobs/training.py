"""Train and save an outcome model, and score visits with the saved model."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from wardline.operators import models
from wardline.operators.scoring import with_severity
from wardline.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    predictions: DataFrame
    test_metrics: Mapping[str, float | None]


def train_and_score(
    visits_df: DataFrame,
    dx_catalog_df: DataFrame,
    outcome: str,
    model_path: str,
    test_start_date: date = models.TEST_PERIOD_START,
) -> Evaluation:
    """Train an `outcome` model on visits admitted before `test_start_date` and score all visits.

    `model_path` must not exist, so a model that may be in use is never overwritten.
    """
    examples_df = models.outcome_examples(
        visits_df, dx_catalog_df, outcome, test_start_date
    )
    materialized_df = materialize(examples_df, "examples")
    models.fit_classifier(materialized_df, models.OUTCOME_FEATURES[outcome]).save(
        model_path
    )
    scored_df = SQLTransformer.load(model_path).transform(materialized_df)
    predictions_df = scored_df.select("row_id", "data_split", "label", "probability")
    metrics = models.held_out_metrics(predictions_df)
    log.info("model of %s saved to %s; test metrics: %s", outcome, model_path, metrics)
    return Evaluation(predictions_df, metrics)


def score(visits_df: DataFrame, dx_catalog_df: DataFrame, model_path: str) -> DataFrame:
    """Predict a `probability` for each cleaned visit with a saved model. Labels are optional."""
    scored_df = SQLTransformer.load(model_path).transform(
        with_severity(visits_df, dx_catalog_df)
    )
    return scored_df.select("row_id", "research_id", "admit_date", "probability")
