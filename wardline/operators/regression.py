"""Fit MLlib linear models on SQL terms and export the fitted models as SQL expressions.

Unlike feature vectors, a SQL expression keeps scoring within whole-stage codegen. A saved
expression can also score visits without any other code.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.summaries import count_duplicates
from wardline.sources.scratch import materialize

# Numeric features are clipped to this many standard deviations from the mean.
MAX_DEVIATIONS = 4


@dataclass(frozen=True)
class Encoding:
    """Feature encoding for a term: impute nulls with `mean` and clip numeric values to `limits`."""

    mean: float
    limits: tuple[float, float] | None = None

    def sql(self, term: str) -> str:
        imputed = f"coalesce(double({term}), {self.mean!r}D)"
        if self.limits is None:
            return imputed
        lower, upper = self.limits
        return f"greatest({lower!r}D, least({upper!r}D, {imputed}))"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per encoded term."""

    intercept: float
    slopes: Sequence[float]
    encodings: Sequence[Encoding]

    def sql(self, terms: Sequence[str]) -> str:
        weighted_terms = (
            f"{slope!r}D * {encoding.sql(term)}"
            for slope, encoding, term in zip(
                self.slopes, self.encodings, terms, strict=True
            )
            if slope
        )
        return " + ".join([f"{self.intercept!r}D", *weighted_terms])


class TrainingSet:
    """Training examples defined by SQL expressions for the `label` and the feature `terms`.

    Set `coarse` for low-cardinality terms. Duplicate examples are then collapsed into one weighted
    row, so each training iteration scans only the distinct combinations instead of all visits.
    """

    def __init__(
        self, df: DataFrame, label: str, terms: Sequence[str], coarse: bool = False
    ):
        self._names = [f"term_{i}" for i in range(len(terms))]
        examples = df.selectExpr(f"double({label})", *terms).toDF("label", *self._names)
        if coarse:
            self._examples = materialize(count_duplicates(examples), "examples")
        else:
            self._examples = examples.withColumn("copies", F.lit(1))

        sum_exprs = (
            f"array(sum(IF({name} IS NULL, 0D, copies)), sum(copies * double({name})),"
            f" sum(copies * double({name}) * double({name})))"
            for name in self._names
        )
        self.size, *moments = self._examples.selectExpr(
            "coalesce(sum(copies), 0)", *sum_exprs
        ).first()
        self._encodings = [
            _fit_encoding(dtype, *power_sums)
            for (_, dtype), power_sums in zip(examples.dtypes[1:], moments, strict=True)
        ]

    def fit(
        self,
        estimator: Estimator,
        prior_labels: Sequence[float],
        where: Column | str = "true",
    ) -> LinearModel:
        """Fit `estimator` on the examples matching `where`.

        A pseudo-observation with null terms is added for each of `prior_labels`, so a model can
        still be fitted for a period with no visits or in which an outcome never occurred.
        """
        priors = self._examples.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(prior_labels))).alias("label"),
            F.lit(1).alias("copies"),
        )
        features_sql = ", ".join(map(Encoding.sql, self._encodings, self._names))
        training_data = (
            self._examples.where(where)
            .unionByName(priors, allowMissingColumns=True)
            .withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))
        )
        model = estimator.fit(
            training_data, {estimator.getParam("weightCol"): "copies"}
        )
        return LinearModel(
            model.intercept, model.coefficients.toArray().tolist(), self._encodings
        )

    def residual(self, model: LinearModel) -> Column:
        """Return the residual (label minus prediction), for use in the `where` filter of `fit`."""
        return F.col("label") - F.expr(model.sql(self._names))


def _fit_encoding(
    dtype: str, count: float | None, total: float, sum_squares: float
) -> Encoding:
    """Fit a term's encoding. All-null and constant terms are zeroed so they get no coefficient."""
    if not count or math.isclose(sum_squares / count, (total / count) ** 2):
        return Encoding(0.0, (0.0, 0.0))
    mean = total / count
    if dtype == "boolean":
        return Encoding(mean)
    clip_margin = MAX_DEVIATIONS * math.sqrt(sum_squares / count - mean**2)
    return Encoding(mean, (mean - clip_margin, mean + clip_margin))
