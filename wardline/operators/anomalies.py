"""Detect visits whose vital signs and labs are individually in range but jointly unlikely.

Each measurement is standardized against visits with the same diagnosis and age band. The z-scores
are combined into a Mahalanobis distance, which also detects normally correlated measurements that
diverge, and is exact for whichever measurements a visit has. One such pair is easily diluted in a
distance over many measurements, so each is also compared with the value the others predict.
"""

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators import cleaning
from wardline.operators.codes import restore_primary_codes
from wardline.operators.rates import age_band
from wardline.operators.rules import apply_steps
from wardline.operators.skew import lookup_join
from wardline.schema import MEASUREMENT_COLUMNS
from wardline.sources.scratch import materialize

# Prior weight, in visits, for shrinking a small group's estimates toward its parent group.
PRIOR_VISITS = 20
MIN_MEASURES = 2
# Values beyond this z-score would inflate the peer statistics and mask milder anomalies.
MAX_INLIER_Z_SCORE = 4
# Pairwise correlations can be inconsistent; clipping the eigenvalues keeps the matrix invertible.
MIN_EIGENVALUE = 0.05


def detect_anomalous_visits(
    visits: DataFrame, dx_catalog: DataFrame, false_alarm_rate: float = 0.001
) -> DataFrame:
    """Return visits that are outliers in their peer group at the given `false_alarm_rate`.

    `score` is the greater of the Mahalanobis distance (transformed per Wilson and Hilferty, 1931)
    and `misfit`, the largest conditional residual. Both are put on the standard normal scale, so
    scores are comparable across visits with different numbers of measurements.
    `leading_measure` is the measurement that deviates most from peers, with z-score `leading_z`.
    `pattern` is `single_measure` if that alone would flag the visit, otherwise `combination`.
    """
    dx_code = F.expr("IF(dx_evidence = 'none', NULL, primary_dx_code) AS dx_code")
    keyed_visits = restore_primary_codes(visits, dx_catalog).select(
        "row_id",
        "research_id",
        "age",
        F.struct(dx_code, age_band(F.col("age")).alias("band")).alias("peers"),
        *MEASUREMENT_COLUMNS,
    )
    measurements = materialize(keyed_visits, "measures")

    def join_peer_stats(baseline_df: DataFrame) -> DataFrame:
        return lookup_join(
            measurements,
            materialize(_compute_peer_stats(baseline_df), "norms"),
            ["peers"],
        )

    inliers = join_peer_stats(measurements).withColumns(
        {
            name: _null_if_outlier(F.col(name), z_score)
            for name, z_score in _z_scores().items()
        }
    )
    z_score_df = join_peer_stats(inliers).withColumns(_z_scores())

    univariate_threshold = NormalDist().inv_cdf(
        1 - false_alarm_rate / (2 * len(MEASUREMENT_COLUMNS))
    )
    non_null_count = " + ".join(
        f"CAST({name} IS NOT NULL AS INT)" for name in MEASUREMENT_COLUMNS
    )
    z_score_structs = ", ".join(
        f"struct(abs({m}) AS size, '{m}' AS name, {m} AS z)"
        for m in MEASUREMENT_COLUMNS
    )
    distance_score = "(cbrt(fit.squared / measures) - 1 + 2 / (9 * measures)) / sqrt(2 / (9 * measures))"
    residual_score = "sqrt(greatest(pow(fit.misfit, 2) - 2 * ln(2 * measures), 0))"
    score = f"greatest({distance_score}, {residual_score})"
    return (
        z_score_df.withColumns(
            {
                "measures": F.expr(non_null_count),
                "fit": _mahalanobis_scores(_correlations(z_score_df)),
                "furthest": F.expr(f"greatest({z_score_structs})"),
            }
        )
        .withColumn("score", F.when(F.col("measures") >= MIN_MEASURES, F.expr(score)))
        .where(F.col("score") > NormalDist().inv_cdf(1 - false_alarm_rate / 2))
        .selectExpr(
            "row_id",
            "research_id",
            "peers.dx_code",
            "age",
            "measures",
            "sqrt(fit.squared) AS distance",
            "fit.misfit",
            "score",
            "furthest.name AS leading_measure",
            "furthest.z AS leading_z",
            f"IF(furthest.size > {univariate_threshold}, 'single_measure', 'combination') AS pattern",
        )
    )


def detect_anomalous_panels(
    panels: DataFrame, dx_catalog: DataFrame, false_alarm_rate: float = 0.001
) -> DataFrame:
    """Detect anomalies in raw panels with only `row_id`, `age`, `primary_dx_code` and measurements.

    Out-of-range values are nulled first, as in cleaning, so only anomalies it would miss are reported.
    """
    cleaned_panels = apply_steps(
        cleaning.missing_to_null(panels), cleaning.measures()
    ).withColumns(
        {
            "age": F.when(F.col("age").between(0, cleaning.MAX_AGE), F.col("age")),
            "research_id": F.lit(None).cast("string"),
            "primary_dx_description": F.lit(None).cast("string"),
        }
    )
    return detect_anomalous_visits(cleaned_panels, dx_catalog, false_alarm_rate).drop(
        "research_id"
    )


def _z_scores() -> dict[str, Column]:
    """Return a z-score expression for each measurement, using the peer statistics in `norms`."""
    return {
        name: F.expr(f"try_divide({name} - norms[{i}].mean, norms[{i}].spread)")
        for i, name in enumerate(MEASUREMENT_COLUMNS)
    }


def _null_if_outlier(value: Column, z_score: Column) -> Column:
    return F.when(F.abs(z_score) > MAX_INLIER_Z_SCORE, None).otherwise(value)


def _compute_peer_stats(measurements: DataFrame) -> DataFrame:
    """Compute each peer group's means and standard deviations, in `MEASUREMENT_COLUMNS` order.

    The window functions run on aggregated data: one row per catalog code, age band and measurement.
    """
    moments = ", ".join(
        f"struct(count({m}) AS n, nvl(avg({m}), 0) AS own, nvl(var_pop({m}), 0) AS variance)"
        for m in MEASUREMENT_COLUMNS
    )
    moments_df = (
        measurements.groupBy("peers")
        .agg(F.expr(f"array({moments}) AS moments"))
        .selectExpr("peers", "posexplode(moments)")
        .select("peers", "pos", "col.*")
    )
    overall_window = Window.partitionBy("pos")
    dx_window = Window.partitionBy("pos", "peers.dx_code")

    def estimate_by_diagnosis(total: str, weight: str) -> Column:
        """Return sum(`total`) / sum(`weight`) per diagnosis, shrunk toward the overall ratio."""
        totals = F.sum(F.expr(total))
        weights = F.sum(F.expr(weight))
        prior = F.try_divide(totals.over(overall_window), weights.over(overall_window))
        return _shrink_to_prior(totals.over(dx_window), weights.over(dx_window), prior)

    mean = _shrink_to_prior(
        F.expr("n * own"), F.col("n"), estimate_by_diagnosis("n * own", "n")
    )
    stddev = F.sqrt(estimate_by_diagnosis("n * variance", "greatest(n - 1, 0)"))
    return (
        moments_df.select("peers", "pos", mean.alias("mean"), stddev.alias("spread"))
        .groupBy("peers")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean", "spread"))).alias(
                "norms"
            )
        )
    )


def _shrink_to_prior(total: Column, weight: Column, prior: Column) -> Column:
    return (total + PRIOR_VISITS * prior) / (weight + PRIOR_VISITS)


def _correlations(z_score_df: DataFrame) -> np.ndarray:
    """Estimate the correlation matrix of inlier z-scores from pairwise-complete observations.

    Each task pre-aggregates its own rows, so only the 15 x 15 sums are shuffled and collected.
    """
    size = len(MEASUREMENT_COLUMNS)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products, pair_counts = np.zeros((2, size, size))
        for batch in batches:
            values = batch.fillna(0).to_numpy(float)
            not_null = batch.notna().to_numpy(float)
            products += values.T @ values
            pair_counts += not_null.T @ not_null
        yield pd.DataFrame(
            {"products": products.flat, "visits": pair_counts.flat}
        ).reset_index()

    correlation_df = (
        z_score_df.select(
            *(
                _null_if_outlier(F.col(name), F.col(name)).alias(name)
                for name in MEASUREMENT_COLUMNS
            )
        )
        .mapInPandas(
            compute_partial_sums, "index bigint, products double, visits double"
        )
        .groupBy("index")
        .agg(F.sum("products") / (F.sum("visits") + PRIOR_VISITS))
    )
    matrix = np.zeros((size, size))
    for index, correlation in correlation_df.collect():
        matrix.flat[index] = correlation
    np.fill_diagonal(matrix, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (eigenvectors * np.maximum(eigenvalues, MIN_EIGENVALUE)) @ eigenvectors.T


def _mahalanobis_scores(correlations: np.ndarray) -> Column:
    """Return a struct of `squared` (z' R^-1 z) and `misfit` (the largest conditional residual).

    Missing measurements get a zero z-score and an identity row in R. Few missingness patterns are
    common, so each batch inverts R once per pattern rather than once per visit.
    """
    size = len(correlations)

    @F.pandas_udf("squared double, misfit double")
    def score_batch(batch: pd.DataFrame) -> pd.DataFrame:
        values = batch.fillna(0).to_numpy(float)
        not_null = batch.notna().to_numpy()
        _, first_idx, pattern_idx = np.unique(
            not_null @ (1 << np.arange(size)), return_index=True, return_inverse=True
        )
        pair_mask = not_null[first_idx, :, None] & not_null[first_idx, None, :]
        inverses = np.linalg.inv(np.where(pair_mask, correlations, np.eye(size)))
        weighted = np.einsum("vij,vj->vi", inverses[pattern_idx], values)
        residuals = (
            np.abs(weighted) / np.sqrt(inverses.diagonal(axis1=1, axis2=2))[pattern_idx]
        )
        return pd.DataFrame(
            {"squared": (values * weighted).sum(1), "misfit": residuals.max(1)}
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it for both the filter and the output.
    return score_batch.asNondeterministic()(F.struct(*MEASUREMENT_COLUMNS))
