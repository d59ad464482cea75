"""Readmission reports over cleaned visits.

Every report partially aggregates before the shuffle, so payer or department skew adds no cost.
Windows run only on aggregated rows, and each report indicates what bounds their size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import parse_hour
from wardline.functions.text import empty_to_null, entries, trim_whitespace
from wardline.operators.cleaning import READMISSION_WINDOW_DAYS
from wardline.operators.summaries import named_struct
from wardline.operators.timeline import MAX_SHIFT_DAYS, with_next_visit
from wardline.schema import SOCIAL_FACTOR_COLUMNS

RISK_FACTORS = (
    "primary_dx_code",
    "insurance_type",
    "department",
    *SOCIAL_FACTOR_COLUMNS,
    "ed_visits_past_6mo",
)
# Maps each age band label to its inclusive lower bound.
AGE_BANDS = {"0_17": 0, "18_39": 18, "40_59": 40, "60_84": 60, "85_plus": 85}
UNKNOWN = "unknown"
ALL = "all"


def filter_labelled(
    visits: DataFrame, outcome_col: str = "readmitted_30day"
) -> DataFrame:
    """Return the visits whose outcome is recorded as 0 or 1."""
    return visits.where(f"{outcome_col} IN (0, 1)")


def rate_aggregates() -> list[Column]:
    """Return the `visits`, `readmitted` and `rate` aggregate expressions for labelled visits."""
    return [
        F.count("*").alias("visits"),
        F.sum("readmitted_30day").alias("readmitted"),
        F.avg("readmitted_30day").alias("rate"),
    ]


def age_band(age: Column) -> Column:
    bands_desc = (
        F.when(age >= min_age, band) for band, min_age in reversed(AGE_BANDS.items())
    )
    return F.coalesce(*bands_desc, F.lit(UNKNOWN))


def rates_by_factor(
    linked_visits: DataFrame, factors: Sequence[str] = RISK_FACTORS
) -> DataFrame:
    """Compute recorded and derived readmission rates per factor value and overall in one pass.

    `linked_visits` is the output of `with_next_visit`.
    """
    dimensions = [
        named_struct(dimension=ALL, dimension_value=ALL),
        *(
            named_struct(dimension=name, dimension_value=F.col(name).cast("string"))
            for name in factors
        ),
    ]
    return (
        filter_labelled(linked_visits)
        .select(
            "readmitted_30day", "derived_readmitted", F.inline(F.array(*dimensions))
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count_if(readmitted_30day = 1) AS recorded"),
            F.expr("count_if(derived_readmitted) AS derived"),
            F.expr(
                "count_if(readmitted_30day = 1 AND derived_readmitted) AS confirmed"
            ),
        )
        .selectExpr(
            "*",
            "recorded / visits AS recorded_rate",
            "derived / visits AS derived_rate",
        )
    )


def agreement(linked_visits: DataFrame) -> DataFrame:
    """Compare derived and recorded readmissions in one row of confusion and gap error counts."""
    is_confirmed = "derived_readmitted AND readmitted_30day = 1"
    gap_error = "abs(CAST(days_to_next_visit AS BIGINT) - days_to_readmission)"
    conditions = {
        "true_positive": is_confirmed,
        "false_positive": "derived_readmitted AND readmitted_30day = 0",
        "false_negative": "NOT derived_readmitted AND readmitted_30day = 1",
        "true_negative": "NOT derived_readmitted AND readmitted_30day = 0",
        "unlabelled": "(readmitted_30day IN (0, 1)) IS NOT TRUE",
        "gap_exact": f"{is_confirmed} AND {gap_error} = 0",
        "gap_near": f"{is_confirmed} AND {gap_error} BETWEEN 1 AND {MAX_SHIFT_DAYS}",
        "gap_far": f"{is_confirmed} AND {gap_error} > {MAX_SHIFT_DAYS}",
        "gap_unknown": f"{is_confirmed} AND days_to_readmission IS NULL",
    }
    return linked_visits.selectExpr(
        *(f"count_if({sql}) AS {name}" for name, sql in conditions.items())
    )


def return_relations(visits: DataFrame) -> DataFrame:
    """Count confirmed readmissions for the same diagnosis, a listed comorbidity or neither."""
    coded_visits = visits.withColumn(
        "code", empty_to_null(trim_whitespace("primary_dx_code"))
    )
    relation = (
        F.when(F.isnull("code") | F.isnull("next_code"), UNKNOWN)
        .when(F.col("code") == F.col("next_code"), "same")
        .when(
            F.array_contains(entries("secondary_dx_codes"), F.col("next_code")),
            "related",
        )
        .otherwise("unrelated")
    )
    all_relations_window = Window.partitionBy()
    return (
        with_next_visit(coded_visits, "code")
        .where("readmitted_30day = 1 AND derived_readmitted")
        .groupBy(relation.alias("relation"))
        .agg(F.count("*").alias("pairs"))
        .withColumn("share", F.col("pairs") / F.sum("pairs").over(all_relations_window))
    )


def top_diagnoses(
    visits: DataFrame, dx_catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` catalog diagnoses by readmission rate."""
    sort_cols = [F.desc("rate"), F.desc("visits"), "dx_code"]
    return (
        filter_labelled(visits)
        .groupBy(F.col("primary_dx_code").alias("dx_code"))
        .agg(*rate_aggregates())
        .join(dx_catalog.select("dx_code", "description"), "dx_code")
        .orderBy(*sort_cols)
        .limit(top_n)
        .withColumn("rate_rank", F.row_number().over(Window.orderBy(*sort_cols)))
        .select("dx_code", "description", "rate_rank", "visits", "readmitted", "rate")
    )


def relative_risk_by_group(visits: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's readmission rate and its `relative_risk` against all other visits."""
    labelled_visits = filter_labelled(visits)
    counts = labelled_visits.groupBy(group_col).agg(
        F.count("*").alias("visits"),
        F.count_distinct("research_id").alias("patients"),
        F.sum("readmitted_30day").alias("readmitted"),
    )
    # Sum every count column so Spark can reuse the shuffle from `counts` for the subquery.
    totals = counts.select(
        F.struct(*(F.sum(name).alias(name) for name in counts.columns[1:]))
    )
    baseline_rate = (
        "try_divide(overall.readmitted - readmitted, overall.visits - visits)"
    )
    return counts.withColumn("overall", totals.scalar()).selectExpr(
        *counts.columns,
        "readmitted / visits AS rate",
        f"try_divide(readmitted / visits, {baseline_rate}) AS relative_risk",
    )


def rates_by_social_factors(visits: DataFrame) -> DataFrame:
    """Compute readmission rates over a cube of the social factors, labelling subtotals `all`."""

    def fill_null_factors(default: str) -> dict[str, Column]:
        return {
            name: F.coalesce(F.col(name).cast("string"), F.lit(default))
            for name in SOCIAL_FACTOR_COLUMNS
        }

    return (
        filter_labelled(visits)
        .groupBy(*SOCIAL_FACTOR_COLUMNS)
        .agg(*rate_aggregates())
        .withColumns(fill_null_factors(UNKNOWN))
        .cube(*SOCIAL_FACTOR_COLUMNS)
        .agg(F.sum("visits").alias("visits"), F.sum("readmitted").alias("readmitted"))
        .withColumns({**fill_null_factors(ALL), "rate": F.expr("readmitted / visits")})
    )


def stays_by_outcome(visits: DataFrame) -> DataFrame:
    """Summarize length of stay by readmission outcome and compute their correlation.

    Exact percentiles keep one counter per distinct length of stay, in whole days. The outcome is
    binary, so the correlation is derived from the two groups' sizes, means and variances.
    """
    outcome_stats = (
        filter_labelled(visits)
        .groupBy("readmitted_30day")
        .agg(
            F.count("length_of_stay_days").alias("visits"),
            F.avg("length_of_stay_days").alias("mean_stay"),
            F.var_pop("length_of_stay_days").alias("variance"),
            F.percentile("length_of_stay_days", [0.5, 0.9]).alias("quantiles"),
        )
        .where("visits > 0")
    )
    both_outcomes_window = Window.partitionBy()

    def weighted_mean(expr: str) -> Column:
        weighted_sum = F.sum(F.expr(f"visits * ({expr})")).over(both_outcomes_window)
        return weighted_sum / F.sum("visits").over(both_outcomes_window)

    centred_stats = outcome_stats.withColumns(
        {
            "stay": F.col("mean_stay") - weighted_mean("mean_stay"),
            "flag": F.col("readmitted_30day") - weighted_mean("readmitted_30day"),
        }
    )
    stddev_product = F.sqrt(
        weighted_mean("variance + stay * stay") * weighted_mean("flag * flag")
    )
    return centred_stats.select(
        "readmitted_30day",
        "visits",
        "mean_stay",
        F.expr("quantiles[0] AS median_stay"),
        F.expr("quantiles[1] AS p90_stay"),
        F.try_divide(weighted_mean("stay * flag"), stddev_product).alias("correlation"),
    )


def return_day_histogram(visits: DataFrame) -> DataFrame:
    """Count recorded readmissions on each of the 30 days after discharge."""
    day_col = "days_to_readmission"
    counts = (
        visits.where("readmitted_30day = 1")
        .groupBy(day_col)
        .agg(F.count("*").alias("visits"))
    )
    days = visits.sparkSession.range(1, READMISSION_WINDOW_DAYS + 1, numPartitions=1)
    total = F.sum("visits").over(Window.partitionBy())
    return (
        days.select(F.col("id").cast("int").alias(day_col))
        .join(counts, day_col, "left")
        .fillna(0, "visits")
        .withColumns(
            {
                "share": F.try_divide("visits", total),
                "cumulative_share": F.try_divide(
                    F.sum("visits").over(Window.orderBy(day_col)), total
                ),
            }
        )
    )


def rates_by_department_and_age(visits: DataFrame) -> DataFrame:
    """Pivot rates to one row per department and one column per age band; empty cells are null."""
    rate_cols = (
        F.expr(f"avg(readmitted_30day) FILTER (WHERE band = '{band}') AS rate_{band}")
        for band in (*AGE_BANDS, UNKNOWN)
    )
    banded_visits = filter_labelled(visits).withColumn("band", age_band(F.col("age")))
    return banded_visits.groupBy("department").agg(
        F.count("*").alias("visits"), *rate_cols
    )


def monthly_rates(visits: DataFrame) -> DataFrame:
    """Compute the readmission rate for every month in the observed range, including empty months.

    `seasonal_rate` is the rate for the same calendar month across all years.
    """
    monthly_stats = (
        filter_labelled(visits)
        .groupBy(F.trunc("admit_date", "month").alias("month"))
        .agg(*rate_aggregates())
        .where("month IS NOT NULL")
    )
    month_idx = F.year("month") * 12 + F.month("month")
    gap_months = F.coalesce(
        F.lead(month_idx).over(Window.orderBy("month")) - month_idx - 1, F.lit(0)
    )
    seasonal_window = Window.partitionBy(F.month("month_start"))
    return (
        monthly_stats.withColumn("empty_after", gap_months)
        .withColumn("step", F.expr("explode(sequence(0, empty_after))"))
        .selectExpr(
            "add_months(month, step) AS month_start",
            "IF(step = 0, visits, 0) AS visits",
            "IF(step = 0, readmitted, 0) AS readmitted",
            "IF(step = 0, rate, NULL) AS rate",
        )
        .withColumn(
            "seasonal_rate",
            F.try_divide(
                F.sum("readmitted").over(seasonal_window),
                F.sum("visits").over(seasonal_window),
            ),
        )
    )


def admissions_by_hour(visits: DataFrame) -> DataFrame:
    """Count admissions by type, weekday (Monday = 0) and hour; at most 8 x 25 rows per type."""
    admit_type_window = Window.partitionBy("admit_type")
    return (
        visits.groupBy(
            "admit_type",
            F.weekday("admit_date").alias("admit_weekday"),
            parse_hour(F.col("admit_time")).alias("admit_hour"),
        )
        .agg(F.count("*").alias("visits"))
        .withColumn("share", F.col("visits") / F.sum("visits").over(admit_type_window))
    )
