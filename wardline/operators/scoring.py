"""Rule-based estimates of risk, price, length of stay and seasonality, compared with outcomes.

Risk scores are summed as integer percentage points so they can be compared exactly.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numbers import looked_up
from wardline.functions.text import entries
from wardline.operators.rates import filter_labelled
from wardline.operators.skew import lookup_join

DEFAULT_SEVERITY = "low"

# Percentage points that each condition adds to the 30-day readmission risk.
READMISSION_POINTS = {
    "true": 8,
    "age > 65": 6,
    "age > 80": 5,
    "severity = 'medium'": 3,
    "severity = 'high'": 8,
    "severity = 'critical'": 12,
    "high_risk": 8,
    "insurance_type = 'Uninsured'": 10,
    "insurance_type = 'Medicaid'": 5,
    "length_of_stay_days < 2": 4,
    "length_of_stay_days > 14": 6,
    "NOT has_pcp": 5,
}
MAX_READMISSION_POINTS = 60

# Percentage points that each condition adds to the inpatient mortality risk.
MORTALITY_POINTS = {
    "true": 1,
    "age > 70": 2,
    "age > 85": 4,
    "severity = 'medium'": 1,
    "severity = 'high'": 4,
    "severity = 'critical'": 10,
    "department = 'ICU'": 5,
}
MAX_MORTALITY_POINTS = 25

# Base charge per admission in USD, before adjusting for length of stay, procedures and urgency.
BASE_CHARGES = {
    "Emergency": 4500,
    "Cardiology": 8000,
    "Orthopedics": 9000,
    "Oncology": 12000,
    "Neurology": 7000,
    "General Surgery": 10000,
    "Internal Medicine": 5000,
    "Pediatrics": 4000,
    "OB/GYN": 6000,
    "Pulmonology": 6500,
    "Nephrology": 7000,
    "Psychiatry": 4500,
    "ICU": 15000,
    "Radiology": 3000,
}
DEFAULT_BASE_CHARGE = 5000
BASE_SHARE_PER_DAY = 0.295
URGENCY_FACTORS = {"Emergency": 1.25, "Trauma": 1.40}
MAX_LISTED_PRICES = 1_000
BILLING_COLUMNS = (
    "row_id",
    "admit_date",
    "department",
    "admit_type",
    "length_of_stay_days",
    "total_charges_usd",
)

# Expected length of stay in days, by severity.
EXPECTED_STAYS = {"low": 2.5, "medium": 4.0, "high": 7.0, "critical": 12.0}
DEFAULT_EXPECTED_STAY = 3.5

# Relative frequency of a seasonal diagnosis in peak, adjacent and off-season months.
# Non-seasonal diagnoses have a weight of 1.
PEAK_WEIGHT = 1.8
SHOULDER_WEIGHT = 1.3
OFF_SEASON_WEIGHT = 0.6


def with_severity(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Add the primary diagnosis's `severity` and `high_risk`; unknown codes get low and false."""
    severity_lookup = dx_catalog.selectExpr(
        "dx_code AS primary_dx_code", "severity", "high_risk"
    )
    return lookup_join(visits, severity_lookup, ["primary_dx_code"]).fillna(
        {"severity": DEFAULT_SEVERITY, "high_risk": False}
    )


def with_risk_points(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Add `severity`, `readmission_points` and `mortality_points`. Null inputs add no points."""
    return with_severity(visits, dx_catalog).withColumns(
        {
            "readmission_points": _sum_capped_points(
                READMISSION_POINTS, MAX_READMISSION_POINTS
            ),
            "mortality_points": _sum_capped_points(
                MORTALITY_POINTS, MAX_MORTALITY_POINTS
            ),
        }
    )


def _sum_capped_points(conditions: Mapping[str, int], max_points: int) -> Column:
    sum_sql = " + ".join(
        f"IF({condition}, {points}, 0)" for condition, points in conditions.items()
    )
    return F.expr(f"least({sum_sql}, {max_points})")


def calibration(scored_visits: DataFrame) -> DataFrame:
    """Compute the observed outcome rate at each readmission and mortality score."""
    outcomes = scored_visits.selectExpr(
        "stack(2, 'readmission', readmission_points, readmitted_30day,"
        " 'mortality', mortality_points, inpatient_mortality) AS (score_name, risk_points, outcome)"
    )
    return (
        filter_labelled(outcomes, "outcome")
        .groupBy("score_name", "risk_points")
        .agg(
            F.count("*").alias("visits"),
            F.sum("outcome").alias("positives"),
            F.avg("outcome").alias("observed_rate"),
        )
    )


def observed_to_expected(scored_visits: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's ratio of observed readmissions to those expected from risk scores."""
    return (
        filter_labelled(scored_visits)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("research_id").alias("patients"),
            F.sum("readmitted_30day").alias("readmitted"),
            (F.sum("readmission_points") / 100).alias("expected"),
        )
        .withColumn("readmission_ratio", F.expr("readmitted / expected"))
    )


def with_procedure_cost(visits: DataFrame, procedure_catalog: DataFrame) -> DataFrame:
    """Return each visit's billing columns and the total catalog price of its procedures.

    A catalog of up to `MAX_LISTED_PRICES` codes is inlined as a map and prices are summed per row.
    Map lookups take linear time, so a larger catalog is joined to the exploded codes instead.
    """
    codes = entries("procedure_codes")
    costs = procedure_catalog.select("procedure_code", "cost_usd")
    if (
        len(price_rows := costs.dropna().take(MAX_LISTED_PRICES + 1))
        <= MAX_LISTED_PRICES
    ):
        price_map = F.from_json(
            F.lit(json.dumps(dict(price_rows))), "map<string, double>"
        )
        total = F.aggregate(
            codes, F.lit(0.0), lambda acc, code: acc + F.zeroifnull(price_map[code])
        )
        return visits.select(*BILLING_COLUMNS, total.alias("procedure_cost"))
    visit_procedures = visits.select(
        *BILLING_COLUMNS, F.explode_outer(codes).alias("procedure_code")
    )
    return (
        lookup_join(visit_procedures, costs, ["procedure_code"])
        .groupBy(*BILLING_COLUMNS)
        .agg(F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("procedure_cost"))
    )


def list_price(stay_days: Column) -> Column:
    """Compute the expected charge for a length of stay, on the output of `with_procedure_cost`."""
    base_charge = looked_up(F.col("department"), BASE_CHARGES, DEFAULT_BASE_CHARGE)
    urgency = looked_up(F.col("admit_type"), URGENCY_FACTORS, 1.0)
    return (
        base_charge * (1 + BASE_SHARE_PER_DAY * stay_days) + F.col("procedure_cost")
    ) * urgency


def expected_charges(visits: DataFrame, procedure_catalog: DataFrame) -> DataFrame:
    """Compute each visit's list price and its ratio of billed to expected charges."""
    return (
        with_procedure_cost(visits, procedure_catalog)
        .withColumn("expected_usd", list_price(F.col("length_of_stay_days")))
        .withColumn("charge_ratio", F.try_divide("total_charges_usd", "expected_usd"))
        .select("row_id", "procedure_cost", "expected_usd", "charge_ratio")
    )


def stay_ratios(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Compute the observed-to-expected length of stay ratio by department and severity."""
    expected_stay = looked_up(F.col("severity"), EXPECTED_STAYS, DEFAULT_EXPECTED_STAY)
    return (
        with_severity(visits, dx_catalog)
        .groupBy("department", "severity")
        .agg(
            F.count("length_of_stay_days").alias("visits"),
            F.sum("length_of_stay_days").alias("observed_days"),
        )
        .where("visits > 0")
        .withColumn("expected_days", F.col("visits") * expected_stay)
        .withColumn("stay_ratio", F.expr("observed_days / expected_days"))
    )


def seasonal_shares(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Compute each diagnosis's expected and observed share of visits per calendar month.

    December is a shoulder month for a January peak, but January is not one for a December peak.
    Each month's window partition holds one row per catalog code.
    """
    weight = (
        F.when(~F.col("seasonal"), 1.0)
        .when(F.expr("array_contains(peak_months, admit_month)"), PEAK_WEIGHT)
        .when(
            F.expr(
                "arrays_overlap(peak_months, array(admit_month % 12 + 1, admit_month - 1))"
            ),
            SHOULDER_WEIGHT,
        )
        .otherwise(OFF_SEASON_WEIGHT)
    )
    observed_counts = visits.groupBy(
        F.col("primary_dx_code").alias("dx_code"),
        F.month("admit_date").alias("admit_month"),
    ).agg(F.count("*").alias("visits"))

    def share_of_month(column: str) -> Column:
        return F.try_divide(
            column, F.sum(column).over(Window.partitionBy("admit_month"))
        )

    return (
        dx_catalog.withColumn("admit_month", F.expr("explode(sequence(1, 12))"))
        .withColumn("weight", weight)
        .join(observed_counts, ["dx_code", "admit_month"], "left")
        .fillna(0, "visits")
        .select(
            "dx_code",
            "admit_month",
            "weight",
            share_of_month("weight").alias("expected_share"),
            "visits",
            share_of_month("visits").alias("observed_share"),
        )
    )
