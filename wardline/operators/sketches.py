"""Approximate data profiling that shuffles fixed-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import parse_iso_date
from wardline.functions.text import empty_to_null
from wardline.operators.cleaning import standardize_department
from wardline.schema import MEASUREMENT_COLUMNS

# 2^15 registers give a standard error of 0.6%.
HLL_LOG2_REGISTERS = 15
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILE_MEASURES = ("total_charges_usd", "length_of_stay_days", *MEASUREMENT_COLUMNS)
PLACEHOLDER_COLUMNS = ("patient_id", "date_of_birth", "zip_code")


def distinct_patients(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct patient counts over a cube of department and admission year.

    HyperLogLog sketches are built once at the finest grain and merged for the totals. Ids are
    hashed first because the sketch ignores empty strings.
    """
    base_sketches = raw_df.groupBy(
        standardize_department(empty_to_null("department")).alias("department"),
        F.year(parse_iso_date("admit_date")).alias("admit_year"),
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("patient_id"), HLL_LOG2_REGISTERS).alias("sketch"),
    )
    grains = F.lit(["department_year", "department", "year", "all"])
    return (
        base_sketches.cube("department", "admit_year")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
        .select("grain", "department", "admit_year", "row_count", "patients")
    )


def measure_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of each measure per department."""
    percentiles_sql = (
        f"array({', '.join(f'{quantile}D' for quantile in QUANTILES.values())})"
    )
    sketches = (
        F.expr(
            f"struct(count({name}) AS measured, approx_percentile(CAST({name} AS DOUBLE),"
            f" {percentiles_sql}, {QUANTILE_ACCURACY}) AS estimates) AS {name}"
        )
        for name in QUANTILE_MEASURES
    )
    return (
        visits.groupBy("department")
        .agg(*sketches)
        .unpivot("department", None, "measure", "sketch")
        .where("sketch.measured > 0")
        .selectExpr(
            "department",
            "measure",
            "sketch.measured",
            *(f"sketch.estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def frequent_values(
    raw_df: DataFrame,
    columns: Sequence[str] = PLACEHOLDER_COLUMNS,
    min_support: float = 0.005,
) -> DataFrame:
    """Find string column values that occur in at least a `min_support` fraction of the rows.

    A Misra-Gries pass finds at most 2 / `min_support` candidates per column, with no false
    negatives. A second pass counts only the candidates, so the long tail is never shuffled.
    """
    candidates = raw_df.freqItems(list(columns), min_support / 2).first()
    candidates_df = raw_df.select(
        *(
            F.when(F.col(name).isin(values), F.col(name)).alias(name)
            for name, values in zip(columns, candidates, strict=True)
        )
    )
    return (
        candidates_df.unpivot([], None, "column_name", "frequent_value")
        .where("frequent_value IS NOT NULL")
        .groupBy("column_name", "frequent_value")
        .agg(F.count("*").alias("occurrences"))
        .where(
            F.try_divide("occurrences", raw_df.select(F.count("*")).scalar())
            >= min_support
        )
    )
