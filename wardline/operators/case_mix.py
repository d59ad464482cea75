"""Case mix reporting on a loaded star schema: classify encounters and summarize their outcomes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.medians import exact_medians
from wardline.operators.skew import lookup_join
from wardline.sources.scratch import materialize

COMORBIDITY_LEVELS = ("none", "low", "medium", "high", "critical")
GROUP_COLUMNS = ("dx_code", "comorbidity", "has_procedure")
MEDIANS = {
    "length_of_stay_days": "median_stay_days",
    "total_charges_usd": "median_charges_usd",
}
RATES = {
    "readmitted_30day": "readmission_rate",
    "inpatient_mortality": "mortality_rate",
}


def classify(tables: Mapping[str, DataFrame], dx_catalog: DataFrame) -> DataFrame:
    """Add `GROUP_COLUMNS` to the encounter fact table.

    `dx_code` is the principal diagnosis if it is in the catalog, and `comorbidity` is the highest
    severity among the secondary diagnoses that differ from the principal one.
    """
    levels = F.lit(list(COMORBIDITY_LEVELS))
    severity_lookup = dx_catalog.select(
        F.col("dx_code").alias("icd10_cm_code"),
        F.array_position(levels, F.col("severity")).cast("int").alias("level"),
    )
    principal_code = F.max(F.expr("IF(dx_type = 'Principal', icd10_cm_code, NULL)"))
    encounter_diagnoses = (
        lookup_join(
            tables["dim_diagnoses"],
            severity_lookup,
            ["icd10_cm_code"],
            "inner",
            ["encounter_id"],
        )
        .withColumn("dx_code", principal_code.over(Window.partitionBy("encounter_id")))
        .groupBy("encounter_id", "dx_code")
        .agg(
            F.expr(
                "max(level) FILTER (WHERE icd10_cm_code IS DISTINCT FROM dx_code) AS level"
            )
        )
    )
    first_procedures = tables["dim_procedures"].where("proc_sequence = 1")
    encounter_procedures = first_procedures.select("encounter_id", "proc_type")
    return (
        tables["fact_encounters"]
        .join(encounter_diagnoses, "encounter_id", "left")
        .join(encounter_procedures, "encounter_id", "left")
        .withColumn("comorbidity", F.element_at(levels, F.greatest("level", F.lit(1))))
        .withColumn("has_procedure", F.isnotnull("proc_type"))
        .drop("level", "proc_type")
    )


def report(tables: Mapping[str, DataFrame], dx_catalog: DataFrame) -> DataFrame:
    """Aggregate encounter count, exact median stay and charges, and outcome rates by `GROUP_COLUMNS`."""
    cases = materialize(
        classify(tables, dx_catalog).select(*GROUP_COLUMNS, *MEDIANS, *RATES), "cases"
    )
    group_key = F.struct(*GROUP_COLUMNS).alias("group")
    medians = (
        exact_medians(
            cases.unpivot(GROUP_COLUMNS, list(MEDIANS), "name", "value"),
            [*GROUP_COLUMNS, "name"],
        )
        .groupBy(group_key)
        .pivot("name", list(MEDIANS))
        .agg(F.max("median"))
        .withColumnsRenamed(MEDIANS)
    )
    rate_exprs = (
        F.expr(f"count_if({flag} = 1) / count(*) AS {rate}")
        for flag, rate in RATES.items()
    )
    totals = cases.groupBy(group_key).agg(F.count("*").alias("encounters"), *rate_exprs)
    return totals.join(medians, "group", "left").select(
        "group.*", "encounters", *MEDIANS.values(), *RATES.values()
    )
