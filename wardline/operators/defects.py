"""Detect issues left after cleaning: inconsistencies, swapped fields and re-identification risk."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import parse_iso_date
from wardline.operators.cleaning import research_id
from wardline.operators.relational import PATIENT_COLUMNS, patients_of
from wardline.operators.skew import lookup_join, salted_join
from wardline.operators.timeline import STAY_COLUMNS
from wardline.sources.scratch import materialize

# Row-level checks for a cleaned visit. `departments` lists those that treat its diagnosis.
VISIT_DEFECTS = {
    "dates_reversed": "discharge_date < admit_date",
    "placeholder_birth_year": "birth_year = 1900",
    "placeholder_zip": "zip_code IN ('000', '999')",
    "pressure_reversed": "bp_diastolic >= bp_systolic",
    "expired_but_alive": "discharge_disposition = 'Expired' AND inpatient_mortality = 0",
    "unusual_department": "NOT array_contains(departments, department)",
}


def residual_defects(visits: DataFrame, dx_catalog: DataFrame) -> DataFrame:
    """Return one row per cleaned visit and `defect`, from row-level and patient timeline checks."""
    dx_departments = dx_catalog.selectExpr(
        "dx_code AS primary_dx_code", "array_compact(departments) AS departments"
    )
    checks = {name: F.expr(predicate) for name, predicate in VISIT_DEFECTS.items()}
    checked = lookup_join(visits, dx_departments, ["primary_dx_code"]).select(
        *STAY_COLUMNS, "inpatient_mortality", _failed_check_names(checks)
    )
    stays = materialize(checked, "stays")
    results = stays.unionByName(_timeline_defects(stays), allowMissingColumns=True)
    return results.select(
        "row_id", F.explode("defects").alias("defect"), "research_id"
    ).where("defect IS NOT NULL")


def _failed_check_names(checks: Mapping[str, Column]) -> Column:
    return F.array(*(F.when(check, name) for name, check in checks.items())).alias(
        "defects"
    )


def _timeline_defects(stays: DataFrame) -> DataFrame:
    """Flag same-day repeats, overlapping stays and visits after death.

    These checks apply only to dated visits, whose count is bounded by the date range (see
    `timeline`). Undated visits matter only if they record a death, so they are aggregated to one
    row per patient with the earliest death date.
    """
    died_on = F.when(F.col("inpatient_mortality") == 1, F.col("discharge_date"))
    undated_deaths = (
        stays.where("admit_date IS NULL AND inpatient_mortality = 1")
        .groupBy("research_id")
        .agg(F.min("discharge_date").alias("died_on"), F.min("row_id").alias("row_id"))
    )
    events = (
        stays.where("admit_date IS NOT NULL")
        .select(*STAY_COLUMNS, died_on.alias("died_on"))
        .unionByName(undated_deaths, allowMissingColumns=True)
        .withColumn("day", F.unix_date("admit_date"))
    )

    by_day = Window.partitionBy("research_id").orderBy("day")
    same_day = by_day.rangeBetween(0, 0)
    earlier_days = by_day.rangeBetween(Window.unboundedPreceding, -1)
    all_days = by_day.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    admit_date = F.col("admit_date")
    # Exclude the first death from its own check, or reversed dates would make it flag itself.
    is_first_death = F.col("row_id") == F.col("first_death_row")
    other_death_date = F.when(
        is_first_death, F.min(F.when(~is_first_death, F.col("died_on"))).over(all_days)
    ).otherwise(F.min("died_on").over(all_days))
    checks = {
        "same_day_repeat": F.min("row_id").over(same_day) < F.col("row_id"),
        "overlapping_stay": F.max("discharge_date").over(earlier_days) > admit_date,
        "visit_after_death": other_death_date < admit_date,
    }
    with_first_death = events.withColumn(
        "first_death_row", F.min_by("row_id", "died_on").over(all_days)
    )
    return with_first_death.select("row_id", "research_id", _failed_check_names(checks))


def unswap_fields(raw: DataFrame) -> DataFrame:
    """Correct swapped dates and names in raw records, adding a flag for each correction.

    Dates are considered swapped if exchanging them gives the reported length of stay. Names are
    considered swapped if the reverse order is more frequent in the patient's records.
    """
    join_keys = ["patient_id", "first_name", "last_name"]
    swapped_names = (
        raw.where("first_name <> last_name")
        .groupBy(
            "patient_id",
            F.least("first_name", "last_name").alias("lower"),
            F.greatest("first_name", "last_name").alias("higher"),
        )
        .agg(
            F.expr("count_if(first_name < last_name) AS rising"),
            F.expr("count_if(first_name > last_name) AS falling"),
        )
        .where("rising > 0 AND falling > 0 AND rising <> falling")
        .selectExpr(
            "patient_id",
            "IF(rising < falling, lower, higher) AS first_name",
            "IF(rising < falling, higher, lower) AS last_name",
            "true AS outvoted",
        )
    )
    reversed_days = F.datediff(
        parse_iso_date("admit_date"), parse_iso_date("discharge_date")
    )
    dates_swapped = (reversed_days > 0) & (
        reversed_days == F.floor("length_of_stay_days")
    )
    flagged = salted_join(raw, swapped_names, join_keys).withColumns(
        {
            "dates_swapped": dates_swapped.eqNullSafe(True),
            "names_swapped": F.isnotnull("outvoted"),
        }
    )
    return flagged.withColumns(
        swap_columns_when(F.col("dates_swapped"), "admit_date", "discharge_date")
        | swap_columns_when(F.col("names_swapped"), "first_name", "last_name")
    ).selectExpr(*raw.columns, "dates_swapped", "names_swapped")


def swap_columns_when(condition: Column, left: str, right: str) -> dict[str, Column]:
    """Build a `withColumns` mapping that swaps two columns where `condition` is true."""
    return {
        target: F.when(condition, F.col(source)).otherwise(F.col(target))
        for target, source in ((left, right), (right, left))
    }


def anonymity_classes(visits: DataFrame) -> DataFrame:
    """Compute the distribution of k-anonymity class sizes over gender, birth year and zip prefix.

    Class sizes sum to the patient count n, so the unpartitioned window processes fewer than
    sqrt(2n) distinct sizes.
    """
    sizes = (
        patients_of(visits)
        .groupBy(*PATIENT_COLUMNS[1:])
        .agg(F.count("*").alias("class_size"))
    )
    running_total = F.sum("patients").over(Window.orderBy("class_size"))
    return (
        sizes.groupBy("class_size")
        .agg(F.count("*").alias("classes"), F.sum("class_size").alias("patients"))
        .withColumn(
            "cumulative_share",
            running_total / F.sum("patients").over(Window.partitionBy()),
        )
    )


def research_id_collisions(raw: DataFrame, id_salt: str = "") -> DataFrame:
    """Count research ids by the number of patients that share them.

    Ids are 48 bits, so hash collisions become likely at around twenty million patients. A
    collision merges unrelated patients' timelines and can produce false readmissions.
    """
    patients = raw.select("patient_id").distinct()
    counts = patients.groupBy(research_id(id_salt)).agg(
        F.count("*").alias("patients_per_id")
    )
    return counts.groupBy("patients_per_id").agg(
        F.count("*").alias("research_ids"), F.sum("patients_per_id").alias("patients")
    )
