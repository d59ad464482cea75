"""Queries that load, validate, repair, join and upsert the six relational warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.jobs import warehouse
from wardline.operators import constraints, relational
from wardline.operators.summaries import union_by_name
from wardline.plans.inputs import cleaned_visits, raw_visits, warehouse_tables
from wardline.schema import WAREHOUSE_TABLES
from wardline.sources import layout
from wardline.sources.scratch import new_scratch_dir


def normalized_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned extract into the six tables, then read them back and denormalize them."""
    output_dir = new_scratch_dir(spark, "output")
    store = warehouse.load_extract(
        raw_visits(spark, data_dir), output_dir, f"{output_dir}/warehouse"
    )
    return relational.denormalize(
        {table: store.read(table) for table in WAREHOUSE_TABLES}
    )


def warehouse_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key, not-null and length constraint."""
    report_file = f"{new_scratch_dir(spark, 'output')}/violations.csv"
    return warehouse.report_violations(warehouse_tables(spark, data_dir), report_file)


def warehouse_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that are out of range or inconsistent with their row."""
    return constraints.invalid_values(warehouse_tables(spark, data_dir))


def warehouse_enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce constraints and count each table's accepted rows and quarantined rows by reason."""
    target_dir = new_scratch_dir(spark, "warehouse")
    return warehouse.enforce_constraints(warehouse_tables(spark, data_dir), target_dir)


def warehouse_encounter_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize each encounter with its patient, measurements and outcomes into one wide row."""
    return relational.denormalize_unchecked(warehouse_tables(spark, data_dir))


def warehouse_layout_lookup(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = (date(2023, 1, 1), date(2023, 3, 31)),
    department: str = "Cardiology",
    payer: str = "Medicaid",
) -> DataFrame:
    """Count the rows and encounters returned by five common lookups on layout-optimized tables."""
    tables = warehouse_tables(spark, data_dir, *layout.TABLE_LAYOUTS)
    optimized_tables = warehouse.arrange_for_lookups(
        tables, new_scratch_dir(spark, "arranged")
    )
    encounters = optimized_tables["encounters"]
    top_patient = (
        encounters.where("research_id IS NOT NULL")
        .groupBy("research_id")
        .count()
        .orderBy(F.desc("count"), "research_id")
        .first()
    )
    lookups = {
        "patient": encounters.where(
            F.col("research_id") == F.lit(top_patient and top_patient.research_id)
        ),
        "date_range": layout.filter_by_admit_date(encounters, *date_range),
        "department": encounters.where(F.col("department") == department),
        "insurance": encounters.where(F.col("insurance_type") == payer),
        "readmitted": layout.readmitted(optimized_tables["encounter_outcomes"]),
    }
    count_exprs = (
        "count(*) AS row_count",
        "count(DISTINCT encounter_id) AS encounters",
    )
    return union_by_name(
        df.selectExpr(f"'{name}' AS lookup", *count_exprs)
        for name, df in lookups.items()
    )


def warehouse_patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract's patients into a copy of the patient table and return the result."""
    existing = warehouse_tables(spark, data_dir, "patients")
    store = warehouse.adopt_tables(existing, new_scratch_dir(spark, "warehouse"))
    return warehouse.merge_extract(store, cleaned_visits(spark, data_dir))["patients"]


def warehouse_encounter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge dated visits into a copy of the encounter table and return them with their assigned ids."""
    existing = warehouse_tables(spark, data_dir, "encounters")
    store = warehouse.adopt_tables(existing, new_scratch_dir(spark, "warehouse"))
    merged = warehouse.merge_extract(store, cleaned_visits(spark, data_dir))[
        "encounters"
    ]
    return merged.selectExpr(
        "row_id",
        "encounter_id",
        "action",
        "research_id",
        "admit_date",
        "discharge_date",
        "department",
        "total_charges_usd",
    )
