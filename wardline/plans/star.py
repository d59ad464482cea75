"""Queries for the star schema built from the trimmed extract."""

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.star import append_batches, append_extract
from wardline.operators import case_mix, star
from wardline.operators.resolution import resolve_patients
from wardline.plans.inputs import dx_catalog, trimmed_visits
from wardline.session import run_concurrently
from wardline.sources.scratch import new_scratch_dir
from wardline.sources.store import TableStore


def star_dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient dimension: one row per demographic fingerprint, numbered in first-seen order."""
    return star.dim_patients(star.number_fingerprints(trimmed_visits(spark, data_dir)))


def star_fact_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one encounter fact per extract row, with a surrogate key and the looked-up patient id."""
    extract = trimmed_visits(spark, data_dir)
    encounters, patients = run_concurrently(
        spark,
        lambda: star.number_encounters(extract),
        lambda: star.number_fingerprints(extract),
    )
    return star.fact_encounters(extract, encounters, patients).drop(
        *star.LINEAGE_COLUMNS
    )


def star_dim_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each encounter's principal and secondary diagnoses into numbered rows."""
    return star.dim_diagnoses(star.number_encounters(trimmed_visits(spark, data_dir)))


def star_dim_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each encounter's procedures into numbered rows."""
    return star.dim_procedures(star.number_encounters(trimmed_visits(spark, data_dir)))


def star_dim_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vitals dimension from each encounter's measurements."""
    return star.dim_vitals(star.number_encounters(trimmed_visits(spark, data_dir)))


def star_lookup_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient lookup collisions that merge distinct fingerprints and misassign encounters."""
    return star.lookup_collisions(
        star.number_fingerprints(trimmed_visits(spark, data_dir))
    )


def star_append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches incrementally and return the stored encounters with their child row counts."""
    store = TableStore(spark, new_scratch_dir(spark, "star"))
    append_batches(store, trimmed_visits(spark, data_dir))
    tables = map(store.read, ("fact_encounters", "dim_diagnoses", "dim_procedures"))
    return star.codes_per_encounter(*tables).selectExpr(
        "encounter_id", "row_id", "batch_no", "patient_id", "diagnoses", "procedures"
    )


def star_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stored encounter's diagnosis and procedure rows into ordered lists."""
    tables = _load_star_schema(spark, data_dir)
    encounters = tables["fact_encounters"].select("encounter_id")
    return star.codes_per_encounter(
        encounters, tables["dim_diagnoses"], tables["dim_procedures"]
    )


def star_case_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, stay length, charges and outcomes by diagnosis, worst comorbidity and procedure use."""
    return case_mix.report(
        _load_star_schema(spark, data_dir), dx_catalog(spark, data_dir)
    )


def star_patient_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution to match each row of the trimmed extract to its most likely patient."""
    return resolve_patients(trimmed_visits(spark, data_dir))


def _load_star_schema(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    store = TableStore(spark, new_scratch_dir(spark, "star"))
    return append_extract(store, trimmed_visits(spark, data_dir))
