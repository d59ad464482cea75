"""Queries that inject defects into test extracts, running the injectors together or individually."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.publishing import publish_test_extract
from wardline.operators import injection
from wardline.operators.cleaning import conform
from wardline.operators.skew import repartition_if_underparallelized
from wardline.plans.inputs import raw_visits
from wardline.sources.scratch import materialize, new_scratch_dir


def defect_injection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all injectors in order, publish the extract and return per-injector row and defect counts."""
    output_dir = new_scratch_dir(spark, "output")
    return publish_test_extract(
        raw_visits(spark, data_dir),
        f"{output_dir}/visits.parquet",
        f"{output_dir}/ledger.parquet",
        f"{output_dir}/quality_report.txt",
        "parquet",
    )


def inject_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject missing values and return the affected cells."""
    return injection.hits(
        _run_injector(spark, data_dir, injection.missing_values)
    ).selectExpr("row_id", "column_name", "new_value AS replacement")


def inject_text_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject and list typos, nonstandard genders, invalid birth dates and ZIPs, and early discharges."""
    return injection.hits(
        _run_injector(spark, data_dir, injection.text_defects)
    ).selectExpr("row_id", "column_name", "issue_type", "old_value", "new_value")


def inject_code_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt diagnosis codes and return each change with its corruption type."""
    return injection.hits(
        _run_injector(spark, data_dir, injection.code_defects)
    ).selectExpr(
        "row_id",
        "position AS code_position",
        "old_value AS old_code",
        "damage",
        "new_value AS new_code",
    )


def inject_numeric_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject and list invalid charges, scores, lengths of stay and vital signs."""
    return injection.hits(
        _run_injector(spark, data_dir, injection.numeric_defects)
    ).selectExpr(
        "row_id",
        "issue_type",
        "column_name",
        "double(old_value) AS old_value",
        "double(new_value) AS new_value",
    )


def inject_duplicates_and_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject duplicates, shuffle the row order and map each new row id to its source row id."""
    return _run_injector(spark, data_dir, injection.duplicates_and_shuffle).selectExpr(
        "row_id AS new_row_id", "source_row_id AS row_id", "is_copy"
    )


def inject_swapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap date or name fields and return the affected rows with their new values."""
    fields = ("admit_date", "discharge_date", "first_name", "last_name")
    corrupted = _run_injector(spark, data_dir, injection.swapped_fields)
    return injection.hits(corrupted, *fields).selectExpr(
        "row_id", "issue_type", *fields
    )


def inject_then_clean_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of the cleaning rules on injected numeric defects."""
    return injection.cleaner_recall(raw_visits(spark, data_dir))


def _run_injector(
    spark: SparkSession, data_dir: str, injector: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply one injector to the full extract and return the materialized result."""
    return materialize(
        injector(
            repartition_if_underparallelized(conform(raw_visits(spark, data_dir)))
        ),
        "damaged",
    )
