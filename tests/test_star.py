"""Tests for star schema loading and patient entity resolution."""

from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from tests.support import create_dataframe, collect_sorted_rows, stay
from wardline.operators.cleaning import conform
from wardline.operators.resolution import resolve_patients
from wardline.plans.inputs import raw_visits, trimmed_visits
from wardline.plans.star import star_patient_resolution
from wardline.schema import TRIMMED_VISITS_SCHEMA

WALK_IN_PATIENT_ID = "PT000000000"


def create_trimmed_visits_df(spark, records):
    rows = [{**record, "zip_code": 275.0} for record in records]
    return create_dataframe(spark, rows, TRIMMED_VISITS_SCHEMA.numbered_columns)


def test_resolution_links_across_attribute_changes_and_separates_similar_patients(
    spark,
):
    records = [
        stay(1, 0, 2, visit_number=1),
        stay(2, 100, 102, visit_number=2, insurance_type="Medicaid"),
        stay(3, 200, 202, visit_number=4, insurance_type="Medicaid", gender="F"),
        stay(4, 200, 202, visit_number=4, insurance_type="Medicaid"),
        stay(5, 300, 302, visit_number=1),
        stay(6, "unknown", None, visit_number=2),
    ]
    resolved_df = resolve_patients(create_trimmed_visits_df(spark, records))
    assert dict(collect_sorted_rows(resolved_df, "row_id", "person_id")) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 5,
        6: 6,
    }


def test_resolution_precision_and_recall_against_withheld_patient_ids(
    spark, medium_dir
):
    raw_df = raw_visits(spark, medium_dir).where(
        F.col("patient_id") != WALK_IN_PATIENT_ID
    )
    extract_df = conform(
        raw_df.withColumn("zip_code", F.substring("zip_code", 1, 3)),
        TRIMMED_VISITS_SCHEMA,
    )
    assignments = collect_sorted_rows(
        resolve_patients(extract_df).join(raw_df, "row_id"), "person_id", "patient_id"
    )

    def count_pairs(labels):
        return sum(comb(size, 2) for size in Counter(labels).values())

    precision = count_pairs(assignments) / count_pairs(
        person_id for person_id, _ in assignments
    )
    recall = count_pairs(assignments) / count_pairs(
        patient_id for _, patient_id in assignments
    )
    assert precision > 0.95 and recall > 0.7


def test_each_edge_case_row_resolves_to_one_person_keyed_by_min_row_id(
    spark, awkward_dir
):
    assignments = collect_sorted_rows(
        star_patient_resolution(spark, awkward_dir), "row_id", "person_id"
    )
    assert [(row_id,) for row_id, _ in assignments] == collect_sorted_rows(
        trimmed_visits(spark, awkward_dir), "row_id"
    )
    assert all(
        person_id <= row_id and (person_id, person_id) in assignments
        for row_id, person_id in assignments
    )
