"""Tests for visit cleaning rules and research ID hashing."""

import csv
import logging
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_dataframe,
    collect_sorted_rows,
    stay,
    visit,
)
from wardline.operators import cleaning, defects
from wardline.operators.rules import apply_steps
from wardline.plans.inputs import raw_visits
from wardline.schema import CLEANED_COLUMNS, SPARSE_LABS

READMITTED_FIELDS = {"readmitted_30day": 1, "days_to_readmission": 7}
# Maps each case name to (raw field overrides, expected cleaned values).
CLEANING_CASES = {
    "padded typo": ({"department": " Emergancy\t"}, {"department": "Emergency"}),
    "unlisted case": ({"department": "er"}, {"department": "er"}),
    "blank department": ({"department": " "}, {"department": ""}),
    "empty department": ({"department": ""}, {"department": None}),
    "payer typo": ({"insurance_type": "Medicre"}, {"insurance_type": "Medicare"}),
    "initial": ({"gender": "M "}, {"gender": "Male"}),
    "no gender": ({"gender": None}, {"gender": "Unknown"}),
    "stay from dates": ({"length_of_stay_days": 90.0}, {"length_of_stay_days": 3}),
    "reversed dates": (
        {"discharge_date": "2020-1-4"},
        {"discharge_date": date(2020, 1, 4), "length_of_stay_days": None},
    ),
    "age from birth": ({"age": 999}, {"age": 60, "birth_year": 1960}),
    "registered age": (
        {"date_of_birth": "Unknown", "age": 120},
        {"age": 120, "birth_year": None},
    ),
    "future birth": (
        {"date_of_birth": "2031-01-01"},
        {"age": None, "birth_year": 2031},
    ),
    "at the limits": ({"bmi": 80.0, "creatinine_mg_dl": 0.1},) * 2,
    "past the limit": ({"bmi": 80.01}, {"bmi": None}),
    "not a number": ({"bmi": math.nan}, {"bmi": None}),
    "lost sign": (
        {"total_charges_usd": -1e7},
        {"total_charges_usd": 1e7, "charge_sign_corrected": 1},
    ),
    "extreme and negative": (
        {"total_charges_usd": -2.5e7},
        {"total_charges_usd": None, "charge_sign_corrected": 1},
    ),
    "no charge": ({"total_charges_usd": None}, {"charge_sign_corrected": 0}),
    "off the scale": (
        {"patient_satisfaction_score": 0.0},
        {"patient_satisfaction_score": None},
    ),
    "too many emergencies": ({"ed_visits_past_6mo": 21}, {"ed_visits_past_6mo": None}),
    "days without a return": (
        {"days_to_readmission": 7},
        {"days_to_readmission": None},
    ),
    "return after death": (
        {**READMITTED_FIELDS, "inpatient_mortality": 1},
        {
            "readmitted_30day": 0,
            "days_to_readmission": None,
            "discharge_disposition": "Expired",
        },
    ),
    "death with invalid disposition": (
        {"inpatient_mortality": 1, "discharge_disposition": "home"},
        {"discharge_disposition": None},
    ),
    "return too late": (
        {**READMITTED_FIELDS, "days_to_readmission": 31},
        {"days_to_readmission": None, "readmission_days_missing": 1},
    ),
    "odd flag": ({"readmitted_30day": 2, "days_to_readmission": 99},) * 2,
    "lost zeros": ({"zip_code": "845"}, {"zip_code": "008"}),
    "long zip": ({"zip_code": "123456"}, {"zip_code": None}),
    "hashed id": ({"patient_id": "PT000001"}, {"research_id": "371bfa7915e9"}),
    "other text": ({"admit_type": " elective "},) * 2,
}


@pytest.fixture(scope="module")
def repaired(spark):
    records = [
        visit(n, **overrides)
        for n, (overrides, _) in enumerate(CLEANING_CASES.values())
    ]
    visits = collect_by_key(cleaning.clean(create_dataframe(spark, records)))
    return {case: visits[n] for n, case in enumerate(CLEANING_CASES)}


@pytest.mark.parametrize("case", CLEANING_CASES)
def test_clean_returns_expected_values(repaired, case):
    _, expected = CLEANING_CASES[case]
    assert {name: repaired[case][name] for name in expected} == expected


def test_clean_ignores_row_order_and_later_duplicates(spark, awkward_dir):
    raw_df = raw_visits(spark, awkward_dir)
    duplicates_df = raw_df.withColumn("row_id", 2**62 + F.monotonically_increasing_id())
    shuffled_df = duplicates_df.union(raw_df).repartition(5, "department")
    assert_same_rows(
        collect_sorted_rows(cleaning.clean(shuffled_df)),
        collect_sorted_rows(cleaning.clean(raw_df)),
    )


def test_salt_changes_research_ids_consistently_per_patient(spark):
    raw_df = create_dataframe(spark, [stay(1, 0, 1), stay(2, 5, 6)])
    [(first_id,), (second_id,)] = collect_sorted_rows(
        cleaning.clean(raw_df, id_salt="pepper"), "research_id"
    )
    assert first_id == second_id != cleaning.clean(raw_df).first().research_id


def test_counts_research_id_hash_collisions(spark):
    # These IDs are synthetic. The first two were found by searching for a hash collision.
    patient_ids = ["PT015972109", "PT033857194", "PT033857194", "PT1", "PT1"]
    raw_df = create_dataframe(
        spark,
        [visit(n, patient_id=patient_id) for n, patient_id in enumerate(patient_ids)],
    )
    assert collect_sorted_rows(defects.research_id_collisions(raw_df)) == [
        (1, 1, 1),
        (2, 1, 2),
    ]
    assert collect_sorted_rows(defects.research_id_collisions(raw_df, "pepper")) == [
        (1, 3, 3)
    ]


def test_sparse_lab_columns_are_optional(spark):
    raw_df = create_dataframe(spark, [visit(1, bmi=99.0)]).drop(*SPARSE_LABS)
    assert dict(cleaning.clean(raw_df).dtypes) == CLEANED_COLUMNS
    assert collect_sorted_rows(cleaning.clean(raw_df), *SPARSE_LABS) == [
        (None, None, None)
    ]
    assert collect_sorted_rows(apply_steps(raw_df, cleaning.measures()), "bmi") == [
        (None,)
    ]
