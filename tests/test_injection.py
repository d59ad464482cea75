"""Tests for defect injection: rates, effects on the table, and reproducibility.

All corrupted values are synthetic and generated by the injectors.
"""

import math
import re
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    collect_by_key,
    create_dataframe,
    collect_records,
    collect_sorted_rows,
    read_table_records,
    visit,
)
from wardline.jobs.publishing import publish_test_extract
from wardline.operators import cleaning, injection
from wardline.plans import injection as queries
from wardline.plans.inputs import raw_visits
from wardline.schema import LABS, VISITS_SCHEMA, VITALS

HIGH_RATE_SETTINGS = injection.Settings(
    rates=dict.fromkeys(injection.DEFAULT_RATES, 0.3)
)
BASELINE_ROW_COUNT = 20_000


def assert_count_close(count, expected):
    assert abs(count - expected) <= 3 + 5 * math.sqrt(expected)


def normalize_nan(value):
    return "not a number" if isinstance(value, float) and math.isnan(value) else value


def get_changed_columns(before, after):
    return {
        name
        for name in VISITS_SCHEMA.columns
        if normalize_nan(before[name]) != normalize_nan(after[name])
    }


def get_dx_codes(record):
    return [record["primary_dx_code"], *(record["secondary_dx_codes"] or "").split("|")]


@pytest.fixture(scope="module")
def ordinary(spark):
    """Return baseline visits in which every value is eligible for defect injection."""
    overrides = {"insurance_type": "Medicare", "days_to_readmission": 5}
    overrides |= dict.fromkeys(VISITS_SCHEMA.optional, 5.0)
    return create_dataframe(
        spark, [visit(n, **overrides) for n in range(BASELINE_ROW_COUNT)]
    )


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return cleaning.conform(raw_visits(spark, awkward_dir))


@pytest.fixture(scope="module")
def sample(medium_dir):
    return {
        record["row_id"]: record
        for record in read_table_records(medium_dir, "visits_raw")
    }


# Expected injection rates in percent, keyed by defect type or, for missing values, by column.
EXPECTED_DEFECT_PERCENTS = {
    "typo": 2,
    "gender_format_inconsistency": 2,
    "invalid_dob": 3,
    "invalid_zip": 3,
    "discharge_before_admit": 0.5,
    "charge_data_entry_error": 2,
    "negative_charge": 1.5,
    "invalid_satisfaction_score": 2,
    "los_outlier": 1.5,
    "impossible_vital_value": 0.2,
    **dict.fromkeys(["age", "length_of_stay_days", "primary_dx_description"], 3),
    **dict.fromkeys(["total_charges_usd", "discharge_disposition"], 4),
    **dict.fromkeys(["race_ethnicity", "attending_provider_id"], 5),
    **dict.fromkeys(VITALS, 6),
    **dict.fromkeys(["bmi", "days_to_readmission"], 8),
    **dict.fromkeys(LABS, 10),
    "patient_satisfaction_score": 20,
}


@pytest.mark.parametrize(
    ("inject", "kinds"),
    [
        (injection.missing_values, 24),
        (injection.text_defects, 6),
        (injection.numeric_defects, 7),
    ],
)
def test_each_defect_type_is_injected_at_expected_rate(ordinary, inject, kinds):
    counts = Counter(
        collect_sorted_rows(
            injection.hits(inject(ordinary)), "issue_type", "column_name"
        )
    )
    assert len(counts) == kinds
    for (issue_type, column), count in counts.items():
        assert_count_close(
            count,
            (
                EXPECTED_DEFECT_PERCENTS.get(issue_type)
                or EXPECTED_DEFECT_PERCENTS[column]
            )
            / 100
            * BASELINE_ROW_COUNT,
        )


@pytest.mark.parametrize(
    "inject",
    [injection.missing_values, injection.text_defects, injection.numeric_defects],
)
def test_replaying_defect_log_reproduces_corrupted_table(awkward, inject):
    replayed = collect_by_key(awkward)
    corrupted = collect_by_key(inject(awkward, HIGH_RATE_SETTINGS))
    converters = {"string": str, "int": int, "double": float}
    for row_id, record in replayed.items():
        for defect in corrupted[row_id][injection.DEFECT_LOG_COLUMN]:
            column = defect["column_name"]
            old, new = (
                (
                    None
                    if text is None
                    else converters[VISITS_SCHEMA.columns[column]](text)
                )
                for text in (defect["old_value"], defect["new_value"])
            )
            assert record[column] == old
            record[column] = new
        assert not get_changed_columns(record, corrupted[row_id])


def test_missing_values_target_populated_cells_independently_per_column(
    spark, medium_dir, sample
):
    injected_ids = {column: set() for column in injection.MISSING_VALUES}
    for row_id, column, replacement in collect_sorted_rows(
        queries.inject_missing_values(spark, medium_dir)
    ):
        assert replacement == ("" if column in injection.EMPTY_STRING_COLUMNS else None)
        injected_ids[column].add(row_id)

    missing_markers = (None, "", normalize_nan(math.nan))
    populated_ids = {
        column: {
            row_id
            for row_id in sample
            if normalize_nan(sample[row_id][column]) not in missing_markers
        }
        for column in injected_ids
    }
    assert all(injected_ids[column] <= populated_ids[column] for column in injected_ids)
    for col_a, col_b in combinations(injected_ids, 2):
        joint_rate = (
            injection.MISSING_VALUES[col_a][1] * injection.MISSING_VALUES[col_b][1]
        )
        assert_count_close(
            len(injected_ids[col_a] & injected_ids[col_b]),
            joint_rate * len(populated_ids[col_a] & populated_ids[col_b]),
        )


def test_text_defects_produce_expected_values(spark, medium_dir, sample):
    typos = cleaning.DEPARTMENT_VARIANTS | cleaning.INSURANCE_VARIANTS
    seen = {
        "gender": set(),
        "date_of_birth": set(),
        "zip_code": set(),
        "discharge_date": set(),
    }
    for row_id, column, issue, old, new in collect_sorted_rows(
        queries.inject_text_defects(spark, medium_dir)
    ):
        assert old == sample[row_id][column]
        if issue == "typo":
            assert new in typos[old]
        elif issue == "discharge_before_admit":
            admit_date = date(*map(int, sample[row_id]["admit_date"].split("-")))
            seen[column].add((admit_date - date.fromisoformat(new)).days)
        else:
            seen[column].add(new)
    assert seen == {
        "gender": set(injection.NONSTANDARD_GENDERS),
        "date_of_birth": set(injection.INVALID_BIRTH_DATES),
        "zip_code": set(injection.INVALID_ZIPS),
        "discharge_date": {1, 2, 3, 4, 5},
    }


def test_numeric_defects_produce_expected_values(spark, medium_dir):
    defects = collect_sorted_rows(queries.inject_numeric_defects(spark, medium_dir))
    assert len({(row_id, issue) for row_id, issue, *_ in defects}) == len(defects)
    for _, issue, column, old, new in defects:
        assert {
            "charge_data_entry_error": new == round(old * 100, 2),
            "negative_charge": new == -abs(old),
            "invalid_satisfaction_score": new in (0, 11, 99, -1),
            "los_outlier": 30 <= new <= 120 and new == round(new, 1),
            "impossible_vital_value": new
            in injection.IMPOSSIBLE_VITALS.get(column, ()),
        }[issue]


def test_code_defects_match_expected_rate_and_corruption_types(
    spark, medium_dir, sample
):
    defects = collect_sorted_rows(queries.inject_code_defects(spark, medium_dir))
    for row_id, position, old, corruption, new in defects:
        assert old == get_dx_codes(sample[row_id])[position].strip()
        assert {
            "truncate": new == old[:3] != old,
            "bad_char": new
            in [f"{old[:i]}X{old[i + 1 :]}" for i in range(1, len(old))],
            "extra_digit": re.fullmatch(f"{re.escape(old)}[0-9]", new),
        }[corruption]

    eligible_counts = Counter(
        position == 0
        for record in sample.values()
        for position, code in enumerate(get_dx_codes(record))
        if len((code or "").strip()) >= 2
    )
    for is_primary, count in eligible_counts.items():
        assert_count_close(
            sum((position == 0) == is_primary for _, position, *_ in defects),
            0.06 * count,
        )
    long_code_counts = Counter(
        corruption for _, _, old, corruption, _ in defects if len(old) > 3
    )
    for corruption in injection.CODE_CORRUPTIONS:
        assert_count_close(long_code_counts[corruption], long_code_counts.total() / 3)


def test_code_defects_preserve_list_length_order_and_unaffected_codes(awkward):
    corrupted = collect_by_key(injection.code_defects(awkward, HIGH_RATE_SETTINGS))
    for row_id, record in collect_by_key(awkward).items():
        codes = get_dx_codes(record)
        for defect in corrupted[row_id][injection.DEFECT_LOG_COLUMN]:
            position = defect["position"]
            codes[position] = codes[position].replace(
                defect["old_value"], defect["new_value"]
            )
        assert codes == get_dx_codes(corrupted[row_id])
        logged_columns = {
            defect["column_name"]
            for defect in corrupted[row_id][injection.DEFECT_LOG_COLUMN]
        }
        assert get_changed_columns(record, corrupted[row_id]) <= logged_columns


def test_duplicates_exact_fraction_and_randomizes_row_order(spark, medium_dir, sample):
    shuffled_rows = sorted(
        collect_sorted_rows(queries.inject_duplicates_and_shuffle(spark, medium_dir))
    )
    duplicate_count = len(sample) * 9 // 1_000
    assert [position for position, _, _ in shuffled_rows] == list(
        range(1, len(sample) + duplicate_count + 1)
    )
    assert sorted(
        row_id for _, row_id, is_duplicate in shuffled_rows if not is_duplicate
    ) == sorted(sample)

    rank_by_id = {row_id: position for position, row_id in enumerate(sorted(sample))}
    duplicate_ranks = {
        rank_by_id[row_id] for _, row_id, is_duplicate in shuffled_rows if is_duplicate
    }
    assert len(duplicate_ranks) == duplicate_count
    assert (
        abs(
            sum(rank < len(rank_by_id) / 2 for rank in duplicate_ranks)
            - duplicate_count / 2
        )
        <= 2.5 * duplicate_count**0.5
    )
    correlation = np.corrcoef(
        [(position, rank_by_id[row_id]) for position, row_id, _ in shuffled_rows],
        rowvar=False,
    )
    assert abs(correlation[0, 1]) < 5 / math.sqrt(len(sample))


def test_swaps_one_field_pair_in_exact_fraction_of_rows(spark, medium_dir, sample):
    swapped_records = collect_by_key(queries.inject_swapped_fields(spark, medium_dir))
    assert len(swapped_records) == len(sample) * 5 // 1_000
    assert {record["issue_type"] for record in swapped_records.values()} == set(
        injection.SWAPS
    )
    for row_id, record in swapped_records.items():
        for issue, pair in injection.SWAPS.items():
            source_columns = reversed(pair) if issue == record["issue_type"] else pair
            assert [record[name] for name in pair] == [
                sample[row_id][name] for name in source_columns
            ]


def test_injection_depends_on_seed_not_partitioning(awkward):
    baseline = repr(collect_sorted_rows(injection.inject_all_defects(awkward)))
    assert (
        repr(
            collect_sorted_rows(
                injection.inject_all_defects(awkward.repartition(5, "department"))
            )
        )
        == baseline
    )
    assert (
        repr(
            collect_sorted_rows(
                injection.inject_all_defects(awkward, injection.Settings(seed=7))
            )
        )
        != baseline
    )


def test_extract_ledger_records_every_changed_cell(spark, awkward, tmp_path):
    paths = [str(tmp_path / name) for name in ("visits.csv", "ledger", "report.txt")]
    summary_df = publish_test_extract(awkward, *paths, "parquet", HIGH_RATE_SETTINGS)
    originals = collect_by_key(awkward)
    extract = collect_by_key(spark.read.parquet(f"{tmp_path}/visits.parquet"))
    entries = collect_by_key(spark.read.parquet(paths[1]), "entry_id").values()

    assert len(extract) == len(originals) * 13 // 10
    assert sum(count for (count,) in collect_sorted_rows(summary_df, "hits")) == len(
        entries
    )
    assert (
        f"duplicate_row: {len(originals) * 3 // 10}\n"
        in (tmp_path / "report.txt").read_text()
    )
    duplicate_ids = {
        entry["row_id"] for entry in entries if entry["issue_type"] == "duplicate_row"
    }
    logged_columns = {}
    for entry in entries:
        if entry["row_id"] not in duplicate_ids:
            key = (entry["source_row_id"], entry["row_id"])
            logged_columns.setdefault(key, set()).update(
                entry["column_name"].split(",")
            )
    assert len(logged_columns) == len(originals)
    for (source_row_id, row_id), columns in logged_columns.items():
        assert get_changed_columns(originals[source_row_id], extract[row_id]) <= columns


def test_run_summary_reports_each_injector(spark, small_dir):
    row_count = raw_visits(spark, small_dir).count()
    duplicate_count = row_count * 9 // 1_000
    summary = collect_records(queries.defect_injection_run(spark, small_dir))
    assert [step["rows_after"] for step in summary] == [row_count] * 4 + [
        row_count + duplicate_count
    ] * 2
    assert [step["hits"] for step in summary[4:]] == [
        duplicate_count,
        (row_count + duplicate_count) * 5 // 1_000,
    ]
    assert summary[0]["hits"] == queries.inject_text_defects(spark, small_dir).count()


def test_cleaner_detects_all_but_moderately_inflated_charges(ordinary):
    recall = collect_by_key(injection.cleaner_recall(ordinary), "issue_type")
    assert {
        issue: row["caught"] / row["injected"] for issue, row in recall.items()
    } == {
        "negative_charge": 1,
        "invalid_satisfaction_score": 1,
        "impossible_vital_value": 1,
        "charge_data_entry_error": 0,
    }


def test_recall_counts_defects_on_deduplicated_records_only(spark, medium_dir):
    deduplicated_df = cleaning.deduplicate_visits(raw_visits(spark, medium_dir)).select(
        "row_id"
    )
    defects_df = queries.inject_numeric_defects(spark, medium_dir).join(
        deduplicated_df, "row_id"
    )
    charge_errors = collect_sorted_rows(
        defects_df.where("issue_type = 'charge_data_entry_error'"), "old_value"
    )
    over_limit_count = sum(abs(old) > 100_000 for (old,) in charge_errors)
    expected = ("charge_data_entry_error", len(charge_errors), over_limit_count)
    assert expected in collect_sorted_rows(
        queries.inject_then_clean_recall(spark, medium_dir)
    )


@pytest.mark.parametrize("rates", [{"typos": 0.1}, {"typo": 1.5}])
def test_settings_reject_unknown_defect_types_and_invalid_rates(rates):
    with pytest.raises(ValueError, match="typo"):
        injection.Settings(rates=rates)
