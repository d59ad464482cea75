"""Tests comparing approximate data profiles with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import (
    collect_records,
    collect_sorted_rows,
    query_sql_records,
    read_table_records,
)
from wardline.operators import sketches
from wardline.plans import quality, specification

STATEMENTS = specification.load_statements()


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_patient_counts_are_within_five_percent(spark, data_dir):
    categories, dates = (
        {
            record["row_id"]: record
            for record in query_sql_records(STATEMENTS[step], data_dir)
        }
        for step in ("clean_categories", "clean_dates_and_age")
    )
    groups = defaultdict(list)
    for record in read_table_records(data_dir, "visits_raw"):
        department = categories[record["row_id"]]["department"]
        year = getattr(dates[record["row_id"]]["admit_date"], "year", None)
        for group_key in [
            ("department_year", department, year),
            ("department", department, None),
            ("year", None, year),
            ("all", None, None),
        ]:
            groups[group_key].append(record["patient_id"])

    estimates = collect_sorted_rows(quality.approx_distinct_patients(spark, data_dir))
    assert len(estimates) == len(groups)
    for *group_key, row_count, patient_count in estimates:
        assert row_count == len(groups[tuple(group_key)])
        assert patient_count == pytest.approx(
            len(set(groups[tuple(group_key)])), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = defaultdict(list)
    for visit in query_sql_records(STATEMENTS["clean_visits"], data_dir):
        for measure in sketches.QUANTILE_MEASURES:
            if visit[measure] is not None:
                groups[visit["department"], measure].append(visit[measure])

    estimates = collect_records(quality.approx_measure_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        values = sorted(groups[estimate["department"], estimate["measure"]])
        assert estimate["measured"] == len(values)
        for name, level in sketches.QUANTILES.items():
            assert values[0] <= estimate[name] <= values[-1]
            assert (
                bisect_left(values, estimate[name]) <= (level + 0.005) * len(values) + 1
            )
            assert (
                bisect_right(values, estimate[name])
                >= (level - 0.005) * len(values) - 1
            )


def test_frequent_values_are_all_found_and_counted_exactly(spark, data_dir):
    records = read_table_records(data_dir, "visits_raw")
    counts = Counter(
        (column, row[column])
        for row in records
        for column in sketches.PLACEHOLDER_COLUMNS
    )
    assert sorted(
        collect_sorted_rows(quality.approx_placeholder_values(spark, data_dir))
    ) == sorted(
        (column, value, count)
        for (column, value), count in counts.items()
        if value is not None and count >= 0.005 * len(records)
    )
