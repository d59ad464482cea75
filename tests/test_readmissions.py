"""Tests for patient timelines, episodes and the readmission study."""

import random
from collections import defaultdict
from datetime import date
from itertools import permutations

import pytest

from tests.support import (
    collect_by_key,
    create_dataframe,
    largest_partition_share,
    collect_records,
    collect_sorted_rows,
    stay,
)
from wardline.jobs.study import run_study
from wardline.operators import timeline
from wardline.operators.cleaning import clean
from wardline.operators.components import connected_components
from wardline.operators.episodes import assign_episodes
from wardline.plans.inputs import cleaned_visits
from wardline.plans.readmissions import readmission_episodes


def find_connected_components(nodes, edges):
    """Map each node to its connected component by merging sets one edge at a time."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_episodes_brute_force(visits):
    visits_by_patient = defaultdict(list)
    for visit in visits:
        visits_by_patient[visit["research_id"]].append(visit)
    edges = (
        (index_visit["row_id"], return_visit["row_id"])
        for stays in visits_by_patient.values()
        for index_visit, return_visit in permutations(stays, 2)
        if index_visit["discharge_date"] and return_visit["admit_date"]
        if 1 <= (return_visit["admit_date"] - index_visit["discharge_date"]).days <= 30
    )
    flagged_ids = {
        visit["row_id"] for visit in visits if visit["readmitted_30day"] == 1
    }
    components = find_connected_components([visit["row_id"] for visit in visits], edges)
    return {
        (row_id, min(component), len(component), len(component & flagged_ids))
        for row_id, component in components.items()
    }


def test_readmission_window_is_1_to_30_days_after_discharge(spark):
    records = [
        stay(9, 0, 2),
        stay(8, 2, 3),
        stay(7, 4, 5),
        stay(6, 35, 36),
        stay(5, 67, None),
        stay(4, 70, 71),
        stay(3, "unknown", 80),
        stay(2, 10, 11, patient="PT2"),
    ]
    linked_df = timeline.link_visits(clean(create_dataframe(spark, records)))
    columns = ("row_id", "visit_sequence", "days_since_discharge", "is_readmission")
    assert collect_sorted_rows(linked_df, *columns) == [
        (2, 1, None, False),
        (3, 7, None, False),
        (4, 6, None, False),
        (5, 5, 31, False),
        (6, 4, 30, True),
        (7, 3, 1, True),
        (8, 2, 0, False),
        (9, 1, None, False),
    ]


def test_undated_visits_of_one_patient_are_balanced_across_partitions(
    spark, as_if_large
):
    undated = [stay(n, f"pending {n}", n % 50) for n in range(1, 3_000)]
    linked_df = timeline.link_visits(
        clean(create_dataframe(spark, [*undated, stay(3_000, 0, 0)]))
    )
    visits = collect_by_key(linked_df)
    ordered_visits = [visits[n] for n in (3_000, *range(1, 3_000))]
    assert [visit["visit_sequence"] for visit in ordered_visits] == list(
        range(1, 3_001)
    )
    discharge_dates = [visit["discharge_date"] for visit in ordered_visits]
    assert [visit["prev_discharge"] for visit in ordered_visits] == [
        None,
        *discharge_dates[:-1],
    ]
    assert largest_partition_share(linked_df) < 0.3


def test_audit_assigns_match_status_to_each_reported_readmission(spark):
    def make_index_visit(row_id, patient, days, discharged=1):
        return stay(
            row_id, 0, discharged, patient, readmitted_30day=1, days_to_readmission=days
        )

    records = [
        *(make_index_visit(1, "A", 5), stay(11, 3, 4, "A"), stay(12, 6, 7, "A")),
        *(make_index_visit(2, "B", 5), stay(21, 8, 9, "B")),
        *(make_index_visit(3, "C", 5), stay(31, 9, 10, "C")),
        make_index_visit(4, "D", None),
        make_index_visit(5, "E", 1, discharged="2020-12-30"),
    ]
    audited_df = timeline.audit_returns(
        clean(create_dataframe(spark, records)), date(2020, 12, 31)
    )
    assert collect_sorted_rows(audited_df, "row_id", "status", "return_row_id") == [
        (1, "exact", 12),
        (2, "shifted", 21),
        (3, "missing", None),
        (4, "unverifiable", None),
        (5, "after_end", None),
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_episodes_match_brute_force_search(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = find_episodes_brute_force(
        collect_records(cleaned_visits(spark, data_dir))
    )
    assert sorted(collect_sorted_rows(readmission_episodes(spark, data_dir))) == sorted(
        expected
    )


def test_episodes_handle_overlapping_reversed_and_undated_stays(spark):
    rng = random.Random(3)

    def make_random_stay(row_id):
        admitted = rng.randrange(0, 200, 5)
        discharged = admitted + rng.choice([0, 4, 5, 25, 70, -5, -30, -90])
        dates = rng.choice(
            [(admitted, discharged)] * 8 + [(None, discharged), (admitted, None)]
        )
        record = stay(row_id, *dates, f"PT{rng.randrange(600)}")
        if record["admit_date"] and row_id % 2:
            record["admit_date"] = record["admit_date"].replace("-0", "-")
        return record

    visits_df = clean(
        create_dataframe(spark, [make_random_stay(row_id) for row_id in range(4_000)])
    )
    expected = find_episodes_brute_force(collect_records(visits_df))
    assert sorted(collect_sorted_rows(assign_episodes(visits_df))) == sorted(expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(300, 340)),
        (500, 500),
        (7, None),
    ]
    components = find_connected_components([*chain, 999, *range(300, 340)], edges[:-2])
    roots_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert dict(collect_sorted_rows(roots_df)) == {
        n: min(component) for n, component in components.items() if n != min(component)
    }


def test_study_writes_and_overwrites_output_tables(spark, tmp_path):
    index_visit = stay(1, 0, 2, readmitted_30day=1, days_to_readmission=8)
    run_study(create_dataframe(spark, [stay(5, 0, 1, "PT5")]), str(tmp_path))
    run_study(create_dataframe(spark, [index_visit, stay(2, 10, 11)]), str(tmp_path))

    def read_output(table):
        return spark.read.parquet(str(tmp_path / table))

    assert collect_sorted_rows(
        read_output("linked_visits"), "row_id", "days_to_next_visit"
    ) == [(1, 8), (2, None)]
    assert collect_sorted_rows(
        read_output("validation"), "true_positive", "gap_exact"
    ) == [(1, 1)]
    total_df = read_output("rates").where("dimension = 'all'")
    assert collect_sorted_rows(total_df, "visits", "confirmed", "derived_rate") == [
        (2, 1, 0.5)
    ]
