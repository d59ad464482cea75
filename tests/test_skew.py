"""Tests that joins and row numbering stay correct and evenly partitioned under key skew."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import largest_partition_share, get_query_plan, collect_sorted_rows
from wardline.operators import components, numbering, skew

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with one hot key, a third with null keys, a third with unique keys."""
    return spark.range(90_000).selectExpr(
        "id AS row_id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    entries = [
        (0, "hot"),
        (0, "hot again"),
        (4, "rare"),
        (5, "unused"),
        (None, "no key"),
    ]
    return spark.createDataFrame(entries, "key int, value string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_with_balanced_partitions(rows, lookup, how):
    salted_df = skew.salted_join(rows, lookup, ["key"], how)
    unsalted_df = rows.join(lookup, "key", how)
    assert collect_sorted_rows(salted_df, *unsalted_df.columns) == collect_sorted_rows(
        unsalted_df
    )
    assert (
        largest_partition_share(salted_df) < 0.3 < largest_partition_share(unsalted_df)
    )


@pytest.mark.parametrize("rows_per_salt", [2, 100])
def test_many_to_many_join_handles_hot_keys_on_both_sides(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    counts_by_key = {
        "left hot": (900, 1),
        "right hot": (1, 9_000),
        "both": (110, 120),
        "alone": (300, 0),
    }
    counts_by_key |= {"plain": (2, 2), "unused": (0, 500), None: (200, 200)}
    left_df, right_df = (
        spark.createDataFrame(
            [
                (key, n)
                for key, counts in counts_by_key.items()
                for n in range(counts[side])
            ],
            ["key", column],
        )
        for side, column in enumerate(["one", "other"])
    )
    joined_df = skew.many_to_many_join(left_df, right_df, "key")
    unsalted_df = left_df.join(right_df, "key", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(unsalted_df)
    assert (
        largest_partition_share(joined_df) < 0.4 < largest_partition_share(unsalted_df)
    )


def test_edge_contraction_balances_partitions_for_large_component(spark):
    edges_df = spark.range(2, 90_000, 2).selectExpr(
        "id AS node", "IF(id % 3 = 0, 0, id - 1) AS root"
    )
    contracted_df = components.contract_edges(edges_df)
    assert collect_sorted_rows(contracted_df, "a", "b") == collect_sorted_rows(edges_df)
    assert (
        largest_partition_share(contracted_df)
        < 0.3
        < largest_partition_share(edges_df.repartition("root"))
    )


def test_hub_with_highest_id_forms_single_component(spark):
    roots_df = components.connected_components(
        spark.range(5_000).selectExpr("id", "5000L AS hub")
    )
    assert collect_sorted_rows(roots_df) == collect_sorted_rows(
        spark.range(1, 5_001).selectExpr("id", "0L AS root")
    )


def test_keys_beyond_salting_limit_still_join(rows, lookup, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 1)
    unsalted_df = rows.join(lookup, "key")
    assert collect_sorted_rows(
        skew.salted_join(rows, lookup, ["key"], "inner")
    ) == collect_sorted_rows(unsalted_df)


@pytest.mark.parametrize("limit", ["BROADCAST_MAX_ROWS", "BROADCAST_MAX_BYTES"])
def test_lookup_join_falls_back_to_salting_above_broadcast_limit(
    rows, lookup, monkeypatch, capsys, limit
):
    broadcast_df = skew.lookup_join(rows, lookup, ["key"])
    monkeypatch.setattr(skew, limit, 4)
    salted_df = skew.lookup_join(rows, lookup, ["key"])
    assert "hashpartitioning" not in get_query_plan(broadcast_df, capsys)
    assert "_salt" in get_query_plan(salted_df, capsys)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(broadcast_df)


def test_first_per_key_applies_partial_limit_before_shuffle(rows, capsys):
    first_rows_df = skew.first_per_key(rows, ["key"])
    assert collect_sorted_rows(first_rows_df.where("key = 0 OR key IS NULL")) == [
        (0, 0),
        (2, None),
    ]
    assert "row_number(), 1, Partial" in get_query_plan(first_rows_df, capsys)


def test_dense_keys_preserve_id_order_with_gaps_and_beyond_double_precision(spark):
    ids = [
        *range(-500, 3_000, 7),
        *range(2**40, 2**40 + 2_000),
        *range(2**62, 2**62 + 100),
    ]
    unordered_df = spark.createDataFrame(
        [(n,) for n in random.Random(1).sample(ids, len(ids))], ["id"]
    )
    keyed_df = numbering.with_dense_keys(unordered_df, ["id"], "key", after=2**32)
    assert dict(collect_sorted_rows(keyed_df, "key", "id")) == dict(
        enumerate(ids, 2**32 + 1)
    )
    assert largest_partition_share(keyed_df) < 0.2


def test_dense_keys_handle_empty_input(spark):
    assert numbering.with_dense_keys(spark.range(0), ["id"], "key").isEmpty()


def test_ranks_follow_any_total_order(spark):
    words_df = spark.range(500).selectExpr("id % 3 AS size", "string(id) AS word")
    expected = sorted(collect_sorted_rows(words_df), key=lambda row: (-row[0], row[1]))
    ranked_rows = collect_sorted_rows(
        numbering.with_ranks(words_df, [F.desc("size"), "word"], "rank")
    )
    assert {rank: (size, word) for size, word, rank in ranked_rows} == dict(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("value", ["xxhash64(id)", "id - 100"])
def test_kth_smallest_is_exact_above_top_k_limit(spark, monkeypatch, value):
    monkeypatch.setattr(numbering, "TOP_K_MAX_ROWS", 3)
    df = spark.range(2_000)
    sorted_values = sorted(
        number for (number,) in collect_sorted_rows(df.selectExpr(value))
    )
    assert numbering.kth_smallest(df, F.expr(value), 1_234) == sorted_values[1_233]


def test_fits_broadcast_skips_byte_size_check_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_MAX_ROWS", 2)
    assert not skew.fits_broadcast(
        spark.range(3).selectExpr("raise_error('read') AS value")
    )


def test_hot_keys_are_detected_by_join_cardinality(spark):
    def create_single_key_df(row_count):
        return spark.range(row_count).selectExpr("7 AS key")

    tables = {
        "a": create_single_key_df(50),
        "b": create_single_key_df(50),
        "c": create_single_key_df(2),
    }
    assert skew.tables_with_hot_keys(tables) == {"a", "b"}
    assert skew.tables_with_hot_keys(tables | {"b": create_single_key_df(1)}) == set()
