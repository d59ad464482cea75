"""Tests for jump consistent hashing and slot assignment within shards."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, add_conflicting_columns
from tests.support import (
    largest_partition_share,
    get_query_plan,
    collect_records,
    collect_sorted_rows,
)
from wardline.llm import sharding
from wardline.session import SHUFFLE_PARTITIONS_KEY


def reference_jump_hash(key, num_shards):
    bucket, next_bucket = -1, 0
    while next_bucket < num_shards:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def test_jump_hash_matches_unsigned_reference(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 24, 1_000, sharding.MAX_SHARDS)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    for key, *buckets in collect_sorted_rows(
        df, "key", *(sharding.jump_hash(df.key, n) for n in shard_counts)
    ):
        assert buckets == [
            reference_jump_hash(key, num_shards) for num_shards in shard_counts
        ]


def test_adding_shard_keeps_balance_and_only_moves_keys_to_new_shard(spark):
    assignments = collect_sorted_rows(
        spark.range(25_000),
        sharding.compute_shard_id("id", 24),
        sharding.compute_shard_id("id", 25),
    )
    assert all(after in (before, 24) for before, after in assignments)
    assert all(
        850 < size < 1_150
        for size in Counter(after for _, after in assignments).values()
    )


def test_assigns_contiguous_slots_to_edge_case_rows(spark):
    rows = [
        *((n, "x") for n in range(200)),
        (7, "x"),
        (7, None),
        (None, ""),
        (None, "y" * 10**6),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "shard", "slot", "count")
    assigned = collect_records(sharding.assign_shards(docs, 3))
    shard_sizes = Counter(row["shard"] for row in assigned)
    shard_slots = sorted((row["shard"], row["slot"]) for row in assigned)
    assert shard_slots == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert (
        len(assigned) == 204
        and len({(row["doc_id"], row["shard"]) for row in assigned}) == 201
    )
    assert {row["count"] for row in assigned} == {"mine"}
    assert sharding.assign_shards(docs.limit(0), 3).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_assignment_avoids_skew_and_is_independent_of_partition_count(
    spark, configure, capsys
):
    skewed_df = spark.range(8_000).selectExpr("id", "IF(id < 7000, 0, id) AS source")
    assigned_df = sharding.assign_shards(skewed_df, 2, "source", "id")
    assert largest_partition_share(
        assigned_df
    ) < 0.25 and "Python" not in get_query_plan(assigned_df, capsys)
    expected = collect_sorted_rows(assigned_df)
    configure({SHUFFLE_PARTITIONS_KEY: "3"})
    assert (
        collect_sorted_rows(sharding.assign_shards(skewed_df, 2, "source", "id"))
        == expected
    )


def test_write_shards_orders_rows_by_slot(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(spark.range(90), 2, "id"), f"{tmp_path}/shards"
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots and slots == list(range(len(slots)))


def test_jump_hash_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="number of shards"):
        sharding.jump_hash(F.lit(1), 0)
